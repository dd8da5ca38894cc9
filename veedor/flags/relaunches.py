"""Detect cancelled and relaunched tenders, a pattern that can deter all but a favoured bidder."""

from pyspark.sql import DataFrame

from veedor.functions.expressions import literal, named_columns, is_in
from veedor.functions.identity import folded_name
from veedor.functions.published import cleaned
from veedor.metrics.tender_flags import SINGLE_BID, SINGLE_BID_INPUTS
from veedor.operators.joins import lookup_join
from veedor.operators.ordering import over
from veedor.operators.rows import derive
from veedor.operators.staging import materialize

_TEXT_COLUMNS = ("nombre_del_procedimiento", "descripcion_del_procedimiento")
_STATE_COLUMNS = ("estado_del_procedimiento", "estado_resumen")
_PASSTHROUGH_COLUMNS = (
    "id_del_proceso",
    "nit_entidad",
    "fecha_de_publicacion",
    "precio_base",
)

# Cleaned tender columns required to build the chains.
INPUTS = (
    *_PASSTHROUGH_COLUMNS,
    "codigo_principal_de_categoria",
    *_TEXT_COLUMNS,
    *_STATE_COLUMNS,
    *SINGLE_BID_INPUTS,
)

# States of a tender that ended without an award, and of one that was never published.
FAILED_STATES = ("Cancelado", "Desierto")
DRAFT_STATE = "Borrador"
MAX_GAP_DAYS = 180

_PURCHASE_KEYS = ("nit_entidad", "purchase")
_ATTEMPT_KEYS = (*_PURCHASE_KEYS, "fecha_de_publicacion")


def _fingerprint_published_tenders(tenders: DataFrame) -> DataFrame:
    """Return published tenders with their outcome and a hash of title, description and category."""
    normalized_text = f"concat_ws('|', {', '.join(folded_name(cleaned(column)) for column in _TEXT_COLUMNS)})"
    purchase_hash = f"sha2(concat_ws('|', wording, {cleaned('codigo_principal_de_categoria')}), 256)"
    has_failed_state = " OR ".join(
        is_in(column, FAILED_STATES) for column in _STATE_COLUMNS
    )
    published = tenders.filter(
        f"estado_del_procedimiento IS DISTINCT FROM {literal(DRAFT_STATE)}"
    )
    return derive(
        published.select("*", *named_columns(wording=normalized_text)),
        *_PASSTHROUGH_COLUMNS,
        fallido=f"({has_failed_state}) IS TRUE AND adjudicado IS NOT TRUE",
        single_bid=SINGLE_BID,
        purchase=f"IF(wording IN ('', '|'), NULL, {purchase_hash})",
    ).dropna(subset=_ATTEMPT_KEYS)


def find_relaunch_chains(
    tenders: DataFrame, max_gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Find chains of tenders for one purchase, relaunched within ``max_gap_days`` of a failed attempt.

    ``tenders`` must have one row per tender. Purchases match on buyer, category, title and
    description, ignoring case, accents and punctuation. Same-day tenders for a purchase form one
    attempt, which fails if all of them do, so each window partition has at most one row per day.
    Returns the tenders in chains with multiple attempts; the chain id is its first tender's id.
    """
    fingerprinted = materialize(_fingerprint_published_tenders(tenders))
    purchase_window = over(_PURCHASE_KEYS, "fecha_de_publicacion")
    chain_keys = [*_PURCHASE_KEYS, "cadena"]
    gap_days = (
        f"datediff(fecha_de_publicacion, lag(fecha_de_publicacion) {purchase_window})"
    )
    is_relaunch = f"lag(all_failed) {purchase_window} AND {gap_days} <= {max_gap_days}"
    chain_start_id = "IF(dias_desde_anterior IS NULL, first_tender, NULL)"
    attempts = (
        fingerprinted.groupBy(*_ATTEMPT_KEYS)
        .agg(
            *named_columns(
                first_tender="min(id_del_proceso)", all_failed="bool_and(fallido)"
            )
        )
        .select(
            "*",
            *named_columns(dias_desde_anterior=f"IF({is_relaunch}, {gap_days}, NULL)"),
        )
        .select(
            "*",
            *named_columns(cadena=f"last({chain_start_id}, true) {purchase_window}"),
        )
        .select(
            *_ATTEMPT_KEYS,
            "cadena",
            "dias_desde_anterior",
            *named_columns(
                intento=f"row_number() {over(chain_keys, 'fecha_de_publicacion')}",
                n_intentos=f"count(*) {over(chain_keys)}",
            ),
        )
        .filter("n_intentos > 1")
    )
    return lookup_join(fingerprinted, attempts, _ATTEMPT_KEYS, "inner").drop("purchase")
