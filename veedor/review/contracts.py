"""Combine the tender, supplier and execution flags into one row per contract."""

from pyspark.sql import DataFrame

from veedor.flags import awards, newcomers
from veedor.functions.expressions import named_columns
from veedor.metrics.contract_flags import EXTENSION
from veedor.metrics.indicators import KEYS
from veedor.operators.joins import broadcast_if_fits, lookup_join, full_outer_join_all
from veedor.operators.staging import materialize
from veedor.plans import metrics, transform
from veedor.sources.store import Store

MIN_FLAGS = 3
FLAG_COLUMNS = (
    "rf01_flag",
    "rf03_flag",
    "rf05_flag",
    "rf11_flag",
    "rf12_flag",
    "rf13_flag",
)

_OUTPUT_COLUMNS = (
    "id_contrato",
    "nit_entidad",
    "contratista_key",
    "fecha_de_firma",
    "valor_del_contrato",
    "urlproceso",
)


def _join_tender_flags(
    contracts: DataFrame, tenders: DataFrame, metrics_store: Store
) -> DataFrame:
    """Join each notice's flags and award data consecutively, so both joins share one shuffle."""
    notice_flag_dfs = [
        metrics_store.read(metrics.TENDERS).selectExpr(
            "notice_uid", "rf01_single_bid AS rf01_flag"
        ),
        awards.compare_awards_to_budget(tenders, "notice_uid").select(
            "notice_uid", "rf03_flag"
        ),
    ]
    notice_flags = full_outer_join_all(
        [df.dropna() for df in notice_flag_dfs], ["notice_uid"]
    )
    with_flags = lookup_join(contracts, notice_flags, "notice_uid")
    return awards.with_award_gaps(with_flags, tenders)


def _join_stored_flags(contracts: DataFrame, metrics_store: Store) -> DataFrame:
    """Join flags from the metrics layer, using one row per join key to avoid fan-out."""
    extension_keys = ["tipo_de_contrato", "rf11_pct_prorroga"]
    extension_flags = (
        metrics_store.read(metrics.CONTRACTS)
        .select(*extension_keys, "rf11_flag")
        .distinct()
    )
    extension_lookup = broadcast_if_fits(
        materialize(extension_flags), "octet_length(tipo_de_contrato)"
    )
    share_keys = ["nit_entidad", "contratista_key", "mes"]
    share_flags = (
        metrics_store.read(metrics.SUPPLIER_SHARES)
        .select(*share_keys, "rf05_flag")
        .dropna()
    )
    opacity_flags = metrics_store.read(metrics.BUYER_YEARS).select(
        *KEYS, "rf19_no_evaluable"
    )
    with_flags = lookup_join(contracts, extension_lookup, extension_keys).join(
        share_flags, share_keys, "left"
    )
    return lookup_join(with_flags, opacity_flags, KEYS, null_safe=True)


def build_review_queue(
    clean_store: Store,
    metrics_store: Store,
    raw_registrations: DataFrame,
    min_flags: int = MIN_FLAGS,
) -> DataFrame:
    """Return every clean contract with its six flags and the ``revisar`` review indicator.

    ``revisar`` is true if at least ``min_flags`` flags are raised. Otherwise it is false if at
    least that many could be evaluated and the buyer is known not to be opaque, and null if not.
    """
    tenders = clean_store.read(transform.TENDERS)
    required_columns = dict.fromkeys(
        [*_OUTPUT_COLUMNS, *awards.GAP_COLUMNS, *newcomers.INPUTS, "tipo_de_contrato"]
    )
    contracts = clean_store.read(transform.CONTRACTS).select(
        *required_columns,
        *named_columns(
            anio="year(fecha_de_firma)",
            mes="trunc(fecha_de_firma, 'MONTH')",
            rf11_pct_prorroga=f"nvl2(nit_entidad, {EXTENSION}, NULL)",
        ),
    )
    with_age = newcomers.with_company_age(
        contracts, newcomers.get_first_registration_dates(raw_registrations)
    )
    with_flags = _join_stored_flags(
        _join_tender_flags(with_age, tenders, metrics_store), metrics_store
    )
    is_cleared = f"NOT entidad_opaca AND n_evaluadas >= {min_flags}"
    return with_flags.select(
        *_OUTPUT_COLUMNS,
        *FLAG_COLUMNS,
        *named_columns(
            n_evaluadas=" + ".join(f"nvl2({flag}, 1, 0)" for flag in FLAG_COLUMNS),
            n_activas=" + ".join(f"IF({flag}, 1, 0)" for flag in FLAG_COLUMNS),
            entidad_opaca="rf19_no_evaluable IS NOT FALSE",
            revisar=f"CASE WHEN n_activas >= {min_flags} THEN true WHEN {is_cleared} THEN false END",
        ),
    )
