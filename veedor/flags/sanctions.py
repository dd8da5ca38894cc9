"""Detect contracts signed with previously sanctioned, fined or banned people and companies."""

from datetime import date

from pyspark.sql import DataFrame

from veedor.functions.expressions import clamp, literal, named_columns, total
from veedor.functions.identity import canonical_document, significant_digits
from veedor.functions.published import as_amount, as_date, as_day_first_date, as_integer
from veedor.operators.as_of import with_prior_event_aggregates
from veedor.operators.joins import lookup_join, full_outer_join_all
from veedor.operators.rows import derive, unpivot_expr, union_all
from veedor.operators.staging import materialize

CITIZEN_ID = "Cédula de Ciudadanía"

# Document number expression for each party role in a raw contract.
PARTY_DOCUMENT_EXPRS = {
    "contratista": f"IF(tipodocproveedor = {literal(CITIZEN_ID)}, documento_proveedor, NULL)",
    "representante": "identificaci_n_representante_legal",
    "supervisor": "n_mero_de_documento_supervisor",
    "ordenador": "n_mero_de_documento_ordenador_del_gasto",
}

# A bulletin of fiscal debtors is valid until the next quarterly issue.
BULLETIN_MONTHS = 3

_EVENT_KEYS = ("documento", "event_day")
_IS_VALID_SANCTION = "documento IS NOT NULL AND inicio IS NOT NULL"
_MAX_DURATION_YEARS = 10_000


def parse_sanctions(raw_sanctions: DataFrame) -> DataFrame:
    """Parse each sanction's document number, start date and end date, keeping the source text.

    Durations and end dates are clamped so that a mistyped duration cannot overflow the date range.
    """
    years, months, days = (
        f"coalesce({as_integer(f'duracion_{unit}')}, 0L)"
        for unit in ("anos", "mes", "dias")
    )
    max_months = 12 * _MAX_DURATION_YEARS
    max_days = 366 * _MAX_DURATION_YEARS
    parsed = derive(
        raw_sanctions,
        "numero_siri",
        "numero_identificacion",
        "fecha_efectos_juridicos",
        documento=significant_digits("numero_identificacion"),
        inicio=as_day_first_date("fecha_efectos_juridicos"),
        months=clamp(f"12 * {years} + {months}", -max_months, max_months),
        days=clamp(days, -max_days, max_days),
    )
    end_date = clamp("add_months(inicio, int(months)) + int(days)", date.min, date.max)
    return parsed.selectExpr(
        "* EXCEPT (months, days)", f"nvl2(inicio, {end_date}, NULL) AS fin"
    )


def find_invalid_sanctions(sanctions: DataFrame) -> DataFrame:
    """Return sanctions that cannot be matched because the document number or start date is null."""
    return sanctions.filter(f"NOT ({_IS_VALID_SANCTION})")


def _with_event_history(
    parties: DataFrame, events: DataFrame, **aggregates: str
) -> DataFrame:
    """Return distinct parties that have events, with aggregates over those before the signing date."""
    event_documents = events.select("documento").distinct()
    matched_parties = lookup_join(
        parties.dropna(subset="fecha_de_firma"), event_documents, "documento", "semi"
    )
    return with_prior_event_aggregates(
        materialize(matched_parties.distinct()),
        events,
        ["documento"],
        "fecha_de_firma",
        **aggregates,
    )


def find_sanctioned_parties(
    raw_contracts: DataFrame, sanctions: DataFrame
) -> DataFrame:
    """Find contract parties sanctioned before signing, and flag sanctions still active on that date."""
    valid_sanctions = sanctions.filter(_IS_VALID_SANCTION).withColumnRenamed(
        "inicio", "event_day"
    )
    case_counts = (
        valid_sanctions.groupBy("documento", "numero_siri")
        .agg(*named_columns(event_day="min(event_day)"))
        .groupBy(*_EVENT_KEYS)
        .agg(*named_columns(cases="count(*)"))
    )
    end_dates = valid_sanctions.groupBy(*_EVENT_KEYS).agg(
        *named_columns(fin="max(fin)")
    )
    documents = {
        role: significant_digits(expr) for role, expr in PARTY_DOCUMENT_EXPRS.items()
    }
    unpivot_roles = unpivot_expr(
        {role: role for role in PARTY_DOCUMENT_EXPRS}, "rol", "documento"
    )
    parties = derive(
        raw_contracts,
        "id_contrato",
        fecha_de_firma=as_date("fecha_de_firma"),
        **documents,
    ).selectExpr("id_contrato", "fecha_de_firma", unpivot_roles)
    events = full_outer_join_all([case_counts, end_dates], _EVENT_KEYS)
    return (
        _with_event_history(
            parties, events, n_sanciones="sum(cases)", ultimo_fin="max(fin)"
        )
        .filter("n_sanciones > 0")
        .selectExpr("*", "fecha_de_firma <= ultimo_fin AS vigente")
    )


def find_fined_or_banned_suppliers(
    contracts: DataFrame, raw_fines: DataFrame, raw_bulletins: DataFrame
) -> DataFrame:
    """Find contracts whose supplier had been fined for breach or was a listed debtor at signing.

    Both raw inputs have string columns, including ``tipo_documento`` and ``documento``. Fines also
    have ``fecha`` and ``valor``; fiscal debtor bulletins have the issue's ``fecha_corte``. Debtors
    who pay are removed from the next issue, so only the issue in effect at signing counts as a ban.
    """
    document = canonical_document("tipo_documento", "documento")
    fines = derive(
        raw_fines.distinct(),
        documento=document,
        event_day=as_date("fecha"),
        fined="true",
        amount=as_amount("valor"),
    )
    bulletin_entries = derive(
        raw_bulletins, documento=document, event_day=as_date("fecha_corte")
    )
    events = (
        union_all([fines, bulletin_entries.selectExpr("*", "event_day AS issue")])
        .dropna(subset=_EVENT_KEYS)
        .groupBy(*_EVENT_KEYS)
        .agg(
            *named_columns(
                fines="count(fined)", amount=total("amount"), issue="max(issue)"
            )
        )
    )
    suppliers = contracts.selectExpr(
        "id_contrato",
        "nit_entidad",
        "fecha_de_firma",
        "documento_contratista AS documento",
    )
    next_issue_date = f"last_day(add_months(ultimo_boletin, {BULLETIN_MONTHS}))"
    return (
        _with_event_history(
            suppliers,
            events,
            n_multas="sum(fines)",
            valor_multas="sum(amount)",
            ultimo_boletin="max(issue)",
        )
        .selectExpr(
            "*", f"(fecha_de_firma <= {next_issue_date}) IS TRUE AS inhabilitado"
        )
        .filter("n_multas > 0 OR inhabilitado")
    )
