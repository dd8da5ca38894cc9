"""Single-bid rates by procedure type, buyer, municipality and year."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from veedor.functions.expressions import literal, named_columns, is_in, ratio, total
from veedor.functions.published import as_amount, as_date
from veedor.operators.ordering import over
from veedor.territory.scope import (
    CANDIDATE_DEPARTMENTS,
    PILOT_DEPARTMENT,
    DEFAULT_START_DATE,
    contested_tenders,
)

# Minimum tender count and single-bid share for a municipality to be flagged as notable.
NOTABLE_TENDER_COUNT_THRESHOLD = 80
NOTABLE_SHARE_THRESHOLD = 0.75

LARGE_AWARD_THRESHOLD = 500_000_000

SINGLE_BID_AGGREGATIONS = {
    "n_competitivos": "count(*)",
    "n_single_bid": "count_if(single_bid)",
    "share_single_bid": ratio("count_if(single_bid)", "count(*)"),
}
_AWARDED_AMOUNT = as_amount("valor_total_adjudicacion")


def aggregate_by_modality(
    raw_tenders: DataFrame,
    candidates: Sequence[str] = CANDIDATE_DEPARTMENTS,
    since: date = DEFAULT_START_DATE,
) -> DataFrame:
    """Compute single-bid rates per procedure type, nationally and per candidate department.

    This shows whether a high rate is explained by the mix of procedure types alone.
    """
    is_candidate = is_in("departamento", candidates)
    scopes = f"IF({is_candidate}, array('nacional', departamento), array('nacional'))"
    return (
        contested_tenders(raw_tenders, since, modalidad="modalidad_de_contratacion")
        .selectExpr("*", f"explode({scopes}) AS ambito")
        .groupBy("ambito", "modalidad")
        .agg(*named_columns(**SINGLE_BID_AGGREGATIONS))
    )


def aggregate_by_buyer(
    raw_tenders: DataFrame,
    candidates: Sequence[str] = CANDIDATE_DEPARTMENTS,
    since: date = DEFAULT_START_DATE,
) -> DataFrame:
    """Compute single-bid rates and awarded value per raw buyer name in candidate departments."""
    candidate_tenders = raw_tenders.filter(is_in("departamento_entidad", candidates))
    return (
        contested_tenders(
            candidate_tenders, since, entidad="entidad", awarded=_AWARDED_AMOUNT
        )
        .groupBy("departamento", "entidad")
        .agg(
            *named_columns(**SINGLE_BID_AGGREGATIONS, valor_adjudicado=total("awarded"))
        )
    )


def aggregate_by_municipality(
    raw_tenders: DataFrame,
    department: str = PILOT_DEPARTMENT,
    since: date = DEFAULT_START_DATE,
) -> DataFrame:
    """Compute single-bid rates per municipality in one department and flag the notable ones."""
    department_tenders = raw_tenders.filter(
        f"departamento_entidad = {literal(department)}"
    )
    is_notable = f"n_competitivos >= {NOTABLE_TENDER_COUNT_THRESHOLD} AND share_single_bid >= {NOTABLE_SHARE_THRESHOLD}"
    return (
        contested_tenders(department_tenders, since, ciudad="ciudad_entidad")
        .groupBy("ciudad")
        .agg(*named_columns(**SINGLE_BID_AGGREGATIONS))
        .select("*", *named_columns(destacado=is_notable))
    )


def aggregate_by_year(
    raw_tenders: DataFrame, since: date = DEFAULT_START_DATE
) -> DataFrame:
    """Compute single-bid rates per department and year.

    Each row also includes the national rate, the previous year's rate and the large-award rate.
    """
    tenders = contested_tenders(
        raw_tenders,
        since,
        anio=f"year({as_date('fecha_de_publicacion_del')})",
        large=f"{_AWARDED_AMOUNT} > {LARGE_AWARD_THRESHOLD}",
    )
    share = SINGLE_BID_AGGREGATIONS["share_single_bid"]
    national_window = over(["anio"])
    previous_year_window = over(
        ["departamento"], "anio", "RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    )
    return tenders.groupBy("departamento", "anio").agg(
        *named_columns(
            n_competitivos="count(*)",
            share_single_bid=share,
            share_nacional=ratio(
                f"sum(count_if(single_bid)) {national_window}",
                f"sum(count(*)) {national_window}",
            ),
            share_anio_anterior=f"max({share}) {previous_year_window}",
            n_grandes="count_if(large)",
            share_grandes=ratio("count_if(large AND single_bid)", "count_if(large)"),
        )
    )
