"""Publication delays, value additions and time extensions for legacy platform contracts."""

from pyspark.sql import DataFrame

from veedor.functions.expressions import clamp, named_columns, ratio, total
from veedor.functions.procurement import addition_fraction, addition_grade, working_days
from veedor.metrics.calibration import NORMATIVE
from veedor.operators.joins import lookup_join
from veedor.operators.ordering import exact_percentiles
from veedor.operators.staging import materialize

# The law allows three working days for publishing a contract.
PUBLICATION_DAYS = 3

# Delays are clamped to this limit because longer ones are mostly mistyped years.
MAX_DELAY_DAYS = 730

ADDITION_COLUMNS = (
    "uid",
    "nit_entidad",
    "contratista_key",
    "valor_del_contrato",
    "valor_adiciones",
)
EXTENSION_INPUTS = (
    "uid",
    "nit_entidad",
    "tipo_de_contrato",
    "fecha_de_inicio",
    "fecha_de_fin",
    "dias_adicionados",
    "meses_adicionados",
)

# Day-count convention for contract terms.
DAYS_PER_MONTH = 30


def compute_publication_delays(legacy: DataFrame) -> DataFrame:
    """Compute the days from signing to publication for each contract and flag late publication."""
    required_columns = ["nit_entidad", "fecha_de_firma", "fecha_de_cargue"]
    delay = "datediff(fecha_de_cargue, fecha_de_firma)"
    return legacy.dropna(subset=required_columns).select(
        "uid",
        *required_columns,
        *named_columns(
            demora_dias=clamp(delay, -MAX_DELAY_DAYS, MAX_DELAY_DAYS),
            tardio=f"{working_days('fecha_de_firma', 'fecha_de_cargue')} > {PUBLICATION_DAYS}",
        ),
    )


def summarize_delays_by_buyer(delays: DataFrame) -> DataFrame:
    """Compute each buyer's share of late publications and median delay.

    The exact median keeps one counter per distinct delay, so clamped delays bound its memory use.
    """
    return delays.groupBy("nit_entidad").agg(
        *named_columns(
            n_contratos="count(*)",
            n_tardios="count_if(tardio)",
            share_tardios=ratio("count_if(tardio)", "count(*)"),
            mediana_dias="median(demora_dias)",
        )
    )


def grade_value_additions(legacy: DataFrame) -> DataFrame:
    """Grade each contract's value additions and join its buyer's and supplier's addition ratios."""
    amount_columns = ("valor_adiciones", "valor_del_contrato")
    graded = legacy.select(
        *ADDITION_COLUMNS,
        *named_columns(
            pct_adicion=addition_fraction(*amount_columns),
            nivel=addition_grade(*amount_columns),
        ),
    )
    valid_additions = graded.filter("pct_adicion IS NOT NULL")
    addition_ratio = ratio(*map(total, amount_columns))
    buyer_ratios = valid_additions.groupBy("nit_entidad").agg(
        *named_columns(pct_entidad=addition_ratio)
    )
    supplier_ratios = valid_additions.groupBy("contratista_key").agg(
        *named_columns(pct_contratista=addition_ratio)
    )
    return lookup_join(
        lookup_join(graded, buyer_ratios, "nit_entidad"),
        supplier_ratios,
        "contratista_key",
    )


def flag_time_additions(legacy: DataFrame) -> DataFrame:
    """Flag extensions that are large relative to the original term and unusual for the contract type.

    The legacy platform records extensions separately from the agreed start and end dates, so those
    dates are assumed to be the original term.
    """
    added_months = "coalesce(meses_adicionados, 0L)"
    added_days = "coalesce(dias_adicionados, 0L)"
    extensions = materialize(
        legacy.select(
            "uid",
            "nit_entidad",
            "tipo_de_contrato",
            *named_columns(
                plazo_dias="datediff(fecha_de_fin, fecha_de_inicio)",
                prorroga_dias=f"{DAYS_PER_MONTH} * {added_months} + {added_days}",
                pct_prorroga=f"IF(plazo_dias > 0, {ratio('prorroga_dias', 'plazo_dias')}, NULL)",
            ),
        )
    )
    percentiles = exact_percentiles(
        extensions, ["tipo_de_contrato"], "pct_prorroga", p90_tipo=0.9
    )
    cutoff = f"nvl2(p90_tipo, greatest(p90_tipo, {NORMATIVE['rf11_min_pct']}), NULL)"
    return lookup_join(extensions, percentiles.drop("n"), "tipo_de_contrato").select(
        "*", *named_columns(rf11_flag=f"pct_prorroga > {cutoff}")
    )
