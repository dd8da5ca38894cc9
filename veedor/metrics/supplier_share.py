"""Each supplier's share of a buyer's spend over the trailing twelve months."""

from pyspark.sql import DataFrame

from veedor.functions.expressions import named_columns, ratio
from veedor.functions.procurement import sane
from veedor.metrics.thresholds import Thresholds
from veedor.operators.ordering import trailing_months

# Cleaned contract columns required to compute the share.
INPUTS = ("nit_entidad", "contratista_key", "fecha_de_firma", "valor_del_contrato")
PERIOD_MONTHS = 12


def trailing_sums(
    contracts: DataFrame, keys: list[str], **aggregates: str
) -> DataFrame:
    """Compute rolling sums of additive aggregates for each key and month with a signed contract.

    Contracts are pre-aggregated by month, so a window holds at most one row per calendar month.
    """
    monthly = (
        contracts.dropna(subset=[*keys, "fecha_de_firma"])
        .groupBy(*keys, *named_columns(mes="trunc(fecha_de_firma, 'MONTH')"))
        .agg(*named_columns(**aggregates))
    )
    window = trailing_months(keys, "mes", PERIOD_MONTHS)
    return monthly.select(
        *keys,
        "mes",
        *named_columns(**{name: f"sum({name}) {window}" for name in aggregates}),
    )


def supplier_share_metrics(contracts: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Compute spend shares for each buyer, supplier and signing month with a valid contract amount.

    Unresolved suppliers produce no output rows but count toward the buyer's spend.
    """
    valid_contracts = contracts.filter(f"{sane('valor_del_contrato')} IS NOT NULL")
    spend = "sum(valor_del_contrato)"
    pair_keys = ["nit_entidad", "contratista_key"]
    # A pair rarely signs twice in a month, so pre-aggregating would only add a second shuffle.
    pair_totals = trailing_sums(
        valid_contracts.dropna(subset=pair_keys).repartition(*pair_keys),
        pair_keys,
        valor_12m=spend,
    )
    buyer_totals = trailing_sums(
        valid_contracts,
        ["nit_entidad"],
        valor_entidad_12m=spend,
        n_contratos_entidad_12m="count(*)",
    )
    share = ratio("valor_12m", "valor_entidad_12m")
    has_min_contracts = (
        f"n_contratos_entidad_12m >= {thresholds.number('rf05_min_contratos_12m')}"
    )
    is_dominant = thresholds.exceeds(share, thresholds.number("rf05_share_outlier"))
    # Neither side is partitioned by buyer and month, so Spark can split skewed join partitions.
    return pair_totals.join(buyer_totals, ["nit_entidad", "mes"], "left").select(
        *pair_totals.columns,
        "valor_entidad_12m",
        "n_contratos_entidad_12m",
        *named_columns(
            rf05_share=share, rf05_flag=f"IF({has_min_contracts}, {is_dominant}, NULL)"
        ),
    )
