"""Monthly contract totals per buyer, updated incrementally as raw contracts arrive."""

from functools import partial

from pyspark.sql import DataFrame

from veedor.core.contracts import CONTRACT_CLEANING
from veedor.functions.expressions import named_columns, total_or_zero
from veedor.functions.procurement import IS_DIRECT, sane
from veedor.sources.literals import create_local_dataframe
from veedor.sources.store import Store
from veedor.streaming.keyed import KeyedLog
from veedor.streaming.runner import run_available_now, latest_changes

MONTHLY_TOTALS_TABLE = "live/totales_mensuales"
_GROUP_KEYS = ("nit_entidad", "mes")


def aggregate_monthly_totals(raw_contracts: DataFrame) -> DataFrame:
    """Count contracts and sum plausible amounts per buyer and signing month.

    Accepts a batch or streaming DataFrame.
    """
    contracts = CONTRACT_CLEANING.clean(
        raw_contracts,
        "nit_entidad",
        "contratista_resuelto",
        "modalidad_de_contratacion",
        "fecha_de_firma",
        "valor_del_contrato",
    )
    amount = sane("valor_del_contrato")
    return (
        contracts.filter("nit_entidad IS NOT NULL")
        .groupBy("nit_entidad", *named_columns(mes="trunc(fecha_de_firma, 'MONTH')"))
        .agg(
            *named_columns(
                n_contratos="count(*)",
                n_no_resueltos="count_if(NOT contratista_resuelto)",
                valor_sano=total_or_zero(amount),
                valor_directa=total_or_zero(amount, IS_DIRECT),
            )
        )
    )


def _get_totals_log(store: Store) -> KeyedLog:
    return KeyedLog(
        store,
        MONTHLY_TOTALS_TABLE,
        "nit_entidad",
        partial(latest_changes, keys=_GROUP_KEYS),
    )


def update_monthly_totals(store: Store, raw_contracts: DataFrame) -> DataFrame:
    """Process new contracts from the stream and return the current totals.

    A duplicate may arrive arbitrarily late, so there is no watermark: the state store holds a
    fingerprint of every distinct row. Each batch writes only the totals that it changed.
    """
    totals = aggregate_monthly_totals(raw_contracts)
    totals_log = _get_totals_log(store)
    if not totals_log.exists():
        totals_log.start(create_local_dataframe(store.spark, [], totals.schema))
    run_available_now(
        totals.writeStream.outputMode("update").foreachBatch(totals_log.append),
        totals_log.checkpoint,
    )
    return read_monthly_totals(store)


def read_monthly_totals(store: Store) -> DataFrame:
    """Read the stored totals as of the last committed batch."""
    return _get_totals_log(store).read()
