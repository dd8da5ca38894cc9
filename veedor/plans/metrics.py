"""Stage 3: build the metrics layer from the clean layer and a thresholds file."""

import hashlib
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from veedor.functions.expressions import named_columns
from veedor.metrics.buyer_flags import FLAGS, buyer_year_metrics
from veedor.metrics.calibration import FLOAT_TOLERANCE, Floors, calibrate
from veedor.metrics.contract_flags import contract_metrics
from veedor.metrics.indicators import BAN_STARTS, buyer_year_indicators
from veedor.metrics.supplier_share import supplier_share_metrics
from veedor.metrics.tender_flags import tender_metrics
from veedor.metrics.thresholds import Thresholds
from veedor.metrics.versions import VERSIONS, save_version
from veedor.operators.rows import unpivot_expr, union_all
from veedor.operators.staging import staging
from veedor.plans import transform
from veedor.session import run_concurrently
from veedor.sources import lineage
from veedor.sources.literals import create_local_dataframe
from veedor.sources.store import Store

LAYER = "metrics"
TENDERS = "metrics/procesos"
CONTRACTS = "metrics/contratos"
BUYER_YEARS = "metrics/entidad_anio"
SUPPLIER_SHARES = "metrics/entidad_contratista_12m"
BUILD_RECORD = "metrics/build_info"

_RECORD_SCHEMA = """built_at TIMESTAMP, umbrales STRING, tolerancia DOUBLE,
    n_contratos BIGINT, n_procesos BIGINT"""


def input_states(
    core: Store, thresholds: Thresholds, ban_starts: Sequence[date] = BAN_STARTS
) -> dict[str, str]:
    """Return the state of every input to the metrics build, for lineage tracking."""
    return {
        **{table: core.state(table) for table in transform.TABLES},
        "thresholds": hashlib.sha256(thresholds.text.encode()).hexdigest(),
        "ban_starts": " ".join(map(str, ban_starts)),
    }


def build_record(
    spark: SparkSession, thresholds: Thresholds, n_contracts: int, n_tenders: int
) -> DataFrame:
    """Return a single audit row with the build timestamp, thresholds and input row counts."""
    record = (
        datetime.now(UTC),
        thresholds.text,
        thresholds.tolerance,
        n_contracts,
        n_tenders,
    )
    return create_local_dataframe(spark, [record], _RECORD_SCHEMA)


def _indicators(core: Store, ban_starts: Sequence[date]) -> DataFrame:
    contracts = core.read(transform.UNIQUE_CONTRACTS_TABLE)
    tenders = core.read(transform.TENDERS)
    buyers = core.read(transform.BUYERS_TABLE).drop("nombres_vistos")
    return buyer_year_indicators(contracts, tenders, buyers, ban_starts)


def build_metrics(
    store: Store,
    thresholds: Thresholds,
    ban_starts: Sequence[date] = BAN_STARTS,
    core: Store | None = None,
    indicators: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the four metrics tables, then record the build with the exact thresholds used.

    Reads the clean layer from ``core`` (default: ``store``) and computes the buyer-year
    ``indicators`` if not provided. Returns each table's row count alongside the clean layer's
    contract and tender counts.
    """
    spark, core = store.spark, core or store
    inputs = input_states(core, thresholds, ban_starts)
    all_contracts = core.read(transform.CONTRACTS)
    tenders = core.read(transform.TENDERS)
    contracts = core.read(transform.UNIQUE_CONTRACTS_TABLE)
    if indicators is None:
        indicators = _indicators(core, ban_starts)
    tables = {
        BUYER_YEARS: buyer_year_metrics(indicators, thresholds),
        SUPPLIER_SHARES: supplier_share_metrics(contracts, thresholds),
        CONTRACTS: contract_metrics(contracts, thresholds),
        TENDERS: tender_metrics(tenders, thresholds),
    }
    *written_tables, n_contracts, n_tenders = run_concurrently(
        spark,
        *(partial(store.write, name, df) for name, df in tables.items()),
        all_contracts.count,
        tenders.count,
    )
    store.write(BUILD_RECORD, build_record(spark, thresholds, n_contracts, n_tenders))
    lineage.record_build_lineage(store, LAYER, inputs, [*tables, BUILD_RECORD])
    return transform.row_counts(dict(zip(tables, written_tables, strict=True))).select(
        "*", *named_columns(n_contratos=f"{n_contracts}L", n_procesos=f"{n_tenders}L")
    )


def calibrate_version(
    store: Store,
    min_sample_sizes: Floors = Floors(),
    ban_starts: Sequence[date] = BAN_STARTS,
    core: Store | None = None,
    indicators: DataFrame | None = None,
) -> Thresholds:
    """Calibrate thresholds on the clean layer and save them as a new version and a JSON file."""
    core = core or store
    contracts = core.read(transform.UNIQUE_CONTRACTS_TABLE)
    tenders = core.read(transform.TENDERS)
    if indicators is None:
        indicators = _indicators(core, ban_starts)
    thresholds = calibrate(store, indicators, contracts, tenders, min_sample_sizes)
    path = store.path(f"{VERSIONS}/{save_version(store, thresholds)}.json")
    return Thresholds.read(store.spark, thresholds.write(store.spark, path))


def recalibrate(
    store: Store,
    min_sample_sizes: Floors = Floors(),
    ban_starts: Sequence[date] = BAN_STARTS,
    core: Store | None = None,
) -> DataFrame:
    """Save a new calibration and rebuild the metrics with it, computing the indicators once."""
    with staging() as stage:
        indicators = stage(_indicators(core or store, ban_starts))
        calibrated = calibrate_version(
            store, min_sample_sizes, ban_starts, core, indicators
        )
        thresholds = replace(calibrated, tolerance=FLOAT_TOLERANCE)
        return build_metrics(store, thresholds, ban_starts, core, indicators)


def flag_frequencies(store: Store) -> DataFrame:
    """Count the true, false and null (not evaluated) values of each flag in the stored metrics."""
    flags_by_table = {
        BUYER_YEARS: {flag: flag for flag in FLAGS},
        SUPPLIER_SHARES: {"rf05_flag": "rf05_flag"},
        CONTRACTS: {"rf11_flag": "rf11_flag"},
        TENDERS: {"rf07_ventana": "(rf07_ventana IN ('corta', 'larga'))"},
    }

    def count_flag_values(table: str, flags: dict[str, str]) -> DataFrame:
        counts = {
            name: f"struct(count_if({condition}) AS n_true, count_if(NOT {condition}) AS n_false,"
            f" count_if({condition} IS NULL) AS n_null)"
            for name, condition in flags.items()
        }
        unpivot_sql = unpivot_expr({name: name for name in flags}, "bandera", "counts")
        return store.read(table).agg(*named_columns(**counts)).selectExpr(unpivot_sql)

    flag_counts = union_all(
        count_flag_values(table, flags) for table, flags in flags_by_table.items()
    )
    return flag_counts.select("bandera", "counts.*")
