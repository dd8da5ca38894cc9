"""Review jobs that run on a snapshot directory.

Each job reads the stored layers and rebuilds a layer only if it is missing or stale. The output
table is saved with the build record of the metrics it was derived from. It is written under
``root`` if given, otherwise to the source store, falling back to a new store.
"""

from pyspark.sql import DataFrame, SparkSession

from veedor.core.participants import deduplicate_bids, deduplicate_memberships
from veedor.flags import sanctions
from veedor.plans import layers, metrics
from veedor.review import contracts, suppliers
from veedor.snapshot import Snapshot
from veedor.sources.store import Store

CONTRACT_QUEUE_TABLE = "review/contratos"
SUPPLIER_PROFILES_TABLE = "review/contratistas"


def _get_stores(snapshot: Snapshot, root: str | None) -> tuple[Store, Store, Store]:
    """Return the target, clean-layer and metrics stores, building layers as needed."""
    target_store = layers.target_store(snapshot, root)
    clean_store = layers.ensure_clean_layer(snapshot, target_store)
    return (
        target_store,
        clean_store,
        layers.ensure_metrics_layer(snapshot, clean_store, target_store),
    )


def _write_review_table(
    target_store: Store, table: str, df: DataFrame, metrics_store: Store
) -> DataFrame:
    stored_df = target_store.write(table, df)
    build_record = metrics_store.read(metrics.BUILD_RECORD)
    version_expr = f"'{target_store.version(table)}' AS table_version"
    target_store.write(
        f"{table}_build_info", build_record.selectExpr(version_expr, "*")
    )
    return stored_df


def write_contract_queue(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    min_flags: int = contracts.MIN_FLAGS,
) -> DataFrame:
    """Write each contract's flags, marking contracts to be checked against their case file."""
    snapshot = Snapshot(spark, data_dir)
    target_store, clean_store, metrics_store = _get_stores(snapshot, root)
    queue = contracts.build_review_queue(
        clean_store, metrics_store, snapshot.raw("matriculas"), min_flags
    )
    return _write_review_table(target_store, CONTRACT_QUEUE_TABLE, queue, metrics_store)


def write_supplier_profiles(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write a profile per supplier: main buyer, dominated buyers, bids, consortia and sanctions."""
    snapshot = Snapshot(spark, data_dir)
    target_store, clean_store, metrics_store = _get_stores(snapshot, root)
    parsed_sanctions = sanctions.parse_sanctions(snapshot.raw("sanciones"))
    profiles = suppliers.build_supplier_profiles(
        clean_store,
        metrics_store,
        deduplicate_bids(snapshot.raw("proponentes")),
        deduplicate_memberships(snapshot.raw("grupos")),
        sanctions.find_sanctioned_parties(snapshot.raw("contratos"), parsed_sanctions),
    )
    return _write_review_table(
        target_store, SUPPLIER_PROFILES_TABLE, profiles, metrics_store
    )
