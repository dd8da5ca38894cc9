"""Entry points that run full pipeline stages on a snapshot directory.

Each job writes under ``root``. If it is omitted, the job writes to the store it reads from, falling
back to a new store. An up-to-date clean layer is reused rather than rebuilt.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from veedor.core.versions import split_by_arrival_time
from veedor.metrics import contract_flags, tender_flags, versions
from veedor.metrics.calibration import Floors
from veedor.metrics.thresholds import Thresholds
from veedor.plans import layers, metrics, platforms, sync
from veedor.plans.ingest import MAIN_DATASETS
from veedor.plans.transform import build_core, transform
from veedor.plans.verify import report_metrics_benchmarks
from veedor.session import run_concurrently
from veedor.snapshot import Snapshot
from veedor.sources.datasets import DATASETS
from veedor.sources.store import Store


def _open_snapshot_and_store(
    spark: SparkSession, data_dir: str, root: str | None
) -> tuple[Snapshot, Store]:
    snapshot = Snapshot(spark, data_dir)
    return snapshot, layers.target_store(snapshot, root)


def rebuild_core(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Force a rebuild of the clean layer and return its row counts."""
    snapshot, store = _open_snapshot_and_store(spark, data_dir, root)
    if store is snapshot.store:
        return transform(store)
    inputs = snapshot.raw_states(*MAIN_DATASETS)
    return build_core(store, *map(snapshot.raw, MAIN_DATASETS), inputs)


def rebuild_metrics(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    thresholds_path: str | None = None,
) -> DataFrame:
    """Rebuild the metrics with a thresholds file or the current version, and return row counts."""
    snapshot, store = _open_snapshot_and_store(spark, data_dir, root)
    thresholds = (
        Thresholds.read(spark, thresholds_path)
        if thresholds_path
        else snapshot.thresholds()
    )
    return metrics.build_metrics(
        store, thresholds, core=layers.ensure_clean_layer(snapshot, store)
    )


def both_platform_metrics(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build buyer-year flags across both platforms, deduplicating contracts published on both."""
    snapshot, store = _open_snapshot_and_store(spark, data_dir, root)
    core = layers.ensure_clean_layer(snapshot, store)
    platforms.unify_contracts(snapshot, core, store)
    return platforms.build_metrics(core, store, snapshot.thresholds())


def recalibrate_and_rebuild(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    floors: Floors = Floors(),
) -> DataFrame:
    """Rebuild the metrics with recalibrated thresholds and return the flag frequencies."""
    snapshot, store = _open_snapshot_and_store(spark, data_dir, root)
    metrics.recalibrate(store, floors, core=layers.ensure_clean_layer(snapshot, store))
    return metrics.flag_frequencies(store)


def publish_thresholds(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    floors: Floors = Floors(),
) -> DataFrame:
    """Save a new calibration as the next version and return the cutoff changes across versions."""
    snapshot, store = _open_snapshot_and_store(spark, data_dir, root)
    versions.initialize_versions(store, snapshot.threshold_versions())
    metrics.calibrate_version(
        store, floors, core=layers.ensure_clean_layer(snapshot, store)
    )
    return versions.cutoff_changes(versions.load_versions(store))


def sync_flags(
    spark: SparkSession, data_dir: str, root: str | None = None, n_runs: int = 2
) -> DataFrame:
    """Replay the snapshot's daily extracts in ``n_runs`` syncs and return added and removed flags.

    Raw tables or thresholds missing from the store are seeded from the snapshot.
    """
    snapshot, store = _open_snapshot_and_store(spark, data_dir, root)
    missing_datasets = [
        DATASETS[name]
        for name in MAIN_DATASETS
        if not store.exists(DATASETS[name].table)
    ]
    run_concurrently(
        spark,
        *(
            partial(store.write, dataset.table, snapshot.raw(dataset.name))
            for dataset in missing_datasets
        ),
    )
    versions.initialize_versions(store, snapshot.threshold_versions())
    baseline = sync.refresh_buyer_years(store)
    for run, extracts in enumerate(
        zip(
            *(
                split_by_arrival_time(snapshot.pulls(name), n_runs)
                for name in MAIN_DATASETS
            )
        )
    ):
        sync.sync(store, dict(zip(MAIN_DATASETS, extracts)), f"replay-{run}")
    return sync.compare_buyer_year_flags(baseline, store.read(metrics.BUYER_YEARS))


def verify_metrics_anchors(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the per-contract and per-tender metrics and recompute the benchmarks from them.

    These two tables are only part of a layer, so without ``root`` they always go to a new store.
    """
    snapshot = Snapshot(spark, data_dir)
    store = Store(spark, root)
    thresholds = snapshot.thresholds()
    contracts = contract_flags.contract_metrics(
        snapshot.contracts(*contract_flags.INPUTS), thresholds
    )
    tenders = tender_flags.tender_metrics(
        snapshot.tenders(*tender_flags.INPUTS), thresholds
    )
    run_concurrently(
        spark,
        lambda: store.write(metrics.CONTRACTS, contracts),
        lambda: store.write(metrics.TENDERS, tenders),
    )
    return report_metrics_benchmarks(store)
