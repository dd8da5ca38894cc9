"""Incremental jobs on a snapshot folder and its daily pulls."""

from pyspark.sql import DataFrame, SparkSession

from veedor.core.versions import split_by_arrival_time
from veedor.snapshot import Snapshot
from veedor.sources.store import Store
from veedor.streaming import history


def run_supplier_shares_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None, num_runs: int = 2
) -> DataFrame:
    """Store the trailing supplier shares under ``root`` and refresh them after each run of pulls.

    Rows without a contract ID are quarantined, and their count is written to a report.
    """
    snapshot = Snapshot(spark, data_dir)
    store = Store(spark, root)
    thresholds = snapshot.thresholds()
    shares = history.build_supplier_shares(store, snapshot.raw("contratos"), thresholds)
    for pulls in split_by_arrival_time(snapshot.pulls("contratos"), num_runs):
        shares = history.refresh_supplier_shares(store, pulls, thresholds)
    quarantined_count = history.read_quarantined_rows(store).count()
    store.write_report(
        "refresh",
        {"rows_without_id": quarantined_count, "table": history.QUARANTINE_TABLE},
    )
    return shares
