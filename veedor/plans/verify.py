"""Stage 4: reconcile the store against its source and the expected benchmarks."""

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from veedor.functions.expressions import literal, named_columns
from veedor.operators.joins import full_outer_join_all
from veedor.plans import metrics
from veedor.quality.anchors import metrics_anchors, raw_anchors
from veedor.session import run_concurrently
from veedor.sources.datasets import CONTRACTS, DATASETS, TENDERS
from veedor.sources.literals import create_local_dataframe
from veedor.sources.reports import publish_summary, collect_records
from veedor.sources.store import Store
from veedor.streaming.load_log import load_state

REPORT_NAME = "verification"
NOT_LOADED = "not loaded"
NOT_BUILT = "metrics not built"

SourceReader = Callable[[str], DataFrame]


def reconcile_row_counts(
    store: Store, read_source: SourceReader, dataset_names: Sequence[str]
) -> DataFrame:
    """Compare each raw table's row count with the source's, using the filter it was loaded with.

    ``read_source`` returns the currently published data for a dataset name.
    """
    completed_loads = (
        load_state(store).filter("complete").select("dataset", "where_sql")
    )
    load_filters = dict(completed_loads.take(len(DATASETS)))
    count_dfs = [
        create_local_dataframe(
            store.spark,
            [
                (name, "loaded" if name in load_filters else NOT_LOADED, None, None)
                for name in dataset_names
            ],
            "dataset STRING, status STRING, n_local BIGINT, n_source BIGINT",
        )
    ]
    for name in (name for name in dataset_names if name in load_filters):
        local_df = store.read(DATASETS[name].table)
        source_df = read_source(name).filter(load_filters[name] or "true")
        count_dfs.append(
            local_df.agg(*named_columns(dataset=literal(name), n_local="count(*)"))
        )
        count_dfs.append(
            source_df.agg(*named_columns(dataset=literal(name), n_source="count(*)"))
        )
    return full_outer_join_all(count_dfs, ["dataset"]).selectExpr(
        "*", "n_local - n_source AS diff"
    )


def report_row_counts(
    store: Store, read_source: SourceReader, dataset_names: Sequence[str]
) -> DataFrame:
    """Write and return the row count reconciliation as a standalone report."""
    return publish_summary(
        store, "row_counts", reconcile_row_counts(store, read_source, dataset_names)
    )


def compute_stored_raw_benchmarks(store: Store) -> DataFrame | None:
    """Return benchmarks computed from the stored raw tables, or None if a table is missing."""
    tables = (CONTRACTS.table, TENDERS.table)
    return (
        raw_anchors(*map(store.read, tables))
        if all(map(store.exists, tables))
        else None
    )


def compute_stored_metrics_benchmarks(store: Store) -> DataFrame | None:
    """Return benchmarks computed from the stored metrics tables, or None if a table is missing."""
    tables = (metrics.CONTRACTS, metrics.TENDERS)
    return (
        metrics_anchors(*map(store.read, tables))
        if all(map(store.exists, tables))
        else None
    )


def report_metrics_benchmarks(store: Store) -> DataFrame:
    """Write and return the metrics benchmarks, or an empty ``NOT_BUILT`` report if unavailable."""
    benchmarks = compute_stored_metrics_benchmarks(store)
    if benchmarks is None:
        empty_df = create_local_dataframe(
            store.spark, [], "anchor STRING, got DOUBLE, expected DOUBLE"
        )
        return publish_summary(store, "metrics_anchors", empty_df, status=NOT_BUILT)
    return publish_summary(store, "metrics_anchors", benchmarks, status="built")


def verify(
    store: Store, read_source: SourceReader, dataset_names: Sequence[str]
) -> dict[str, Any]:
    """Write and return the row count and benchmark report. Mismatches do not raise an error."""

    def build_section(benchmarks: DataFrame | None, missing_status: str) -> Any:
        return (
            {"status": missing_status}
            if benchmarks is None
            else collect_records(benchmarks)
        )

    sections = {
        "row_counts": lambda: collect_records(
            reconcile_row_counts(store, read_source, dataset_names)
        ),
        "raw_anchors": lambda: build_section(
            compute_stored_raw_benchmarks(store), NOT_LOADED
        ),
        "metrics_anchors": lambda: build_section(
            compute_stored_metrics_benchmarks(store), NOT_BUILT
        ),
    }
    report = dict(
        zip(sections, run_concurrently(store.spark, *sections.values()), strict=True)
    )
    store.write_report(REPORT_NAME, report)
    return report
