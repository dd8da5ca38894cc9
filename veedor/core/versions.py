"""Record versioning and upserts. The portal republishes the full row whenever any field changes."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from veedor.operators.ordering import top_n_per_group
from veedor.operators.positions import has_positions, deduplicate_by_key
from veedor.operators.rows import union_all
from veedor.sources import lineage
from veedor.sources.datasets import Dataset
from veedor.sources.store import Store

ARRIVAL_TIME_COLUMN = "recibido_en"

# Versions are ordered by update time, not arrival time; the other columns only break ties.
RECENCY_COLUMNS = ("socrata_updated_at", "socrata_id", ARRIVAL_TIME_COLUMN)


def with_arrival_time(raw_df: DataFrame) -> DataFrame:
    """Add a null arrival time column if it is missing, so snapshot rows match pulled rows."""
    if ARRIVAL_TIME_COLUMN in raw_df.columns:
        return raw_df
    return raw_df.selectExpr("*", f"CAST(NULL AS TIMESTAMP) AS {ARRIVAL_TIME_COLUMN}")


def _record_key_expr(dataset: Dataset) -> str:
    """Build SQL for the record key: the natural key, falling back to the portal's row ID."""
    return f"coalesce('key ' || {dataset.natural_key}, 'row ' || {dataset.row_id})"


def _with_record_key(dataset: Dataset, df: DataFrame) -> DataFrame:
    return with_arrival_time(df).selectExpr(
        "*", f"{_record_key_expr(dataset)} AS record"
    )


def _keep_latest_versions(versions: DataFrame) -> DataFrame:
    order_by = ", ".join(f"{column} DESC" for column in RECENCY_COLUMNS)
    return top_n_per_group(versions, ["record"], order_by, 1, "place").drop("place")


def get_latest_records(dataset: Dataset, *batches: DataFrame) -> DataFrame:
    """Return the latest raw row for each record across a snapshot and any incremental pulls.

    Rows without a natural key are kept, with each row ID treated as a separate record.
    """
    return dataset.pinned(
        _keep_latest_versions(
            union_all(_with_record_key(dataset, df) for df in batches)
        )
    )


def upsert_pulls(
    dataset: Dataset,
    raw_df: DataFrame,
    pulls: DataFrame,
    stage: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Upsert pulls with ``get_latest_records`` semantics, keeping arrival time for the next merge.

    When both inputs are Parquet tables, the latest rows are selected using only keys and
    timestamps, then copied without a shuffle.
    """
    tables = [with_arrival_time(df) for df in (raw_df, pulls)]
    if all(map(has_positions, tables)):
        return deduplicate_by_key(
            tables, [_record_key_expr(dataset)], stage, RECENCY_COLUMNS
        )
    return _keep_latest_versions(
        union_all(_with_record_key(dataset, df) for df in tables)
    ).drop("record")


def mark_merged(store: Store, dataset: Dataset) -> None:
    """Record in the lineage that the raw table's current state was produced by a merge."""
    lineage.record_build_lineage(
        store, dataset.table, {"merged_on": dataset.natural_key}, [dataset.table]
    )


def is_merged(store: Store, dataset: Dataset, expected_state: str | None) -> bool:
    """Return whether the raw table is in ``expected_state`` and has had no writes since a merge."""
    lineage_is_current = lineage.is_current(
        store, dataset.table, {"merged_on": dataset.natural_key}
    )
    return lineage_is_current and store.state(dataset.table) == expected_state


def split_by_arrival_time(pulls: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split pulls into batches covering equal intervals of arrival time."""
    arrival_expr = f"unix_micros(timestamp({ARRIVAL_TIME_COLUMN}))"
    min_micros, max_micros = (
        pulls.selectExpr(f"min({arrival_expr})", f"max({arrival_expr})")
        .fillna(0)
        .first()
    )
    batch_id_expr = f"({arrival_expr} - {min_micros}L) * {num_batches} DIV {max_micros - min_micros + 1}L"
    return [
        pulls.filter(f"{batch_id_expr} = {batch_id}") for batch_id in range(num_batches)
    ]
