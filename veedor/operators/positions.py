"""Deduplicate wide Parquet tables without shuffling full rows.

Rows are selected using a few columns and their position in the source file. A second scan then
filters out the duplicates, whose positions are stored at two bytes each.
"""

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from veedor.functions.expressions import named_columns
from veedor.operators.joins import broadcast_if_fits
from veedor.operators.rows import union_all

# Each file's rows are indexed in blocks of this size, which bounds every position array.
BLOCK_ROWS = 4096

_BLOCK_KEY = ["source_file", "source_block"]
_BLOCK_POSITION_COLUMNS = {
    "source_block": f"source_row DIV {BLOCK_ROWS}",
    "source_slot": f"smallint(source_row % {BLOCK_ROWS})",
}


def has_positions(rows: DataFrame) -> bool:
    """Return whether the rows come from Parquet files that expose ``_metadata.row_index``."""
    if rows.isStreaming or "_metadata" in rows.columns or not rows.inputFiles():
        return False
    try:
        (metadata,) = rows.select(rows.metadataColumn("_metadata")).schema
    except AnalysisException:
        return False
    return "row_index" in metadata.dataType.names


def _with_source_position(rows: DataFrame, table_index: int) -> DataFrame:
    file_hash = f"xxhash64({table_index}, _metadata.file_path)"
    return rows.select(
        "*", *named_columns(source_file=file_hash, source_row="_metadata.row_index")
    )


def deduplicate_by_key(
    tables: Sequence[DataFrame],
    keys: Sequence[str],
    stage: Callable[[DataFrame], DataFrame],
    by: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate on the ``keys`` expressions, keeping the highest ``by``; nulls sort lowest.

    Each table must be a Parquet scan, optionally filtered or projected but not joined or exploded.
    The result is readable only while the position index written by ``stage`` exists.
    """
    rows = union_all(
        _with_source_position(table, index) for index, table in enumerate(tables)
    )
    sort_key = ", ".join([*by, "source_file", "source_row"])
    retained_positions = (
        rows.groupBy(
            *named_columns(**{f"key_{index}": key for index, key in enumerate(keys)})
        )
        .agg(*named_columns(winner=f"max(struct({sort_key}))"))
        .select("winner.source_file", "winner.source_row")
    )
    skipped_slots_expr = (
        "array_except(sequence(0S, max(source_slot)), collect_list(source_slot))"
    )
    position_index = stage(
        retained_positions.select(
            "source_file", *named_columns(**_BLOCK_POSITION_COLUMNS)
        )
        .groupBy(*_BLOCK_KEY)
        .agg(
            *named_columns(
                last_slot="max(source_slot)", skipped_slots=skipped_slots_expr
            )
        )
    )
    return (
        rows.select("*", *named_columns(**_BLOCK_POSITION_COLUMNS))
        .join(broadcast_if_fits(position_index, "3 * size(skipped_slots)"), _BLOCK_KEY)
        .filter(
            "source_slot <= last_slot AND NOT array_contains(skipped_slots, source_slot)"
        )
        .drop(*position_index.columns, "source_row", "source_slot")
    )
