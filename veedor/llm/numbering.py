"""Consecutive row numbering for groups that are too large for a single task."""

from pyspark.sql import DataFrame

from veedor.functions.expressions import named_columns
from veedor.llm.frames import shuffle_partitions
from veedor.operators.joins import lookup_join
from veedor.operators.ordering import over


def add_row_numbers(df: DataFrame, group_col: str, hash_col: str) -> DataFrame:
    """Add zero-based row numbers: ``position`` within each group and ``ordinal`` across groups.

    Rows are ordered by ``hash_col``, a 64-bit hash of their content. Its leading bits split each
    group into evenly sized blocks that are sorted independently, so only the block counts are
    summed in a single partition. The result does not depend on the number of blocks. ``df`` is read
    twice.
    """
    prefix_bits = shuffle_partitions(df.sparkSession).bit_length() + 2
    with_blocks = df.select(
        "*", *named_columns(block=f"shiftright({hash_col}, {64 - prefix_bits})")
    )
    keys = [group_col, "block"]
    offsets = with_blocks.groupBy(*keys).agg(
        *named_columns(
            before_in_group=f"sum(count(*)) {over([group_col], 'block')} - count(*)",
            before_in_all=f"sum(count(*)) {over([], ', '.join(keys))} - count(*)",
        )
    )
    index_expr = f"row_number() {over(keys, hash_col)} - 1"
    indexed = lookup_join(
        with_blocks.select("*", *named_columns(in_block=index_expr)),
        offsets,
        keys,
        "inner",
    )
    number_cols = named_columns(
        position="before_in_group + in_block", ordinal="before_in_all + in_block"
    )
    return indexed.select(*df.columns, *number_cols)
