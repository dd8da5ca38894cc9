"""Weighted rendezvous hashing (Thaler and Ravishankar 1998; Schindelhauer and Schomaker 2005).

Each record's key is hashed to one score per shard, and the record goes to the highest-scoring
shard. Scores are independent across shards, so adding a shard only moves records into it, and
removing one only moves its own records. Each shard's expected size is proportional to its weight.
"""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame

from veedor.functions.expressions import literal, named_columns
from veedor.llm.frames import unpack_row
from veedor.llm.numbering import add_row_numbers

Shards = int | Mapping[int, float]


def rendezvous_shard(key: str, shards: Shards) -> str:
    """Build SQL for a key's shard; ``shards`` is a count or a mapping of shard id to weight.

    The key is hashed as a string, so widening its type does not change assignments. Null is a
    valid key.
    """
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "there must be a shard, and every shard needs a positive weight"
        )
    shard_structs = ", ".join(
        f"struct({int(shard_id)} AS number, {literal(float(weight))} AS weight)"
        for shard_id, weight in weights.items()
    )
    uniform_hash = (
        f"(shiftrightunsigned(xxhash64(name, bidder.number), 12) + 0.5D) / {2**52}"
    )
    scored_shard = (
        f"struct(-bidder.weight / ln({uniform_hash}) AS score, bidder.number AS number)"
    )
    best_shard = (
        f"array_max(transform(array({shard_structs}), bidder -> {scored_shard})).number"
    )
    return f"transform(array(CAST({key} AS STRING)), name -> {best_shard})[0]"


def assign_shards(df: DataFrame, shards: Shards, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot`` (position within the shard), replacing columns with those names.

    Slots are contiguous from 0, in a pseudorandom order that depends only on row content. Rows
    with the same key, including null, share a shard but get distinct slots.
    """
    sharded_df = df.select(
        *named_columns(shard=rendezvous_shard(key, shards), row="struct(*)")
    ).select("*", *named_columns(draw="xxhash64(CAST(row AS STRING))"))
    numbered_df = add_row_numbers(sharded_df, "shard", "draw").withColumnRenamed(
        "position", "slot"
    )
    return unpack_row(numbered_df, "shard", "slot")


def shard_moves(
    df: DataFrame, old_shards: Shards, new_shards: Shards, key: str = "doc_id"
) -> DataFrame:
    """Return keys that change shard between two layouts, with ``old_shard`` and ``new_shard``."""
    shard_columns = named_columns(
        old_shard=rendezvous_shard(key, old_shards),
        new_shard=rendezvous_shard(key, new_shards),
    )
    return df.select(key, *shard_columns).filter("old_shard <> new_shard")


def write_shards(
    df: DataFrame, output_dir: str, shards: Shards, key: str = "doc_id"
) -> None:
    """Write the rows to a new directory as Parquet, partitioned by shard."""
    assign_shards(df, shards, key).write.partitionBy("shard").parquet(output_dir)
