"""Exact n-gram counts for a corpus, keyed by 64-bit hash.

A text's tokens are its words followed by an end token, which also serves as the history of the
first word. The upper 32 bits of an n-gram's key depend only on its history, so n-grams can be
aggregated by history without storing any text.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from veedor.functions.expressions import named_columns
from veedor.llm.arrays import (
    Batches,
    to_binary_array,
    iter_chunks,
    flatten_binary_array,
    hash_words,
    mixed,
    places,
    run_offsets,
)
from veedor.llm.frames import TEXT_BYTES

_END_TOKEN_HASH = np.uint64(0xA0761D6478BD642F)
_HALF_HASH_BITS = np.uint64(32)

# XOR an n-gram's key with this salt to get the key of its distinct successor count.
SUCCESSOR_KEY_SALT = 0x2545F4914F6CDD1D

# Number of tokens a task pre-aggregates at a time before the shuffle.
_TOKENS_PER_BATCH = 2_000_000

# Approximate amount of text whose n-grams one shard aggregates after the shuffle.
_SHARD_BYTES = 4 << 20


def ngram_keys(texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the n-gram keys ending at each token for n from 1 to ``order``, and the text offsets.

    An n-gram is valid only at tokens preceded by at least n - 2 others in the same text.
    """
    word_hashes, offsets = hash_words(*flatten_binary_array(texts))
    keys = [np.insert(word_hashes, offsets[1:], _END_TOKEN_HASH)]
    while len(keys) < order:
        history = np.roll(keys[-1], 1)
        keys.append(
            history << _HALF_HASH_BITS
            | mixed(mixed(history) + keys[0]) >> _HALF_HASH_BITS
        )
    return keys, offsets + np.arange(len(offsets))


def _shard_key_counts(
    buffered_keys: list[list[np.ndarray]], num_shards: int
) -> Batches:
    """Yield the distinct keys and their counts for each n-gram size, packed one row per shard."""
    for size, parts in enumerate(zip(*buffered_keys), 1):
        keys, counts = np.unique(
            np.concatenate(parts).view(np.int64), return_counts=True
        )
        shard_ids = keys % num_shards
        order = np.argsort(
            shard_ids.astype(np.min_scalar_type(num_shards)), kind="stable"
        )
        offsets = run_offsets(shard_ids[order])
        yield pa.record_batch(
            {
                "shard": shard_ids[order[offsets[:-1]]],
                "size": np.full(len(offsets) - 1, size),
                "keys": to_binary_array(keys[order], offsets),
                "counts": to_binary_array(counts[order].astype(np.uint32), offsets),
            }
        )


def _merge_shard_counts(group: tuple, rows: pa.Table) -> pa.Table:
    size = group[1].as_py()
    keys = flatten_binary_array(rows["keys"], np.int64)[0]
    counts = flatten_binary_array(rows["counts"], np.uint32)[0]
    order = np.argsort(keys, kind="stable")
    starts = run_offsets(keys[order])[:-1]
    totals = np.add.reduceat(counts[order].astype(np.int64), starts)
    keep_mask = (totals > 1) | (size == 1)
    sizes = np.full(keep_mask.sum(), size)
    return pa.table(
        {"size": sizes, "key": keys[order[starts[keep_mask]]], "n": totals[keep_mask]}
    )


def count_ngrams(docs: DataFrame, order: int) -> DataFrame:
    """Return ``size``, ``key`` and count ``n`` for all unigrams and all repeated longer n-grams."""
    texts = docs.select(*named_columns(content=TEXT_BYTES))
    total_bytes = texts.selectExpr("coalesce(sum(length(content) + 1), 1)").first()[0]
    num_shards = math.ceil(total_bytes / _SHARD_BYTES)

    def count_partition(batches: Batches) -> Batches:
        buffered_keys, num_tokens = [], 0
        for chunk in iter_chunks(batches):
            keys, offsets = ngram_keys(chunk["content"], order)
            positions = places(offsets)[1]
            buffered_keys.append(
                [hashes[positions >= size - 2] for size, hashes in enumerate(keys, 1)]
            )
            num_tokens += offsets[-1]
            if num_tokens >= _TOKENS_PER_BATCH:
                yield from _shard_key_counts(buffered_keys, num_shards)
                buffered_keys, num_tokens = [], 0
        yield from _shard_key_counts(buffered_keys, num_shards)

    partial_counts = texts.mapInArrow(
        count_partition, "shard long, size long, keys binary, counts binary"
    )
    return partial_counts.groupBy("shard", "size").applyInArrow(
        _merge_shard_counts, "size long, key long, n long"
    )


def count_successors(counts: DataFrame, order: int) -> DataFrame:
    """Return a ``key`` and distinct successor count ``n`` for each history of a repeated n-gram.

    ``n`` is the history's count minus each successor's occurrences after its first.
    """
    repeats = (
        counts.filter("size > 1")
        .groupBy(*named_columns(size="size - 1", stem="shiftrightunsigned(key, 32)"))
        .agg(*named_columns(repeats="sum(n - 1)"))
    )
    history_key_cols = named_columns(stem=f"key & {2**32 - 1}")
    histories = counts.filter(f"size < {order} AND n > 1").select(
        "*", *history_key_cols
    )
    output_cols = named_columns(
        key=f"key ^ {SUCCESSOR_KEY_SALT}", n="greatest(n - repeats, 1)"
    )
    return histories.join(repeats, ["size", "stem"]).select(*output_cols)
