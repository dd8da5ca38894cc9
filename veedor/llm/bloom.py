"""Log-frequency Bloom filters (Talbot and Osborne 2007), built by Spark in segments.

A key with level ``q`` is inserted ``q`` times, as the events (key, 1) to (key, q). A lookup probes
those events in order until one is absent. The level is never underestimated, and each level of
overestimation requires another false positive. With one level, this is a standard Bloom filter.

All bits of an event are in one 64-bit word, so a probe needs one memory access. All events of a key
are in one segment, so segments are built, and can be probed, by independent tasks.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from veedor.llm.arrays import mixed
from veedor.llm.frames import Stage

SEGMENT_BYTES = 256 << 10

# Optimal for 16 filter bits per event, giving a false positive rate of 0.4 percent.
_NUM_HASH_FUNCTIONS = 6


def _probe(
    keys: np.ndarray, level: int, shape: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat word index (across all segments) and bitmask for each key at ``level``."""
    num_segments, words_per_segment = shape
    event_hashes = mixed(
        keys.view(np.uint64) + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)
    )
    hash_bits = mixed(event_hashes)
    bitmasks = np.zeros(len(keys), np.uint64)
    for _ in range(_NUM_HASH_FUNCTIONS):
        bitmasks |= np.uint64(1) << (hash_bits & np.uint64(63))
        hash_bits >>= np.uint64(6)
    word_indices = (event_hashes >> np.uint64(32)) * np.uint64(
        words_per_segment
    ) >> np.uint64(32)
    return (
        get_segment_ids(keys, num_segments) * words_per_segment
        + word_indices.view(np.int64),
        bitmasks,
    )


def get_segment_ids(keys: np.ndarray, num_segments: int) -> np.ndarray:
    """Return the segment id of each key, consistent with Spark's ``pmod``."""
    return keys.view(np.int64) % num_segments


def read_levels(bitset: np.ndarray, keys: np.ndarray, levels: range) -> np.ndarray:
    """Return each key's estimated level, or 0 if it is absent.

    ``bitset`` has one row per segment, or just the row of the segment that all ``keys`` map to.
    """
    key_levels = np.zeros(len(keys), np.uint8)
    active_indices = np.arange(len(keys))
    for level in levels:
        word_indices, bitmasks = _probe(keys, level, bitset.shape)
        present = (bitset.take(word_indices) & bitmasks) == bitmasks
        active_indices = active_indices[present]
        keys = keys[present]
        if not len(active_indices):
            break
        key_levels[active_indices] = level
    return key_levels


@dataclass(frozen=True)
class StoredBloomFilter:
    """A Bloom filter stored as rows of ``segment`` and ``words``, omitting empty segments."""

    table: DataFrame
    shape: tuple[int, int]
    levels: range

    @contextmanager
    def broadcast(self, max_bytes: int) -> Iterator[Broadcast]:
        """Broadcast the bitset until the context exits; raise if it exceeds ``max_bytes``."""
        if 8 * math.prod(self.shape) > max_bytes:
            raise ValueError(f"the filter is larger than {max_bytes} bytes")
        bitset = np.zeros(self.shape, np.uint64)
        for segment_id, segment_data in self.table.toLocalIterator():
            bitset[segment_id] = np.frombuffer(segment_data, np.uint64)
        broadcast_bitset = self.table.sparkSession.sparkContext.broadcast(bitset)
        del bitset
        try:
            yield broadcast_bitset
        finally:
            broadcast_bitset.destroy()


def build_filter(
    entries: DataFrame, levels: range, max_bytes: int, stage: Stage
) -> StoredBloomFilter:
    """Build a Bloom filter of at most ``max_bytes``, inserting only the events in ``levels``.

    ``entries`` has one row per ``key`` (a hash) with its ``level``.
    """
    num_segments = max(math.ceil(max_bytes / SEGMENT_BYTES), 1)
    words_per_segment = max(max_bytes // num_segments // 8, 1)

    def build_segment(
        group_key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        bitset = np.zeros(words_per_segment, np.uint64)
        for batch in batches:
            keys = batch["key"].to_numpy()
            key_levels = batch["level"].to_numpy()
            for level in levels:
                keys = keys[key_levels >= level]
                key_levels = key_levels[key_levels >= level]
                if not len(keys):
                    break
                np.bitwise_or.at(bitset, *_probe(keys, level, (1, words_per_segment)))
        yield pa.record_batch(
            {"segment": [group_key[0].as_py()], "words": [bitset.tobytes()]}
        )

    segmented_entries = entries.selectExpr(
        f"pmod(key, {num_segments}) AS segment", "key", "level"
    )
    table = segmented_entries.groupBy("segment").applyInArrow(
        build_segment, "segment long, words binary"
    )
    return StoredBloomFilter(stage(table), (num_segments, words_per_segment), levels)
