"""An n-gram language model that stores quantised counts in a log-frequency Bloom filter.

Probabilities use interpolated absolute discounting. With ``T(h)`` the number of distinct tokens
that follow the history ``h``, and ``h'`` the history without its first token::

    P(w | h) = (max(c(hw) - 1, 0) + T(h) P(w | h')) / c(h)        P(w) = (c(w) + 1) / (N + V + 1)

The discount is 1, so singleton n-grams take no space in the filter, and a text does not score as
fluent merely because it was in the training set.

The filter grows with the corpus, but the broadcast size must stay bounded. The most frequent
entries are broadcast, up to the size limit. The rest form a second filter stored as a table, and
lookups that miss the first filter are shuffled to its segments. Exact token counts are split in
the same way.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from veedor.functions.expressions import named_columns
from veedor.llm import arrays
from veedor.llm.arrays import Batches
from veedor.llm.bloom import (
    StoredBloomFilter,
    build_filter,
    read_levels,
    get_segment_ids,
)
from veedor.llm.frames import ROW_KEY, TEXT_BYTES, workspace
from veedor.llm.ngram_counts import (
    SUCCESSOR_KEY_SALT,
    count_ngrams,
    count_successors,
    ngram_keys,
)
from veedor.operators.rows import union_all
from veedor.operators.staging import materialize

# Level q covers the counts with bit length q, and decodes to the midpoint of that range.
_COUNT_BY_LEVEL = np.array(
    [0.0] + [(3 * 2 ** (level - 1) - 1) / 2 for level in range(1, 64)]
)

_PROBE_SCHEMA = (
    "doc_id long, n_tokens long, n_common long, common_logs double, rare array<long>,"
    " score double, levels binary, unanswered binary"
)


def _level_expr(count_col: str) -> str:
    return f"length(bin({count_col}))"


def _count_keys_by_level(entries: DataFrame) -> dict[int, int]:
    return dict(entries.groupBy("level").count().collect())


def _count_events(keys_per_level: dict[int, int], levels: range) -> int:
    """Count the filter events needed to store the keys whose level is in ``levels``."""
    return sum(
        keys_per_level.get(level, 0) * (level - levels.start + 1) for level in levels
    )


def _log_probabilities(
    levels: np.ndarray, offsets: np.ndarray, normalizer: int
) -> np.ndarray:
    """Compute the log10 probability of each text.

    ``levels`` has one row per token: the levels of the n-grams ending at that token, ordered by
    length, followed by the levels of their successor counts. Each n-gram's count is capped at the
    counts of its sub-sequences, which eliminates most false positives.
    """
    order = (levels.shape[1] + 1) // 2
    positions = arrays.places(offsets)[1]
    count = _COUNT_BY_LEVEL[levels[:, 0]]
    probability = np.minimum((count + 1) / normalizer, 1)
    for size in range(2, order + 1):
        history = np.roll(count, 1) * (positions >= size - 2)
        successors = np.minimum(
            np.roll(_COUNT_BY_LEVEL[levels[:, order + size - 2]], 1), history
        )
        max_repeats = np.maximum(np.minimum(history, count) - 1, 0) * (successors > 0)
        repeats = np.minimum(_COUNT_BY_LEVEL[levels[:, size - 1]], max_repeats)
        total = np.maximum(history, repeats + successors)
        np.divide(
            repeats + successors * probability,
            total,
            out=probability,
            where=successors > 0,
        )
        count = repeats + (repeats > 0)
    return np.add.reduceat(np.log10(probability), offsets[:-1])


def _dictionary_encode(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    encoded = pa.array(keys).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _word_counts(
    common: tuple[np.ndarray, ...], tokens: np.ndarray, offsets: np.ndarray
) -> dict:
    """For each text, count the ``common`` tokens, sum their log10(count + 1) and list the rest."""
    keys, counts = common
    distinct, index = _dictionary_encode(tokens.view(np.int64))
    start, end = (np.searchsorted(keys, distinct, side) for side in ("left", "right"))
    token_counts = np.zeros(len(distinct), np.int64)
    token_counts[end > start] = counts[start[end > start]]
    rare_indices = np.flatnonzero(token_counts[index] == 0)
    rare_offsets = np.searchsorted(rare_indices, offsets)
    return {
        "n_tokens": np.diff(offsets),
        "n_common": np.diff(offsets) - np.diff(rare_offsets),
        "common_logs": np.add.reduceat(np.log10(token_counts + 1)[index], offsets[:-1]),
        "rare": arrays.to_list_array(tokens[rare_indices], rare_offsets),
    }


def _probe(
    bitset: np.ndarray, level_range: range, keys: list[np.ndarray]
) -> tuple[np.ndarray, ...]:
    """Return the keys and levels for ``_log_probabilities``, probing each distinct key once."""
    salt = np.uint64(SUCCESSOR_KEY_SALT)
    ngrams = [_dictionary_encode(hashes) for hashes in keys]
    columns = ngrams + [(distinct ^ salt, index) for distinct, index in ngrams[:-1]]
    probe_keys = [distinct[index] for distinct, index in columns]
    levels = [
        read_levels(bitset, distinct, level_range)[index] for distinct, index in columns
    ]
    return np.column_stack(probe_keys), np.column_stack(levels)


@dataclass(frozen=True)
class BloomLanguageModel:
    """A fitted model, persisted in the shared directory until the application ends."""

    order: int
    train_tokens: int
    distinct_tokens: int
    token_counts: DataFrame
    common_level: int
    frequent: StoredBloomFilter
    infrequent: StoredBloomFilter | None
    broadcast_bytes: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 2,
        bytes_per_event: int = 2,
        broadcast_bytes: int = 128 << 20,
        broadcast_tokens: int = 1 << 20,
    ) -> "BloomLanguageModel":
        """Fit the model on the n-gram counts of all rows, including duplicates.

        With ``bytes_per_event=2``, one count in 250 is overestimated by a level. Scoring broadcasts
        at most ``broadcast_bytes`` of the filter, and the exact counts of at most
        ``broadcast_tokens`` tokens. An empty corpus gives every token a probability of 1.
        """
        if order < 1 or broadcast_bytes < 8:
            raise ValueError(
                "the order must be positive, and a broadcast must hold 8 bytes"
            )
        with workspace(docs.sparkSession) as stage:
            counts = stage(count_ngrams(docs, order))
            tokens = counts.filter("size = 1").select(
                "key", "n", *named_columns(level=_level_expr("n"))
            )
            tokens = materialize(tokens)
            stored_counts = counts.selectExpr("key", "IF(size = 1, n, n - 1) AS n")
            stored_counts = stored_counts.union(stage(count_successors(counts, order)))
            entries = stored_counts.select(
                "key", *named_columns(level=_level_expr("n"))
            )
            keys_per_level = _count_keys_by_level(entries)
            tokens_per_level = _count_keys_by_level(tokens)
            max_level = max(keys_per_level, default=0)
            level_ranges = [
                range(min_level, max_level + 1) for min_level in range(1, max_level + 2)
            ]

            def build_level_filter(levels: range) -> StoredBloomFilter:
                level_entries = entries.filter(
                    f"level >= {levels.start} AND level < {levels.stop}"
                )
                size_bytes = _count_events(keys_per_level, levels) * bytes_per_event
                return build_filter(level_entries, levels, size_bytes, materialize)

            frequent = next(
                levels
                for levels in level_ranges
                if _count_events(keys_per_level, levels) * bytes_per_event
                <= broadcast_bytes
            )
            common = next(
                levels
                for levels in level_ranges
                if sum(tokens_per_level.get(level, 0) for level in levels)
                <= broadcast_tokens
            )
            return cls(
                order=order,
                train_tokens=tokens.selectExpr("coalesce(sum(n), 0)").first()[0],
                distinct_tokens=sum(tokens_per_level.values()),
                token_counts=tokens,
                common_level=common.start,
                frequent=build_level_filter(frequent),
                infrequent=(
                    build_level_filter(range(1, frequent.start))
                    if frequent.start > 1
                    else None
                ),
                broadcast_bytes=broadcast_bytes,
            )

    @property
    def _outcomes(self) -> int:
        return self.train_tokens + self.distinct_tokens + 1

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        ``score`` is the model's log10 probability of the whole text. ``base_score`` is that of the
        unigram model with exact counts, and ``n_known`` is the exact number of tokens seen in
        training. A null or empty text is scored as a single end token.
        """
        spark = docs.sparkSession
        common = self.token_counts.filter(f"level >= {self.common_level}").select(
            "key", "n"
        )
        vocab = common.toArrow().sort_by("key")
        counts = spark.sparkContext.broadcast(
            (vocab["key"].to_numpy(), vocab["n"].to_numpy())
        )
        with workspace(spark) as stage, self.frequent.broadcast(
            self.broadcast_bytes
        ) as bitset:
            probed = self._probed(docs, bitset, counts)
            probed = stage(
                probed.selectExpr("*", "monotonically_increasing_id() AS row")
            )
            counts.destroy()
            rare_stats = (
                probed.selectExpr("row", "explode(rare) AS key")
                .join(self.token_counts.filter(f"level < {self.common_level}"), "key")
                .groupBy("row")
                .agg(*named_columns(n_rare="count(*)", rare_logs="sum(log10(n + 1))"))
            )
            if self.infrequent:
                probed = probed.drop("score").join(stage(self._rescored(probed)), "row")
            log_sum_expr = "common_logs + coalesce(rare_logs, 0)"
            total_cols = named_columns(
                n_known="n_common + coalesce(n_rare, 0)",
                base_score=f"{log_sum_expr} - n_tokens * log10({self._outcomes})",
            )
            scored = probed.join(rare_stats, "row", "left")
            return materialize(
                scored.select("doc_id", "n_tokens", *total_cols, "score")
            )

    def _probed(
        self, docs: DataFrame, bitset: Broadcast, counts: Broadcast
    ) -> DataFrame:
        """Score each text against the broadcast filter and counts, and record the lookup misses."""
        order = self.order
        normalizer = self._outcomes
        level_range = self.frequent.levels
        is_fully_broadcast = self.infrequent is None

        def probe(batches: Batches) -> Batches:
            for chunk in arrays.iter_chunks(batches):
                keys, offsets = ngram_keys(chunk["content"], order)
                probe_keys, levels = _probe(bitset.value, level_range, keys)
                packed_levels = missed_keys = pa.nulls(len(chunk), pa.binary())
                if not is_fully_broadcast:
                    miss_indices = np.flatnonzero(levels == 0)
                    miss_offsets = np.searchsorted(
                        miss_indices, offsets * levels.shape[1]
                    )
                    packed_levels = arrays.to_binary_array(levels, offsets)
                    missed_keys = arrays.to_binary_array(
                        probe_keys.take(miss_indices), miss_offsets
                    )
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        **_word_counts(counts.value, keys[0], offsets),
                        "score": _log_probabilities(levels, offsets, normalizer),
                        "levels": packed_levels,
                        "unanswered": missed_keys,
                    }
                )

        texts = docs.select(
            *named_columns(doc_id=ROW_KEY["doc_id"], content=TEXT_BYTES)
        )
        return texts.mapInArrow(probe, _PROBE_SCHEMA)

    def _answers(self, probed: DataFrame) -> DataFrame:
        """Look up misses in the second filter; return ``row``, ``place`` and ``level`` per hit."""
        num_segments = self.infrequent.shape[0]
        level_range = self.infrequent.levels

        def build_requests(batches: Batches) -> Batches:
            for chunk in arrays.iter_chunks(batches, 8 * arrays.CHUNK_BYTES):
                keys, offsets = arrays.flatten_binary_array(chunk["content"], np.int64)
                row_indices, positions = arrays.places(offsets)
                segment_ids = get_segment_ids(keys, num_segments)
                order = np.argsort(segment_ids, kind="stable")
                segment_offsets = arrays.run_offsets(segment_ids[order])
                columns = {
                    "keys": keys,
                    "rows": chunk["row"].to_numpy()[row_indices],
                    "places": positions,
                }
                packed = {
                    name: arrays.to_binary_array(col[order], segment_offsets)
                    for name, col in columns.items()
                }
                yield pa.record_batch(
                    {"segment": segment_ids[order[segment_offsets[:-1]]], **packed}
                )

        def probe_segments(batches: Batches) -> Batches:
            loaded_segment, bitset = None, None
            for batch in batches:
                segment_offsets = arrays.run_offsets(batch["segment"].to_numpy())
                for part in map(batch.slice, segment_offsets, np.diff(segment_offsets)):
                    segment = part["segment"][0].as_py()
                    if part["words"][0].is_valid:
                        loaded_segment = segment
                        bitset = np.frombuffer(part["words"][0].as_py(), np.uint64)
                        part = part.slice(1)
                    if segment == loaded_segment and len(part):
                        names = ("keys", "rows", "places")
                        keys, rows, positions = (
                            arrays.flatten_binary_array(part[n], np.int64)[0]
                            for n in names
                        )
                        levels = read_levels(bitset[None], keys, level_range).view(
                            np.int8
                        )
                        results = pa.record_batch(
                            {"row": rows, "place": positions, "level": levels}
                        )
                        yield results.filter(levels > 0)

        requests = probed.selectExpr("row", "unanswered AS content").mapInArrow(
            build_requests, "segment long, keys binary, rows binary, places binary"
        )
        partitioned = union_all([self.infrequent.table, requests]).repartition(
            "segment"
        )
        bitset_first = partitioned.sortWithinPartitions(
            "segment", partitioned["words"].isNull()
        )
        return bitset_first.mapInArrow(
            probe_segments, "row long, place long, level byte"
        )

    def _rescored(self, probed: DataFrame) -> DataFrame:
        """Recompute the ``score`` of each ``row``, including the hits from the second filter."""
        width = 2 * self.order - 1
        normalizer = self._outcomes

        def rescore(batches: Batches) -> Batches:
            for chunk in arrays.iter_chunks(batches):
                levels, offsets = arrays.flatten_binary_array(chunk["content"])
                levels, miss_indices = levels.copy(), np.flatnonzero(levels == 0)
                hit_counts = chunk["answers"].value_lengths().fill_null(0).to_numpy()
                miss_starts = np.repeat(
                    np.searchsorted(miss_indices, offsets[:-1]), hit_counts
                )
                positions, hit_levels = chunk["answers"].flatten().flatten()
                levels[miss_indices[miss_starts + positions.to_numpy()]] = (
                    hit_levels.to_numpy()
                )
                scores = _log_probabilities(
                    levels.reshape(-1, width), offsets // width, normalizer
                )
                yield pa.record_batch({"row": chunk["row"], "score": scores})

        agg_cols = named_columns(answers="collect_list(struct(place, level))")
        hits = self._answers(probed).groupBy("row").agg(*agg_cols)
        with_hits = probed.selectExpr("row", "levels AS content").join(
            hits, "row", "left"
        )
        return with_hits.mapInArrow(rescore, "row long, score double")
