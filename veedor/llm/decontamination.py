"""Detect benchmark contamination in training text using spaced seeds (Ma, Tromp and Li 2002).

A document overlaps a benchmark item if they share a window of words, allowing a few substitutions.
A seed is the hash of the words at a mask's ``#`` positions. The masks are chosen so that, wherever
the substitutions occur, some placement of some mask avoids them all, so joining on seed hashes has
no false negatives. Each candidate is then verified by comparing the surrounding words.

A seed shared by many items, such as a common instruction, would cause a join explosion with every
document containing the phrase. Around these frequent seeds, both sides use full-length masks that
match only true overlaps.

Matching is case-insensitive, and punctuation is treated as whitespace.
"""

import re
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from veedor.functions.expressions import named_columns
from veedor.llm import arrays
from veedor.llm.arrays import Batches
from veedor.llm.bloom import build_filter, read_levels
from veedor.llm.frames import (
    ROW_KEY,
    join_on_row_key,
    select_with_row_key,
    without,
    workspace,
)
from veedor.operators.rows import derive
from veedor.operators.staging import materialize

_LOWERCASE_TEXT_BYTES = "CAST(lower(coalesce(text, '')) AS BINARY)"

# UTF-8 patterns for the no-break space and Latin-1, general and ideographic punctuation.
_MULTIBYTE_PUNCTUATION_PATTERNS = (
    rb"\xc2[\xa0\xa1\xab\xbb\xbf]",
    rb"\xe2\x80[\x80-\xbf]",
    rb"\xe3\x80[\x80-\x82]",
)

# A Bloom filter of the benchmark's seeds drops nearly all non-matching seeds before the join.
# Exceeding the filter's capacity only raises its false positive rate.
_FILTER_BYTES_PER_SEED = 16
_MAX_FILTER_BYTES = 64 << 20
_MEMBERSHIP_LEVELS = range(1, 2)

# Seed hits in the same block of this many words share one copy of their context.
_REGION_WORDS = 64

# Above this many occurrences in the benchmark, joining on a seed costs more than using full masks.
_CROWDED = 100


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and seed masks. Rejects masks that could miss an overlap."""

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("#####-#", "##---#--###")

    def __post_init__(self) -> None:
        if not self.masks or not all(
            re.fullmatch("#([#-]*#)?", mask) for mask in self.masks
        ):
            raise ValueError(
                "a mask consists of '#' and '-', and begins and ends with '#'"
            )
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.offsets
            for shift in range(self.window - offsets[-1])
        ]
        for mismatch_positions in combinations(range(self.window), self.substitutions):
            if not any(
                placement.isdisjoint(mismatch_positions) for placement in placements
            ):
                raise ValueError(
                    f"the masks miss substitutions at the places {mismatch_positions}"
                )

    @property
    def offsets(self) -> list[list[int]]:
        return [
            [offset for offset, char in enumerate(mask) if char == "#"]
            for mask in self.masks
        ]

    @property
    def shortest(self) -> int:
        return min(map(len, self.masks))

    @property
    def full_masks(self) -> list[tuple[int, tuple[int, ...]]]:
        """The width and offsets of every match pattern for a full window or a shorter item."""
        match_offsets = combinations(
            range(self.window), self.window - self.substitutions
        )
        exact_masks = [
            (width, tuple(range(width))) for width in range(self.shortest, self.window)
        ]
        return exact_masks + [(self.window, offsets) for offsets in match_offsets]


def _hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.flatten_binary_array(texts)
    normalized = data.tobytes().translate(arrays.PUNCTUATION_TO_SPACE)
    for pattern in _MULTIBYTE_PUNCTUATION_PATTERNS:
        normalized = re.sub(pattern, lambda match: b" " * len(match[0]), normalized)
    return arrays.hash_words(normalized, offsets)


def _extract_seeds(
    words: np.ndarray,
    text_offsets: np.ndarray,
    seeds: SpacedSeeds,
    bloom_filter: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each seed's text index, start and hash, optionally prefiltered by ``bloom_filter``."""
    seeds_by_mask = []
    for mask_offsets in seeds.offsets:
        hashes = arrays.hash_skipgrams(words, mask_offsets)
        if bloom_filter is None:
            starts = np.arange(len(hashes))
        else:
            starts = np.flatnonzero(
                read_levels(bloom_filter, hashes, _MEMBERSHIP_LEVELS)
            )
        text_indices = np.searchsorted(text_offsets, starts, "right") - 1
        in_bounds = starts + mask_offsets[-1] < text_offsets[text_indices + 1]
        seeds_by_mask.append(
            (text_indices[in_bounds], starts[in_bounds], hashes[starts[in_bounds]])
        )
    text_indices, starts, hashes = map(np.concatenate, zip(*seeds_by_mask))
    order = np.argsort(starts)
    return text_indices[order], starts[order], hashes[order]


def _find_candidate_regions(
    texts: DataFrame, seeds: SpacedSeeds, bloom_filter: Broadcast | None = None
) -> DataFrame:
    """Extract the text regions that contain seeds, with enough context to verify any window.

    Returns the row key, a unique ``region``, its ``first_word`` in the text, the text's
    ``n_words``, the region's ``words``, and the ``hashes`` and ``starts`` of its seeds.
    """

    def extract_regions(batches: Batches) -> Batches:
        for chunk in arrays.iter_chunks(batches):
            words, text_offsets = _hash_normalized_words(chunk["content"])
            text_indices, starts, hashes = _extract_seeds(
                words, text_offsets, seeds, bloom_filter.value if bloom_filter else None
            )
            seed_offsets = arrays.run_offsets(
                text_indices, (starts - text_offsets[text_indices]) // _REGION_WORDS
            )
            text_indices = text_indices[seed_offsets[:-1]]
            region_starts = np.maximum(
                starts[seed_offsets[:-1]] - seeds.window, text_offsets[text_indices]
            )
            region_ends = np.minimum(
                starts[seed_offsets[1:] - 1] + seeds.window,
                text_offsets[text_indices + 1],
            )
            word_offsets = arrays.sizes_to_offsets(region_ends - region_starts)
            region_indices, positions = arrays.places(word_offsets)
            yield pa.record_batch(
                {
                    **{name: chunk[name].take(text_indices) for name in ROW_KEY},
                    "first_word": region_starts - text_offsets[text_indices],
                    "n_words": np.diff(text_offsets)[text_indices],
                    "words": arrays.to_list_array(
                        words[region_starts[region_indices] + positions], word_offsets
                    ),
                    "hashes": arrays.to_list_array(hashes, seed_offsets),
                    "starts": arrays.to_list_array(
                        starts - np.repeat(region_starts, np.diff(seed_offsets)),
                        seed_offsets,
                    ),
                }
            )

    schema = (
        "doc_id long, text_hash long, first_word long, n_words long,"
        " words array<long>, hashes array<long>, starts array<long>"
    )
    return texts.mapInArrow(extract_regions, schema).selectExpr(
        "*", "monotonically_increasing_id() AS region"
    )


def _explode_seeds(regions: DataFrame) -> DataFrame:
    return regions.selectExpr("region", "inline(arrays_zip(hashes, starts))")


def _extend_frequent_seeds(
    regions: DataFrame,
    frequent_seeds: DataFrame,
    seeds: SpacedSeeds,
    mask_predicate: str = "true",
) -> DataFrame:
    """Explode seeds like ``_explode_seeds``, replacing frequent ones with nearby full-mask hashes.

    ``mask_predicate`` is a SQL condition on ``mask`` that selects which full masks to apply.
    """
    exploded = _explode_seeds(regions)
    start_range = (
        f"sequence(greatest(start - {seeds.window - seeds.shortest}, 0), start)"
    )
    window_starts = f"array_distinct(flatten(transform(collect_set(starts), start -> {start_range})))"
    starts_by_region = (
        exploded.join(frequent_seeds, "hashes", "left_semi")
        .groupBy("region")
        .agg(*named_columns(around=window_starts))
    )
    windows = starts_by_region.join(regions, "region").selectExpr(
        "*", "explode(around) AS start"
    )
    masks = ", ".join(
        f"struct({width} AS width, array({', '.join(map(str, offsets))}) AS offsets)"
        for width, offsets in seeds.full_masks
    )
    applicable_masks = f"filter(array({masks}), mask -> start + mask.width <= size(words) AND {mask_predicate})"
    hash_lambda = "mask -> xxhash64(mask, transform(mask.offsets, place -> words[INT(start) + place]))"
    extended_seeds = windows.selectExpr(
        "region", f"explode(transform({applicable_masks}, {hash_lambda}))", "start"
    )
    return (
        exploded.join(frequent_seeds, "hashes", "left_anti")
        .select(*exploded.columns)
        .union(extended_seeds)
    )


def _candidate_alignments(
    regions: DataFrame, items: DataFrame, frequent_seeds: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Join document and item regions on shared seeds, returning one row per pair and ``shift``."""
    if frequent_seeds.isEmpty():
        doc_seeds = _explode_seeds(regions)
        item_seeds = _explode_seeds(items)
    else:
        doc_seeds = _extend_frequent_seeds(regions, frequent_seeds, seeds)
        item_seeds = _extend_frequent_seeds(
            items, frequent_seeds, seeds, f"mask.width = least(n_words, {seeds.window})"
        )
    hits = doc_seeds.join(
        item_seeds.toDF("item_region", "hashes", "item_starts"), "hashes"
    )
    shifts = hits.select(
        "region", "item_region", *named_columns(shift="INT(item_starts - starts)")
    )
    item_columns = named_columns(
        item_region="region", item_id="doc_id", item="words", item_size="n_words"
    )
    return (
        shifts.distinct()
        .join(regions, "region")
        .join(items.select(*item_columns), "item_region")
    )


def _verified(aligned: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return the aligned windows that are within the substitution limit."""
    doc_offset = "greatest(-shift, 0)"
    overlap_length = f"least(size(words), size(item) - shift) - {doc_offset}"
    doc_slice = f"slice(words, {doc_offset} + 1, {overlap_length})"
    item_slice = f"slice(item, {doc_offset} + shift + 1, {overlap_length})"
    compared = derive(
        aligned,
        *ROW_KEY,
        "item_id",
        origin=f"first_word + {doc_offset}",
        width=f"INT(least(item_size, {seeds.window}))",
        differs=f"zip_with({doc_slice}, {item_slice}, (one, other) -> INT(one <> other))",
    )
    hamming_distance = "size(array_remove(slice(differs, start + 1, width), 0))"
    distances = (
        f"transform(sequence(0, size(differs) - width), start -> {hamming_distance})"
    )
    windows = compared.filter("size(differs) >= width").selectExpr(
        *ROW_KEY,
        "item_id",
        "origin",
        "width",
        f"posexplode({distances}) AS (start, substitutions)",
    )
    return windows.filter(
        f"substitutions <= IF(width = {seeds.window}, {seeds.substitutions}, 0)"
    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Find overlapping document-item pairs; ``benchmark`` has ``item_id`` and ``text``.

    Returns one row per pair: the row key, ``item_id``, the document's zero-based ``first_word`` and
    ``last_word`` across matching windows, and the minimum ``substitutions`` in any of them. Items
    shorter than the window must match exactly and in full. Items shorter than every mask, including
    null and empty ones, are ignored because they would match by chance. Items that share an id, or
    have a null id, are treated as one item.
    """
    distinct_items = benchmark.selectExpr("item_id AS doc_id", "text").distinct()
    with workspace(docs.sparkSession) as stage:
        items = stage(
            _find_candidate_regions(
                select_with_row_key(distinct_items, content=_LOWERCASE_TEXT_BYTES),
                seeds,
            )
        )
        seed_counts = stage(
            _explode_seeds(items).groupBy("hashes").agg(*named_columns(n="count(*)"))
        )
        entries = seed_counts.selectExpr("hashes AS key", "1 AS level")
        filter_bytes = min(entries.count() * _FILTER_BYTES_PER_SEED, _MAX_FILTER_BYTES)
        bloom_filter = build_filter(entries, _MEMBERSHIP_LEVELS, filter_bytes, stage)
        with bloom_filter.broadcast(_MAX_FILTER_BYTES) as broadcast_filter:
            regions = stage(
                _find_candidate_regions(
                    select_with_row_key(docs, content=_LOWERCASE_TEXT_BYTES),
                    seeds,
                    broadcast_filter,
                )
            )
        overlap_aggs = named_columns(
            first_word="min(origin + start)",
            last_word="max(origin + start + width - 1)",
            substitutions="min(substitutions)",
        )
        frequent_seeds = seed_counts.filter(f"n > {_CROWDED}").select("hashes")
        windows = _verified(
            _candidate_alignments(regions, items, frequent_seeds, seeds), seeds
        )
        return materialize(windows.groupBy(*ROW_KEY, "item_id").agg(*overlap_aggs))


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the overlap span for each input row.

    ``first_word``, ``last_word`` and ``substitutions`` are null for uncontaminated documents. Null
    or empty text is never flagged.
    """
    overlap_aggs = {
        "first_word": "min(first_word)",
        "last_word": "max(last_word)",
        "substitutions": "min(substitutions)",
    }
    overlaps = find_overlaps(docs, benchmark, seeds)
    overlap_stats = overlaps.groupBy(*ROW_KEY).agg(
        *named_columns(items="count(*)", **overlap_aggs)
    )
    result_columns = named_columns(
        contaminated="items IS NOT NULL", n_items="coalesce(items, 0)"
    )
    return join_on_row_key(select_with_row_key(docs), overlap_stats).select(
        "doc_id", *result_columns, *overlap_aggs
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop documents that overlap any benchmark item."""
    return without(docs, find_overlaps(docs, benchmark, seeds))
