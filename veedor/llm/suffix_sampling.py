"""Task-level steps for building and scanning the sparse suffix index.

The index is sampled (Grabowski and Raniszewski, "Sampling the suffix array with minimizers", 2015).
For each window of ``min_length`` bytes, it stores the minimizer: the suffix whose leading bytes
(its *head*) have the smallest hash. Identical windows select identical heads, so no repeat is missed
even though only about one suffix in 35 is kept. A suffix's *context* is the span covered by the
windows that selected it.

Suffixes are sorted by head, then by position. A suffix whose context equals its predecessor's is a
``whole`` repeat. If the contexts differ, both are ``partial`` matches, and their windows are
compared later. Only the earliest suffix of each head is retained as an index ``entry``.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from veedor.llm import arrays
from veedor.llm.arrays import Batches

# Key columns that identify a text and a byte position in it. Their sort order defines "earlier".
TEXT_KEY = ("doc_id", "checksum")
POSITION_KEY = (*TEXT_KEY, "start")

SUFFIX_SCHEMA = (
    "head binary, fingerprint long, doc_id long, checksum int, start long, length long"
)

_WINDOW_DTYPE = np.dtype(
    list(
        zip(("head_hash", "fingerprint", *POSITION_KEY), ("i8", "i8", "i8", "i4", "i8"))
    )
)

# Texts are hashed in blocks that fit in the CPU cache, and sorted in runs of bounded size.
_BLOCK_BYTES = 1 << 15
_SUFFIXES_PER_RUN = 250_000

_HASH_BASE = 0x9E3779B97F4A7C15
_OFFSET_MASK = np.uint64((1 << 24) - 1)


class SpanHasher:
    """Computes polynomial hashes of arbitrary spans of a byte array using prefix sums."""

    def __init__(self) -> None:
        self._powers = self._inverses = self._sums = np.zeros(0, np.uint64)

    def load(self, data: np.ndarray) -> None:
        if len(data) > len(self._powers):
            self._powers, self._inverses = (
                np.cumprod(np.full(2 * len(data), base, np.uint64))
                for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
            )
            self._powers *= np.uint64(_HASH_BASE)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * self._powers[: len(data)], out=self._sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return ((self._sums[ends] - self._sums[starts]) * self._inverses[starts]).view(
            np.int64
        )

    def sliding(self, width: int) -> np.ndarray:
        differences = self._sums[width:] - self._sums[:-width]
        return differences * self._inverses[: len(differences)]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _sample_suffixes(
    texts: pa.RecordBatch, hasher: SpanHasher, window: int, head: int
) -> Batches:
    """Yield the minimizer-sampled suffixes of the texts, one batch per block.

    Long texts are split into segments that overlap by ``window - 1`` bytes. The split points do
    not depend on the other texts in the batch.
    """
    data, text_offsets = arrays.flatten_binary_array(texts["content"])
    window_counts = np.maximum(np.diff(text_offsets) - window + 1, 0)
    text_indices, segment_numbers = arrays.places(
        arrays.sizes_to_offsets(-(-window_counts // _BLOCK_BYTES))
    )
    segment_starts = segment_numbers * _BLOCK_BYTES
    sizes = (
        np.minimum(window_counts[text_indices] - segment_starts, _BLOCK_BYTES)
        + window
        - 1
    )
    block_bounds = arrays.run_offsets(
        arrays.sizes_to_offsets(sizes)[:-1] // _BLOCK_BYTES
    )
    text_keys = {name: texts[name].to_numpy()[text_indices] for name in TEXT_KEY}
    for segments in map(slice, block_bounds, block_bounds[1:]):
        data_starts = text_offsets[text_indices[segments]] + segment_starts[segments]
        block = np.concatenate(
            [
                data[start : start + size]
                for start, size in zip(data_starts, sizes[segments])
            ]
        )
        segment_bounds = arrays.sizes_to_offsets(sizes[segments])
        hasher.load(block)
        ranks = hasher.sliding(head) & ~_OFFSET_MASK
        ranks |= np.arange(len(ranks), dtype=np.uint64)
        minimizers = _sliding_minimum(ranks, window - head + 1)
        is_context_start = arrays.run_start_mask(minimizers)
        is_context_start[segment_bounds[:-1]] = True
        starts = np.flatnonzero(is_context_start)
        segment_indices = np.searchsorted(segment_bounds, starts, "right") - 1
        ends = np.minimum(
            np.append(starts[1:], len(minimizers)) + window - 1,
            segment_bounds[segment_indices + 1],
        )
        has_full_window = ends - starts >= window
        starts, ends, segment_indices = (
            starts[has_full_window],
            ends[has_full_window],
            segment_indices[has_full_window],
        )
        heads = sliding_window_view(block, head)[
            (minimizers[starts] & _OFFSET_MASK).view(np.int64)
        ]
        yield pa.record_batch(
            {
                "head": arrays.to_binary_array(heads, np.arange(len(heads) + 1)),
                "fingerprint": hasher.spans(starts, ends),
                **{
                    name: values[segments][segment_indices]
                    for name, values in text_keys.items()
                },
                "start": starts
                - segment_bounds[segment_indices]
                + segment_starts[segments][segment_indices],
                "length": ends - starts,
            }
        )


def _equals_previous_row(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    is_equal = np.arange(len(batch)) > 0
    for name in columns:
        is_equal[1:] &= pc.equal(batch[name][1:], batch[name][:-1]).to_numpy(
            zero_copy_only=False
        )
    return is_equal


def _sort_batch(batch: pa.RecordBatch, *columns: str) -> pa.RecordBatch:
    return batch.sort_by([(name, "ascending") for name in columns])


def _merge_overlapping_spans(spans: pa.RecordBatch) -> pa.RecordBatch:
    """Merge spans that overlap or touch their predecessor, returning positions and lengths."""
    spans = _sort_batch(spans.select([*POSITION_KEY, "length"]), *POSITION_KEY)
    starts = spans["start"].to_numpy()
    ends = starts + spans["length"].to_numpy()
    first_indices = np.flatnonzero(
        ~_equals_previous_row(spans, TEXT_KEY) | (starts > np.roll(ends, 1))
    )
    lengths = np.maximum.reduceat(ends, first_indices) - starts[first_indices]
    return (
        spans.select(POSITION_KEY)
        .take(first_indices)
        .append_column("length", pa.array(lengths))
    )


def _align_to_schema(batch: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    """Project the batch onto ``schema``, filling missing columns with nulls."""
    existing_columns = batch.schema.names
    columns = [
        batch[f.name] if f.name in existing_columns else pa.nulls(len(batch), f.type)
        for f in schema
    ]
    return pa.record_batch(columns, schema=schema)


def _scan_run(batches: list[pa.RecordBatch]) -> Batches:
    run = _sort_batch(pa.concat_batches(batches), "head", *POSITION_KEY)
    run = run.filter(~_equals_previous_row(run, ["head", *POSITION_KEY]))
    has_same_head = _equals_previous_row(run, ["head"])
    is_whole_match = has_same_head & _equals_previous_row(run, ["fingerprint"])
    is_partial_match = has_same_head & ~is_whole_match
    rows_by_kind = {
        "entry": run.filter(~has_same_head),
        "whole": _align_to_schema(
            _merge_overlapping_spans(run.filter(is_whole_match)), run.schema
        ),
        "partial": run.filter(is_partial_match | np.roll(is_partial_match, -1)),
    }
    for kind, rows in rows_by_kind.items():
        yield rows.append_column("kind", pa.repeat(kind, len(rows)))


def sorted_runs(texts: Batches, window: int, head: int) -> Batches:
    """Yield suffix arrays for a task's texts, as ``SUFFIX_SCHEMA`` batches with a ``kind`` column.

    Repeats within a run are resolved locally, so even a passage shared by every text contributes
    only one entry per run to the shuffle.
    """
    hasher = SpanHasher()
    buffer = []
    buffered_rows = 0
    for batch in texts:
        for suffixes in _sample_suffixes(batch, hasher, window, head):
            buffer.append(suffixes)
            buffered_rows += len(suffixes)
            if buffered_rows >= _SUFFIXES_PER_RUN:
                yield from _scan_run(buffer)
                buffer, buffered_rows = [], 0
    if buffer:
        yield from _scan_run(buffer)


def cut_contexts(texts: Batches) -> Batches:
    """Extract the ``head_hash``, position and ``content`` of each ``wanted`` span in the texts."""
    for chunk in arrays.iter_chunks(texts):
        data, text_offsets = arrays.flatten_binary_array(chunk["content"])
        data = data.tobytes()
        text_indices = np.repeat(
            np.arange(len(chunk)), chunk["wanted"].value_lengths().to_numpy()
        )
        head_hashes, starts, lengths = chunk["wanted"].flatten().flatten()
        data_starts = text_offsets[text_indices] + starts.to_numpy()
        spans = map(
            slice, data_starts.tolist(), (data_starts + lengths.to_numpy()).tolist()
        )
        yield pa.record_batch(
            {
                "head_hash": head_hashes,
                **{name: chunk[name].take(text_indices) for name in TEXT_KEY},
                "start": starts,
                "content": pa.array([data[span] for span in spans], pa.binary()),
            }
        )


def _first_occurrence_mask(windows: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first occurrence of each distinct window."""
    order = np.argsort(windows["fingerprint"], kind="stable")
    is_first = np.empty(len(order), bool)
    is_first[order] = arrays.run_start_mask(
        windows["fingerprint"][order], windows["head_hash"][order]
    )
    return is_first


def _windows_to_spans(windows: np.ndarray, window: int) -> pa.RecordBatch:
    positions = {name: np.ascontiguousarray(windows[name]) for name in POSITION_KEY}
    return _merge_overlapping_spans(
        pa.record_batch({**positions, "length": np.full(len(windows), window)})
    )


def compare_windows(contexts: Batches, window: int, buckets: int) -> Batches:
    """Find repeated spans in contexts that are already sorted by ``head_hash`` and position.

    Contexts are compared one chunk at a time. A chunk's first and last heads may cross a chunk
    boundary, so the first occurrences of their ``windows`` are emitted for ``find_bucket_repeats``.
    The ``bucket`` is derived from each window's own hash, so frequent heads cannot cause skew.
    """
    hasher = SpanHasher()
    for chunk in arrays.iter_chunks(contexts):
        data, context_offsets = arrays.flatten_binary_array(chunk["content"])
        context_indices, offsets = arrays.places(
            arrays.sizes_to_offsets(np.diff(context_offsets) - window + 1)
        )
        hasher.load(data)
        windows = np.empty(len(context_indices), _WINDOW_DTYPE)
        for name in ("head_hash", *POSITION_KEY):
            windows[name] = chunk[name].to_numpy()[context_indices]
        windows["start"] += offsets
        windows["fingerprint"] = hasher.sliding(window).view(np.int64)[
            context_offsets[context_indices] + offsets
        ]
        is_first = _first_occurrence_mask(windows)
        head_hashes = windows["head_hash"]
        spans = _windows_to_spans(windows[~is_first], window)

        boundary_windows = windows[
            is_first
            & ((head_hashes == head_hashes[0]) | (head_hashes == head_hashes[-1]))
        ]
        boundary_windows = boundary_windows[
            np.argsort(boundary_windows["fingerprint"] % buckets)
        ]
        bucket_ids = boundary_windows["fingerprint"] % buckets
        bucket_offsets = arrays.run_offsets(bucket_ids)
        packed = pa.record_batch(
            {
                "bucket": bucket_ids[bucket_offsets[:-1]],
                "windows": arrays.to_binary_array(boundary_windows, bucket_offsets),
            }
        )
        output_schema = pa.unify_schemas([spans.schema, packed.schema])
        yield from (
            _align_to_schema(spans, output_schema),
            _align_to_schema(packed, output_schema),
        )


def find_bucket_repeats(bucket: pa.Table, window: int) -> pa.Table:
    """Return the repeated spans among the windows that ``compare_windows`` assigned to one bucket."""
    windows = arrays.flatten_binary_array(bucket["windows"], _WINDOW_DTYPE)[0]
    windows = windows[np.lexsort([windows[name] for name in reversed(POSITION_KEY)])]
    return pa.Table.from_batches(
        [_windows_to_spans(windows[~_first_occurrence_mask(windows)], window)]
    )
