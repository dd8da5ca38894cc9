"""NumPy and Arrow helpers for vectorized processing within a Spark task.

Variable-length sequences, such as texts, are stored as one flat array plus ``offsets``, which holds
the start of each sequence followed by the end of the last.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

Batches = Iterator[pa.RecordBatch]

CHUNK_BYTES = 2 << 20

# Translation table that maps non-alphanumeric ASCII bytes to spaces.
PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def places(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's parent sequence index and its position within that sequence."""
    parent_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    return parent_indices, np.arange(offsets[-1]) - offsets[parent_indices]


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array, reinterpreting uint64 hashes as Spark's signed longs."""
    signed = values.view(np.int64) if values.dtype == np.uint64 else values
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), signed)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each sequence into a binary value, avoiding Spark's per-element overhead."""
    values = np.ascontiguousarray(values)
    element_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [
        None,
        pa.py_buffer(offsets * element_bytes),
        pa.py_buffer(values.ravel().view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_binary_array(
    blobs: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, ...]:
    """Return the flat values and offsets of a binary column, which must not contain nulls."""
    if isinstance(blobs, pa.ChunkedArray):
        blobs = blobs.combine_chunks()
    blobs = blobs.cast(pa.large_binary())
    _, offsets_buffer, data = blobs.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(blobs) + 1, 8 * blobs.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Batches:
    """Yield slices of whole rows with about ``chunk_bytes`` of ``content`` to limit task memory."""
    for batch in batches:
        starts = sizes_to_offsets(pc.binary_length(batch["content"]).to_numpy())[:-1]
        chunk_offsets = run_offsets(starts // chunk_bytes)
        for start, end in zip(chunk_offsets, chunk_offsets[1:]):
            yield batch.slice(start, end - start)


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_words(
    data: bytes | np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize texts and return their 64-bit word hashes and per-text offsets.

    Splits on ASCII whitespace and lowercases only A-Z. Each distinct word is hashed once.
    """
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    texts = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.large_binary())
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    nonempty_indices = np.flatnonzero(pc.binary_length(words).to_numpy())
    word_offsets = np.searchsorted(nonempty_indices, word_lists.offsets.to_numpy())
    return hashes[encoded.indices.to_numpy()[nonempty_indices]], word_offsets


def hash_skipgrams(word_hashes: np.ndarray, mask_offsets: Sequence[int]) -> np.ndarray:
    """Hash the skip-gram defined by the ascending ``mask_offsets`` at every start where it fits."""
    num_skipgrams = max(len(word_hashes) - mask_offsets[-1], 0)
    weights = mixed(np.array(mask_offsets, np.uint64) + np.uint64(1)) | np.uint64(1)
    weighted_sum = np.zeros(num_skipgrams, np.uint64)
    for offset, weight in zip(mask_offsets, weights):
        weighted_sum += word_hashes[offset : offset + num_skipgrams] * weight
    return mixed(weighted_sum)
