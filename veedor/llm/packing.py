"""Build training sequences by power-of-two decomposition (Pouransari et al. 2024).

Each document's tokens are split into as many max-length sequences as fit, and the remainder is
split by the binary representation of its length. Each piece is a separate sequence, and sequences
are bucketed by length. Sequences never cross documents or need padding, and no tokens are dropped.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from veedor.functions.expressions import named_columns
from veedor.llm.arrays import Batches, to_binary_array, sizes_to_offsets, iter_chunks
from veedor.llm.frames import ROW_KEY, TEXT_BYTES, workspace
from veedor.llm.numbering import add_row_numbers
from veedor.llm.tokenizing import Vocabulary
from veedor.operators.staging import materialize

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"

# Tokenise in large chunks, which have a higher proportion of duplicate words.
_CHUNK_BYTES = 16 << 20


def split_into_powers_of_two(
    doc_sizes: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of each piece, longest first within each document."""
    lengths = max_length >> np.arange(max_length.bit_length())
    counts = doc_sizes[:, None] // lengths
    counts[:, 1:] %= 2
    doc_indices = np.repeat(np.arange(len(doc_sizes)), counts.sum(axis=1))
    return doc_indices, np.repeat(np.tile(lengths, len(doc_sizes)), counts.ravel())


def decompose(
    docs: DataFrame, tokenizer_path: str, eos_token_id: int, max_length: int = 2048
) -> DataFrame:
    """Tokenise each document and split it into pieces with power-of-two lengths.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian uint32).
    ``eos_token_id`` is appended to every document, so a null or empty text yields one single-token
    piece. Rows are processed independently, including duplicates and rows with a null id.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(
            f"the longest sequence must be a power of two, not {max_length}"
        )
    vocabulary = Vocabulary(tokenizer_path)

    def tokenize_and_split(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            token_ids, doc_offsets = vocabulary.encode(chunk["content"])
            token_ids = np.insert(token_ids, doc_offsets[1:], eos_token_id)
            doc_sizes = np.diff(doc_offsets) + 1
            doc_indices, lengths = split_into_powers_of_two(doc_sizes, max_length)
            piece_offsets = sizes_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "start": piece_offsets[:-1]
                    - sizes_to_offsets(doc_sizes)[doc_indices],
                    "length": lengths,
                    "doc_tokens": doc_sizes[doc_indices],
                    "ids": to_binary_array(
                        token_ids.astype("<u4", copy=False), piece_offsets
                    ),
                }
            )

    texts = docs.select(*named_columns(doc_id=ROW_KEY["doc_id"], content=TEXT_BYTES))
    return texts.mapInArrow(tokenize_and_split, _PIECES_SCHEMA)


def assign_length_buckets(pieces: DataFrame, batch_tokens: int = 1 << 20) -> DataFrame:
    """Assign each piece to its own sequence, bucketed by length; ``pieces`` is evaluated once.

    Adds ``sequence_id`` (contiguous from 0 across buckets, in pseudorandom order within each),
    ``offset`` (the piece's offset in its sequence, always 0), ``bucket`` (log2 of the length) and
    ``batch``, which splits each bucket into training batches of ``batch_tokens`` tokens.
    """
    with workspace(pieces.sparkSession):
        materialized_df = materialize(pieces)
    bucketed_df = materialized_df.select(
        "*", *named_columns(bucket="bit_count(length - 1)", draw="xxhash64(*)")
    )
    sequence_columns = named_columns(
        sequence_id="ordinal",
        offset="0L",
        bucket="bucket",
        batch=f"position * length DIV {batch_tokens}",
    )
    return add_row_numbers(bucketed_df, "bucket", "draw").select(
        *pieces.columns, *sequence_columns
    )


def pack(
    docs: DataFrame, tokenizer_path: str, eos_token_id: int, max_length: int = 2048
) -> DataFrame:
    """Build training sequences with the columns of ``decompose`` and ``assign_length_buckets``."""
    return assign_length_buckets(
        decompose(docs, tokenizer_path, eos_token_id, max_length)
    )
