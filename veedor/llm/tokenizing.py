"""Encode text columns as token ids using a ``tokenizers`` file."""

import json
from collections.abc import Callable
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from veedor.llm.arrays import to_binary_array, sizes_to_offsets, flatten_binary_array

# The regex that byte-level BPE uses to split text before applying merges.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Possible first bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"

_WORDS_PER_BATCH = 20_000

# Longer words, such as long runs of whitespace, can overflow the stack in tiktoken's pre-tokenizer.
_MAX_FAST_PATH_WORD_LENGTH = 10_000


def _byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping used by byte-level vocabularies.

    Printable bytes represent themselves; the rest use code points starting at U+0100.
    """
    printable = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]
    non_printable = [byte for byte in range(0x100) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + index): byte for index, byte in enumerate(non_printable)
    }


def _merge_ranks(tokenizer_json: str) -> dict[bytes, int] | None:
    """Return the vocabulary as merge ranks, or None if merging by rank could give different ids.

    The ids match for standard byte-level BPE when they follow the merge order and every token's
    own text encodes to that single token.
    """
    spec = json.loads(tokenizer_json)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    is_standard_bpe = (
        model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and spec["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(token["special"] for token in spec["added_tokens"])
    )
    if not is_standard_bpe:
        return None
    alphabet, vocab = _byte_alphabet(), model["vocab"]
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokenize = Tokenizer.from_str(tokenizer_json).model.tokenize
    if merged != sorted(merged, key=vocab.get) or any(
        len(tokenize(token)) > 1 for token in merged
    ):
        return None
    if not alphabet.keys() <= vocab.keys():
        return None
    return {
        bytes(map(alphabet.get, token)): vocab[token] for token in [*alphabet, *merged]
    }


def _word_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of each space that precedes a word.

    Splitting at these offsets is safe because byte-level BPE never merges across them.
    """
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    can_start_word = np.ones(256, bool)
    can_start_word[list(_WHITESPACE_LEAD_BYTES)] = False
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[can_start_word[data[spaces + 1]]]] = True
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _encode_in_batches(
    encode: Callable[[str], list[int]], blobs: pa.Array, batch_size: int
) -> pa.Array:
    list_type = pa.large_list(pa.uint32())
    encoded_batches = [pa.array([], list_type)]
    for start in range(0, len(blobs), batch_size):
        batch = blobs.slice(start, batch_size).to_numpy(zero_copy_only=False)
        encoded_batches.append(
            pa.array(
                [encode(blob.decode(errors="replace")) for blob in batch], list_type
            )
        )
    return pa.concat_arrays(encoded_batches)


class Vocabulary:
    """A tokenizer that is loaded once on the driver and serialized with the tasks.

    Special-token strings are encoded as ordinary text, so a document cannot inject special tokens.
    Byte-level BPE runs once per distinct word in a column using ``tiktoken``, with identical ids.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._ranks = _merge_ranks(self._definition)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a column of UTF-8 texts, returning the flattened token ids and per-text offsets."""
        if self._ranks is None:
            ids = _encode_in_batches(
                self._plain_encoder(), texts.cast(pa.large_binary()), 1
            )
            return ids.flatten().to_numpy(), sizes_to_offsets(
                ids.value_lengths().to_numpy()
            )
        data, text_offsets = flatten_binary_array(texts)
        word_offsets = _word_bounds(data, text_offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids = _encode_in_batches(
            self._word_encoder(), words.dictionary, _WORDS_PER_BATCH
        ).take(words.indices)
        id_offsets = sizes_to_offsets(ids.value_lengths().to_numpy())
        return (
            ids.flatten().to_numpy(),
            id_offsets[np.searchsorted(word_offsets, text_offsets)],
        )

    def _plain_encoder(self) -> Callable[[str], list[int]]:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids

    def _word_encoder(self) -> Callable[[str], list[int]]:
        get_fallback = cache(self._plain_encoder)
        encode_fast = tiktoken.Encoding(
            "ranks",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        ).encode_ordinary
        return lambda word: (
            encode_fast(word)
            if len(word) <= _MAX_FAST_PATH_WORD_LENGTH
            else get_fallback()(word)
        )
