"""Test tokenization and packing against the reference tokenizer applied to whole texts."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.comparison import assert_rows
from tests.llm.corpus import documents, generate_text
from veedor.llm import packing
from veedor.llm.queries import tokenizer_path
from veedor.llm.tokenizing import Vocabulary


def encode_texts(texts, path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer_on_edge_cases(file):
    rng = random.Random(5)
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    fragments = [
        *"   \n\t\r\x1c\x85\xa0\u2003\u3000\0'.é©—世😀1",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(6000)]
    texts += [
        "a" * 3000,
        " " * 500,
        "".join(f"a{chr(code)}'s " for code in range(1, 0xD800, 7)),
    ]
    texts.append("a flood" + " " * 1_200_000 + "of blanks")
    token_ids, offsets = Vocabulary(path).encode(pa.array(["skipped", *texts]).slice(1))
    assert [
        part.tolist() for part in np.split(token_ids, offsets[1:-1])
    ] == encode_texts(texts, path)


def test_splits_lengths_into_powers_of_two():
    doc_indices, lengths = packing.split_into_powers_of_two(np.array([1, 8, 23]), 8)
    assert list(zip(doc_indices, lengths)) == [
        (0, 1),
        (1, 8),
        (2, 8),
        (2, 8),
        (2, 4),
        (2, 2),
        (2, 1),
    ]


def test_packed_sequences_reconstruct_document_token_ids(spark):
    texts = {
        1: None,
        2: "",
        None: "no id",
        4: " a" * 2047,
        5: " a" * 2048,
        6: generate_text(30_000, 6),
    }
    texts |= {n: generate_text(n, n) for n in range(10, 60)}
    rows = packing.pack(documents(spark, texts.items()), tokenizer_path(), 1).collect()
    tokens_by_doc = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.start):
        assert (row.start, row.offset) == (len(tokens_by_doc[row.doc_id]), 0)
        assert row.length == 2**row.bucket == len(row.ids) // 4 <= 2048
        tokens_by_doc[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    expected = encode_texts(texts.values(), tokenizer_path())
    assert tokens_by_doc == {
        doc_id: [*token_ids, 1] for doc_id, token_ids in zip(texts, expected)
    }
    assert all(row.doc_tokens == len(tokens_by_doc[row.doc_id]) for row in rows)

    rows.sort(key=lambda row: row.sequence_id)
    assert [row.sequence_id for row in rows] == list(range(len(rows)))
    assert [row.length for row in rows] == sorted(row.length for row in rows)
    reordered_df = documents(spark, reversed(texts.items()), partitions=1)
    assert_rows(packing.pack(reordered_df, tokenizer_path(), 1), rows)


def test_duplicate_rows_get_distinct_sequences_in_batches_of_equal_token_count(spark):
    chunks_df = packing.decompose(
        documents(spark, [(1, " a" * 5)] * 8), tokenizer_path(), 1, 4
    )
    rows = packing.assign_length_buckets(chunks_df, batch_tokens=16).collect()
    assert Counter((row.length, row.batch) for row in rows) == {
        (2, 0): 8,
        (4, 0): 4,
        (4, 1): 4,
    }
    assert len({row.sequence_id for row in rows}) == 16


def test_max_sequence_length_must_be_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        packing.decompose(documents(spark, []), tokenizer_path(), 1, 1000)
