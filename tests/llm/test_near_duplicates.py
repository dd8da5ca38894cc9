"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from tests.comparison import assert_rows
from tests.llm.corpus import documents, generate_text, words
from veedor.llm import shingles
from veedor.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)


def shingle_set(text):
    tokens = (text or "").encode().lower().split()
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def brute_force_near_duplicates(rows):
    shingles_by_id = {doc_id: shingle_set(text) for doc_id, text in rows}
    clusters = {doc_id: {doc_id} for doc_id in shingles_by_id}
    for (id_a, shingles_a), (id_b, shingles_b) in combinations(
        shingles_by_id.items(), 2
    ):
        overlap = len(shingles_a & shingles_b)
        if overlap and 100 * overlap >= 75 * (
            len(shingles_a) + len(shingles_b) - overlap
        ):
            merged = clusters[id_a] | clusters[id_b]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (n, len(shingles_by_id[n]), min(clusters[n]), n == min(clusters[n]))
        for n, _ in rows
    ]


def edited(base_words, num_edits, rng):
    edited_words = list(base_words)
    for position in rng.sample(range(len(base_words)), num_edits):
        edited_words[position] = f"x{rng.randrange(3)}"
    return " ".join(edited_words)


def test_clusters_match_brute_force(spark):
    rng = random.Random(4)
    word_stream = words(700, "stream")
    long_words = words(20_000, "long")
    boundary_words = words(200, "edge")
    template = generate_text(70, "template")
    texts = [
        *(None, None, "", " \n", "One two", "one\tTWO", "one two three", "É", "é"),
        # One pair exactly at the Jaccard similarity threshold, and one just below it.
        *(" ".join(boundary_words[:size]) for size in (64, 49)),
        *(" ".join(boundary_words[100 : 100 + size]) for size in (65, 49)),
        *(" ".join(word_stream[start : start + 120]) for start in range(0, 560, 14)),
        *(edited(words(90, "base"), rng.randint(1, 4), rng) for _ in range(160)),
        *(f"{template} {generate_text(rng.randint(8, 40), n)}" for n in range(120)),
        *(edited(long_words, num_edits, rng) for num_edits in (0, 300, 1500)),
        *(generate_text(50, n % 30) for n in range(60)),
    ]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    rows += rows[:5]
    assert_rows(
        group_near_duplicates(documents(spark, rows)), brute_force_near_duplicates(rows)
    )


def test_keeps_one_row_per_cluster_with_duplicate_or_null_ids(spark):
    text_a, text_b, text_c = (generate_text(80, seed) for seed in "abc")
    rows = [
        (2, text_a),
        (2, text_a),
        (3, f"{text_a} more"),
        (None, text_a),
        (None, text_b),
        (None, text_b),
    ]
    docs = documents(spark, [*rows, (2, text_c), (7, None), (8, None)])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [(2, text_a), (2, text_c), (None, text_b), (7, None), (8, None)]
    assert_rows(deduped_df.select("doc_id", "text"), expected)


def test_similarity_estimate_uses_only_union_sketch(spark):
    similarity_expr = shingles.estimated_similarity(
        "array(1, 2, 4, 9)", "array(2, 3, 4, 9)", 4
    )
    assert spark.range(1).selectExpr(similarity_expr).first()[0] == 0.5


def test_rejects_sketch_size_too_small_for_filtering():
    assert 0.45 < SimilarityConfig().lowest_estimate < 0.55
    with pytest.raises(ValueError, match="too small"):
        SimilarityConfig(sketch_size=8)
