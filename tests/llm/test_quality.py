"""Tests for quality metrics, quantile sketches and the thresholds derived from them."""

import random
from collections import Counter

import pytest

from tests.comparison import assert_rows
from tests.llm.corpus import documents, generate_text, with_conflicting_columns, words
from veedor.llm import quality, quantile_sketch
from veedor.sources.literals import create_local_dataframe


def brute_force_quality_stats(text):
    text = text or ""
    tokens = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_metrics_match_brute_force(spark):
    rng = random.Random(6)
    phrase = generate_text(8, "eight")
    fragments = ["a ", "a ", "a ", "b\n", "\n", "é😀\xa0 ", "<#> ", "\r\n", "\v"]
    texts = [
        None,
        "",
        " \n \n",
        "a " * 8,
        "a " * 9,
        f"{phrase} x {phrase}",
        generate_text(20_000, 1) * 2,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(150)]
    metrics_df = quality.compute_measures(documents(spark, enumerate(texts)))
    expected = [
        (doc_id, *brute_force_quality_stats(text)) for doc_id, text in enumerate(texts)
    ]
    assert_rows(metrics_df.select("doc_id", *quality.BASE_MEASURES), expected)


def test_merged_sketch_quantiles_are_within_error_bound(spark):
    rng = random.Random(7)
    values = sorted([0.0] * 200 + [rng.lognormvariate(0, 3) for _ in range(801)])
    rows = [(n % 5, value) for n, value in enumerate([*values, None])]
    df = create_local_dataframe(spark, rows, "day int, v double")
    merged_df = quantile_sketch.merge(
        quantile_sketch.build_sketches(df, ["day"], "v"), []
    )
    assert_rows(merged_df, quantile_sketch.build_sketches(df, [], "v").collect())
    actual = quantile_sketch.estimate_quantiles(
        merged_df, [], low=0.1, middle=0.5, top=1.0
    ).first()
    expected = (1001, 0.0, values[500], values[1000])
    assert tuple(actual) == pytest.approx(expected, rel=quantile_sketch.ACCURACY)


def test_applies_thresholds_per_language_and_source(spark):
    def make_table_text(seed):
        return " | ".join(words(150, seed))

    def make_compound_text(seed):
        return " ".join(word * 2 for word in words(200, seed))

    baseline_rows = [(generate_text(30 + n, n), "en", "news") for n in range(300)]
    baseline_rows += [(make_table_text(n), "en", "tables") for n in range(60)]
    baseline_rows += [(make_compound_text(n), "de", None) for n in range(60)]
    cases = [
        (make_table_text("a"), "en", "news", False),
        (make_table_text("a"), "en", "tables", True),
        (make_compound_text("b"), "en", "news", False),
        (make_compound_text("b"), "de", None, True),
        (generate_text(200, "c"), "de", None, False),
        (generate_text(200, "c").upper(), "en", "news", False),
        # Groups with too few documents fall back to per-language or corpus-wide thresholds.
        (make_compound_text("b"), "de", "small", True),
        (make_table_text("a"), "de", "small", False),
        (generate_text(200, "c"), None, None, True),
        (make_table_text("a"), None, None, False),
        # Boundary cases for the base rules: at and just past their thresholds.
        (generate_text(20, "d"), "en", "news", True),
        (generate_text(19, "d"), "en", "news", False),
        (
            f"{generate_text(9, 'e')} {generate_text(42, 'f')} {generate_text(9, 'e')}",
            "en",
            "news",
            True,
        ),
        (
            f"{generate_text(9, 'e')} {generate_text(41, 'f')} {generate_text(9, 'e')}",
            "en",
            "news",
            False,
        ),
        (None, "en", "news", False),
    ]
    rows = [(None, *row, True) for row in baseline_rows] + [
        (n // 2, *row) for n, row in enumerate(cases)
    ]
    rows += rows[-8:]
    schema = "doc_id long, text string, lang string, source string, expected boolean"
    docs = with_conflicting_columns(create_local_dataframe(spark, rows, schema))
    filtered_df = quality.drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert_rows(filtered_df.select(*docs.columns[:5]), [row for row in rows if row[-1]])


@pytest.mark.parametrize("own_words", [0, 3])
def test_heavy_duplication_does_not_skew_source_thresholds(spark, own_words):
    junk_text = "######## ".join(words(200, "junk"))
    rows = [
        (
            n,
            (
                generate_text(200, n)
                if n < 60
                else f"{junk_text} {generate_text(own_words, n)}"
            ),
        )
        for n in range(400)
    ]
    filtered_df = quality.drop_low_quality(documents(spark, rows))
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(60))
