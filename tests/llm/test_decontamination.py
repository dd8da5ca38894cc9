"""Test benchmark overlap detection against a brute-force comparison of all windows."""

import re
from itertools import combinations

import pytest

from tests.comparison import assert_rows
from tests.llm.corpus import documents, generate_text, with_conflicting_columns, words
from veedor.llm import decontamination
from veedor.llm.decontamination import SpacedSeeds
from veedor.sources.literals import create_local_dataframe


def benchmark(spark, items):
    return with_conflicting_columns(
        create_local_dataframe(spark, items, "item_id long, text string"),
        ["doc_id", "row"],
    )


def brute_force_overlaps(rows, items):
    for doc_id, doc_text in rows:
        for item_id, item_text in items:
            doc_words, item_words = (
                re.findall(r"[^\W_]+", (text or "").lower())
                for text in (doc_text, item_text)
            )
            width, item_vocab = min(len(item_words), 13), set(item_words)
            matches = [
                (doc_start, distance)
                for doc_start in range(len(doc_words) - width + 1)
                if sum(
                    word in item_vocab
                    for word in doc_words[doc_start : doc_start + width]
                )
                >= max(width - 2, 6)
                for item_start in range(len(item_words) - width + 1)
                for distance in [
                    sum(
                        map(
                            str.__ne__,
                            doc_words[doc_start : doc_start + width],
                            item_words[item_start:],
                        )
                    )
                ]
                if distance <= (2 if width == 13 else 0)
            ]
            if matches and width >= 7:
                starts, distances = zip(*matches)
                yield doc_id, item_id, min(starts), max(starts) + width - 1, min(
                    distances
                )


def replace_words(passage, positions):
    return " ".join(
        "other" if i in positions else word for i, word in enumerate(passage)
    )


@pytest.mark.parametrize("crowded", [0, 1, decontamination._CROWDED])
def test_matches_all_windows_with_two_substitutions_but_none_with_three(
    spark, monkeypatch, crowded
):
    monkeypatch.setattr(decontamination, "_CROWDED", crowded)
    item_words = words(200, "item")
    short_words = words(9, "short")
    tiny_text = generate_text(4, "tiny")
    items = [
        (1, " ".join(item_words)),
        (2, " ".join(short_words)),
        (3, tiny_text),
        (4, None),
        (5, ""),
    ]
    items.append((None, " ".join(item_words[:20])))
    patterns = [*combinations(range(13), 2), *list(combinations(range(13), 3))[::9]]
    texts = [
        f"{generate_text(n, n)} {replace_words(item_words[n : n + 13], positions)} {generate_text(n % 3, -n)}"
        for n, positions in enumerate(patterns)
    ]
    texts += [
        None,
        "",
        tiny_text,
        " ".join(short_words),
        replace_words(short_words, [8]),
        " ".join(item_words[:12]),
    ]
    texts += [
        " ".join(item_words[12:24]),
        "“" + ",\n".join(item_words[50:70]).upper() + "”",
    ]
    texts += [
        f"{generate_text(30_000, 'long')} {replace_words(item_words, range(0, 200, 7))}"
    ]
    rows = list(enumerate(texts))
    expected = list(brute_force_overlaps(rows, items))
    assert {row[0] for row in expected if row[0] < len(patterns)} == set(range(78))
    overlaps_df = decontamination.find_overlaps(
        documents(spark, rows * 2), benchmark(spark, items * 2)
    )
    assert_rows(overlaps_df.drop("text_hash"), expected)


def test_common_phrase_does_not_cause_join_explosion(spark, monkeypatch):
    phrase = generate_text(9, "phrase")
    candidate_counts = []
    original_verify = decontamination._verified

    def count_and_verify(candidates_df, seeds):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, seeds)

    monkeypatch.setattr(decontamination, "_verified", count_and_verify)
    items = [(n, f"{phrase} {generate_text(2 + n % 9, n)}") for n in range(300)]
    texts = [
        f"{generate_text(n % 5, -n)} {phrase} {generate_text(n % 7, ('own', n))}"
        for n in range(60)
    ]
    texts += [f"{generate_text(3, 'lead')} {items[n][1]}" for n in (0, 1, 2, 8)]
    texts += [
        replace_words(items[7][1].split(), positions)
        for positions in ([1, 11], [9, 10], [9, 10, 11])
    ]
    rows = list(enumerate(texts))
    overlaps_df = decontamination.find_overlaps(
        documents(spark, rows), benchmark(spark, items)
    )
    expected = list(brute_force_overlaps(rows, items))
    assert {row[0] for row in expected} == set(range(60, 66))
    assert_rows(overlaps_df.drop("text_hash"), expected)
    assert candidate_counts[0] < len(rows)


def test_flags_and_drops_rows_by_text_with_duplicate_or_null_ids(spark):
    leaked_text = generate_text(13, "leak")
    clean_text = generate_text(40, "clean")
    docs = documents(
        spark, [(1, leaked_text), (1, clean_text), (None, leaked_text), (None, None)]
    )
    benchmark_df = benchmark(spark, [(1, leaked_text)])
    flagged_rows = [(n, True, 1, 0, 12, 0) for n in (1, None)]
    unflagged_rows = [(n, False, 0, None, None, None) for n in (1, None)]
    assert_rows(
        decontamination.flag_contaminated(docs, benchmark_df),
        flagged_rows + unflagged_rows,
    )
    clean_df = decontamination.drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns
    assert_rows(clean_df.select("doc_id", "text"), [(1, clean_text), (None, None)])


def test_empty_benchmark_drops_no_documents(spark):
    docs = documents(spark, [(1, generate_text(40, 1))])
    assert decontamination.drop_contaminated(docs, benchmark(spark, [])).count() == 1


def test_rejects_seed_masks_that_can_miss_overlaps():
    with pytest.raises(ValueError, match="miss substitutions"):
        SpacedSeeds(masks=("######",))
