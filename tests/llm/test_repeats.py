"""Test repeated passage removal against a brute-force sliding-window search."""

import random

import pytest

from tests.comparison import assert_rows, assert_same_rows
from tests.llm.corpus import documents, generate_text
from veedor.llm import repeats
from veedor.llm.suffix_index import SuffixIndex
from veedor.llm.suffix_sampling import SUFFIX_SCHEMA


def brute_force_remove_repeats(rows, window):
    """Return (ID, byte count, removed spans, remainder) per row; earlier rows take precedence."""
    seen, results = set(), []
    for doc_id, text in rows:
        content = (text or "").encode()
        removal_mask = bytearray(len(content))
        for start in range(len(content) - window + 1):
            if (substring := content[start : start + window]) in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(substring)
        boundaries = [
            i
            for i, (a, b) in enumerate(zip(b"\0" + removal_mask, removal_mask + b"\0"))
            if a != b
        ]
        spans = [
            (start, end - start)
            for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        remainder = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        results.append((doc_id, len(content), spans, remainder))
    return results


def cut(docs, spans_df):
    rows = repeats.cut_spans(docs, spans_df).collect()
    return [
        (r.doc_id, r.n_bytes, list(map(tuple, r.removed)), bytes(r.remainder))
        for r in rows
    ]


def test_removes_exactly_the_bytes_in_previously_seen_windows(spark):
    # Disable partition coalescing so that contexts sharing a prefix are compared across tasks.
    spark = spark.newSession()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    passage = generate_text(60, "passage")
    line = generate_text(14, "line")[:80]
    long_text = generate_text(30_000, "long")
    letters = "".join(random.Random(1).choices("abcdefgh", k=100))
    texts = [
        *(None, "", "short", "short"),
        *(
            f"<{letters}>",
            f"[{letters}]",
            f"({letters[:99]})",
            letters[:60],
            letters[60:],
        ),
        *(
            "a" * 5000,
            "ab" * 400,
            "é" * 70,
            "\0" * 150,
            f"{passage} and again {passage}",
        ),
        *(
            long_text,
            long_text[5000:90_000] + "#" + long_text[90_001:150_000],
            long_text,
        ),
        *(
            f"{generate_text(n % 9, n)} {passage[n % 50 :]} {generate_text(n % 7, -n)}"
            for n in range(150)
        ),
        *(
            f"{generate_text(3, n % 5)} {line} {generate_text(3, n % 11)}{n}"
            for n in range(200)
        ),
    ]
    rows = list(enumerate(texts, -3))
    input_rows = random.Random(2).sample(rows, len(rows)) + [
        rows[4],
        rows[5],
        (None, passage),
    ]
    docs = documents(spark, input_rows)
    expected = brute_force_remove_repeats(rows, 100)
    expected += [
        expected[4],
        expected[5],
        *brute_force_remove_repeats([(None, passage)], 100),
    ]
    assert_same_rows(cut(docs, repeats.find_repeats(docs, batches=3)), expected)


def test_reopened_index_merges_levels_and_reports_repeats_only_in_new_batch(
    spark, tmp_path
):
    rng = random.Random(3)
    rows = [(n, "".join(rng.choices("ab", k=rng.randint(0, 90)))) for n in range(100)]
    level_sizes = []
    for start in range(0, 100, 20):
        index = SuffixIndex(spark, tmp_path, min_length=13, buckets=2)
        batch_id = index.add(documents(spark, rows[start : start + 20], partitions=2))
        level_sizes.append(index.level_sizes)
    assert level_sizes == [[1], [1, 1], [2, 1], [2, 1, 1], [4, 1]]
    assert [
        len(list(level.glob("*.parquet"))) for level in tmp_path.glob("level-*")
    ] == [2, 2]

    spans_df = index.repeated_spans(documents(spark, rows), first_batch=batch_id)
    assert spans_df.filter("doc_id < 80").isEmpty()
    assert_same_rows(
        cut(documents(spark, rows[80:]), spans_df),
        brute_force_remove_repeats(rows, 13)[80:],
    )
    with pytest.raises(ValueError, match="greater than 99"):
        index.add(documents(spark, rows[99:]))
    (tmp_path / "manifest-000005.json").write_text('{"cut off')
    assert SuffixIndex(spark, tmp_path, min_length=13).level_sizes == [4, 1]
    with pytest.raises(ValueError, match="13 bytes"):
        SuffixIndex(spark, tmp_path, min_length=100)


def test_merge_scan_shuffles_only_new_batch(spark, tmp_path, capsys):
    entries_df = spark.read.schema(SUFFIX_SCHEMA).parquet(str(tmp_path))
    SuffixIndex(spark, tmp_path).merge_scan(
        entries_df, ["one", "two"], after=5
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_trimming_preserves_columns_and_utf8_boundaries(spark):
    shared_text = generate_text(30, "shared")
    same_id_text = generate_text(30, "twin")
    rows = [
        (1, f"é{shared_text}é"),
        (2, f"©{shared_text}è!"),
        (3, shared_text),
        (4, None),
        (5, ""),
    ]
    docs = documents(spark, [*rows, (6, f"{same_id_text}1"), (6, f"{same_id_text}2")])
    trimmed_df = repeats.drop_spans(docs, repeats.find_repeats(docs, batches=1))
    assert trimmed_df.columns == docs.columns
    remaining_rows = [(row.doc_id, row.text) for row in trimmed_df.collect()]
    assert_same_rows(
        [row for row in remaining_rows if row[0] < 6], [rows[0], (2, "!"), *rows[3:]]
    )
    assert sorted(len(text) for doc_id, text in remaining_rows if doc_id == 6) == [
        1,
        len(same_id_text) + 1,
    ]


def test_handles_empty_index_levels_from_batches_of_short_texts(spark):
    rows = list(enumerate([None, "", "a", "b", *[generate_text(30, "twice")] * 2]))
    docs = documents(spark, rows)
    assert_same_rows(
        cut(docs, repeats.find_repeats(docs, batches=3)),
        brute_force_remove_repeats(rows, 100),
    )


def test_empty_input_has_no_repeats(spark):
    docs = documents(spark, [])
    assert_rows(repeats.cut_spans(docs, repeats.find_repeats(docs)), [])
