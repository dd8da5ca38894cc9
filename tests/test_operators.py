"""Test generic DataFrame operators against brute-force results, and their plans under data skew."""

import random
from datetime import date, timedelta

import numpy as np
import pytest

from tests.comparison import assert_rows
from veedor.operators.as_of import with_prior_event_aggregates
from veedor.operators.joins import lookup_join, mark_present, full_outer_join_all
from veedor.operators.ordering import (
    exact_percentiles,
    top_n_per_group,
    rank_descending,
)
from veedor.operators.rows import derive, distinct_by_content
from veedor.operators.staging import staging
from veedor.session import apply_job_settings, run_concurrently
from veedor.sources import files
from veedor.sources.literals import create_local_dataframe


def _final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def test_deduplication_distinguishes_nulls_empty_strings_and_column_boundaries(spark):
    rows = [
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("a", ""),
        ("a", "b"),
        ("ab", ""),
        (None, None),
    ]
    df = create_local_dataframe(spark, rows * 2, "x STRING, y STRING").selectExpr(
        "*", "1 AS kept"
    )
    assert_rows(distinct_by_content(df, ["x", "y"], ["kept"]), [(1,)] * len(rows))


def test_derived_expression_is_not_inlined_into_filters(spark, capsys):
    parsed = derive(spark.range(9), text="regexp_replace(string(id), '1', '')")
    assert (
        _final_plan(parsed.filter("text > '3' OR text = ''"), capsys).count(
            "regexp_replace"
        )
        == 1
    )


def test_percentiles_are_exact(spark):
    rng = random.Random(1)
    groups = {
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-9, 20) for _ in range(700)],
        "narrow": [1000 + rng.random() for _ in range(71)],
        "tied": [float(rng.randint(-1, 2)) for _ in range(200)],
        None: [10.0, 70.0, 300.0],
        "alone": [0.1],
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    df = create_local_dataframe(spark, [*rows, ("empty", None)], "g STRING, x DOUBLE")
    assert_rows(
        exact_percentiles(df, ["g"], "x", least=0, low=0.05, high=0.9, most=1),
        [
            (g, len(xs), *np.quantile(xs, [0, 0.05, 0.9, 1]).tolist())
            for g, xs in groups.items()
        ],
    )


@pytest.mark.parametrize("count", [3, 1200])
def test_top_n_per_group(spark, count):
    df = spark.range(3000).selectExpr("id", "id < 2 AS g")
    assert_rows(
        top_n_per_group(df, ["g"], "id DESC", count, "place"),
        [(1, True, 1), (0, True, 2)]
        + [(3000 - n, False, n) for n in range(1, count + 1)],
    )


def test_ties_share_rank_and_nulls_are_unranked(spark):
    expected = [
        (None, 9, 1),
        (None, 9, 1),
        (None, 2, 3),
        (None, None, None),
        ("b", 1, 1),
    ]
    df = create_local_dataframe(spark, [row[:2] for row in expected], "g STRING, x INT")
    assert_rows(rank_descending(df, ["g"], ["x"], "place"), expected)


def test_null_keys_match_in_full_outer_join_but_not_in_mark_present(spark):
    left = create_local_dataframe(spark, [(None, 1), ("a", 2)], "k STRING, x INT")
    right = create_local_dataframe(spark, [(None, 3), ("b", 4)], "k STRING, y INT")
    assert_rows(
        full_outer_join_all([left, right], ["k"]),
        [(None, 1, 3), ("a", 2, None), ("b", None, 4)],
    )
    lookup_keys = left.union(left).select("k")
    assert_rows(
        mark_present(left, lookup_keys, "seen"), [(None, 1, False), ("a", 2, True)]
    )


def test_prior_event_aggregates_exclude_same_day_events(spark):
    rng = random.Random(2)
    key_dates = [
        (key, date(2024, 1, 1) + timedelta(n)) for key in "abc" for n in range(20)
    ]
    events = [
        (*key_date, rng.randint(1, 9)) for key_date in rng.sample(key_dates[:40], 15)
    ]
    query_rows = rng.choices(key_dates, k=120)
    result = with_prior_event_aggregates(
        create_local_dataframe(spark, query_rows, "k STRING, day DATE"),
        create_local_dataframe(spark, events, "k STRING, event_day DATE, x INT"),
        ["k"],
        "day",
        so_far="sum(x)",
    )
    sums = [
        sum(x for k, d, x in events if k == key and d < day) or None
        for key, day in query_rows
    ]
    assert_rows(
        result, [(*row, total) for row, total in zip(query_rows, sums, strict=True)]
    )


def test_lookup_join_splits_skewed_partition_when_broadcast_is_disabled(spark, capsys):
    session = apply_job_settings(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    df = session.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS k", "xxhash64(id) AS x"
    )
    joined = (
        lookup_join(df, df.groupBy("k").count(), "k").groupBy("k").max("x", "count")
    )
    assert "skew=true" in _final_plan(joined.groupBy().max(), capsys)


def test_staged_files_are_removed_after_failure(spark):
    with pytest.raises(ZeroDivisionError), staging() as stage:
        staged_files = stage(spark.range(3)).inputFiles()
        assert files.glob_paths(spark, staged_files[0])
        raise ZeroDivisionError
    assert not files.glob_paths(spark, staged_files[0])


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(5).count) == [2, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)


def test_job_settings_do_not_override_caller_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    apply_job_settings(session)
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "false"
