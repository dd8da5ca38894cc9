"""Tests for the invariants of sharding with rendezvous hashing."""

from collections import Counter, defaultdict

import pytest

from tests.comparison import assert_rows
from tests.llm.corpus import documents, with_conflicting_columns
from veedor.llm import sharding


@pytest.fixture
def records(spark):
    return spark.range(20_000).toDF("doc_id")


def test_shard_sizes_are_proportional_to_weights(records):
    shard_expr = sharding.rendezvous_shard("doc_id", {0: 1, 5: 3, 9: 4})
    shard_sizes = Counter(row[0] for row in records.selectExpr(shard_expr).collect())
    assert shard_sizes == pytest.approx({0: 2500, 5: 7500, 9: 10_000}, rel=0.06)


def test_adding_shard_moves_only_its_share_of_records(records):
    moves = sharding.shard_moves(records, 8, 9).collect()
    assert {move.new_shard for move in moves} == {8}
    assert len(moves) == pytest.approx(20_000 / 9, rel=0.08)


def test_removing_shard_moves_only_its_records(records):
    moves = sharding.shard_moves(records, 3, {0: 1, 2: 1}).collect()
    assert {(move.old_shard, move.new_shard) for move in moves} == {(1, 0), (1, 2)}


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    rows = [(n, "text") for n in range(300)]
    rows += [(7, "text"), (7, None), (None, ""), (None, "x" * 10**6)]
    docs = with_conflicting_columns(
        documents(spark, rows), ["shard", "slot", "block", "position"]
    )
    sharded_df = sharding.assign_shards(docs, 4)
    assert sharded_df.columns == docs.columns
    assignments = sharded_df.select("doc_id", "text", "shard", "slot").collect()
    slots_by_shard = defaultdict(list)
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len(assignments) == len(rows)
    assert len({(row.doc_id, row.shard) for row in assignments}) == 301
    repartitioned_df = sharding.assign_shards(docs.repartition(5), 4)
    assert_rows(repartitioned_df.select("doc_id", "text", "shard", "slot"), assignments)


def test_writes_one_partition_directory_per_shard(spark, records, tmp_path):
    sharding.write_shards(records, str(tmp_path / "out"), 2)
    assert {path.name for path in tmp_path.glob("out/shard=*")} == {
        "shard=0",
        "shard=1",
    }
    assert spark.read.parquet(str(tmp_path / "out")).count() == 20_000


def test_accepts_empty_input_but_rejects_invalid_shard_config(spark):
    assert_rows(sharding.assign_shards(documents(spark, []), 8), [])
    for shards in (0, {0: 1, 1: 0}):
        with pytest.raises(ValueError, match="positive weight"):
            sharding.rendezvous_shard("doc_id", shards)
