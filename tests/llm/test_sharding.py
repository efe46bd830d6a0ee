from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from geovalue.llm.sharding import (
    assign_shards,
    plan_shard_moves,
    shard_for_key,
    write_shards,
)
from tests.llm.support import documents, make_df, with_clashing_columns
from tests.support.plans import executed_plan


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    shards_df = spark.range(40_000).select(
        shard_for_key("id", {3: 1, 5: 3, 8: 0, 9: 4}).alias("shard")
    )
    counts = dict(shards_df.groupBy("shard").count().collect())
    assert counts == pytest.approx({3: 5000, 5: 15_000, 9: 20_000}, rel=0.05)


@pytest.mark.parametrize(
    "after, column, shard, share",
    [
        (5, "to_shard", 4, 1 / 5),
        ({0: 1, 2: 1, 3: 1}, "from_shard", 1, 1 / 4),
        ({0: 1, 1: 1, 2: 3, 3: 1}, "to_shard", 2, 1 / 4),
    ],
)
def test_resharding_only_moves_records_to_or_from_changed_shard(
    spark, after, column, shard, share
):
    moves = plan_shard_moves(spark.range(20_000), "id", 4, after).collect()
    assert Counter(row[column] for row in moves) == pytest.approx(
        {shard: share * 20_000}, rel=0.06
    )


def test_slots_are_independent_of_partitioning_and_block_bits(spark):
    baseline_df = assign_shards(spark.range(3000), "id", 7, block_bits=2)
    repartitioned_df = assign_shards(spark.range(3000).repartition(5), "id", 7)
    assert sorted(baseline_df.collect()) == sorted(repartitioned_df.collect())
    assert_contiguous_slots(baseline_df.collect())
    assert "Python" not in executed_plan(
        baseline_df
    ) and "SinglePartition" not in executed_plan(baseline_df)


def test_null_duplicate_and_hot_keys_each_map_to_one_shard(spark):
    rows = [
        (None, "a"),
        (None, None),
        (2, "same"),
        (2, "same"),
        *((1, str(n)) for n in range(90)),
    ]
    input_df = with_clashing_columns(
        make_df(spark, rows), "Shard", "slot", "position", "block"
    )
    assigned_df = assign_shards(input_df, "doc_id", 16, identity=["text"])
    passthrough_columns = ["doc_id", "text", "position", "block", "odd.name `x"]
    assert assigned_df.columns == [*passthrough_columns, "shard", "slot"]
    assert Counter((row.doc_id, row.text) for row in assigned_df.collect()) == Counter(
        rows
    )
    assert assigned_df.select("doc_id", "shard").distinct().count() == 3
    assert_contiguous_slots(assigned_df.collect())


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(assign_shards(spark.range(500), "id", 3), str(tmp_path / "shards"))
    shard_dirs = sorted((tmp_path / "shards").glob("shard=*"))
    shard_slots = [
        pq.read_table(sorted(path.glob("*.parquet")))["slot"].to_pylist()
        for path in shard_dirs
    ]
    assert sum(map(len, shard_slots)) == 500 and all(
        slots == list(range(len(slots))) for slots in shard_slots
    )


def test_handles_empty_input_and_rejects_invalid_weights(spark):
    assert assign_shards(documents(spark, []), "doc_id", 4).collect() == []
    for shards in 0, {0: -1.0, 1: 2.0}, {0: float("nan")}:
        with pytest.raises(ValueError):
            shard_for_key("id", shards)
