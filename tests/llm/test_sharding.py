from collections import Counter

import pytest

from viewpulse.llm import sharding as S


def _rows(spark, n, extra=()):
    return spark.createDataFrame([(i, "x") for i in range(n)] + list(extra), "doc_id long, slot string")


def test_shards_are_balanced_and_slots_have_no_gaps(spark):
    repeated = [(5, "x")] * 60 + [(None, "x")] * 30  # a hot key and null keys
    rows = S.assign_shards(_rows(spark, 913, repeated), "doc_id", 7).collect()
    assert Counter(r.doc_id for r in rows) == Counter([*range(913), *[5] * 60, *[None] * 30])
    counts = Counter(r.shard for r in rows)
    assert set(counts) == set(range(7)) and max(counts.values()) - min(counts.values()) <= 1
    for shard, n in counts.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))


def test_few_rows_move_when_a_shard_is_added(spark):
    before, after = ({r.doc_id: r.shard for r in S.assign_shards(_rows(spark, 4000), "doc_id", n, slack=0.25).collect()}
                     for n in (10, 11))
    assert max(Counter(after.values()).values()) <= 1.25 * 4000 / 11 + 1
    assert sum(before[k] != after[k] for k in before) < 4000 * 0.25  # dealing anew would move ten in eleven


def test_overflow_continues_clockwise():
    plan = S.place({0: 5, 2: 1}, owners=[0, 1, 2, 0], capacity=[2, 2, 2])
    assert [(p.cell, p.first, p.last, p.shard, p.slot) for p in plan] == [
        (0, 0, 1, 0, 0), (2, 0, 0, 2, 0), (0, 2, 3, 1, 0), (0, 4, 4, 2, 1)]


def test_no_rows_and_bad_arguments(spark):
    assert S.assign_shards(_rows(spark, 0), "doc_id", 3).count() == 0
    with pytest.raises(ValueError):
        S.assign_shards(_rows(spark, 1), "doc_id", 0)
