import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from viewpulse.llm.curriculum import Schedule, mix, training_order

LEVEL, EARLY, LATE = Schedule(((0, 1), (1, 1))), Schedule(((0, 3), (0.5, 1), (1, 2))), Schedule(((0, 1), (1, 5)))


def _rows(spark, rows):
    return spark.createDataFrame(rows, "id long, source string, words long, target string")


def _shares(sizes, weights, most):
    """Shares of all words by weight; what exceeds a source's limit is shared out again."""
    full = set()
    while True:
        rest = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        open_ = sum(weights[s] for s in sizes if s not in full)
        targets = {s: most * sizes[s] if s in full else rest * weights[s] / open_ for s in sizes}
        over = {s for s in sizes if targets[s] > most * sizes[s]} - full
        if not over:
            return targets
        full |= over


def test_sources_reach_their_targets(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "a", "a", "a", "a", "b", None]), rng.randrange(1, 60), "mine") for i in range(3000)]
    rows += [(5000 + i, "c", 2, "mine") for i in range(20)] + [(7, "a", 30, "mine")] * 400 + [(None, "b", None, None)]
    sizes = defaultdict(int)
    for _, source, words, _ in rows:
        sizes[source] += words or 0
    targets = _shares(sizes, {"a": LEVEL.area, "b": EARLY.area, "c": LATE.area, None: LEVEL.area}, 3)
    mixed = mix(_rows(spark, rows), "id", "source", "words", [LEVEL, EARLY, LATE])
    got = mixed.collect()
    assert len(got) == len(rows) and mixed.columns == ["id", "source", "words", "source_size", "target", "taken", "positions"]
    taken = defaultdict(int)
    for r in got:
        taken[r.source] += r.taken
        assert r.taken == len(r.positions) * (r.words or 0) <= 3 * (r.words or 0)
        assert r.target == pytest.approx(targets[r.source]) and r.source_size == sizes[r.source]
    assert all(abs(taken[s] - targets[s]) <= 30 for s in sizes)
    again = mix(_rows(spark, rows[::-1]).repartition(5), "id", "source", "words", [LEVEL, EARLY, LATE]).collect()
    key = lambda r: (str(r.id), str(r.source), r.taken)
    assert sorted(map(key, got)) == sorted(map(key, again))


def test_training_follows_the_schedules(spark):
    rows = [(i, "ab"[i % 2], 10, None) for i in range(4000)]
    order = [(r.source, r.position) for r in training_order(mix(_rows(spark, rows), "id", "source", "words", [LEVEL, LATE])).collect()]
    assert order == sorted(order, key=lambda x: x[1]) and all(0 <= at <= 1 for _, at in order)
    for begin in (0, 0.25, 0.5, 0.75):  # LATE weighs 1 + 4t against 1
        near = [source for source, at in order if begin <= at < begin + 0.05]
        assert near.count("b") / near.count("a") == pytest.approx(1 + 4 * (begin + 0.025), rel=0.1)


def test_times_invert_the_area(spark):
    shares = spark.range(11).select((F.col("id") / 10).alias("share"))
    for r in shares.select("share", EARLY.time_of(F.col("share")).alias("at")).collect():
        area = sum((min(r.at, t1) - t0) * (w0 + w0 + (w1 - w0) * (min(r.at, t1) - t0) / (t1 - t0)) / 2
                   for (t0, w0), (t1, w1) in zip(EARLY.points, EARLY.points[1:]) if r.at > t0)
        assert area / EARLY.area == pytest.approx(r.share, abs=1e-9)


def test_no_words_and_bad_arguments(spark):
    assert mix(_rows(spark, []), "id", "source", "words", [LEVEL]).count() == 0
    empty = mix(_rows(spark, [(1, "a", 0, None), (2, None, None, None)]), "id", "source", "words", [LEVEL]).collect()
    assert [r.taken for r in empty] == [0, 0]
    for points in (((0, 1),), ((0, 1), (0.5, 1)), ((0, 1), (1, 0))):
        with pytest.raises(ValueError):
            Schedule(points)
