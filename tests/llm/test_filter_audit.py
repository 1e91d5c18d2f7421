import random
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from viewpulse.llm import filter_audit as A


def _walk(rows, names):
    """Applies the filters row by row, in every order."""
    found, shapley = Counter(), Counter()
    for order in permutations(names):
        for part, fails, good in rows:
            gone = False
            for step, name in enumerate(order, 1):
                at = part, "".join(order), step
                found[at, "redundant"] += gone and name in fails
                found[at, "removed"] += not gone and name in fails
                found[at, "good_lost"] += bool(good and not gone and name in fails)
                shapley[part, name] += not gone and name in fails
                gone = gone or name in fails
                found[at, "kept"] += not gone
                found[at, "unique_fails"] += fails == {name}
    return found, shapley


def _audit(spark, rows):
    table = spark.createDataFrame([(p, *[n in f or None for n in "XYZ"], g) for p, f, g in rows],
                                  "part string, X boolean, Y boolean, Z boolean, good boolean")
    return A.audit(table, "part", {n: F.col(n) for n in "XYZ"}, {"good": F.col("good")})


def test_audit_equals_applying_the_filters_in_every_order(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["a", "b", None]), {n for n in "XYZ" if rng.random() < 0.4}, rng.choice([True, False, None]))
            for _ in range(200)]
    found, shapley = _walk(rows, "XYZ")
    got = _audit(spark, rows).collect()
    assert len(got) == 3 * 6 * 3
    for r in got:
        for name in ("kept", "removed", "redundant", "unique_fails", "good_lost"):
            assert r[name] == found[(r.part, r.filter_order, r.step), name]
        assert r.shapley == shapley[r.part, r.filter_order[r.step - 1]]


def test_no_rows_and_counts_beyond_32_bits(spark):
    assert _audit(spark, []).count() == 0
    kept, removed, redundant, unique = A.unpack(A.packed_outcomes(0b11, 2) * (1 << 40), 2)
    assert removed.tolist() == [[1 << 40, 0], [1 << 40, 0]] and redundant.tolist() == [[0, 1 << 40], [0, 1 << 40]]
    assert not kept.any() and not unique.any()


def test_copies_of_smaller_keys_are_marked(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (None, "a"), (None, "b"), (4, "c")], "id long, digest string")
    got = [(r.id, r.digest, r.copy) for r in A.with_copies_marked(rows, "id", "digest", "copy").collect()]
    assert Counter(got) == Counter([(1, "a", False), (1, "a", False), (2, "a", True), (None, "a", True),
                                    (None, "b", False), (4, "c", False)])
