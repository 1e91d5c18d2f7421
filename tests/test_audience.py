import itertools
import random
from collections import Counter

import pytest

from tests.conftest import lines_df
from viewpulse.operators import audience as A
from viewpulse.operators import pairs
from viewpulse.operators.pairs import pair_totals

# Invented audience lists: (lines, expected 'id1,id2,n' pair lines).
CASES = {
    "basic": (["A|u1\tu2\tu3", "B|u2\tu3", "C|u3\tu4", "D|u9"], ["A,B,2", "A,C,1", "B,C,1"]),
    "duplicates": (["A|u1\tu1", "B|u1\tu1\tu1"], ["A,B,6"]),
    "repeated_id": (["A|u1", "A|u1", "B|u1"], ["A,B,2"]),
    "string_order": (["9|u1", "10|u1"], ["10,9,1"]),
    "trailing_tabs": (["A|u1\t\t", "B|u2\t"], []),
    "only_tabs": (["A|\t", "B|\t"], []),
    "empty_client": (["A|\tu1", "B|u2\t\tu3", "C||x"], ["A,B,1", "A,C,1", "B,C,1"]),
    "empty_id": (["|u1", "B|u1"], [",B,1"]),
    "third_field": (["A|u1|u2", "B|u2"], []),
    "no_trimming": (["A|u1 ", "B|u1"], []),
}


def _pair_lines(df):
    return sorted(f"{r.ca_id_1},{r.ca_id_2},{r.total}" for r in df.collect())


@pytest.mark.parametrize("name", sorted(CASES))
def test_golden_pairs(spark, name):
    lines, expected = CASES[name]
    assert _pair_lines(A.common_pairs(A.parse_audiences(lines_df(spark, lines)))) == sorted(expected)


@pytest.mark.parametrize("bad", ["", "A", "A|", "A||"])
def test_line_without_clients_fails(spark, bad):
    with pytest.raises(Exception, match="malformed audience line"):
        A.parse_audiences(lines_df(spark, ["A|u1", bad])).count()


def _brute_force(lines):
    m = Counter()
    for line in lines:
        ca, clients = line.split("|")[:2]
        for c in clients.split("\t"):
            m[(c, ca)] += 1
    by_client = {}
    for (c, ca), n in m.items():
        by_client.setdefault(c, {})[ca] = n
    totals = Counter()
    for ids in by_client.values():
        for a, b in itertools.combinations(sorted(ids), 2):
            totals[(a, b)] += ids[a] * ids[b]
    return sorted(f"{a},{b},{n}" for (a, b), n in totals.items())


@pytest.mark.parametrize("block", [1, 2, 3, 1024])
def test_blocked_pairs_equal_brute_force(spark, block):
    # Random lists with a hot client in every list, to exercise blocking.
    rng = random.Random(7)
    lines = []
    for i in range(40):
        clients = [f"c{rng.randrange(15)}" for _ in range(rng.randrange(1, 6))] + ["hot"]
        lines.append(f"{rng.randrange(12)}|" + "\t".join(clients))
    listings = A.listings(A.parse_audiences(lines_df(spark, lines)))
    got = _pair_lines(pair_totals(listings, "client", "ca_id", "m", block=block))
    assert got == _brute_force(lines)


def test_tasks_follow_the_number_of_pairs(spark, monkeypatch):
    monkeypatch.setattr(pairs, "PAIRS_TOGETHER", 500, raising=False)
    listings = spark.range(200).selectExpr("'hot' AS client", "cast(id AS string) AS ca_id", "1L AS m")
    found = pairs.item_pairs_within_groups(listings, "client", "ca_id", "m", block=10)
    made = found.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert sum(made) == 200 * 199 // 2
    assert max(made) < 2500


def test_both_sides_of_the_pairs_share_a_shuffle(spark):
    listings = spark.range(600).selectExpr("cast(id % 20 AS string) AS client", "cast(id % 59 AS string) AS ca_id", "1L AS m")
    found = pairs.item_pairs_within_groups(listings, "client", "ca_id", "m", block=10)
    plan = found._jdf.queryExecution()
    plan.executedPlan().executeCollect()
    final = plan.executedPlan().toString().split("Initial Plan")[0]
    dealt = [line for line in final.splitlines() if "REPARTITION_BY_NUM" in line]
    assert len(dealt) == 2 and sum("ReusedExchange" in line for line in dealt) == 1, final


def test_few_items_are_paired_in_larger_tasks(spark, monkeypatch):
    monkeypatch.setattr(pairs, "PAIRS_TOGETHER", 50)
    monkeypatch.setattr(pairs, "REPEATED_PAIRS_TOGETHER", 1000, raising=False)
    tasks, count = [], pairs.tasks_for
    monkeypatch.setattr(pairs, "tasks_for", lambda *a: tasks.append(-(-a[1] // a[2])) or count(*a))
    for items, most in ((10, 5), (12, 200)):
        listings = spark.range(100 * items).selectExpr(f"cast(id div {items} AS string) AS g", f"cast(id % {items} AS int) AS i", "2L AS m")
        tasks.clear()
        got = pair_totals(listings, "g", "i", "m").collect()
        assert {tuple(r) for r in got} == {(a, b, 400) for a, b in itertools.combinations(range(items), 2)}
        assert most / 2 < max(tasks) <= most


def test_pairs_of_missing_values(spark):
    rows = [("g", "a", 2), ("g", "b", 3), ("g", None, 1), (None, "a", 1), (None, "b", 1), ("h", "a", 1)]
    for block in (1, 256):
        got = pair_totals(spark.createDataFrame(rows, "g string, i string, m long"), "g", "i", "m", block=block)
        assert [tuple(r) for r in got.collect()] == [("a", "b", 6)]


def test_client_pairs_group_to_pair_totals(spark):
    lines = CASES["duplicates"][0] + CASES["basic"][0]
    aud = A.parse_audiences(lines_df(spark, lines))
    grouped = A.client_pairs(aud).groupBy("ca_id_1", "ca_id_2").count().withColumnRenamed("count", "total")
    assert _pair_lines(grouped) == _pair_lines(A.common_pairs(aud))


def test_listings_sizes_and_jaccard(spark):
    aud = A.parse_audiences(lines_df(spark, ["A|u1\tu1\tu2", "B|u2", "A|u3", "C|\t"]))
    listings = {(r.client, r.ca_id): r.m for r in A.listings(aud).collect()}
    assert listings == {("u1", "A"): 2, ("u2", "A"): 1, ("u2", "B"): 1, ("u3", "A"): 1}
    sizes = {r.ca_id: (r.lines, r.entries, r.clients) for r in A.audience_sizes(aud).collect()}
    assert sizes == {"A": (2, 4, 3), "B": (1, 1, 1), "C": (1, 0, 0)}
    jac = [(r.ca_id_1, r.ca_id_2, r.shared, r.union_size, r.jaccard) for r in A.jaccard_pairs(aud).collect()]
    assert jac == [("A", "B", 1, 3, 1 / 3)]
