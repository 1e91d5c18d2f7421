"""Texts that hold a whole set of words, and audiences on channels."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tests.conftest import lines_df
from viewpulse.operators import audience, coverage, lookups
from viewpulse.operators.audience import channel_profile
from viewpulse.operators.coverage import count_holders, folded_words
from viewpulse.plans.search_jobs import decoded_term, search_text_coverage


def test_holders_equal_a_plain_count(spark):
    rng = random.Random(4)
    words = ["the"] * 40 + list("abcdefghij")
    texts = [" ".join(rng.choices(words, k=rng.randrange(0, 12))) for _ in range(400)] + ["the a b"] * 50
    sets = [sorted(set(rng.choices(["the", *"abcdefghij", "never"], k=rng.randrange(0, 4)))) for _ in range(120)]
    got = count_holders(spark.createDataFrame([(i, s) for i, s in enumerate(sets)], "id int, words array<string>"), "words",
                        spark.createDataFrame([(t,) for t in texts] + [(None,)], "line string"), "line", "n").collect()
    held = [set(t.split()) for t in texts]
    assert {r.id: r.n for r in got} == {i: sum(set(s) <= h for h in held) if s else 0 for i, s in enumerate(sets)}


def test_long_sets_are_kept_once(spark, monkeypatch):
    kept, write = [], coverage.written
    monkeypatch.setattr(coverage, "written", lambda *a: kept.append(write(*a)) or kept[-1])
    words = [f"word{i}" for i in range(500)]
    got = count_holders(spark.createDataFrame([(0, words)], "id int, words array<string>"), "words",
                        spark.createDataFrame([(" ".join(words),)] * 3 + [("word1",)], "line string"), "line", "n")
    assert [r.n for r in got.collect()] == [3]
    assert sum(len(str(r)) for rows in kept for r in rows.collect()) < 10 * len(" ".join(words))


def test_words_and_terms(spark):
    texts = {"A fox, red. RED": ["a", "fox", "red"], "Été ÉTÉ été": ["Été", "ÉtÉ", "été"], "it's 7٣ x_y": ["it", "s", "7٣", "x", "y"], "--": []}
    table = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.w for r in table.select("t", folded_words(F.col("t")).alias("w")).collect()} == texts
    terms = {"Red+fox": ["red", "fox"], "caf%C3%A9": ["café"], "a%C3b": ["a", "b"], "100%": ["100"], "a%20b%2": ["a", "20b", "2"],
             "%+1x": ["1x"], "%": []}
    table = spark.createDataFrame([(t,) for t in terms], "t string")
    assert {r.t: r.w for r in table.select("t", folded_words(decoded_term(F.col("t"))).alias("w")).collect()} == terms


def test_search_coverage_by_hand(spark, scratch_dir):
    # Searches and synopses made up for the test.
    lines_df(spark, ["x|d|/search?q=Red+fox&p=1|", "x|d|/search?q=Red+fox", "x||/search?q=", "bad", "x|d|/searching?q=fox"]).write.parquet(
        f"{scratch_dir}/guide_log_lines.parquet")
    lines_df(spark, ["A fox, red.", "A fox, red.", "redfox", "red"]).write.parquet(f"{scratch_dir}/guide_text_lines.parquet")
    assert {tuple(r) for r in search_text_coverage(spark, scratch_dir).collect()} == {("Red+fox", 2, 2), ("", 1, 0)}


def test_channel_profile_with_split_clients(spark):
    rng = random.Random(8)
    edges = [(rng.choice("uvwxyz"), str(rng.randrange(40))) for _ in range(300)] + [("test box", str(i)) for i in range(40)] * 2
    views = [(rng.choice("uvwxq"), rng.randrange(5)) for _ in range(60)] + [("test box", c) for c in range(5)]
    got = channel_profile(spark.createDataFrame(edges, "client string, ca_id string"),
                          spark.createDataFrame(views, "client string, channel int"), block=7).collect()
    on_channel, viewers = Counter(c for _, c in set(views)), {client for client, _ in views}
    met = Counter((ca, channel) for client, ca in set(edges) for other, channel in set(views) if client == other)
    listed = Counter(ca for client, ca in set(edges) if client in viewers)
    assert {(r.ca_id, r.channel): (r.viewers, r.audience_viewers, round(r.affinity, 9)) for r in got} == {
        (ca, c): (n, listed[ca], round(n / listed[ca] / (on_channel[c] / len(viewers)), 9)) for (ca, c), n in met.items()}


def test_channel_profile_spreads_its_counts(spark, monkeypatch):
    monkeypatch.setattr(audience, "PAIRS_TOGETHER", 20, raising=False)
    edges = [(str(c), str(i)) for c in range(20) for i in range(4)] + [(str(c), "large") for c in range(20, 60)]
    views = [(str(c), channel) for c in range(60) for channel in range(25)]
    got = channel_profile(spark.createDataFrame(edges, "client string, ca_id string"), spark.createDataFrame(views, "client string, channel int"))
    rows = got.withColumn("task", F.spark_partition_id()).collect()
    assert {(r.ca_id, r.channel): (r.viewers, r.audience_viewers, r.affinity) for r in rows} == {
        (i, c): (n, n, 1.0) for i, n in [*((str(i), 20) for i in range(4)), ("large", 40)] for c in range(25)}
    assert max(Counter(r.task for r in rows).values()) < 25 and len({r.task for r in rows if r.ca_id == "large"}) > 5


def test_channel_profile_of_missing_values(spark):
    edges = [("a", "1"), ("a", None), (None, "1"), ("b", "1"), ("c", "2")]
    views = [("a", 7), ("a", None), (None, 7), ("b", None)]
    got = channel_profile(spark.createDataFrame(edges, "client string, ca_id string"), spark.createDataFrame(views, "client string, channel int"))
    assert [tuple(r) for r in got.collect()] == [("1", 7, 1, 2, 0.75)]
    assert not channel_profile(spark.createDataFrame([], "client string, ca_id string"), spark.createDataFrame(views, "client string, channel int")).collect()


def test_look_up_with_common_keys(spark, monkeypatch):
    monkeypatch.setattr(lookups, "MOST_SENT", 3)
    rows = spark.createDataFrame([("hot", i) for i in range(60)] + [(str(i), i) for i in range(40)] + [("unknown", 0), (None, 0)], "k string, i int")
    facts = spark.createDataFrame([("hot", 60)] + [(str(i), 1) for i in range(40)], "k string, n long")
    got = lookups.look_up(rows, facts, "k", "n", 100).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, rows.join(facts, "k").collect())) and len(got) == 100
