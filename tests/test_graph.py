import numpy as np
from tests.conftest import lines_df
from viewpulse.operators import audience as A
from viewpulse.operators import graph as G


def _split_clients(field):
    # Java-style split: trailing empty entries dropped, '' is one empty client.
    if field == "":
        return [""]
    stripped = field.rstrip("\t")
    return stripped.split("\t") if stripped else []


def _union_find_components(lines):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_client = {}
    for line in lines:
        ca, clients = line.split("|")[:2]
        find(ca)
        for c in _split_clients(clients):
            if c in by_client:
                a, b = find(by_client[c]), find(ca)
                parent[max(a, b)] = min(a, b)
            else:
                by_client[c] = ca
    return {x: find(x) for x in parent}


def test_components_match_union_find(spark):
    # Invented lists: two linked groups, an id with an all-tab list, string order of ids.
    lines = ["b|u1\tu2", "a|u2", "c|u3", "d|u3\tu4", "10|u4", "e|\t", "f|u9", "9|u9"]
    aud = A.parse_audiences(lines_df(spark, lines))
    labels = G.bipartite_components(A.listings(aud), "ca_id", "client", aud.select("ca_id"))
    got = {r.ca_id: r.component for r in G.component_sizes(labels, "ca_id").collect()}
    assert got == _union_find_components(lines)
    assert got["e"] == "e" and got["d"] == "10" and got["9"] == "9"


def test_long_chains_and_hubs_are_one_component_each(spark):
    chain = [(i, i + 1) for i in range(1000, 1104)]
    hub = [(5, i) for i in range(6, 60)]
    loose = [(200, 200), (300, None), (401, 400), (400, 401)]
    links = spark.createDataFrame(chain + hub + loose, "a long, b long")
    got = {r.node: r.component for r in G.connected_components(links, "a", "b").collect()}
    expected = {i: 1000 for i in range(1000, 1105)} | {i: 5 for i in range(5, 60)} | {400: 400, 401: 400}
    assert got == expected


def test_communities_separate_clusters(spark):
    # Invented: two tight groups joined by one client.
    lines = ["a|u1\tu2\tu3", "b|u1\tu2\tu3", "c|u1\tu2\tu3\tw", "x|v1\tv2\tw", "y|v1\tv2", "z|v1\tv2"]
    members = A.listings(A.parse_audiences(lines_df(spark, lines)))
    labels = {r.node: r.community for r in G.communities(members, "ca_id", "client", "m").collect()}
    assert labels["a"] == labels["b"] == labels["c"]
    assert labels["x"] == labels["y"] == labels["z"]
    assert labels["a"] != labels["x"]


def test_rank_flows_only_between_different_ids(spark):
    # Invented: a and b share a client, c and d share none, and e lists one twice.
    lines = ["a|u1", "b|u1", "c|u2", "d|u3", "e|u4\tu4"]
    members = A.listings(A.parse_audiences(lines_df(spark, lines)))
    ranks = {r.node: r.rank for r in G.pagerank(members, "ca_id", "client", "m").collect()}
    assert ranks == {"a": 0.5, "b": 0.5}
    assert G.pagerank(members.limit(0), "ca_id", "client", "m").collect() == []


def test_rounds_send_no_table_to_every_task(spark):
    # Such tables would add up in the driver's memory, round after round.
    links = spark.createDataFrame([(2, 1), (3, 2)], "_high long, _low long")
    for step in (G._pass_up, G._hang_lower):
        assert "Broadcast" not in step(links)._jdf.queryExecution().executedPlan().toString()


def _plans_of_rounds(spark, monkeypatch, job, column):
    """Plans of the tables with ``column`` that ``job`` writes, over invented lists."""
    plans, write = [], G.written

    def watched(df, name):
        if column in df.columns:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, name)

    monkeypatch.setattr(G, "written", watched)
    members = A.listings(A.parse_audiences(lines_df(spark, ["a|u1\tu2", "b|u1", "c|u2"])))
    job(members, "ca_id", "client", "m").collect()
    return plans


def test_label_rounds_send_no_table_to_every_task(spark, monkeypatch):
    plans = _plans_of_rounds(spark, monkeypatch, G.communities, "_changed")
    assert plans and not [p for p in plans if "Broadcast" in p]


def test_rank_rounds_send_no_table_to_every_task(spark, monkeypatch):
    plans = _plans_of_rounds(spark, monkeypatch, lambda *a: G.pagerank(*a, tolerance=0.1), "_change")
    assert plans and not [p for p in plans if "Broadcast" in p]
