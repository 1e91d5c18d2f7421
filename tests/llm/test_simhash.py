import random

import xxhash

from viewpulse.llm import simhash as S
from viewpulse.llm.tiles import tile_groups


def _fingerprint(text, k=3):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).encode().split()
    shingles = [b" ".join(words[i:i + k]) for i in range(max(len(words) - k + 1, 1))] if words else []
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def _components(prints, reach):
    """Brute force: prints is {key: fingerprint}."""
    parent = {k: k for k in prints}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    keys = sorted(prints)
    for i, a in enumerate(keys):
        for b in keys[:i]:
            if (prints[a] ^ prints[b]).bit_count() <= reach:
                x, y = find(a), find(b)
                parent[max(x, y)] = min(x, y)
    return {k: find(k) for k in keys}


def test_groups_match_brute_force(spark):
    rng = random.Random(5)
    words = ["alpha", "Beta", "gamma", "dElta", "étoile", "x", "zeta,"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(150)]
    texts += [t + " end" for t in texts[:60]] + texts[:40] + [None, "", "\t \n", "one two", "One  two", "ünï code"]
    texts += ["word " * 70_000]
    rows = [(i, t, "same") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    got = {r.doc_id: r for r in S.near_duplicates(docs, "doc_id", "text").collect()}
    expected = {i: _fingerprint(t) for i, t, _ in rows}
    assert {k: r.fingerprint % 2**64 for k, r in got.items()} == expected
    assert {k: r.component for k, r in got.items()} == _components(expected, 3)
    kept = S.drop_near_duplicates(docs, "doc_id", "text")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(_components(expected, 3).values())


def test_links_at_every_distance_and_in_large_groups(spark, monkeypatch):
    monkeypatch.setattr(S, "BLOCK_ROWS", 16)
    rng = random.Random(6)
    values = {rng.getrandbits(64) for _ in range(200)}
    for v in list(values)[:100]:
        for flips in (1, 2, 3, 4):
            values.add(v ^ sum(1 << b for b in rng.sample(range(64), flips)))
    hub = rng.getrandbits(64)
    values |= {hub ^ (1 << a) ^ (1 << b) for a in range(0, 64, 3) for b in range(64)}
    signed = [(v - 2**64 if v >= 2**63 else v,) for v in values]
    links = S.near_links(spark.createDataFrame(signed, "fingerprint long"))
    found = S.connected_components(links, "fingerprint", "linked").collect()
    got = {r.node % 2**64: r.component for r in found}
    groups = {}
    for v, c in _components({v: v for v in values}, 3).items():
        groups.setdefault(c, set()).add(v)
    by_label = {}
    for v, c in got.items():
        by_label.setdefault(c, set()).add(v)
    assert {frozenset(g) for g in by_label.values()} == {frozenset(g) for g in groups.values() if len(g) > 1}


def test_no_rows_and_null_keys(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert S.near_duplicates(none, "doc_id", "text").count() == 0
    odd = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (4, "a b c d")], "doc_id long, text string")
    assert [r.component for r in S.near_duplicates(odd, "doc_id", "text").collect()] == [4, 4, 4]
    assert S.drop_near_duplicates(odd, "doc_id", "text").count() == 3


def test_rows_multiplied_from_a_small_table_are_not_sent_to_every_task(spark):
    # A fingerprint has up to 32 anchors, of which Spark's size estimate knows nothing.
    few = spark.range(100).withColumnRenamed("id", "fingerprint")
    tiles = tile_groups(S.at_anchors(few), ["half", "anchor"], "fingerprint", 1024)
    assert "Broadcast" not in tiles._jdf.queryExecution().executedPlan().toString()


def test_dropped_keys_are_not_sent_to_every_task(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (2, "a b c d"), (3, "e f g h")], "id long, text string")
    kept = S.drop_near_duplicates(docs, "id", "text")
    assert "Broadcast" not in kept._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.id for r in kept.collect()) == [1, 3]
