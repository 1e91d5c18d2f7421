import numpy as np

from viewpulse.llm import vectors as V


def _expected(rows, threshold=0.98):
    usable = {}
    for key, vector, group in rows:
        if vector and group is not None and all(x is not None and np.isfinite(x) for x in vector) and any(vector):
            v = np.array(vector, dtype=np.float32).astype(float)
            usable[key] = (v / np.linalg.norm(v), group)
    links = {key: set() for key, _, _ in rows}
    for a, (x, g) in usable.items():
        links[a] = {b for b, (y, h) in usable.items() if a != b and g == h and x @ y >= threshold}
    out = {}
    for key in links:
        seen, todo = {key}, [key]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out[key] = (len(links[key]), min(seen))
    return out


def test_links_match_brute_force_across_cells_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(V, "CELL_ROWS", 60)
    monkeypatch.setattr(V, "BLOCK_ROWS", 24)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(120, 12))
    near = np.repeat(base, 4, axis=0) + rng.normal(scale=0.12, size=(480, 12))
    hub = base[0] + rng.normal(scale=0.15, size=(120, 12))
    rows = [(i, [float(np.float32(x)) for x in v], int(i % 7 == 0)) for i, v in enumerate(np.concatenate([base, near, hub]))]
    rows += [(1000 + i, rows[5][1], rows[5][2]) for i in range(30)]
    rows += [(2000, None, 0), (2001, [], 0), (2002, [0.0] * 12, 0), (2003, [float("nan")] * 12, 0),
             (2004, [None] * 12, 0), (2005, rows[5][1], None), (2006, [float("inf")] * 12, 0)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, node string")
    got = {r.vec_id: (r.n_links, r.component) for r in V.near_duplicates(table, "vec_id", "embedding", "label").collect()}
    assert got == _expected(rows)
    assert V.near_duplicates(table.limit(0), "vec_id", "embedding", "label").count() == 0


def test_vectors_link_within_every_length(spark, monkeypatch):
    monkeypatch.setattr(V, "CELL_ROWS", 20)
    rng = np.random.default_rng(5)
    rows, expected = [], {}
    for first, width, n in ((0, 8, 30), (100, 12, 30), (200, 5, 4), (300, 40, 1)):
        base = rng.normal(size=(n, width))
        vectors = np.concatenate([base, base * 2 + 0.001]) if n > 1 else base
        own = [(first + i, [float(np.float32(x)) for x in v], 0) for i, v in enumerate(vectors)]
        rows += own
        expected |= _expected(own)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component) for r in V.near_duplicates(table, "vec_id", "embedding", "label").collect()}
    assert got == expected and got[0][0] and got[100][0] and got[200][0] and got[300] == (0, 300)


def test_vectors_are_hardly_copied(spark, monkeypatch):
    """Random vectors of many numbers are near most borders between cells."""
    sent = []
    dealt = V.tile_groups
    monkeypatch.setattr(V, "tile_groups", lambda *a: sent.append(dealt(*a)) or sent[0])
    vectors = np.random.default_rng(6).normal(size=(6000, 64)).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int")
    assert V.near_duplicates(table, "vec_id", "embedding", "label").where("n_links = 0").count() == 6000
    assert sent[0].count() < 2 * 6000


def test_guests_meet_residents_once(spark):
    rows = [(i, i % 3 == 0, g) for g, n in ((0, 50), (1, 4), (2, 1)) for i in range(n)] + [(i, True, 3) for i in range(5)]
    tiles = {}
    for r in V.tile_groups(spark.createDataFrame(rows, "id long, guest boolean, g int"), ["g"], "id", 7, "guest").collect():
        tiles.setdefault((r.g, r.tile_a, r.tile_b), []).append(r)
    met = [(g, *sorted((x.id, y.id))) for (g, a, b), t in tiles.items() for i, x in enumerate(t) for y in t[:i]
           if a == b or x.block != y.block]
    assert sorted(met) == sorted((g, i, j) for i, v, g in rows for j, w, h in rows if g == h and i < j and not (v and w))
