import numpy as np
import pytest

from viewpulse.operators import best_matches as B


def _factors(spark, values):
    return spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(values)], "id int, features array<float>")


@pytest.mark.parametrize("users_per_block", [4096, 7])
def test_best_matches_come_close_to_a_full_search(spark, monkeypatch, users_per_block):
    # Invented factors; a third of the items are rare and lie near zero.
    monkeypatch.setattr(B, "USERS_PER_BLOCK", users_per_block)
    rng = np.random.default_rng(4)
    items, users = rng.normal(size=(900, 6)).astype("float32"), rng.normal(size=(60, 6)).astype("float32")
    items[::3] *= 1e-4
    seen = {u: set(rng.choice(900, 5 * u % 40, replace=False).tolist()) for u in range(60)}
    seen[7] = set(range(900)) - {5, 600}  # listed nearly everywhere
    seen[8] = set(range(890))
    rows = spark.createDataFrame([(u, int(i)) for u, s in seen.items() for i in s], "user int, item int")
    got = {}
    for r in B.best_unseen(_factors(spark, users), _factors(spark, items), rows, 10).collect():
        got.setdefault(r.user, {})[r.rank] = (r.item, r.score)
    found = 0
    for u, s in seen.items():
        scores = users[u] @ items.T
        full = [i for i in np.argsort(-scores) if i not in s][:10]
        mine = [got[u][rank] for rank in sorted(got[u])]
        assert len(mine) == len(full) and not s & {i for i, _ in mine}
        assert all(score == pytest.approx(scores[i], abs=1e-4) for i, score in mine)
        assert [x for _, x in mine] == sorted((x for _, x in mine), reverse=True)
        found += len(set(full) & {i for i, _ in mine}) / len(full)
    assert {i for i, _ in got[7].values()} == {5, 600}
    assert found / len(seen) >= 0.9


def test_one_item_and_nothing_seen(spark):
    got = B.best_unseen(_factors(spark, [[1, 0], [0, 1]]), _factors(spark, [[2, 3]]),
                        spark.createDataFrame([], "user int, item int"), 10).collect()
    assert sorted((r.user, r.rank, r.item, r.score) for r in got) == [(0, 1, 0, 2.0), (1, 1, 0, 3.0)]
