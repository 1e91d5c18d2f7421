import random

import numpy as np

from viewpulse.llm import quality as Q


def _text(rng, good):
    words = ["".join(rng.choices("etaoinshr", k=rng.randint(2, 8))) for _ in range(rng.randint(20, 80))]
    if good:
        return " ".join(words).capitalize() + "."
    return rng.choice([" ".join(w.upper() + "!!" for w in words), " ".join(w for w in words[:9] for _ in range(12))])


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(9)
    rows = [(i, _text(rng, i % 3 > 0), int(i % 3 > 0), 0.5) for i in range(900)]
    docs = spark.createDataFrame([(i, t, s) for i, t, _, s in rows] + [(2000, None, 0.5), (2001, "", 0.5), (None, "x " * 200_000, 0.5)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, q, "x") for i, _, q, _ in rows[:600]] + [(2000, None, "x"), (None, 1, "x")],
                                   "doc_id long, quality int, text string")
    model = Q.train(docs, labels, "doc_id", "text", "quality")
    scored = Q.with_score(docs, "text", model)
    assert sorted(scored.columns) == sorted(docs.columns)
    got = {r.doc_id: r.score for r in scored.collect()}
    assert len(got) == 903 and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[i] >= 0.5) == q for i, _, q, _ in rows[600:]]) > 0.95
    assert got[2000] == got[2001]
    assert Q.score(docs, "doc_id", "text", model).columns == ["doc_id", "score"]
    assert Q.train(docs, labels.limit(0), "doc_id", "text", "quality") is None
    assert {r.score for r in Q.score(docs, "doc_id", "text", None).collect()} == {1.0}


def test_pairs_by_the_sum_of_squares_equal_the_double_sum():
    rng = np.random.default_rng(1)
    x, w, v = rng.normal(size=(4, 6)), rng.normal(size=6), rng.normal(size=(6, 3))
    pairs = [sum(v[i] @ v[j] * r[i] * r[j] for i in range(6) for j in range(i)) for r in x]
    expected = 1 / (1 + np.exp(-(0.3 + x @ w + np.array(pairs))))
    assert np.allclose(Q.FactorisationMachine(0.3, w, v).score(x), expected)


def test_a_repeated_document_is_learned_from_once(spark):
    rng = random.Random(3)
    rows = [(i, _text(rng, i % 2 > 0)) for i in range(40)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    once, often = (Q.train(spark.createDataFrame(r, "doc_id long, text string"), labels, "doc_id", "text", "quality")
                   for r in (rows, rows + rows[:1] * 300))
    assert once.bias == often.bias and np.array_equal(once.weights, often.weights)
