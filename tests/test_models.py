import random

from pyspark.sql import functions as F

from viewpulse.operators import audience as A
from viewpulse.operators import models as M
from viewpulse.plans import model_jobs, text_jobs
from viewpulse.plans.audience_jobs import audiences


def test_dense_ids_are_consecutive(spark):
    df = spark.createDataFrame([(f"v{i % 37}",) for i in range(500)], "v string").repartition(5)
    ids = sorted(r.id for r in M.dense_ids(df, "v", "id").collect())
    assert ids == list(range(37))


def test_sparse_kmeans_recovers_separated_groups(spark):
    # Invented share vectors: three groups of devices, each on its own channels.
    rng = random.Random(3)
    rows = []
    for group in range(3):
        for d in range(30):
            device = f"g{group}-d{d}"
            for ch in range(group * 10, group * 10 + 3):
                rows.append((device, ch, 0.3 + rng.random() * 0.05))
    points = spark.createDataFrame(rows, "device string, channel int, share double")
    got = M.sparse_kmeans(points, "device", "channel", "share", k=3, seed=1).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r.device.split("-")[0], set()).add(r.cluster)
    assert all(len(c) == 1 for c in by_group.values())
    assert len(set().union(*by_group.values())) == 3


def test_recommendations_beat_popularity_on_held_out_ids(spark, sf001):
    rates = model_jobs.holdout_hit_rates(A.listings(audiences(spark, sf001)))
    assert rates["clients"] > 100
    assert rates["als"] >= 2 * rates["popular"]


def test_recommendations_shape(spark, sf001):
    recs = model_jobs.audience_als_recommendations(spark, sf001)
    per_client = recs.groupBy("client").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("top"))
    assert per_client.where("n != 10 OR top != 10").count() == 0
    listed = A.listings(audiences(spark, sf001)).select("client", "ca_id")
    assert recs.join(listed, ["client", "ca_id"]).count() == 0


def test_words_with_equal_neighbours_have_equal_vectors(spark):
    # Invented sentences: cat and dog stand between the same words, so do oak and elm.
    lines = ["a cat runs home", "a dog runs home", "old oak grows slowly", "old elm grows slowly", "alone"]
    sentences = spark.createDataFrame([(line.split(),) for line in lines], "words array<string>")
    vectors = {r.word: r.vector for r in M.word_vectors(sentences, "words").collect()}
    assert set(vectors) == {w for line in lines for w in line.split()}
    near = lambda a, b: sum(x * y for x, y in zip(vectors[a], vectors[b]))
    assert near("cat", "dog") > 0.999 and near("oak", "elm") > 0.999
    assert near("cat", "oak") < 0.8
    assert vectors["alone"] == [0.0] * 32


def test_word_vectors_equal_a_plain_count(spark):
    # Invented line with a word repeated within its own window.
    words = "x y x z y w v u t s x".split()
    rows = spark.createDataFrame([(words,)], "words array<string>")
    got = {r.word: r.vector for r in M.word_vectors(rows, "words", size=8, window=2).collect()}
    hashes = {r.w: r.h for r in spark.createDataFrame([(w,) for w in set(words)], "w string").selectExpr("w", "xxhash64(w) h").collect()}
    sign = lambda w: [(hashes[w] >> d & 1) * 2 - 1 for d in range(8)]
    near = {w: [] for w in words}
    for i, w in enumerate(words):
        near[w] += [sign(words[j]) for j in range(max(i - 2, 0), min(i + 3, len(words))) if j != i]
    everywhere = [v for found in near.values() for v in found]
    mean = lambda rows: [sum(column) / len(rows) for column in zip(*rows)]
    for w, found in near.items():
        v = [a - b for a, b in zip(mean(found), mean(everywhere))]
        length = sum(x * x for x in v) ** 0.5
        assert all(abs(x / length - y) < 1e-9 for x, y in zip(v, got[w]))


def test_word_embeddings_keep_all_words(spark, sf001):
    vectors = model_jobs.word_embeddings(spark, sf001)
    assert vectors.where("size(vector) != 32").count() == 0
    assert vectors.count() == text_jobs.word_count(spark, sf001).count()
