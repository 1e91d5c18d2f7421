"""Models: k-means over sparse share vectors, implicit-feedback ALS and word
embeddings.

k-means is written with DataFrame joins because the device vectors are
sparse rows ``(device, channel, share)``: one Lloyd round is a join with the
small centroid table on channel, a grouped sum per (device, cluster) and a
grouped mean per (cluster, channel), so no per-device dense vector is ever
built.  ALS is Spark MLlib's own distributed trainer.  Word embeddings are one
grouped sum over neighbouring words.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.sources.workspace import written


# ---------------------------------------------------------------- k-means


def sparse_kmeans(points: DataFrame, entity: str, dim: str, value: str, k: int,
                  tolerance: float = 1e-4, seed: int = 7) -> DataFrame:
    """``(entity, cluster, distance)`` by Lloyd's k-means over sparse vectors
    given as rows ``(entity, dim, value)``.

    Initial centroids are the vectors of the ``k`` entities with the smallest
    seeded hash (a reproducible random choice).  Squared distances use
    |x|^2 - 2 x.c + |c|^2; a cluster sharing no dimension with x has x.c = 0,
    so it is covered by the cluster of smallest |c|^2.  Stops when the total
    cost, which never rises, improves by less than ``tolerance`` (relative).

    The points are hash-partitioned by entity and cached once, so the
    per-entity sums, the assignment and the join back to the points need no
    shuffle; a round moves only the centroid table and the per-cluster sums.
    Centroids are written each round, so the planner knows their size.
    """
    spark = points.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    x = (points.select(entity, dim, F.col(value).cast("double").alias("_x"))
         .repartition(partitions, entity).persist(StorageLevel.MEMORY_AND_DISK))
    if x.isEmpty():
        x.unpersist()
        return spark.createDataFrame([], f"{entity} string, cluster int, distance double")
    norms = x.groupBy(entity).agg(F.sum(F.col("_x") * F.col("_x")).alias("_xx"))
    seeds = (norms.select(entity).withColumn("_h", F.xxhash64(F.col(entity), F.lit(seed)))
             .orderBy("_h", entity).limit(k)
             .withColumn("cluster", F.row_number().over(Window.orderBy("_h", entity)) - 1))
    centroids = written(x.join(seeds.select(entity, "cluster"), entity)
                        .select("cluster", dim, F.col("_x").alias("_c")), "clusters")
    previous_cost = None
    assigned = None
    try:
        while True:
            c_norms = centroids.groupBy("cluster").agg(F.sum(F.col("_c") * F.col("_c")).alias("_cc"))
            table = centroids.join(c_norms, "cluster")
            fallback = c_norms.orderBy("_cc", "cluster").first()
            dots = (x.join(table, dim).groupBy(entity, "cluster")
                    .agg(F.sum(F.col("_x") * F.col("_c")).alias("_dot"), F.first("_cc").alias("_cc"))
                    .select(entity, F.struct((F.col("_cc") - 2 * F.col("_dot")).alias("s"), "cluster").alias("_k")))
            best = dots.groupBy(entity).agg(F.min("_k").alias("_best"))
            fb = F.struct(F.lit(float(fallback["_cc"])).alias("s"), F.lit(int(fallback["cluster"])).alias("cluster"))
            fresh = (norms.join(best, entity, "left")
                     .select(entity, "_xx", F.least(F.coalesce("_best", fb), fb).alias("_pick"))
                     .select(entity, F.col("_pick.cluster").alias("cluster"),
                             F.greatest(F.col("_xx") + F.col("_pick.s"), F.lit(0.0)).alias("_d2"))
                     .persist(StorageLevel.MEMORY_AND_DISK))
            # One row per cluster: its size and cost (k rows reach the driver).
            stats = fresh.groupBy("cluster").agg(F.count(F.lit(1)).alias("_n"), F.sum("_d2").alias("_cost")).collect()
            if assigned is not None:
                assigned.unpersist()
            assigned = fresh
            cost = sum(r["_cost"] for r in stats)
            sizes = F.broadcast(spark.createDataFrame([(r["cluster"], r["_n"]) for r in stats], "cluster int, _n long"))
            moved = (x.join(assigned.select(entity, "cluster"), entity).groupBy("cluster", dim)
                     .agg(F.sum("_x").alias("_sum")).join(sizes, "cluster")
                     .select("cluster", dim, (F.col("_sum") / F.col("_n")).alias("_c")))
            # A cluster that lost every member keeps its old centroid.
            kept = centroids.join(sizes, "cluster", "left_anti")
            centroids = written(moved.unionByName(kept), "clusters")
            if previous_cost is not None and previous_cost - cost <= tolerance * max(previous_cost, 1e-12):
                break
            previous_cost = cost
        cached, assigned = assigned, assigned.checkpoint(eager=True)
        cached.unpersist()
    finally:
        x.unpersist()
    return assigned.select(entity, F.col("cluster").cast("int"), F.sqrt("_d2").alias("distance"))


# ---------------------------------------------------------------- ALS


def dense_ids(values: DataFrame, col: str, id_col: str) -> DataFrame:
    """``(col, id_col)``: consecutive integer ids 0..n-1 for distinct values.

    Each partition numbers its own values; a prefix sum over the per-partition
    counts (one row per partition) gives the offsets.  The partitioned values
    are checkpointed first so that partition ids stay fixed between the
    counting pass and the numbering pass.
    """
    distinct = values.select(col).distinct().withColumn("_p", F.spark_partition_id()).checkpoint(eager=True)
    counts = distinct.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_p", (F.sum("_n").over(Window.orderBy("_p")) - F.col("_n")).alias("_off"))
    within = F.row_number().over(Window.partitionBy("_p").orderBy(col)) - 1
    return (distinct.join(offsets, "_p")
            .select(col, (F.col("_off") + within).cast("int").alias(id_col)))


def train_implicit_als(strengths: DataFrame, user: str, item: str, rating: str, rank: int = 24,
                       iterations: int = 10, reg: float = 0.05, alpha: float = 20.0, seed: int = 11):
    """Fit implicit-feedback ALS on integer ``user``/``item`` ids."""
    als = ALS(rank=rank, maxIter=iterations, regParam=reg, alpha=alpha, implicitPrefs=True,
              userCol=user, itemCol=item, ratingCol=rating, seed=seed, coldStartStrategy="drop",
              nonnegative=False)
    return als.fit(strengths)


# ---------------------------------------------------------------- words


def word_vectors(sentences: DataFrame, words: str, size: int = 32, window: int = 5) -> DataFrame:
    """``(word, vector)`` for every word: words with similar neighbours have
    similar vectors.

    Every word has a signature of ``size`` (at most 64) signs, the bits of its
    hash.  A word's vector is the mean signature of the words up to ``window``
    places from it, less the mean over all places, brought to length 1.  A word
    that never has a neighbour gets a vector of zeros.
    """
    place = F.posexplode(words).alias("_at", "word")
    near = F.slice(words, F.greatest(F.col("_at") + 1 - window, F.lit(1)), F.least("_at", F.lit(window)) + 1 + window)
    # The word itself stands in the slice too, at its own place.
    near = F.filter(F.transform(near, lambda w, i: F.when(i != F.least("_at", F.lit(window)), F.xxhash64(w))), F.isnotnull)
    pairs = sentences.select(words, place).select("word", F.explode_outer(near).alias("_sign"))
    sums = [F.sum(F.shiftright("_sign", d).bitwiseAND(F.lit(1)) * 2 - 1).alias(f"_{d}") for d in range(size)]
    found = written(pairs.groupBy("word").agg(F.count("_sign").alias("_n"), *sums), "word_vectors")
    places, *total = found.agg(F.sum("_n"), *[F.sum(f"_{d}") for d in range(size)]).first()
    centred = F.array(*[F.col(f"_{d}") / F.col("_n") - F.lit((t or 0) / (places or 1)) for d, t in enumerate(total)])
    length = F.sqrt(F.aggregate("_v", F.lit(0.0), lambda a, v: a + v * v))
    unit = F.when(F.col("_length") > 0, F.transform("_v", lambda v: v / F.col("_length")))
    return (found.withColumn("_v", F.when(F.col("_n") > 0, centred)).withColumn("_length", length)
            .select("word", F.coalesce(unit, F.array_repeat(F.lit(0.0), size)).alias("vector")))
