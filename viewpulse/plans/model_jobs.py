"""Model jobs: device clusters, audience recommendations and word embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewpulse.operators import audience as A
from viewpulse.operators import logs as L
from viewpulse.operators import models as M
from viewpulse.operators import text as T
from viewpulse.operators.best_matches import best_unseen
from viewpulse.plans.audience_jobs import audiences
from viewpulse.plans.log_jobs import guide_logs
from viewpulse.plans.text_jobs import text_lines
from viewpulse.sources.workspace import materialize

CLUSTERS = 8
RECOMMENDATIONS = 10
MIN_DISTINCT_IDS = 5


def channel_shares(spark: SparkSession, tables: str) -> DataFrame:
    """``(device, channel, share)``: each device's view lines per channel as a
    share of its own lines.  The window runs over one device's channels."""
    views = L.count_by(L.viewing_devices(guide_logs(spark, tables)), "device", "channel", name="views")
    total = F.sum("views").over(Window.partitionBy("device"))
    return views.select("device", "channel", (F.col("views") / total).alias("share"))


def device_channel_clusters(spark: SparkSession, tables: str, k: int = CLUSTERS) -> DataFrame:
    """Cluster viewing devices into ``k`` groups by their channel shares."""
    return M.sparse_kmeans(channel_shares(spark, tables), "device", "channel", "share", k)


def _indexed_listings(listings: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    listings = materialize(listings)
    clients = M.dense_ids(listings, "client", "user")
    ids = M.dense_ids(listings, "ca_id", "item")
    indexed = listings.join(clients, "client").join(ids, "ca_id").select(
        "user", "item", F.col("m").cast("float").alias("strength"))
    return indexed, clients, ids


def _eligible(indexed: DataFrame) -> DataFrame:
    return (indexed.groupBy("user").agg(F.count(F.lit(1)).alias("_d"))
            .where(F.col("_d") >= MIN_DISTINCT_IDS).select("user"))


def _recommend_indexed(indexed: DataFrame, users: DataFrame, k: int) -> DataFrame:
    model = M.train_implicit_als(indexed, "user", "item", "strength")
    wanted = model.userFactors.join(users, F.col("id") == F.col("user"), "left_semi")
    return best_unseen(wanted, model.itemFactors, indexed.select("user", "item").join(users, "user", "left_semi"), k)


def recommend_audiences(listings: DataFrame, k: int = RECOMMENDATIONS) -> DataFrame:
    """``(client, rank, ca_id, score)``: ``k`` ids each client with at least
    five distinct ids is not listed under, best first, from implicit ALS."""
    indexed, clients, ids = _indexed_listings(listings)
    indexed = indexed.checkpoint(eager=True)
    if indexed.limit(1).count() == 0:
        return listings.sparkSession.createDataFrame([], "client string, rank int, ca_id string, score double")
    recs = _recommend_indexed(indexed, _eligible(indexed), k)
    return (recs.join(clients, "user").join(ids, "item")
            .select("client", F.col("rank").cast("int"), "ca_id", F.col("score").cast("double")))


def holdout_hit_rates(listings: DataFrame, k: int = RECOMMENDATIONS, seed: int = 5) -> dict[str, float]:
    """Held-out check of the recommender against the popularity baseline.

    For every client with at least five distinct ids one listed id (chosen
    by a seeded hash) is hidden; the model is trained on the rest.  Returns
    the share of those clients whose hidden id is among their ``k``
    recommendations, for ALS and for "the most-listed ids they lack".
    """
    indexed, _, _ = _indexed_listings(listings)
    indexed = indexed.checkpoint(eager=True)
    users = _eligible(indexed)
    pick = Window.partitionBy("user").orderBy(F.xxhash64("user", "item", F.lit(seed)), "item")
    hidden = (indexed.join(users, "user", "left_semi").withColumn("_r", F.row_number().over(pick))
              .where(F.col("_r") == 1).select("user", F.col("item").alias("hidden"))).checkpoint(eager=True)
    train = indexed.join(hidden.withColumnRenamed("hidden", "item"), ["user", "item"], "left_anti").checkpoint(eager=True)
    n_users = hidden.count()
    recs = _recommend_indexed(train, hidden.select("user"), k)
    als_hits = recs.join(hidden, (recs["user"] == hidden["user"]) & (recs["item"] == hidden["hidden"])).count()
    # Popularity: the hidden id is in a client's top k unseen popular ids when
    # its global rank minus the client's seen ids ranked above it is <= k.
    popularity = train.groupBy("item").agg(F.sum("strength").alias("_pop"))
    ranked = popularity.select("item", F.row_number().over(Window.orderBy(F.desc("_pop"), "item")).alias("_rank"))
    hidden_rank = hidden.join(ranked.withColumnRenamed("item", "hidden"), "hidden", "left")
    seen_above = (train.join(ranked, "item").join(hidden_rank.select("user", F.col("_rank").alias("_hr")), "user")
                  .where(F.col("_rank") < F.col("_hr")).groupBy("user").agg(F.count(F.lit(1)).alias("_above")))
    pop_hits = (hidden_rank.join(seen_above, "user", "left")
                .where(F.col("_rank").isNotNull() & (F.col("_rank") - F.coalesce("_above", F.lit(0)) <= k)).count())
    return {"clients": float(n_users), "als": als_hits / max(n_users, 1), "popular": pop_hits / max(n_users, 1)}


def audience_als_recommendations(spark: SparkSession, tables: str) -> DataFrame:
    """Ten new audience ids per client from a factor model of its listings."""
    return recommend_audiences(A.listings(audiences(spark, tables)))


def word_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Vectors for all guide-text words, learned from their neighbours."""
    sentences = text_lines(spark, tables).select(T.word_array("value").alias("words")).where(F.size("words") > 0)
    return M.word_vectors(sentences, "words")
