"""Approximate jobs: estimates with stated error bounds, sampled reports and
MinHash similarity, for questions where an exact answer costs too much."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.operators import audience as A
from viewpulse.operators import logs as L
from viewpulse.operators import sketches as S
from viewpulse.operators import text as T
from viewpulse.plans.audience_jobs import audiences
from viewpulse.plans.log_jobs import GUIDE_LOG_FIELDS_SQL, guide_logs, parse_logs
from viewpulse.plans.text_jobs import TEXT_TOKENS_SQL, text_lines

HEAVY_SHARE = 0.01
QUANTILES = (0.5, 0.9, 0.99, 0.999)
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20260302
# Reported pairs need J >= 0.6 caught and J < 0.3 excluded; 0.45 sits
# midway, several standard errors of a 256-function estimate from both.
SIMILAR_THRESHOLD = 0.45


def approx_distinct_devices_per_channel(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct viewing devices per channel (HyperLogLog++, 1% error)."""
    views = L.viewing_devices(guide_logs(spark, tables))
    est = S.distinct_estimate(views, ["channel"], "device", "devices_estimate")
    return est.select("channel", F.col("devices_estimate").cast("bigint"))


DISTINCT_DEVICES_PER_CHANNEL_SQL = (GUIDE_LOG_FIELDS_SQL + "SELECT channel, count(DISTINCT device) AS devices_estimate "
                                    "FROM logs WHERE device <> '' GROUP BY 1")


def approx_channel_heavy_hitters(spark: SparkSession, tables: str) -> DataFrame:
    """Channels with at least 1% of all view lines, with their counts."""
    counts = L.count_by(parse_logs(spark, tables), "channel", name="total_estimate")
    return S.heavy_hitters(counts, "channel", "total_estimate", HEAVY_SHARE)


HEAVY_CHANNELS_SQL = (GUIDE_LOG_FIELDS_SQL + "SELECT channel, total_estimate FROM (SELECT channel, count(*) AS total_estimate, "
                      "sum(count(*)) OVER () AS n FROM logs GROUP BY 1) WHERE total_estimate >= 0.01 * n")


def approx_device_view_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Quantiles of lines per viewing device."""
    per_device = L.count_by(L.viewing_devices(guide_logs(spark, tables)), "device", name="lines")
    return S.quantiles(per_device, "lines", QUANTILES, "lines_at_q")


def approx_distinct_words(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated number of distinct words (64 HyperLogLog++ buckets, ~0.25% error)."""
    return S.distinct_total_estimate(T.words(text_lines(spark, tables)), "word", "distinct_words_estimate")


DISTINCT_WORDS_SQL = TEXT_TOKENS_SQL + "SELECT count(DISTINCT word) AS distinct_words_estimate FROM words"


def sampled_channel_report(spark: SparkSession, tables: str, seed: int = SAMPLE_SEED) -> DataFrame:
    """Per-channel view counts estimated from a 1% Bernoulli sample.

    Every line is validated before sampling, so a bad line still fails the job.
    """
    sample = S.bernoulli_sample(parse_logs(spark, tables), SAMPLE_FRACTION, seed)
    counts = L.count_by(sample, "channel", name="sampled")
    return counts.withColumn("total_estimate", (F.col("sampled") * round(1 / SAMPLE_FRACTION)).cast("bigint"))


def minhash_similar_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of audience ids with similar client sets, found by MinHash LSH."""
    members = A.listings(audiences(spark, tables)).select("ca_id", "client")
    return S.minhash_similar_pairs(members, "ca_id", "client", SIMILAR_THRESHOLD)
