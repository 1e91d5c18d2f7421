"""Approximate answers with bounded error: distinct counts, quantiles,
samples and MinHash similarity.

Spark's HyperLogLog++ (``approx_count_distinct``) and Greenwald-Khanna
(``percentile_approx``) sketches merge partially inside every task, so an
estimate costs one small sketch per task and group instead of a shuffle of
the raw values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.sources.workspace import materialize

# Relative standard error 1%: HLL++ with 2^14 registers; exact-looking for small counts.
DISTINCT_RSD = 0.01


def distinct_estimate(df: DataFrame, group: Sequence[str], col: str, name: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct values of ``col`` per group."""
    return df.groupBy(*group).agg(F.approx_count_distinct(col, rsd).alias(name))


def distinct_total_estimate(df: DataFrame, col: str, name: str, buckets: int = 64, rsd: float = 0.02) -> DataFrame:
    """One row: estimated distinct values of ``col`` by stochastic averaging.

    Values are split into ``buckets`` by hash and each bucket gets its own
    small HyperLogLog++ sketch; the bucket estimates add up, and their
    independent errors add in quadrature, so the total's relative error is
    about rsd / sqrt(buckets) (0.25% by default).  Small sketches keep the
    partial aggregation cheap where one very precise sketch is not.
    """
    bucket = F.pmod(F.xxhash64(col), F.lit(buckets))
    per_bucket = df.groupBy(bucket.alias("_b")).agg(F.approx_count_distinct(col, rsd).alias("_e"))
    return per_bucket.agg(F.coalesce(F.sum("_e"), F.lit(0)).cast("bigint").alias(name))


def heavy_hitters(counts: DataFrame, key: str, total: str, share: float) -> DataFrame:
    """Keys holding at least ``share`` of the sum of ``total``.

    ``counts`` is already aggregated per key (one row per key, computed with
    partial aggregation), so the grand total is a window over those rows.
    The counts are exact, which satisfies any error bound.
    """
    grand = F.sum(total).over(Window.partitionBy())
    return counts.withColumn("_grand", grand).where(F.col(total) >= F.lit(share) * F.col("_grand")).drop("_grand")


def quantiles(values: DataFrame, col: str, qs: Sequence[float], name: str, accuracy: int = 10_000) -> DataFrame:
    """``(q, name)`` rows: approximate quantiles, rank error about 1/accuracy."""
    est = values.agg(F.percentile_approx(col, list(qs), accuracy).alias("_v"))
    q_array = F.array(*[F.lit(float(q)) for q in qs])
    return est.select(F.posexplode("_v").alias("_i", name)).select(
        F.element_at(q_array, F.col("_i") + 1).alias("q"), F.col(name).cast("bigint").alias(name)
    )


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Each row kept independently with probability ``fraction``."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


# MinHash locality-sensitive hashing: 256 hash functions in 64 bands of 4.
# A pair with Jaccard J becomes a candidate with probability
# 1 - (1 - J^4)^64 (0.9999 at J = 0.6); candidates are kept when the share
# of equal signature positions reaches the threshold.
MINHASH_FUNCTIONS = 256
MINHASH_BAND_ROWS = 4


def minhash_signatures(members: DataFrame, item: str, element: str, functions: int = MINHASH_FUNCTIONS) -> DataFrame:
    """``(item, sig)``: the minimum of each seeded 64-bit hash over the item's
    distinct elements, as an array ordered by hash function.

    All minima come from one partial aggregate, so a huge set costs one row per
    task in the shuffle.
    """
    minima = [F.min(F.xxhash64(F.lit(f), F.col(element))) for f in range(functions)]
    return members.groupBy(item).agg(F.array(*minima).alias("sig"))


def minhash_candidates(
    members: DataFrame, item: str, element: str,
    functions: int = MINHASH_FUNCTIONS, band_rows: int = MINHASH_BAND_ROWS,
) -> DataFrame:
    """``(<item>_1, <item>_2)`` pairs that share at least one band bucket."""
    first, second = f"{item}_1", f"{item}_2"
    sigs = minhash_signatures(members, item, element, functions)
    bands = functions // band_rows
    buckets = sigs.select(
        item,
        F.posexplode(F.transform(
            F.sequence(F.lit(0), F.lit(bands - 1)),
            lambda b: F.xxhash64(F.slice("sig", b * band_rows + 1, band_rows)),
        )).alias("_band", "_bucket"),
    )
    buckets = materialize(buckets)  # both join sides read it
    left = buckets.select(F.col(item).alias(first), "_band", "_bucket")
    right = buckets.select(F.col(item).alias(second), "_band", "_bucket")
    return (left.join(right, ["_band", "_bucket"]).where(F.col(first) < F.col(second))
            .select(first, second).distinct())


def minhash_similar_pairs(
    members: DataFrame, item: str, element: str, threshold: float,
    functions: int = MINHASH_FUNCTIONS, band_rows: int = MINHASH_BAND_ROWS,
) -> DataFrame:
    """``(<item>_1, <item>_2, jaccard_estimate)`` for pairs with Jaccard
    similarity of at least ``threshold``.

    Only pairs that share a band bucket are compared, and each candidate is
    verified against the actual sets (intersection by a join on the element),
    so the reported similarity is exact and false candidates drop out.  Pairs
    whose set sizes alone rule out the threshold drop out before that join.
    """
    first, second = f"{item}_1", f"{item}_2"
    distinct_members = materialize(members.select(item, element).distinct())
    candidates = minhash_candidates(distinct_members, item, element, functions, band_rows)
    sizes = distinct_members.groupBy(item).agg(F.count(F.lit(1)).alias("_n"))
    s1 = sizes.select(F.col(item).alias(first), F.col("_n").alias("_n1"))
    s2 = sizes.select(F.col(item).alias(second), F.col("_n").alias("_n2"))
    fitting = (candidates.join(s1, first).join(s2, second)
               .where(F.least("_n1", "_n2") / F.greatest("_n1", "_n2") >= threshold))
    m1 = distinct_members.select(F.col(item).alias(first), element)
    m2 = distinct_members.select(F.col(item).alias(second), element)
    shared = (fitting.join(m1, first).join(m2, [second, element])
              .groupBy(first, second, "_n1", "_n2").agg(F.count(F.lit(1)).alias("_shared")))
    jaccard = F.col("_shared") / (F.col("_n1") + F.col("_n2") - F.col("_shared"))
    return (shared.select(first, second, jaccard.alias("jaccard_estimate"))
            .where(F.col("jaccard_estimate") >= threshold))
