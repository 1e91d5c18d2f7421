"""Allowing and blocking web addresses by rules and, elsewhere, by a model.

A short list of rules decides the addresses it covers.  For the others a
logistic regression over hashed character n-grams of host and path, trained
from a small table of labelled addresses, gives the verdict.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``prefix`` is a host and the start of a path (``example.org/en/``); it
    covers the host and its subdomains."""

    prefix: str
    allow: bool

    @property
    def host(self) -> str:
        return self.prefix.partition("/")[0]

    @property
    def path(self) -> str:
        return self.prefix[len(self.host):]


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.translate(_part(url, 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a host part."""
    return _part(url, 2)


def _part(url: Column, group: int) -> Column:
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*+)([^?#]*+)", group)
    return F.coalesce(found, F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The prefix of the longest rule that covers an address, or null."""
    longest_first = sorted(rules, key=lambda r: (-len(r.prefix), r.prefix))
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path), F.lit(r.prefix))
            for r in longest_first]
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _character_grams(host: Column, path: Column, sizes: tuple[int, ...]) -> Column:
    """n-grams of ``^host$`` and of the path, marked by the part they come from."""
    def grams(mark: str, part: Column, n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(part) - (n - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), part.substr(i, F.lit(n))))

    whole_host = F.concat(F.lit("^"), host, F.lit("$"))
    return F.concat(*[grams(m, part, n) for m, part in (("h", whole_host), ("p", path)) for n in sizes])


def train(labelled: DataFrame, url: str, blocked: str, sizes: tuple[int, ...] = (2, 3, 4),
          buckets: int = 1 << 14, max_rows: int = 20_000) -> PipelineModel | None:
    """A model of ``blocked`` (boolean) from at most ``max_rows`` distinct labelled
    addresses, picked by hash.  Null labels are left out, and an address with
    both is taken with each once.  None when the table does not hold both verdicts."""
    rows = (labelled.where(F.col(blocked).isNotNull())
            .select(F.col(url).alias("_url"), F.col(blocked).cast("double").alias("_label")).distinct()
            .orderBy(F.xxhash64("_url"), "_url", "_label").limit(max_rows))
    rows = rows.withColumn("_grams", _character_grams(host_of(F.col("_url")), path_of(F.col("_url")), sizes)).cache()
    try:
        if rows.select("_label").distinct().count() < 2:
            return None
        stages = [HashingTF(inputCol="_grams", outputCol="_features", numFeatures=buckets, binary=True),
                  LogisticRegression(featuresCol="_features", labelCol="_label", probabilityCol="_probability",
                                     rawPredictionCol="_raw", predictionCol="_predicted",
                                     regParam=1e-4, maxIter=25)]
        return Pipeline(stages=stages).fit(rows)
    finally:
        rows.unpersist()


def judge(pages: DataFrame, url: str, rules: list[Rule], model: PipelineModel | None,
          sizes: tuple[int, ...] = (2, 3, 4), threshold: float = 0.5) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``block_score`` and
    ``verdict`` (``allow`` or ``block``), replacing columns of those names.

    A null address or one without ``://`` has an empty host and path, fits no
    rule and is scored like any other.  Without a model the score is null and
    addresses beyond the rules are allowed.
    """
    made = ["host", "path", "rule", "block_score", "verdict"]
    rows = pages.withColumn("_url", F.col(url)).drop(*[c for c in made if c != url])
    rows = rows.withColumns({"host": host_of(F.col("_url")), "path": path_of(F.col("_url"))})
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    if model is None:
        rows = rows.withColumn("block_score", F.lit(None).cast("double"))
    else:
        rows = model.transform(rows.withColumn("_grams", _character_grams(F.col("host"), F.col("path"), sizes)))
        rows = rows.withColumn("block_score", vector_to_array("_probability")[1])
    blocking = [r.prefix for r in rules if not r.allow]
    by_rule = F.when(F.col("rule").isin(blocking), "block").when(F.col("rule").isNotNull(), "allow")
    by_model = F.when(F.col("block_score") >= threshold, "block").otherwise("allow")
    return (rows.withColumn("verdict", F.coalesce(by_rule, by_model))
            .select(*[c for c in pages.columns if c not in made or c == url], *[c for c in made if c != url]))
