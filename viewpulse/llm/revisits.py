"""Completing "not modified" captures of a web archive.

A crawler that revisits a page may be told that nothing changed (status 304)
and then stores no content.  Such a capture is completed from the latest
earlier full response for the same canonical address, provided their
validators agree; headers that a 304 may renew are taken from the revisit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.sources.workspace import written

#: Headers that describe the stored content; a 304 never replaces them.
CONTENT_HEADERS = ["content-length", "content-encoding", "content-type", "content-range", "transfer-encoding",
                   "content-md5", "digest"]
NOT_MODIFIED = 304


def canonical_url(url: Column) -> Column:
    """Scheme and host in lower case, without default port, fragment or user;
    an empty path becomes ``/``."""
    whole = F.regexp_replace(url, r"(?s)#.*$", "")
    scheme = F.lower(F.regexp_extract(whole, r"^([A-Za-z][\w+.-]*)://", 1))
    host = F.lower(F.regexp_extract(whole, r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#]*)", 1))
    host = F.regexp_replace(host, F.when(scheme == "https", ":443$").otherwise(":80$"), "")
    rest = F.regexp_extract(whole, r"(?s)^[^:/?#]+://[^/?#]*(.*)$", 1)
    rest = F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest))
    return F.when(scheme == "", whole).otherwise(F.concat(scheme, F.lit("://"), host, rest))


def _validators_agree(revisit: Column, response: Column) -> Column:
    """Entity tags decide if both have one, else dates; with neither, nothing speaks against it."""
    tag = lambda h: F.regexp_replace(h["etag"], "^W/", "")
    return F.coalesce(tag(revisit) == tag(response), revisit["last-modified"] == response["last-modified"], F.lit(True))


def resolve_revisits(captures: DataFrame, carried: list[str]) -> DataFrame:
    """``captures`` with ``refers_to`` and ``resolution``.

    Needs ``record_id``, ``url``, ``fetched_at``, ``status`` and ``headers``
    (a map with lower-case names).  For each 304 the latest full response (200)
    fetched strictly earlier is looked up.  ``resolution`` is ``completed``
    (``refers_to`` names the response, the ``carried`` columns come from it and
    the headers of both are merged), ``changed`` (validators differ) or
    ``missing`` (no earlier response, or no address or time); it is null for
    other captures, which stay as they are.  Of responses at the same time the
    largest ``record_id`` counts.  Each ``record_id`` names one capture; rows that
    repeat it are copies and are all kept, each completed alike.

    An address's captures are searched day by day, and days are linked by one
    row each, so no task needs the whole history of a busy address.
    """
    url, day = canonical_url(F.col("url")).alias("_url"), F.to_date("fetched_at").alias("_day")
    dated = F.col("url").isNotNull() & F.col("fetched_at").isNotNull()
    known = F.map_filter("headers", lambda k, v: k.isin("etag", "last-modified") & v.isNotNull())
    full, revisit = F.col("status") == 200, F.col("status") == NOT_MODIFIED
    events = captures.where(dated & (full | revisit)).select(
        url, day, "fetched_at", revisit.alias("_revisit"), "record_id",
        F.when(full, F.struct(F.col("record_id").alias("id"), known["etag"].alias("etag"), known["last-modified"].alias("last-modified"))).alias("_response"))

    # At equal times revisits come first: a response must be earlier.
    in_day = Window.partitionBy("_url", "_day").orderBy("fetched_at", F.desc("_revisit"), "record_id")
    events = events.withColumn("_found", F.last("_response", ignorenulls=True).over(in_day))
    days = events.groupBy("_url", "_day").agg(F.expr("max_by(_response, struct(fetched_at, record_id)) FILTER (WHERE _response IS NOT NULL)").alias("_last"))
    earlier = Window.partitionBy("_url").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("_url", "_day", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    matches = (events.where("_revisit").join(days, ["_url", "_day"])
               .select(F.col("record_id").alias("_id"), F.coalesce("_found", "_carried").alias("_match"))
               .where("_match IS NOT NULL").dropDuplicates(["_id"]))
    matches = written(matches, "revisits")

    originals = captures.where(full).select(F.col("record_id").alias("_original"), F.struct("headers", *carried).alias("_source")).dropDuplicates(["_original"])
    matches = matches.join(originals, F.col("_match.id") == F.col("_original")).select("_id", "_match", "_source")
    revisits = captures.where(revisit).join(matches, F.col("record_id") == F.col("_id"), "left")
    agree = _validators_agree(F.col("headers"), F.col("_match"))
    completed = F.col("_match").isNotNull() & agree
    renewed = F.map_filter(F.coalesce("headers", F.create_map().cast("map<string,string>")), lambda k, v: ~k.isin(CONTENT_HEADERS))
    kept = F.map_filter(F.coalesce("_source.headers", F.create_map().cast("map<string,string>")),
                        lambda k, v: ~F.map_contains_key(renewed, k))
    merged = {"headers": F.when(completed, F.map_concat(kept, renewed)).otherwise(F.col("headers"))}
    merged |= {c: F.when(completed, F.col(f"_source.{c}")).otherwise(F.col(c)) for c in carried}
    plain = [c for c in captures.columns if c not in ("refers_to", "resolution")]
    revisits = revisits.select(
        *[merged.get(c, F.col(c)).alias(c) for c in plain], F.when(completed, F.col("_match.id")).alias("refers_to"),
        F.when(completed, "completed").when(F.col("_match").isNotNull(), "changed").otherwise("missing").alias("resolution"))
    others = captures.where(~F.coalesce(revisit, F.lit(False))).select(
        *plain, F.lit(None).cast(captures.schema["record_id"].dataType).alias("refers_to"), F.lit(None).cast("string").alias("resolution"))
    return revisits.unionByName(others)
