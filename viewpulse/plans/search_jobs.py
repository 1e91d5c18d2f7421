"""Jobs over what viewers search for in the guide."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.operators import logs as L
from viewpulse.operators.coverage import count_holders, folded_words
from viewpulse.operators.following import next_in_session
from viewpulse.plans.log_jobs import GUIDE_LOG_FIELDS_SQL, guide_lines, guide_logs
from viewpulse.plans.text_jobs import text_lines

SEARCH_PAGE = "/search?q="


def search_term(page: Column) -> Column:
    """The term of a search page as written, up to the first '&'; null for other pages."""
    term = F.substring_index(F.substring(page, len(SEARCH_PAGE) + 1, 2**31 - 1), "&", 1)
    return F.when(page.startswith(SEARCH_PAGE), term)


def decoded_term(term: Column) -> Column:
    """``term`` with its percent escapes decoded as UTF-8, or as written where one is malformed."""
    # The decoder also turns '+' into a blank; neither is part of a word.
    return F.when(term.rlike(r"%(?![0-9A-Fa-f]{2})"), term).otherwise(F.try_url_decode(term))


def search_text_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Per search term: how often viewers searched for it and how many lines of
    the guide text hold all of its words, to show what the guide fails to describe."""
    page = F.get(F.split("value", r"\|", 4), F.lit(2))
    terms = guide_lines(spark, tables).select(search_term(page).alias("term")).where("term IS NOT NULL")
    counted = terms.groupBy("term").agg(F.count(F.lit(1)).alias("searches"))
    sets = counted.withColumn("_asked", folded_words(decoded_term(F.col("term"))))
    return count_holders(sets, "_asked", text_lines(spark, tables), "value", "text_lines").drop("_asked")


def search_term_channels(spark: SparkSession, tables: str) -> DataFrame:
    """Per search term and channel: the searches after which the device, in the
    same session, first opened a page of that channel, and the devices behind them."""
    logs = L.viewing_devices(guide_logs(spark, tables)).select(
        "device", L.epoch_micros(L.event_time()).alias("time"), "file_name", "line_no", "channel",
        search_term(F.col("page")).alias("term")).where("time IS NOT NULL")
    led = next_in_session(logs, "device", "time", ["file_name", "line_no"], "channel", "next_channel", F.col("term").isNull())
    found = led.where("term IS NOT NULL AND next_channel IS NOT NULL").select("term", F.col("next_channel").alias("channel"), "device", "time")
    per_device = found.distinct().groupBy("term", "channel", "device").agg(F.count(F.lit(1)).alias("_searches"))
    return per_device.groupBy("term", "channel").agg(F.sum("_searches").alias("searches"), F.count(F.lit(1)).alias("devices"))


# DuckDB: distinct lines with a device and a readable time, in order, with the number of their session.
SESSION_LINES_SQL = GUIDE_LOG_FIELDS_SQL + r""", events AS (
  SELECT DISTINCT device, channel, page, file_name, line_no, TRY_CAST(replace(created, 'T', ' ') AS TIMESTAMP) AS ts FROM logs
  WHERE device <> '' AND regexp_full_match(created, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')),
gaps AS (SELECT *, CASE WHEN ts - lag(ts) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens FROM events WHERE ts IS NOT NULL
         WINDOW w AS (PARTITION BY device ORDER BY ts, file_name, line_no)),
sessions AS (SELECT *, sum(opens) OVER (PARTITION BY device ORDER BY ts, file_name, line_no) AS session FROM gaps)
"""
SEARCH_TERM_CHANNELS_SQL = SESSION_LINES_SQL + r""", led AS (
  SELECT device, ts, page, first_value(CASE WHEN NOT starts_with(page, '/search?q=') THEN channel END IGNORE NULLS) OVER (
    PARTITION BY device, session ORDER BY ts, file_name, line_no ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS channel FROM sessions)
SELECT split_part(substr(page, 11), '&', 1) AS term, channel, count(DISTINCT (device, ts)) AS searches, count(DISTINCT device) AS devices
FROM led WHERE starts_with(page, '/search?q=') AND channel IS NOT NULL GROUP BY 1, 2
"""
