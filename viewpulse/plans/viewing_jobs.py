"""Jobs over how devices view from one moment, and one day, to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewpulse.operators import audience as A
from viewpulse.operators import logs as L
from viewpulse.operators.concurrency import daily_peaks
from viewpulse.operators.following import MINUTE, next_in_session
from viewpulse.plans.audience_jobs import AUDIENCE_FIELDS_SQL, audiences
from viewpulse.plans.log_jobs import GUIDE_LOG_FIELDS_SQL, guide_logs
from viewpulse.plans.search_jobs import SESSION_LINES_SQL

#: A device stays on a channel until its next line, but no longer than this.
LONGEST_STAY_MINUTES = 30
#: Days whose views fit one 64-bit bitmap.
BITMAP_DAYS = 64


def channel_transitions(spark: SparkSession, tables: str) -> DataFrame:
    """How often a device's next view within 30 minutes is on another channel,
    per channel left and channel entered, to map viewing paths."""
    views = L.viewing_devices(guide_logs(spark, tables)).select(
        "device", L.epoch_micros(L.event_time()).alias("time"), "file_name", "line_no", "channel").where("time IS NOT NULL")
    followed = next_in_session(views, "device", "time", ["file_name", "line_no"], "channel", "to_channel")
    moves = followed.where(F.col("channel") != F.col("to_channel")).withColumnRenamed("channel", "from_channel")
    return L.count_by(moves, "from_channel", "to_channel")


CHANNEL_TRANSITIONS_SQL = SESSION_LINES_SQL + r""", moves AS (
  SELECT channel AS from_channel, lead(channel) OVER (PARTITION BY device, session ORDER BY ts, file_name, line_no) AS to_channel FROM sessions)
SELECT from_channel, to_channel, count(*) AS total FROM moves WHERE from_channel <> to_channel GROUP BY 1, 2
"""


def channel_peak_audience(spark: SparkSession, tables: str) -> DataFrame:
    """Per channel and day: the most devices on it at the same moment, and the
    first such moment, to size capacity and compare audiences."""
    views = L.viewing_devices(guide_logs(spark, tables)).select(
        "device", L.epoch_micros(L.event_time()).alias("time"), "file_name", "line_no", "channel").where("time IS NOT NULL")
    followed = next_in_session(views, "device", "time", ["file_name", "line_no"], "time", "until", gap_minutes=LONGEST_STAY_MINUTES)
    return daily_peaks(followed.withColumn("until", F.coalesce("until", F.col("time") + LONGEST_STAY_MINUTES * MINUTE)), "channel", "time", "until")


CHANNEL_PEAK_AUDIENCE_SQL = SESSION_LINES_SQL + r""", stays AS (
  SELECT channel, ts AS here, least(ts + INTERVAL 30 MINUTE, coalesce(lead(ts) OVER (PARTITION BY device ORDER BY ts, file_name, line_no), ts + INTERVAL 30 MINUTE)) AS gone
  FROM sessions),
days AS (SELECT channel, CAST(here AS DATE) AS day, here, gone FROM stays WHERE gone > here
         UNION ALL SELECT channel, CAST(gone AS DATE), CAST(CAST(gone AS DATE) AS TIMESTAMP), gone FROM stays WHERE CAST(gone AS DATE) > CAST(here AS DATE) AND gone > CAST(gone AS DATE)),
moments AS (SELECT a.channel, a.day, a.here, count(*) AS present FROM (SELECT DISTINCT channel, day, here FROM days) a
            JOIN days b ON a.channel = b.channel AND a.day = b.day AND b.here <= a.here AND b.gone > a.here GROUP BY 1, 2, 3)
SELECT channel, day, max(present) AS peak, arg_max(here, (present, -epoch_us(here))) AS peak_at FROM moments GROUP BY 1, 2
"""


def device_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Per day on which devices first viewed and number of days later: how many
    of these devices viewed on that later day, and their share."""
    day = F.unix_date(F.when(F.substring("created", 1, 10).rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.substring("created", 1, 10).try_cast("date")))
    days = L.viewing_devices(guide_logs(spark, tables)).select("device", day.alias("_day")).where("_day IS NOT NULL")
    # One bitmap per device and 64 days, merged before anything is shuffled.
    bit = F.expr(f"shiftleft(1L, cast(pmod(_day, {BITMAP_DAYS}) AS int))")
    viewed = days.groupBy("device", F.floor(F.col("_day") / BITMAP_DAYS).alias("_from")).agg(F.bit_or(bit).alias("_days"), F.min("_day").alias("_first"))
    since = viewed.withColumn("_first", F.min("_first").over(Window.partitionBy("device")))
    # Devices with the same first day and the same bitmap are counted before their days are listed.
    alike = since.groupBy("_first", "_from", "_days").agg(F.count(F.lit(1)).alias("_devices"))
    listed = alike.withColumn("_bit", F.explode(F.sequence(F.lit(0), F.lit(BITMAP_DAYS - 1)))).where(F.expr("getbit(_days, _bit) = 1"))
    later = (F.col("_from") * BITMAP_DAYS + F.col("_bit") - F.col("_first")).cast("int")
    counted = listed.groupBy("_first", later.alias("days_later")).agg(F.sum("_devices").alias("devices"))
    everyone = F.max(F.when(F.col("days_later") == 0, F.col("devices"))).over(Window.partitionBy("_first"))
    return counted.select(F.date_from_unix_date(F.col("_first").cast("int")).alias("first_day"), "days_later", "devices",
                          (F.col("devices") / everyone).alias("share"))


DEVICE_RETENTION_SQL = GUIDE_LOG_FIELDS_SQL + r""", days AS (
  SELECT DISTINCT device, TRY_CAST(substr(created, 1, 10) AS DATE) AS day FROM logs
  WHERE device <> '' AND regexp_full_match(substr(created, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')),
since AS (SELECT device, day, min(day) OVER (PARTITION BY device) AS first_day FROM days WHERE day IS NOT NULL)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, count(*) AS devices,
       count(*) / max(count(*)) OVER (PARTITION BY first_day) AS share FROM since GROUP BY 1, 2
"""


def audience_channel_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per audience id and channel: the id's clients who viewed the channel, its
    clients who viewed anything, and how much keener they are on the channel
    than viewers at large."""
    views = L.viewing_devices(guide_logs(spark, tables)).select(F.col("device").alias("client"), "channel")
    listed = A.audience_edges(audiences(spark, tables)).where("client != ''")
    return A.channel_profile(listed, views)


AUDIENCE_CHANNEL_PROFILE_SQL = (
    AUDIENCE_FIELDS_SQL + GUIDE_LOG_FIELDS_SQL.replace("WITH split_lines", ", log_lines", 1).replace("FROM split_lines", "FROM log_lines")
    + r""", views AS (SELECT DISTINCT device AS client, channel FROM logs WHERE device <> ''),
listed AS (SELECT DISTINCT client, ca_id FROM edges WHERE client <> ''),
reach AS (SELECT channel, count(*) / (SELECT count(DISTINCT client) FROM views) AS share FROM views GROUP BY 1),
viewers AS (SELECT ca_id, count(*) AS n FROM listed WHERE client IN (SELECT client FROM views) GROUP BY 1)
SELECT ca_id, channel, count(*) AS viewers, any_value(n) AS audience_viewers, count(*) / any_value(n) / any_value(share) AS affinity
FROM listed JOIN views USING (client) JOIN viewers USING (ca_id) JOIN reach USING (channel) GROUP BY 1, 2
""")
