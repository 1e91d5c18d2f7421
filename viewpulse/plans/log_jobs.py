"""Jobs over the guide's page-view logs.

Every job validates all lines it reads: guide logs are trusted, so a single
malformed line stops the job rather than being silently miscounted.  The
``*_SQL`` constants state each result in DuckDB's dialect over the raw
tables; the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewpulse.functions.fields import day_hour, register_functions
from viewpulse.operators import logs as L
from viewpulse.operators.delivery import delivery_gaps
from viewpulse.operators.pairs import pair_totals, weighted_items
from viewpulse.operators.ranking import top_k, top_k_per_group
from viewpulse.sources.files import read_table

GUIDE_LOGS = "guide_log_lines"
EXPORT_LOGS = "export_log_lines"
REPORT_LIMIT = 1000
TOP_LIMIT = 10
CHANNEL_HEADER = "Channel     ,    total  "
HOUR_HEADER = "group by hour     ,    total  "


def guide_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, GUIDE_LOGS)


def guide_logs(spark: SparkSession, tables: str) -> DataFrame:
    """All fields of the validated guide log lines, with lineage columns."""
    return L.validated_log_fields(guide_lines(spark, tables))


# DuckDB: typed fields of log lines, split like Java (trailing empty fields
# dropped) with the channel parsed strictly after trimming U+0000-U+0020.
LOG_FIELDS_SQL_TEMPLATE = r"""
WITH split_lines AS (
  SELECT file_name, line_no, {received_at} AS received_at, value,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, '|') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, '|'), '|') END AS p
  FROM {table}),
logs AS (
  SELECT file_name, line_no, received_at, value, len(p) AS n_fields, p[1] AS created, p[2] AS device,
         p[3] AS page, p[4] AS provider, p[5] AS category,
         CASE WHEN regexp_matches(regexp_replace(p[6], '^[\x01-\x20]+|[\x01-\x20]+$', '', 'g'), '^[+-]?[0-9]+$')
              THEN TRY_CAST(regexp_replace(p[6], '^[\x01-\x20]+|[\x01-\x20]+$', '', 'g') AS INTEGER) END AS channel
  FROM split_lines)
"""
GUIDE_LOG_FIELDS_SQL = LOG_FIELDS_SQL_TEMPLATE.format(table="guide_log_lines", received_at="received_at")
EXPORT_LOG_FIELDS_SQL = LOG_FIELDS_SQL_TEMPLATE.format(table="export_log_lines", received_at="NULL")


def parse_logs(spark: SparkSession, tables: str) -> DataFrame:
    """Typed records (created, provider, category, channel), one per line."""
    return L.parse_logs(guide_lines(spark, tables))


PARSE_LOGS_SQL = GUIDE_LOG_FIELDS_SQL + "SELECT created, provider, category, channel FROM logs"


def total_count(spark: SparkSession, tables: str) -> DataFrame:
    """Number of log lines; every line is validated although no field is read."""
    return L.total_count(parse_logs(spark, tables))


TOTAL_COUNT_SQL = GUIDE_LOG_FIELDS_SQL + "SELECT count(*) AS total FROM logs"


def count_by_channel(spark: SparkSession, tables: str, k: int = REPORT_LIMIT) -> DataFrame:
    """Lines per channel, the ``k`` busiest channels first."""
    return L.top_channels(parse_logs(spark, tables), k)


CHANNEL_COUNTS_SQL = GUIDE_LOG_FIELDS_SQL + "SELECT channel, count(*) AS total FROM logs GROUP BY channel"
BUSIEST_CHANNELS_SQL = CHANNEL_COUNTS_SQL + " ORDER BY total DESC, channel LIMIT 1000"
TOP_TEN_CHANNELS_SQL = CHANNEL_COUNTS_SQL + " ORDER BY total DESC, channel LIMIT 10"


def count_by_hour(spark: SparkSession, tables: str, k: int = REPORT_LIMIT) -> DataFrame:
    """Lines per date-hour bucket, the ``k`` busiest buckets first."""
    return L.top_hours(parse_logs(spark, tables), k)


HOUR_COUNTS_SQL = (GUIDE_LOG_FIELDS_SQL
                   + "SELECT substr(created, 1, 13) AS day_hour, count(*) AS total FROM logs GROUP BY 1")
BUSIEST_HOURS_SQL = HOUR_COUNTS_SQL + " ORDER BY total DESC, day_hour LIMIT 1000"
TOP_TEN_HOURS_SQL = HOUR_COUNTS_SQL + " ORDER BY total DESC, day_hour LIMIT 10"


def top_channels(spark: SparkSession, tables: str) -> DataFrame:
    """The ten channels with the most lines."""
    return count_by_channel(spark, tables, TOP_LIMIT)


def top_hours(spark: SparkSession, tables: str) -> DataFrame:
    """The ten date-hour buckets with the most lines."""
    return count_by_hour(spark, tables, TOP_LIMIT)


def to_day_with_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Every parsed line with its bucket, computed by the SQL-registered function."""
    register_functions(spark)
    return parse_logs(spark, tables).selectExpr("created", "to_day_with_hour(created) AS day_hour")


CREATED_WITH_HOUR_SQL = GUIDE_LOG_FIELDS_SQL + "SELECT created, substr(created, 1, 13) AS day_hour FROM logs"

STAT_LOGS_VIEW = "stat_logs"
HOURLY_COUNT_QUERY = (
    "SELECT to_day_with_hour(created) AS day_hour, count(*) AS total "
    f"FROM {STAT_LOGS_VIEW} GROUP BY to_day_with_hour(created)"
)


def register_log_view(spark: SparkSession, logs: DataFrame) -> None:
    """Expose parsed logs as the SQL view ``stat_logs`` plus ``to_day_with_hour``."""
    logs.select("created", "provider", "category", "channel").createOrReplaceTempView(STAT_LOGS_VIEW)
    register_functions(spark)


def log_view_sql(spark: SparkSession, tables: str) -> DataFrame:
    """Per-bucket line counts answered through SQL over the ``stat_logs`` view."""
    register_log_view(spark, parse_logs(spark, tables))
    return spark.sql(HOURLY_COUNT_QUERY)


def log_report(spark: SparkSession, tables: str, k: int = REPORT_LIMIT) -> DataFrame:
    """The ``k`` busiest channels with their totals and the grand total of lines."""
    counts = L.count_by(parse_logs(spark, tables), "channel")
    # The window runs over the per-channel counts, one row per channel.
    with_grand = counts.withColumn("grand_total", F.sum("total").over(Window.partitionBy()).cast("bigint"))
    return top_k(with_grand, k, [F.desc("total"), F.asc("channel")])


LOG_REPORT_SQL = (GUIDE_LOG_FIELDS_SQL + "SELECT channel, count(*) AS total, "
                  "(SELECT count(*) FROM logs) AS grand_total FROM logs GROUP BY channel "
                  "ORDER BY total DESC, channel LIMIT 1000")


def channel_report(spark: SparkSession, tables: str, k: int = REPORT_LIMIT) -> DataFrame:
    """``rank, value`` lines 'channel,total' for the ``k`` busiest channels."""
    return L.report_lines(L.top_channels(parse_logs(spark, tables), k, rank="rank"), "channel")


CHANNEL_REPORT_SQL = (GUIDE_LOG_FIELDS_SQL + "SELECT CAST(row_number() OVER (ORDER BY total DESC, channel) AS INTEGER) AS rank, "
                      "channel::VARCHAR || ',' || total::VARCHAR AS value FROM "
                      "(SELECT channel, count(*) AS total FROM logs GROUP BY channel) "
                      "ORDER BY rank LIMIT 1000")


def hour_report(spark: SparkSession, tables: str, k: int = REPORT_LIMIT) -> DataFrame:
    """``rank, value`` lines 'day_hour,total' for the ``k`` busiest buckets."""
    return L.report_lines(L.top_hours(parse_logs(spark, tables), k, rank="rank"), "day_hour")


HOUR_REPORT_SQL = (GUIDE_LOG_FIELDS_SQL + "SELECT CAST(row_number() OVER (ORDER BY total DESC, day_hour) AS INTEGER) AS rank, "
                   "day_hour || ',' || total::VARCHAR AS value FROM "
                   "(SELECT substr(created, 1, 13) AS day_hour, count(*) AS total FROM logs GROUP BY 1) "
                   "ORDER BY rank LIMIT 1000")


def count_by_provider(spark: SparkSession, tables: str) -> DataFrame:
    """Lines per provider name exactly as written."""
    return L.count_by(parse_logs(spark, tables), "provider")


PROVIDER_COUNTS_SQL = GUIDE_LOG_FIELDS_SQL + "SELECT provider, count(*) AS total FROM logs GROUP BY 1"


def count_by_category(spark: SparkSession, tables: str) -> DataFrame:
    """Lines per programme category exactly as written."""
    return L.count_by(parse_logs(spark, tables), "category")


CATEGORY_COUNTS_SQL = GUIDE_LOG_FIELDS_SQL + "SELECT category, count(*) AS total FROM logs GROUP BY 1"


def channel_hour_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Lines per (date-hour bucket, channel)."""
    return L.count_by(L.with_day_hour(parse_logs(spark, tables)), "day_hour", "channel")


CHANNEL_HOUR_COUNTS_SQL = (GUIDE_LOG_FIELDS_SQL + "SELECT substr(created, 1, 13) AS day_hour, channel, "
                           "count(*) AS total FROM logs GROUP BY 1, 2")


def daily_channel_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Lines per (day, channel); day is the first 10 characters of created."""
    logs = parse_logs(spark, tables).withColumn("day", F.substring("created", 1, 10))
    return L.count_by(logs, "day", "channel")


DAILY_CHANNEL_COUNTS_SQL = (GUIDE_LOG_FIELDS_SQL + "SELECT substr(created, 1, 10) AS day, channel, "
                            "count(*) AS total FROM logs GROUP BY 1, 2")


def top_channels_per_hour(spark: SparkSession, tables: str, k: int = 3) -> DataFrame:
    """The ``k`` busiest channels of every date-hour bucket."""
    counts = channel_hour_counts(spark, tables)
    ranked = top_k_per_group(counts, ["day_hour"], k, [F.desc("total"), F.asc("channel")])
    return ranked.select("day_hour", F.col("rank").cast("int"), "channel", "total")


TOP_CHANNELS_PER_HOUR_SQL = (GUIDE_LOG_FIELDS_SQL + "SELECT day_hour, rank, channel, total FROM ("
                             "SELECT day_hour, channel, total, CAST(row_number() OVER (PARTITION BY day_hour "
                             "ORDER BY total DESC, channel) AS INTEGER) AS rank FROM ("
                             "SELECT substr(created, 1, 13) AS day_hour, channel, count(*) AS total "
                             "FROM logs GROUP BY 1, 2)) WHERE rank <= 3")


def channel_share_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Each channel's share of the lines of its date-hour bucket."""
    counts = channel_hour_counts(spark, tables)
    hour_total = F.sum("total").over(Window.partitionBy("day_hour")).cast("bigint")
    return counts.withColumn("hour_total", hour_total).withColumn(
        "share", F.col("total") / F.col("hour_total")
    )


CHANNEL_SHARE_BY_HOUR_SQL = (GUIDE_LOG_FIELDS_SQL + "SELECT day_hour, channel, total, "
                             "CAST(sum(total) OVER (PARTITION BY day_hour) AS BIGINT) AS hour_total, "
                             "total / sum(total) OVER (PARTITION BY day_hour) AS share FROM ("
                             "SELECT substr(created, 1, 13) AS day_hour, channel, count(*) AS total "
                             "FROM logs GROUP BY 1, 2)")


def hourly_active_devices(spark: SparkSession, tables: str) -> DataFrame:
    """Lines and distinct non-empty devices per date-hour bucket."""
    logs = guide_logs(spark, tables).withColumn("day_hour", day_hour("created"))
    return logs.groupBy("day_hour").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(F.when(F.col("device") != "", F.col("device"))).alias("devices"),
    )


HOURLY_ACTIVE_DEVICES_SQL = (GUIDE_LOG_FIELDS_SQL + "SELECT substr(created, 1, 13) AS day_hour, count(*) AS lines, "
                             "count(DISTINCT CASE WHEN device <> '' THEN device END) AS devices FROM logs GROUP BY 1")


def device_channel_views(spark: SparkSession, tables: str) -> DataFrame:
    """View lines per (device, channel), anonymous views left out."""
    return L.count_by(L.viewing_devices(guide_logs(spark, tables)), "device", "channel", name="views")


DEVICE_CHANNEL_VIEWS_SQL = (GUIDE_LOG_FIELDS_SQL + "SELECT device, channel, count(*) AS views FROM logs "
                            "WHERE device <> '' GROUP BY 1, 2")


def log_audience_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """For channels a < b: sum over devices of lines(d, a) * lines(d, b)."""
    views = L.viewing_devices(guide_logs(spark, tables))
    weighted = weighted_items(views, "device", "channel", "views")
    return pair_totals(weighted, "device", "channel", "views", names=("channel_1", "channel_2"))


LOG_AUDIENCE_PAIRS_SQL = (GUIDE_LOG_FIELDS_SQL + ", v AS (SELECT device, channel, count(*) AS m FROM logs "
                          "WHERE device <> '' GROUP BY 1, 2) SELECT a.channel AS channel_1, b.channel AS channel_2, "
                          "CAST(sum(a.m * b.m) AS BIGINT) AS total FROM v a JOIN v b ON a.device = b.device "
                          "AND a.channel < b.channel GROUP BY 1, 2")


def channel_reach(spark: SparkSession, tables: str) -> DataFrame:
    """Per channel: lines with a device, distinct devices and lines per device."""
    views = L.viewing_devices(guide_logs(spark, tables))
    return views.groupBy("channel").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("device").alias("devices")
    ).withColumn("lines_per_device", F.col("lines") / F.col("devices"))


CHANNEL_REACH_SQL = (GUIDE_LOG_FIELDS_SQL + "SELECT channel, count(*) AS lines, count(DISTINCT device) AS devices, "
                     "count(*) / count(DISTINCT device) AS lines_per_device FROM logs WHERE device <> '' GROUP BY 1")


def hour_of_day_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Lines per hour of day (characters 12-13 of created), over all dates."""
    logs = L.with_day_hour(parse_logs(spark, tables))
    return L.count_by(logs.withColumn("hour", F.substring("day_hour", 12, 2)), "hour")


HOUR_OF_DAY_COUNTS_SQL = GUIDE_LOG_FIELDS_SQL + "SELECT substr(created, 12, 2) AS hour, count(*) AS total FROM logs GROUP BY 1"


def top_devices(spark: SparkSession, tables: str, k: int = TOP_LIMIT) -> DataFrame:
    """The ``k`` devices with the most lines; test boxes and skew show up here."""
    counts = L.count_by(L.viewing_devices(guide_logs(spark, tables)), "device")
    ranked = top_k(counts, k, [F.desc("total"), F.asc("device")], rank="rank")
    return ranked.select(F.col("rank").cast("int"), "device", "total")


TOP_DEVICES_SQL = (GUIDE_LOG_FIELDS_SQL + "SELECT CAST(row_number() OVER (ORDER BY total DESC, device) AS INTEGER) AS rank, "
                   "device, total FROM (SELECT device, count(*) AS total FROM logs WHERE device <> '' GROUP BY 1) "
                   "ORDER BY rank LIMIT 10")


def device_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Per device: lines, distinct channels, first and last created strings."""
    views = L.viewing_devices(guide_logs(spark, tables))
    return views.groupBy("device").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("channel").alias("channels"),
        F.min("created").alias("first_created"),
        F.max("created").alias("last_created"),
    )


DEVICE_ACTIVITY_SQL = (GUIDE_LOG_FIELDS_SQL + "SELECT device, count(*) AS lines, count(DISTINCT channel) AS channels, "
                       "min(created) AS first_created, max(created) AS last_created FROM logs WHERE device <> '' GROUP BY 1")


def dedup_log_lines(spark: SparkSession, tables: str) -> DataFrame:
    """One row per (file_name, line_no): copies from files loaded twice removed."""
    lines = guide_lines(spark, tables).select("file_name", "line_no", "received_at", "value")
    return lines.dropDuplicates(["file_name", "line_no"])


DEDUP_LOG_LINES_SQL = ("SELECT DISTINCT ON (file_name, line_no) file_name, line_no, received_at, value "
                       "FROM guide_log_lines")


def dedup_channel_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Lines per channel after removing copies of repeated file loads."""
    # Only the channel is shuffled with the key, not the whole line.
    logs = L.validated_log_fields(guide_lines(spark, tables).select("file_name", "line_no", "value"))
    return L.count_by(logs.select("file_name", "line_no", "channel").dropDuplicates(["file_name", "line_no"]), "channel")


DEDUP_CHANNEL_COUNTS_SQL = GUIDE_LOG_FIELDS_SQL.replace(
    "FROM guide_log_lines)",
    "FROM (SELECT DISTINCT ON (file_name, line_no) * FROM guide_log_lines))",
) + "SELECT channel, count(*) AS total FROM logs GROUP BY 1"


def line_lateness(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, created, lateness_hours)`` per line, copies included:
    whole hours from the created hour to the hour of the file it arrived in,
    null when created does not start with 'yyyy-MM-dd HH' (or 'T')."""
    created = F.get(F.split("value", r"\|", 2), 0)
    line_hour = F.substring(created, 1, 13)
    well_formed = line_hour.rlike(r"^\d{4}-\d{2}-\d{2}[ T]([01]\d|2[0-3])$")
    file_date, file_hh = L.file_hour_parts("file_name")
    line_date = F.substring(line_hour, 1, 10).try_cast("date")
    lateness = (F.date_diff(file_date.try_cast("date"), line_date) * 24
                + file_hh.cast("int") - F.substring(line_hour, 12, 2).cast("int"))
    return lines.select("file_name", "line_no", created.alias("created"),
                        F.when(well_formed, lateness).cast("int").alias("lateness_hours"))


def late_log_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines filed under a later hour than their created hour, with the delay."""
    # Copies of a line are equally late, so only late lines need to be shuffled.
    late = line_lateness(guide_lines(spark, tables)).where(F.col("lateness_hours") > 0)
    return late.dropDuplicates(["file_name", "line_no"])


def collector_lateness(spark: SparkSession, tables: str) -> DataFrame:
    """Per edge collector: distinct lines, late lines, their share and the
    longest delay in hours, to find collectors that hold files back."""
    lateness = line_lateness(guide_lines(spark, tables)).drop("created")
    per_line = lateness.dropDuplicates(["file_name", "line_no"]).withColumn(
        "collector", F.regexp_extract("file_name", r"([^/]+)\.[^./]+$", 1))
    late = F.col("lateness_hours") > 0
    return per_line.groupBy("collector").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(late, 1)).alias("late_lines"),
        F.coalesce(F.max(F.when(late, F.col("lateness_hours"))), F.lit(0)).alias("max_lateness_hours"),
    ).withColumn("late_share", F.col("late_lines") / F.col("lines"))


def log_line_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Status of every guide and export line: 'ok' or the defect."""
    sources = []
    for source, table in (("guide", GUIDE_LOGS), ("export", EXPORT_LOGS)):
        lines = read_table(spark, tables, table).select("file_name", "line_no", "value")
        checked = L.with_log_fields(lines)
        sources.append(checked.select(
            F.lit(source).alias("source"), "file_name", "line_no", "status",
            ((F.col("status") == L.STATUS_OK) & (F.length("created") < 13)).alias("short_created"),
        ))
    return sources[0].unionByName(sources[1])


LATE_LOG_LINES_SQL = r"""
WITH d AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, value FROM guide_log_lines),
f AS (SELECT file_name, line_no, split_part(value, '|', 1) AS created,
             regexp_extract(file_name, 'pv/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{2})/', 1) AS fd,
             regexp_extract(file_name, 'pv/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{2})/', 2) AS fh FROM d),
g AS (SELECT *, substr(created, 1, 13) AS lh FROM f
      WHERE regexp_full_match(substr(created, 1, 13), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3])') AND fd <> ''),
h AS (SELECT file_name, line_no, created,
             CAST(date_diff('day', TRY_CAST(substr(lh, 1, 10) AS DATE), TRY_CAST(fd AS DATE)) * 24
                  + CAST(fh AS INTEGER) - CAST(substr(lh, 12, 2) AS INTEGER) AS INTEGER) AS lateness_hours FROM g)
SELECT * FROM h WHERE lateness_hours > 0
"""

# DuckDB: per collector, distinct lines, late lines and the longest delay.
COLLECTOR_LATENESS_SQL = r"""
WITH d AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, value FROM guide_log_lines),
f AS (SELECT file_name, split_part(value, '|', 1) AS created,
             regexp_extract(file_name, 'pv/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{2})/', 1) AS fd,
             regexp_extract(file_name, 'pv/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{2})/', 2) AS fh FROM d),
h AS (SELECT file_name,
             CASE WHEN regexp_full_match(substr(created, 1, 13), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3])')
                  THEN CAST(date_diff('day', TRY_CAST(substr(created, 1, 10) AS DATE), TRY_CAST(fd AS DATE)) * 24
                            + TRY_CAST(fh AS INTEGER) - CAST(substr(created, 12, 2) AS INTEGER) AS INTEGER) END
             AS lateness_hours FROM f)
SELECT regexp_extract(file_name, '([^/]+)\.[^./]+$', 1) AS collector, count(*) AS lines,
       count(*) FILTER (WHERE lateness_hours > 0) AS late_lines,
       coalesce(max(lateness_hours) FILTER (WHERE lateness_hours > 0), 0) AS max_lateness_hours,
       count(*) FILTER (WHERE lateness_hours > 0) / count(*) AS late_share
FROM h GROUP BY 1
"""

_LINE_STATUS = ("CASE WHEN n_fields < 6 THEN 'missing_channel' WHEN channel IS NULL THEN 'bad_channel' ELSE 'ok' END")
LOG_LINE_STATUS_SQL = (
    "SELECT * FROM (" + GUIDE_LOG_FIELDS_SQL + f"SELECT 'guide' AS source, file_name, line_no, {_LINE_STATUS} AS status, "
    f"({_LINE_STATUS} = 'ok' AND length(created) < 13) AS short_created FROM logs) UNION ALL SELECT * FROM ("
    + EXPORT_LOG_FIELDS_SQL + f"SELECT 'export' AS source, file_name, line_no, {_LINE_STATUS} AS status, "
    f"({_LINE_STATUS} = 'ok' AND coalesce(length(created) < 13, false)) AS short_created FROM logs)"
)


def channel_provider_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Lines per channel and provider name as written, with the provider's
    share of the channel, to spot channels carried under several names."""
    counts = L.count_by(parse_logs(spark, tables), "channel", "provider", name="lines")
    channel_lines = F.sum("lines").over(Window.partitionBy("channel"))
    return counts.withColumn("share", F.col("lines") / channel_lines)


CHANNEL_PROVIDER_MIX_SQL = (GUIDE_LOG_FIELDS_SQL + "SELECT channel, provider, count(*) AS lines, "
                            "count(*) / sum(count(*)) OVER (PARTITION BY channel) AS share FROM logs GROUP BY 1, 2")


def device_sessions(spark: SparkSession, tables: str, gap_minutes: int = 30) -> DataFrame:
    """Viewing sessions per device: runs of view lines at most 30 minutes
    apart (by created time; lines whose created does not parse are left out)."""
    views = L.viewing_devices(guide_logs(spark, tables)).withColumn("ts", L.event_time("created"))
    return L.sessions(views, "device", "ts", gap_minutes)


DEVICE_SESSIONS_SQL = GUIDE_LOG_FIELDS_SQL + r""", ev AS (
  SELECT device, TRY_CAST(replace(created, 'T', ' ') AS TIMESTAMP) AS ts FROM logs
  WHERE device <> '' AND regexp_full_match(created, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')),
g AS (SELECT device, ts, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
      FROM ev WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY device ORDER BY ts)),
s AS (SELECT device, ts, sum(new) OVER (PARTITION BY device ORDER BY ts, new DESC ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT device, CAST(session AS INTEGER) AS session, min(ts) AS session_start, max(ts) AS session_end, count(*) AS lines
FROM s GROUP BY 1, 2
"""


def device_daily_minutes(spark: SparkSession, tables: str, gap_minutes: int = 30) -> DataFrame:
    """Per device and day of session start: sessions and minutes inside them
    (last minus first view of each session), to size viewing time."""
    sessions = device_sessions(spark, tables, gap_minutes)
    minutes = (L.epoch_micros(F.col("session_end")) - L.epoch_micros(F.col("session_start"))) / 60e6
    return sessions.groupBy("device", F.to_date("session_start").cast("string").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum(minutes).alias("minutes"))


DEVICE_DAILY_MINUTES_SQL = ("SELECT device, CAST(CAST(session_start AS DATE) AS VARCHAR) AS day, count(*) AS sessions, "
                            "sum((epoch_us(session_end) - epoch_us(session_start)) / 60e6) AS minutes FROM ("
                            + DEVICE_SESSIONS_SQL + ") GROUP BY 1, 2")


def channel_session_starts(spark: SparkSession, tables: str, gap_minutes: int = 30) -> DataFrame:
    """Per channel: viewing sessions whose first view is on it, and their
    share of all sessions, to see which channels open viewing."""
    views = L.viewing_devices(guide_logs(spark, tables)).withColumn("ts", L.event_time("created"))
    opened = L.sessions(views, "device", "ts", gap_minutes, first_of=("channel",))
    counts = L.count_by(opened, "channel", name="sessions")
    # The window runs over the per-channel counts, one row per channel.
    return counts.withColumn("share", F.col("sessions") / F.sum("sessions").over(Window.partitionBy()))


CHANNEL_SESSION_STARTS_SQL = GUIDE_LOG_FIELDS_SQL + r""", ev AS (
  SELECT device, channel, TRY_CAST(replace(created, 'T', ' ') AS TIMESTAMP) AS ts FROM logs
  WHERE device <> '' AND regexp_full_match(created, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')),
g AS (SELECT device, channel, ts, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
      FROM ev WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY device ORDER BY ts)),
s AS (SELECT device, channel, ts, sum(new) OVER (PARTITION BY device ORDER BY ts, new DESC ROWS UNBOUNDED PRECEDING) AS session FROM g),
firsts AS (SELECT device, session, min(ts) AS start FROM s GROUP BY 1, 2),
opening AS (SELECT s.device, s.session, min(s.channel) AS channel FROM s JOIN firsts f
            ON s.device = f.device AND s.session = f.session AND s.ts = f.start GROUP BY 1, 2)
SELECT channel, count(*) AS sessions, count(*) / sum(count(*)) OVER () AS share FROM opening GROUP BY 1
"""


def provider_name_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Provider names grouped by their form after trimming spaces and
    lower-casing: lines per written variant and the number of variants, to
    clean provider names at the source."""
    counts = L.count_by(parse_logs(spark, tables), "provider", name="lines")
    normalized = counts.withColumn("normalized", F.lower(F.trim("provider")))
    # The window runs over the per-provider counts, one row per written name.
    variants = F.count(F.lit(1)).over(Window.partitionBy("normalized"))
    return normalized.select("normalized", "provider", "lines", variants.alias("variants"))


PROVIDER_NAME_VARIANTS_SQL = (GUIDE_LOG_FIELDS_SQL + "SELECT lower(trim(provider)) AS normalized, provider, count(*) AS lines, "
                              "count(*) OVER (PARTITION BY lower(trim(provider))) AS variants FROM logs GROUP BY provider")


def category_tag_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Lines per programme category tag: a category holding a comma list
    counts once for each non-empty tag, written as is."""
    tags = parse_logs(spark, tables).select(F.explode(F.array_distinct(F.split("category", ","))).alias("tag")).where(F.col("tag") != "")
    return L.count_by(tags, "tag", name="lines")


CATEGORY_TAG_COUNTS_SQL = (GUIDE_LOG_FIELDS_SQL + "SELECT tag, count(*) AS lines FROM "
                           "(SELECT unnest(list_distinct(string_split(category, ','))) AS tag FROM logs) WHERE tag <> '' GROUP BY 1")


def page_path_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Lines and distinct viewing devices per guide page path (field 2 with
    any '?query' cut off), to see which guide screens are used."""
    logs = guide_logs(spark, tables).withColumn("path", F.split(F.col("page"), r"\?", 2).getItem(0))
    return logs.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(F.when(F.col("device") != "", F.col("device"))).alias("devices"))


PAGE_PATH_COUNTS_SQL = (GUIDE_LOG_FIELDS_SQL + "SELECT split_part(page, '?', 1) AS path, count(*) AS lines, "
                        "count(DISTINCT CASE WHEN device <> '' THEN device END) AS devices FROM logs GROUP BY 1")


def search_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Search queries of the guide's search page (the ``q`` parameter of a
    ``/search`` page, as written; malformed escapes are common, so nothing is
    decoded) with their lines and distinct viewing devices."""
    logs = guide_logs(spark, tables).where(F.col("page").startswith("/search"))
    terms = logs.withColumn("term", F.regexp_extract("page", r"[?&]q=([^&]*)", 1))
    return terms.groupBy("term").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(F.when(F.col("device") != "", F.col("device"))).alias("devices"))


SEARCH_TERMS_SQL = (GUIDE_LOG_FIELDS_SQL + "SELECT regexp_extract(page, '[?&]q=([^&]*)', 1) AS term, count(*) AS lines, "
                    "count(DISTINCT CASE WHEN device <> '' THEN device END) AS devices FROM logs "
                    "WHERE starts_with(page, '/search') GROUP BY 1")


def log_delivery_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Log files and lines that never arrived, per collector and hour, so that
    nobody reports on incomplete logs."""
    return delivery_gaps(guide_lines(spark, tables))


LOG_DELIVERY_GAPS_SQL = r"""
WITH lines AS (
  SELECT DISTINCT regexp_extract(file_name, '^pv/([0-9-]{10})/([0-9]{2})/([^/]+)[.]log$', ['day', 'hour', 'collector']) AS f, line_no
  FROM guide_log_lines WHERE regexp_full_match(file_name, 'pv/[0-9]{4}-[0-9]{2}-[0-9]{2}/([01][0-9]|2[0-3])/[^/]+[.]log')),
files AS (
  SELECT f.collector AS collector, TRY_CAST(f.day || ' ' || f.hour || ':00:00' AS TIMESTAMP) AS hour,
         greatest(max(line_no), 0) - count(CASE WHEN line_no > 0 THEN 1 END) AS missing_lines
  FROM lines GROUP BY 1, 2),
span AS (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM files),
owed AS (SELECT collector, span.hour FROM (SELECT DISTINCT collector FROM files WHERE hour IS NOT NULL), span)
SELECT collector, hour, missing_lines IS NULL AS file_missing, CAST(missing_lines AS BIGINT) AS missing_lines
FROM owed LEFT JOIN files USING (collector, hour) WHERE missing_lines IS NULL OR missing_lines > 0
"""
