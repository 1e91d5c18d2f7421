"""Page-view log lines: validation, parsing and the counts built on them.

A log line is ``created|device|page|provider|category|channel[|extra...]``
with no quoting.  It is valid when field 5 exists (after Java-style removal
of trailing empty fields) and is a strict 32-bit integer.  Guide logs are
trusted input, so one bad line fails the job; partner exports are checked
row by row and bad lines are quarantined with a reason instead.

Every count here is a plain ``groupBy``: Spark aggregates partially inside
each task before the shuffle, so a hot channel or device (a tenth of all
lines) costs one row per task, not one row per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.functions.fields import day_hour, parse_int32, require
from viewpulse.operators.ranking import top_k

STATUS_OK = "ok"
MISSING_CHANNEL = "missing_channel"
BAD_CHANNEL = "bad_channel"


def _log_parts(value: str) -> Column:
    # Fields 0 to 5 plus the rest of the line.  For a line whose field 5 is a
    # valid channel this equals Java's split, which differs only by dropping
    # trailing empty fields.
    return F.split(F.col(value), r"\|", 7)


def _java_field_count(value: str) -> Column:
    """Fields Java's split would keep (capped at 6): trailing empties dropped."""
    return F.size(F.split(F.rtrim(F.col(value), F.lit("|")), r"\|", 6))


def _typed_fields(lines: DataFrame, value: str) -> DataFrame:
    staged = lines.withColumn("_parts", _log_parts(value))
    parts = F.col("_parts")
    return (
        staged.withColumn("created", F.get(parts, 0))
        .withColumn("device", F.get(parts, 1))
        .withColumn("page", F.get(parts, 2))
        .withColumn("provider", F.get(parts, 3))
        .withColumn("category", F.get(parts, 4))
        .withColumn("channel", parse_int32(F.get(parts, 5)))
        .drop("_parts")
    )


def with_log_fields(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add the typed fields and a ``status`` to every line, never failing.

    ``status`` is 'ok', 'missing_channel' (fewer than six fields once
    trailing empty fields are dropped) or 'bad_channel' (field 5 is not a
    32-bit integer).
    """
    return _typed_fields(lines, value).withColumn(
        "status",
        F.when(F.coalesce(_java_field_count(value), F.lit(0)) < 6, F.lit(MISSING_CHANNEL))
        .when(F.col("channel").isNull(), F.lit(BAD_CHANNEL))
        .otherwise(F.lit(STATUS_OK)),
    )


def _line_ref(value: str) -> Column:
    # Only the line itself: naming lineage columns here would make every scan
    # read them.  The validation jobs report locations of bad lines.
    return F.concat(F.lit("malformed log line: '"), F.coalesce(F.substring(F.col(value), 1, 200), F.lit("<null>")), F.lit("'"))


def validated_log_fields(lines: DataFrame, value: str = "value") -> DataFrame:
    """All fields of every line; the job fails on the first invalid line.

    A line is valid exactly when field 5 parses, so the check needs no
    field count: a missing field 5 parses as null.
    """
    return require(_typed_fields(lines, value), F.col("channel").isNotNull(), _line_ref(value))


def parse_logs(lines: DataFrame, value: str = "value") -> DataFrame:
    """Typed log records ``created, provider, category, channel``, one per line."""
    return validated_log_fields(lines, value).select("created", "provider", "category", "channel")


def with_day_hour(logs: DataFrame, created: str = "created") -> DataFrame:
    """Attach ``day_hour``; a ``created`` shorter than 13 characters fails the job."""
    return logs.withColumn("day_hour", day_hour(created))


def total_count(logs: DataFrame) -> DataFrame:
    """One row: ``total``, the number of lines (0 for none)."""
    return logs.agg(F.count(F.lit(1)).alias("total"))


def count_by(logs: DataFrame, *keys: str, name: str = "total") -> DataFrame:
    """Lines per key combination."""
    return logs.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_channels(logs: DataFrame, k: int, rank: str | None = None) -> DataFrame:
    """The ``k`` busiest channels: count descending, channel ascending."""
    counts = count_by(logs, "channel")
    return top_k(counts, k, [F.desc("total"), F.asc("channel")], rank)


def top_hours(logs: DataFrame, k: int, rank: str | None = None) -> DataFrame:
    """The ``k`` busiest date-hour buckets: count descending, bucket ascending."""
    counts = count_by(with_day_hour(logs), "day_hour")
    return top_k(counts, k, [F.desc("total"), F.asc("day_hour")], rank)


def report_lines(ranked: DataFrame, key: str, rank: str = "rank") -> DataFrame:
    """``rank, value`` rows with value = '<key>,<total>', as printed by reports."""
    return ranked.select(
        F.col(rank).cast("int").alias("rank"),
        F.concat_ws(",", F.col(key).cast("string"), F.col("total").cast("string")).alias("value"),
    )


def viewing_devices(logs: DataFrame) -> DataFrame:
    """Lines with a device; anonymous views (empty device) are left out."""
    return logs.where(F.col("device") != "")


EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$"


def event_time(created: str = "created") -> Column:
    """``created`` as TIMESTAMP_NTZ ('yyyy-MM-dd HH:mm:ss', space or 'T',
    optional fraction, no zone); null when it does not parse."""
    c = F.col(created)
    return F.when(c.rlike(EVENT_TIME_PATTERN), F.regexp_replace(c, "T", " ").try_cast("timestamp_ntz"))


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 to a TIMESTAMP_NTZ, free of any time zone."""
    seconds = F.unix_date(ts.cast("date")).cast("bigint") * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")


def file_hour_parts(file_name: str = "file_name") -> tuple[Column, Column]:
    """Date and hour of a ``pv/<yyyy-MM-dd>/<HH>/...`` file name (null when absent)."""
    pattern = r"(?:^|/)pv/(\d{4}-\d{2}-\d{2})/(\d{2})/"
    date = F.regexp_extract(F.col(file_name), pattern, 1)
    hour = F.regexp_extract(F.col(file_name), pattern, 2)
    return F.when(date != "", date), F.when(hour != "", hour)


def file_day(file_name: str = "file_name") -> Column:
    """The ``<yyyy-MM-dd>`` segment of a ``pv/<date>/...`` file name."""
    return file_hour_parts(file_name)[0]


def sessions(views: DataFrame, entity: str, ts: str, gap_minutes: int = 30,
             first_of: tuple[str, ...] = ()) -> DataFrame:
    """``(entity, session, session_start, session_end, lines)``: runs of an
    entity's events where consecutive events are at most ``gap_minutes``
    apart; ``session`` counts from 1 per entity in time order.  Columns named
    in ``first_of`` are added with their values at the session's first event
    (the smallest of them when several events share that time).

    Two events in one gap-long stretch of time are never further apart than
    the gap, so events are first reduced to one row per (entity, stretch), which
    also spreads a busy entity.  Only these rows, bounded by the time span
    rather than the data, are ordered.  A session is then read off its first and
    last stretch in that order, without another grouping.
    """
    gap = gap_minutes * 60 * 1_000_000
    events = views.select(entity, ts, *first_of).where(F.col(ts).isNotNull())
    firsts = [F.min(F.struct(F.col(ts), F.col(c))).alias(c) for c in first_of]
    stretches = events.groupBy(entity, F.floor(epoch_micros(F.col(ts)) / F.lit(gap)).alias("_b")).agg(
        F.min(ts).alias("_start"), F.max(ts).alias("_end"), F.count(F.lit(1)).alias("_lines"), *firsts)
    in_time = Window.partitionBy(entity).orderBy("_b")
    start, end = epoch_micros(F.col("_start")), epoch_micros(F.col("_end"))
    borders = stretches.withColumns({
        "_opens": F.coalesce(start - F.lag(end).over(in_time) > gap, F.lit(True)),
        "_closes": F.coalesce(F.lead(start).over(in_time) - end > gap, F.lit(True)),
        "_upto": F.sum("_lines").over(in_time),
    }).where(F.col("_opens") | F.col("_closes"))

    def at_close(column: str) -> Column:
        return F.when(F.col("_closes"), F.col(column)).otherwise(F.lead(column).over(in_time))

    return borders.withColumns({
        "session": F.sum(F.col("_opens").cast("int")).over(in_time).cast("int"),
        "session_end": at_close("_end"),
        "lines": at_close("_upto") - F.col("_upto") + F.col("_lines"),
    }).where("_opens").select(entity, "session", F.col("_start").alias("session_start"), "session_end", "lines",
                              *[F.col(c).getField(c).alias(c) for c in first_of])
