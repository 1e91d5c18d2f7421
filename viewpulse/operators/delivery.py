"""What collected files lack: whole files and lines inside them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.sources.workspace import written

_NAME = r"^pv/(\d{4}-\d{2}-\d{2})/([01]\d|2[0-3])/([^/]+)\.log\z"


def delivery_gaps(lines: DataFrame) -> DataFrame:
    """``collector, hour, file_missing, missing_lines`` for every collector and
    hour with something missing, from the ``file_name`` and ``line_no`` of lines.

    A file is named ``pv/<yyyy-MM-dd>/<HH>/<collector>.log``; other names are
    left out.  Each collector owes a file for every hour between the first and
    the last of all files, and each file the lines from 1 to its highest number.
    """
    # 64 line numbers are one bitmap, merged before anything is shuffled.
    place = F.col("line_no") - 1
    bit = F.when(place >= 0, F.expr("shiftleft(1L, cast(pmod(line_no - 1, 64) AS int))")).otherwise(F.lit(0).cast("long"))
    maps = lines.groupBy("file_name", F.floor(place / 64).alias("_from")).agg(F.bit_or(bit).alias("_lines"), F.max("line_no").alias("_last"))
    files = maps.groupBy("file_name").agg(F.sum(F.bit_count("_lines")).alias("_held"), F.max("_last").alias("_last"))
    day = F.unix_date(F.regexp_extract("file_name", _NAME, 1).try_cast("date"))
    files = written(files.where(F.col("file_name").rlike(_NAME)).select(
        F.regexp_extract("file_name", _NAME, 3).alias("collector"),
        (day * 24 + F.regexp_extract("file_name", _NAME, 2).try_cast("int")).alias("_hour"),
        (F.greatest("_last", F.lit(0)) - F.col("_held")).cast("long").alias("missing_lines")).where("_hour IS NOT NULL"), "delivery-gaps")
    first, last = files.agg(F.min("_hour"), F.max("_hour")).first()
    if first is None:
        first, last = 0, -1
    # Days before hours, so that no row holds a long list.
    days = files.select("collector").distinct().withColumn("_day", F.explode(F.sequence(F.lit(first // 24), F.lit(max(first, last) // 24))))
    owed = days.select("collector", F.explode(F.sequence(F.col("_day") * 24, F.col("_day") * 24 + 23)).alias("_hour"))
    checked = owed.where(F.col("_hour").between(first, last)).join(files, ["collector", "_hour"], "left")
    # Null for a file that never arrived.
    short = F.coalesce(F.col("missing_lines") > 0, F.lit(True))
    start = F.date_from_unix_date(F.floor(F.col("_hour") / 24).cast("int")).cast("timestamp_ntz") + F.make_dt_interval(hours=F.pmod("_hour", F.lit(24)))
    return checked.where(short).select("collector", start.alias("hour"), F.col("missing_lines").isNull().alias("file_missing"), "missing_lines")
