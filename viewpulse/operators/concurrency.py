"""How many stays overlap, without walking through a whole day in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MINUTE = 60 * 1_000_000
DAY = 24 * 60 * MINUTE


def daily_peaks(stays: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """``key, day, peak, peak_at``: the most stays of a key at one moment of a
    calendar day, and the first such moment.

    Stays last from ``start`` (included) to ``end`` (excluded), in microseconds
    without a zone, and for a day at most; one of no length doesn't count.  One
    across midnight counts on both days.

    Arrivals and departures are added up per moment, followed through each
    minute apart, and the minutes are then chained by one row each.
    """
    begin, leave = F.col(start), F.col(end)
    midnight = F.floor((leave - 1) / DAY) * DAY
    events = F.array(
        F.struct(begin.alias("at"), F.lit(1).alias("step")),
        # Each day is counted by itself: who stays over midnight arrives again, and nobody leaves at the end of a day.
        F.when(midnight > begin, F.struct(midnight.alias("at"), F.lit(1).alias("step"))),
        F.when(leave < midnight + DAY, F.struct(leave.alias("at"), F.lit(-1).alias("step"))))
    moves = (stays.where(leave > begin).select(key, F.explode(events).alias("_e")).where("_e IS NOT NULL")
             .groupBy(key, F.col("_e.at").alias("_at")).agg(F.sum("_e.step").alias("_step")))
    minute = [key, "_minute"]
    within = Window.partitionBy(*minute).orderBy("_at")
    present = moves.withColumn("_minute", F.floor(F.col("_at") / MINUTE)).withColumn("_present", F.sum("_step").over(within))
    most = F.max(F.struct("_present", (-F.col("_at")).alias("_before")))
    minutes = present.groupBy(*minute).agg(F.sum("_step").alias("_step"), most.alias("_most"))
    # At most 1,440 rows a key and day from here on.
    minutes = minutes.withColumn("_day", F.floor(F.col("_minute") * MINUTE / DAY).cast("int"))
    earlier = Window.partitionBy(key, "_day").orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("_step").over(earlier), F.lit(0))
    peaks = (minutes.select(key, "_day", F.struct((carried + F.col("_most._present")).alias("peak"), F.col("_most._before").alias("before")).alias("_top"))
             .groupBy(key, "_day").agg(F.max("_top").alias("_top")))
    day = F.date_from_unix_date("_day")
    seconds = ((-F.col("_top.before") - F.col("_day").cast("long") * DAY) / F.lit(1_000_000).cast("decimal(18,0)")).cast("decimal(18,6)")
    return peaks.select(key, day.alias("day"), F.col("_top.peak").alias("peak"),
                        (day.cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)).alias("peak_at"))
