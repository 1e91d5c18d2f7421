"""Streaming jobs over arriving lines.

All of them run with ``trigger(availableNow=True)``: they process what has
arrived, record progress in the checkpoint and stop; started again with the
same folders they resume where they stopped.  Running continuously only
changes the trigger.  The functions return the job's current result read
from its sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from viewpulse.operators import audience as A
from viewpulse.operators import logs as L
from viewpulse.operators import text as T
from viewpulse.operators.pairs import item_pairs_within_groups
from viewpulse.sources.files import path_exists
from viewpulse.sources.workspace import new_run_dir
from viewpulse.streaming.io import (
    batch_folder_writer,
    current_values,
    read_batches,
    run_available,
    stream_table,
)
from viewpulse.streaming.levels import batches_stored, read_before, slot, store_batch, summed

LATE_LIMIT_HOURS = 2


def _table(tables: str, name: str) -> str:
    return f"{tables.rstrip('/')}/{name}.parquet"


def running_channel_counts(lines: DataFrame) -> DataFrame:
    """Streaming per-channel counts; an invalid line stops the query."""
    return L.count_by(L.parse_logs(lines.select("file_name", "line_no", "value")), "channel")


def streaming_channel_counts(spark: SparkSession, tables: str, source: str | None = None,
                             output: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep per-channel view counts as guide log lines arrive."""
    output = output or new_run_dir(spark, "streaming_channel_counts")
    lines = stream_table(spark, source or _table(tables, "guide_log_lines"), max_files_per_trigger)
    writer = running_channel_counts(lines).writeStream.outputMode("update").foreachBatch(
        batch_folder_writer(f"{output}/updates"))
    run_available(writer, f"{output}/checkpoint", spark)
    schema = StructType([StructField("channel", IntegerType()), StructField("total", LongType())])
    return current_values(spark, output, schema, ["channel"], ["total"])


def event_hour_fields(lines: DataFrame) -> DataFrame:
    """Validated log fields plus ``event_time`` (null when created does not
    parse), its hour, the file's arrival hour and ``too_late``."""
    fields = L.validated_log_fields(lines.select("file_name", "line_no", "value"))
    created = F.col("created")
    parses = created.rlike(L.EVENT_TIME_PATTERN)
    event_time = L.event_time("created")
    event_hour = F.when(parses, F.concat(F.regexp_replace(F.substring(created, 1, 13), "T", " "), F.lit(":00:00"))
                        .try_cast("timestamp_ntz"))
    date, hour = L.file_hour_parts("file_name")
    arrival = F.concat(date, F.lit(" "), hour, F.lit(":00:00")).try_cast("timestamp_ntz")
    too_late = F.coalesce(event_hour < arrival - F.expr(f"INTERVAL {LATE_LIMIT_HOURS} HOURS"), F.lit(False))
    return fields.select("channel", event_time.alias("event_time"), too_late.alias("too_late")).where(
        F.col("event_time").isNotNull())


def streaming_hour_window_counts(spark: SparkSession, tables: str, source: str | None = None,
                                 output: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines per channel in one-hour event-time windows.

    A line more than two hours older than the hour of the file it arrived in
    is too late: it is not counted, but it is tallied per window and channel
    (see ``late_lines_dropped``).  Lateness is judged per line against its
    own file, so the answer does not depend on the order files arrive in.
    """
    output = output or new_run_dir(spark, "streaming_hour_windows")
    lines = stream_table(spark, source or _table(tables, "guide_log_lines"), max_files_per_trigger)
    counts = event_hour_fields(lines).groupBy(
        F.window("event_time", "1 hour").start.alias("window_start"), "channel", "too_late"
    ).agg(F.count(F.lit(1)).alias("total"))
    writer = counts.writeStream.outputMode("update").foreachBatch(batch_folder_writer(f"{output}/updates"))
    run_available(writer, f"{output}/checkpoint", spark)
    return hour_window_counts(spark, output).where(~F.col("too_late")).drop("too_late")


def hour_window_counts(spark: SparkSession, output: str) -> DataFrame:
    schema = StructType([StructField("window_start", TimestampNTZType()), StructField("channel", IntegerType()),
                         StructField("too_late", BooleanType()), StructField("total", LongType())])
    return current_values(spark, output, schema, ["window_start", "channel", "too_late"], ["total"])


def late_lines_dropped(spark: SparkSession, output: str) -> int:
    """How many lines the hour-window job left out as too late (one number)."""
    late = hour_window_counts(spark, output).where(F.col("too_late"))
    return int(late.agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0])


def streaming_word_count(spark: SparkSession, tables: str, source: str | None = None,
                         output: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep running word counts as guide text lines arrive."""
    output = output or new_run_dir(spark, "streaming_word_count")
    lines = stream_table(spark, source or _table(tables, "guide_text_lines"), max_files_per_trigger)
    counts = T.words(lines.select("value")).groupBy("word").agg(F.count(F.lit(1)).alias("total"))
    writer = counts.writeStream.outputMode("update").foreachBatch(batch_folder_writer(f"{output}/updates"))
    run_available(writer, f"{output}/checkpoint", spark)
    schema = StructType([StructField("word", StringType()), StructField("total", LongType())])
    return current_values(spark, output, schema, ["word"], ["total"])


_PASSED_SCHEMA = StructType([StructField("file_name", StringType()), StructField("line_no", IntegerType()),
                             StructField("received_at", TimestampNTZType()), StructField("value", StringType()),
                             StructField("file_hour", StringType())])
# Files without an hour in their name are spread over this many folders.
NAMELESS_GROUPS = 64


def first_arrivals_writer(folder: str):
    """foreachBatch function adding the lines of a batch that are not in
    ``folder/file_hour=<hour>/batch_id=<n>`` yet.

    A copy has the file name of the first arrival, so only the folders of the
    batch's own file hours are read.  A replayed batch ignores what it wrote
    before and replaces it.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        date, hour = L.file_hour_parts("file_name")
        group = F.pmod(F.xxhash64("file_name"), F.lit(NAMELESS_GROUPS)).cast("string")
        lines = (batch.select("file_name", "line_no", "received_at", "value")
                 .withColumn("file_hour", F.coalesce(F.concat(date, F.lit("-"), hour), F.concat(F.lit("other-"), group))))
        hours = [r[0] for r in lines.select("file_hour").distinct().collect()]  # one short string per hour
        stored = [path for path in (f"{folder}/file_hour={h}" for h in hours) if path_exists(spark, path)]
        fresh = lines.dropDuplicates(["file_name", "line_no"])
        if stored:
            seen = (read_batches(spark, folder, _PASSED_SCHEMA, stored)
                    .where(F.col("batch_id") < batch_id).select(F.col("file_name").alias("_file"), F.col("line_no").alias("_line")))
            fresh = fresh.join(seen, F.col("file_name").eqNullSafe(F.col("_file")) & F.col("line_no").eqNullSafe(F.col("_line")),
                               "left_anti")
        (fresh.withColumn("batch_id", F.lit(batch_id)).hint("rebalance", "file_hour").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("file_hour", "batch_id").parquet(folder))
    return write


def streaming_dedup_logs(spark: SparkSession, tables: str, source: str | None = None,
                         output: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Pass guide log lines through once, dropping copies of (file_name, line_no).

    Copies can arrive at any time.  They are recognised by the lines already
    passed on, which are stored by the hour of their file, so the query keeps no
    state and a batch costs the same however much has arrived before.
    """
    output = output or new_run_dir(spark, "streaming_dedup")
    lines = stream_table(spark, source or _table(tables, "guide_log_lines"), max_files_per_trigger)
    run_available(lines.writeStream.foreachBatch(first_arrivals_writer(f"{output}/lines")), f"{output}/checkpoint")
    return read_batches(spark, f"{output}/lines", _PASSED_SCHEMA).drop("file_hour", "batch_id")


def _quarantine_batches(folder: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        checked = L.with_log_fields(batch.select("file_name", "line_no", "value")).persist()
        try:
            (checked.where(F.col("status") == L.STATUS_OK).select("created", "provider", "category", "channel")
             .write.mode("overwrite").parquet(f"{folder}/logs/batch_id={batch_id}"))
            (checked.where(F.col("status") != L.STATUS_OK)
             .select("file_name", "line_no", "value", F.col("status").alias("reason"))
             .write.mode("overwrite").parquet(f"{folder}/quarantine/batch_id={batch_id}"))
        finally:
            checked.unpersist()
    return write


def streaming_log_quarantine(spark: SparkSession, tables: str, source: str | None = None,
                             output: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Validate partner export lines as they arrive: load the good ones as
    typed log rows and quarantine the rest with a reason; never stops on a
    bad line.  Returns the loaded log rows."""
    output = output or new_run_dir(spark, "streaming_quarantine")
    lines = stream_table(spark, source or _table(tables, "export_log_lines"), max_files_per_trigger)
    writer = lines.writeStream.foreachBatch(_quarantine_batches(output))
    run_available(writer, f"{output}/checkpoint")
    schema = StructType([StructField("created", StringType()), StructField("provider", StringType()),
                         StructField("category", StringType()), StructField("channel", IntegerType())])
    return read_batches(spark, f"{output}/logs", schema).drop("batch_id")


_LISTING_SCHEMA = StructType([StructField("client", StringType()), StructField("ca_id", StringType()),
                              StructField("m", LongType())])
_PAIR_SCHEMA = StructType([StructField("ca_id_1", StringType()), StructField("ca_id_2", StringType()),
                           StructField("total", LongType())])


def pair_changes_writer(folder: str):
    """foreachBatch function that turns a batch of audience lines into the
    change of every affected pair total.

    With m_old the listings stored by earlier batches and d this batch's,
    a pair's total changes by (m_old_a + d_a)(m_old_b + d_b) - m_old_a m_old_b;
    only clients listed in the batch are paired, and pairs where neither
    side changed are dropped.  Earlier listings are stored by client, so a batch
    reads little beyond those of its own clients however many have arrived.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        delta = A.listings(A.parse_audiences(batch.select("file_name", "line_no", "value"))).select(
            *[F.col(f.name).cast(f.dataType) for f in _LISTING_SCHEMA]).persist()
        try:
            slots = [r[0] for r in delta.select(slot("client")).distinct().collect()]  # at most MOST_BUCKETS numbers
            stored = read_before(spark, f"{folder}/listings", _LISTING_SCHEMA, batch_id, slots)
            old = (stored.join(delta.select("client").distinct(), "client", "left_semi")
                   .groupBy("client", "ca_id").agg(F.sum("m").alias("m_old")))
            rows = (old.join(delta.withColumnRenamed("m", "d"), ["client", "ca_id"], "full")
                    .select("client", "ca_id", F.struct(
                        F.coalesce("m_old", F.lit(0)).cast("bigint").alias("o"),
                        F.coalesce("d", F.lit(0)).cast("bigint").alias("d")).alias("w")))
            # Pairs within the touched clients, blocked like the batch job so
            # that a hot client spreads over many tasks.
            pairs = item_pairs_within_groups(rows, "client", "ca_id", "w")
            w1, w2 = F.col("w_1"), F.col("w_2")
            change = (w1["o"] + w1["d"]) * (w2["o"] + w2["d"]) - w1["o"] * w2["o"]
            deltas = (pairs.where((w1["d"] > 0) | (w2["d"] > 0))
                      .groupBy("ca_id_1", "ca_id_2").agg(F.sum(change).cast("bigint").alias("total")))
            store_batch(deltas, f"{folder}/pair_changes", batch_id, "total")
            store_batch(delta, f"{folder}/listings", batch_id, "m", bucket_by="client")
        finally:
            delta.unpersist()
    return write


def streaming_common_pairs(spark: SparkSession, tables: str, source: str | None = None,
                           output: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep shared-audience pair totals current as audience lines arrive;
    pairs formed by lines of different batches count."""
    output = output or new_run_dir(spark, "streaming_common_pairs")
    lines = stream_table(spark, source or _table(tables, "audience_lines"), max_files_per_trigger)
    writer = lines.writeStream.foreachBatch(pair_changes_writer(output))
    run_available(writer, f"{output}/checkpoint")
    return current_pair_totals(spark, output)


def current_pair_totals(spark: SparkSession, output: str) -> DataFrame:
    folder = f"{output}/pair_changes"
    changes = read_before(spark, folder, _PAIR_SCHEMA, batches_stored(spark, folder))
    return summed(changes, "total", changes.count()).where(F.col("total") > 0)


# DuckDB: counted lines per one-hour event window and channel, too-late lines left out.
HOUR_WINDOW_COUNTS_SQL = r"""
WITH split_lines AS (
  SELECT file_name, value,
         CASE WHEN value = '' THEN [''] WHEN rtrim(value, '|') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, '|'), '|') END AS p
  FROM guide_log_lines),
logs AS (
  SELECT file_name, p[1] AS created,
         TRY_CAST(regexp_replace(p[6], '^[\x01-\x20]+|[\x01-\x20]+$', '', 'g') AS INTEGER) AS channel,
         regexp_extract(file_name, 'pv/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{2})/', 1) AS fd,
         regexp_extract(file_name, 'pv/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{2})/', 2) AS fh
  FROM split_lines),
events AS (
  SELECT channel, TRY_CAST(replace(created, 'T', ' ') AS TIMESTAMP) AS event_time,
         TRY_CAST(fd || ' ' || fh || ':00:00' AS TIMESTAMP) AS arrival
  FROM logs WHERE regexp_full_match(created, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?'))
SELECT date_trunc('hour', event_time) AS window_start, channel, count(*) AS total FROM events
WHERE event_time IS NOT NULL AND NOT coalesce(date_trunc('hour', event_time) < arrival - INTERVAL 2 HOUR, false)
GROUP BY 1, 2
"""
