"""Loading jobs: typed tables, quarantine of bad partner lines, incremental
upserts, dataset copies and audience lines derived from the logs.

Writes go to folders under the shared work root (or to folders passed in).
Partitioned tables are overwritten partition by partition
(``partitionOverwriteMode=dynamic``), so loading a day again replaces that
day instead of adding to it, and a load that stops midway is simply rerun.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.operators import logs as L
from viewpulse.operators.erasure import erase_audience_lines, erase_log_lines
from viewpulse.plans.log_jobs import EXPORT_LOG_FIELDS_SQL, EXPORT_LOGS, GUIDE_LOG_FIELDS_SQL, GUIDE_LOGS, guide_lines
from viewpulse.sources.files import copy_dataset, path_exists, read_table, write_lines
from viewpulse.sources.workspace import materialize, new_run_dir

LOG_TABLE_COLUMNS = ("file_name", "line_no", "received_at", "created", "device", "page",
                     "provider", "category", "channel", "day")
#: Views of one device on one channel in a single audience line.
VIEWS_PER_LINE = 100


def dataset_copy(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Copy the guide log table to ``target``, replacing whatever it held."""
    target = target or new_run_dir(spark, "dataset_copy")
    return copy_dataset(spark, f"{tables.rstrip('/')}/{GUIDE_LOGS}.parquet", target)


DATASET_COPY_SQL = "SELECT file_name, line_no, received_at, value FROM guide_log_lines"


def typed_log_rows(lines: DataFrame) -> DataFrame:
    """Validated lines as typed log rows with lineage and ``day``."""
    fields = L.validated_log_fields(lines.select("file_name", "line_no", "received_at", "value"))
    return fields.withColumn("day", F.substring("created", 1, 10)).select(*LOG_TABLE_COLUMNS)


def write_day_partitions(rows: DataFrame, table: str) -> None:
    """Overwrite only the ``day`` partitions present in ``rows``.

    Rows are gathered by day, so that a small day becomes one file; adaptive
    execution splits a day too large for one task over several.
    """
    (rows.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(table))


def log_table_load(spark: SparkSession, tables: str, table: str | None = None) -> DataFrame:
    """Parse guide lines into the day-partitioned log table; return the rows
    just loaded, read back from the table."""
    table, load = table or new_run_dir(spark, "log_table"), uuid.uuid4().hex
    rows = typed_log_rows(guide_lines(spark, tables)).withColumn("load_id", F.lit(load))
    write_day_partitions(rows, table)
    # Read with the written schema so that ``day`` stays a string.  The folder
    # of an empty day reads back as null.
    loaded = spark.read.schema(rows.schema).parquet(table).where(F.col("load_id") == load)
    return loaded.withColumn("day", F.coalesce("day", F.lit(""))).select(*LOG_TABLE_COLUMNS)


LOG_TABLE_SQL = (GUIDE_LOG_FIELDS_SQL + "SELECT file_name, line_no, received_at, created, device, page, provider, "
                 "category, channel, substr(created, 1, 10) AS day FROM logs")


def classify_export_lines(lines: DataFrame) -> DataFrame:
    return L.with_log_fields(lines.select("file_name", "line_no", "value"))


def export_log_quarantine(spark: SparkSession, tables: str, output: str | None = None,
                          load: str | None = None) -> DataFrame:
    """Add valid partner lines to the log table and quarantine the rest; the
    rows returned are this load's quarantined ones with their reason.

    Each load has a partition of its own in both tables.  Running it again
    under the same ``load`` name replaces what it wrote, also after a stop.
    """
    output, load = output or new_run_dir(spark, "export_load"), load or uuid.uuid4().hex
    checked = classify_export_lines(read_table(spark, tables, EXPORT_LOGS))
    (checked.where(F.col("status") == L.STATUS_OK)
     .select("created", "provider", "category", "channel")
     .write.mode("overwrite").parquet(f"{output}/logs/load={load}"))
    (checked.where(F.col("status") != L.STATUS_OK)
     .select("file_name", "line_no", "value", F.col("status").alias("reason"))
     .write.mode("overwrite").parquet(f"{output}/quarantine/load={load}"))
    return spark.read.parquet(f"{output}/quarantine/load={load}")


# DuckDB: reason of every malformed partner export line.
EXPORT_QUARANTINE_SQL = EXPORT_LOG_FIELDS_SQL + (
    "SELECT file_name, line_no, value, CASE WHEN n_fields < 6 THEN 'missing_channel' ELSE 'bad_channel' END AS reason "
    "FROM logs WHERE channel IS NULL")


# DuckDB: partner export lines that load into the log table.
EXPORT_LOADED_LOGS_SQL = EXPORT_LOG_FIELDS_SQL + (
    "SELECT created, provider, category, channel FROM logs WHERE channel IS NOT NULL")


def all_sources_channel_report(spark: SparkSession, tables: str, output: str | None = None,
                               load: str | None = None) -> DataFrame:
    """Views per channel over guide logs and valid partner lines together;
    the left-out partner lines go to a quarantine table with their reason.

    Running it again under the same ``load`` name replaces what it wrote there.
    """
    output, load = output or new_run_dir(spark, "all_sources"), load or uuid.uuid4().hex
    guide = L.count_by(L.parse_logs(guide_lines(spark, tables)), "channel", name="guide_total")
    checked = classify_export_lines(read_table(spark, tables, EXPORT_LOGS))
    (checked.where(F.col("status") != L.STATUS_OK)
     .select("file_name", "line_no", "value", F.col("status").alias("reason"))
     .write.mode("overwrite").parquet(f"{output}/quarantine/load={load}"))
    export = L.count_by(checked.where(F.col("status") == L.STATUS_OK), "channel", name="export_total")
    both = guide.join(export, "channel", "full")
    g = F.coalesce(F.col("guide_total"), F.lit(0)).cast("bigint")
    e = F.coalesce(F.col("export_total"), F.lit(0)).cast("bigint")
    return both.select("channel", g.alias("guide_total"), e.alias("export_total"), (g + e).alias("total"))


ALL_SOURCES_CHANNELS_SQL = (
    "WITH g AS (SELECT channel, count(*) AS n FROM (" + GUIDE_LOG_FIELDS_SQL + "SELECT channel FROM logs) GROUP BY 1), "
    "e AS (SELECT channel, count(*) AS n FROM (" + EXPORT_LOG_FIELDS_SQL + "SELECT channel FROM logs) "
    "WHERE channel IS NOT NULL GROUP BY 1) "
    "SELECT coalesce(g.channel, e.channel) AS channel, coalesce(g.n, 0) AS guide_total, coalesce(e.n, 0) AS export_total, "
    "coalesce(g.n, 0) + coalesce(e.n, 0) AS total FROM g FULL OUTER JOIN e ON g.channel = e.channel")


def incremental_channel_counts(lines: DataFrame) -> DataFrame:
    """Per (file day, day, channel) line counts of a batch of guide lines."""
    logs = L.validated_log_fields(lines.select("file_name", "value"))
    return (logs.withColumn("file_day", L.file_day("file_name"))
            .withColumn("day", F.substring("created", 1, 10))
            .groupBy("file_day", "day", "channel").agg(F.count(F.lit(1)).alias("total")))


def upsert_daily_counts(lines: DataFrame, table: str) -> None:
    """Merge a load of guide lines into the running per-day counts.

    The stored table keeps each file day's contribution in its own
    partition; loading a file day (again) replaces exactly that partition,
    so reloads never double and an interrupted load is repaired by rerunning
    it.  Late lines add to the day of their ``created`` value.
    """
    contributions = incremental_channel_counts(lines)
    (contributions.repartition("file_day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("file_day").parquet(table))


DAILY_CONTRIBUTIONS = "day string, channel int, total long, file_day string"


def daily_counts_table(spark: SparkSession, table: str) -> DataFrame:
    """The running table: (day, channel, total) summed over loaded file days."""
    if path_exists(spark, table):
        stored = spark.read.schema(DAILY_CONTRIBUTIONS).parquet(table)
    else:  # nothing loaded yet
        stored = spark.createDataFrame([], DAILY_CONTRIBUTIONS)
    return stored.groupBy("day", "channel").agg(F.sum("total").cast("bigint").alias("total"))


def incremental_daily_counts(spark: SparkSession, tables: str, table: str | None = None) -> DataFrame:
    """Load every file day into the running per-day channel counts and return them."""
    table = table or new_run_dir(spark, "daily_counts")
    upsert_daily_counts(guide_lines(spark, tables), table)
    return daily_counts_table(spark, table)


DAILY_COUNTS_SQL = (GUIDE_LOG_FIELDS_SQL + "SELECT substr(created, 1, 10) AS day, channel, count(*) AS total "
                    "FROM logs GROUP BY 1, 2")


def channel_audiences(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Per channel and device its view lines, also written as audience lines
    'channel|device<TAB>device...' that the pair job reads.

    A text line holds one device, once per view, up to ``VIEWS_PER_LINE`` times;
    more views go on in further lines.  No row or line grows with the data.
    """
    output = output or new_run_dir(spark, "channel_audiences")
    views = L.viewing_devices(L.validated_log_fields(guide_lines(spark, tables).select("value")))
    # Written once, then both the text files and the returned rows read it.
    counted = materialize(L.count_by(views, "channel", "device", name="lines"))
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("lines") - 1, F.lit(VIEWS_PER_LINE).cast("long")))
    parts = counted.select("channel", "device", "lines", starts.alias("start"))
    devices = F.array_repeat("device", F.least(F.col("lines") - F.col("start"), F.lit(VIEWS_PER_LINE)).cast("int"))
    write_lines(parts, output, F.concat(F.col("channel").cast("string"), F.lit("|"), F.array_join(devices, "\t")))
    return counted


CHANNEL_AUDIENCES_SQL = (GUIDE_LOG_FIELDS_SQL + "SELECT channel, device, count(*) AS lines "
                         "FROM logs WHERE device <> '' GROUP BY 1, 2")


def export_partner_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Per partner and export day: lines, valid lines, lines by defect and the
    share of bad lines, to follow each partner's feed quality."""
    checked = classify_export_lines(read_table(spark, tables, EXPORT_LOGS))
    partner = F.regexp_extract("file_name", r"([^/]+?)(?:-[0-9]+)?\.[^./]+$", 1)
    day = F.regexp_extract("file_name", r"(?:^|/)export/(\d{4}-\d{2}-\d{2})/", 1)
    counts = checked.groupBy(partner.alias("partner"), day.alias("day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("status") == L.STATUS_OK, 1)).alias("valid"),
        F.count(F.when(F.col("status") == L.MISSING_CHANNEL, 1)).alias("missing_channel"),
        F.count(F.when(F.col("status") == L.BAD_CHANNEL, 1)).alias("bad_channel"),
    )
    return counts.withColumn("bad_share", (F.col("lines") - F.col("valid")) / F.col("lines"))


EXPORT_PARTNER_QUALITY_SQL = EXPORT_LOG_FIELDS_SQL + (
    "SELECT regexp_extract(file_name, '([^/]+?)(-[0-9]+)?\\.[^./]+$', 1) AS partner, "
    "regexp_extract(file_name, 'export/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS day, count(*) AS lines, "
    "count(*) FILTER (WHERE channel IS NOT NULL) AS valid, "
    "count(*) FILTER (WHERE n_fields < 6) AS missing_channel, "
    "count(*) FILTER (WHERE n_fields >= 6 AND channel IS NULL) AS bad_channel, "
    "count(*) FILTER (WHERE channel IS NULL) / count(*) AS bad_share FROM logs GROUP BY 1, 2")


def erase_devices(spark: SparkSession, tables: str, requests: DataFrame, output: str | None = None) -> DataFrame:
    """Erase the devices named in ``requests`` (column ``id``) from view logs,
    partner exports and audience lists.

    Writes the three cleaned tables below ``output`` with all their columns, and
    returns their lines with the table's name as ``source``.  The same requests
    change nothing when they are run again over the result.
    """
    output = output or new_run_dir(spark, "erase_devices")
    # Worked out once for the three tables.  Spark's storage holds them until the end, as no file of the job may name them.
    wanted = requests.select("id").distinct().persist()
    cleaned = None
    try:
        for name, erase in ((GUIDE_LOGS, erase_log_lines), (EXPORT_LOGS, erase_log_lines), ("audience_lines", erase_audience_lines)):
            path = f"{output}/{name}.parquet"
            erase(read_table(spark, tables, name), wanted).write.parquet(path)
            rows = spark.read.parquet(path).select(F.lit(name).alias("source"), "file_name", "line_no", "value")
            cleaned = rows if cleaned is None else cleaned.unionByName(rows)
    finally:
        wanted.unpersist()
    return cleaned
