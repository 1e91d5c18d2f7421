"""Sums that grow batch by batch, kept so that a batch reads little of them.

Every batch stores one run of rows.  When ``FAN`` runs of a level are complete
they are also merged into one run of the next level, as digits carry when
counting.  All earlier batches are then a handful of runs however many have
arrived, and each row is rewritten once a level.  Runs can be split into
buckets by a hash of one column, more of them the larger the run, so that a
batch reads only the buckets its own values fall into.

A run is complete once Spark has marked its write as a success; until then
readers use the runs it is made of.  A replayed batch replaces its runs.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewpulse.sources.files import path_exists
from viewpulse.sources.workspace import tasks_for
from viewpulse.streaming.io import numbered_folders

FAN = 8
#: Rows of a bucket aimed at, and the most buckets of a run; a power of two.
BUCKET_ROWS, MOST_BUCKETS = 1_000_000, 65_536
#: Rows that one task adds up, about.
SUMMED_TOGETHER = 1_000_000


def runs_before(batch_id: int) -> list[tuple[int, int]]:
    """``(level, number)`` of the runs that hold every batch before ``batch_id``, once each."""
    runs, level = [], 0
    while batch_id:
        batch_id, digit = divmod(batch_id, FAN)
        runs += [(level, batch_id * FAN + i) for i in range(digit)]
        level += 1
    return runs


def slot(value: str) -> Column:
    """Where a value belongs among ``MOST_BUCKETS``; runs of fewer buckets take the remainder."""
    return F.pmod(F.xxhash64(value), F.lit(MOST_BUCKETS)).cast("int")


def _run(folder: str, level: int, number: int) -> str:
    return f"{folder}/level={level}/run={number}"


def _complete_runs(spark: SparkSession, folder: str, runs: Iterable[tuple[int, int]]) -> list[str]:
    found = []
    for level, number in runs:
        if not level or path_exists(spark, f"{_run(folder, level, number)}/_SUCCESS"):
            found.append(_run(folder, level, number))
        else:
            found += _complete_runs(spark, folder, [(level - 1, number * FAN + i) for i in range(FAN)])
    return found


def _read(spark: SparkSession, schema: StructType, paths: Sequence[str]) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)


def read_before(spark: SparkSession, folder: str, schema: StructType, batch_id: int,
                slots: Sequence[int] | None = None) -> DataFrame:
    """Rows of all batches before ``batch_id``; with ``slots``, only the buckets
    that hold them.  A key can have a row in every run."""
    paths = _complete_runs(spark, folder, runs_before(batch_id))
    if slots is None:
        return _read(spark, schema, paths)
    touched = []
    for run in paths:
        for count in numbered_folders(spark, run, "buckets="):
            wanted = {s % count for s in slots}
            stored = numbered_folders(spark, f"{run}/buckets={count}", "bucket=")
            if wanted.issuperset(stored):
                touched.append(run)
            else:
                touched += [f"{run}/buckets={count}/bucket={b}" for b in stored if b in wanted]
    return _read(spark, schema, touched)


def summed(runs: DataFrame, total: str, count: int) -> DataFrame:
    """The ``count`` rows of ``runs`` with ``total`` added up over equal other columns.

    A run holds a key once, so there is nothing to add up where it is read: rows
    are shuffled first, to as many tasks as keep each of them small.
    """
    keys = [c for c in runs.columns if c != total]
    tasks = tasks_for(runs.sparkSession, count, SUMMED_TOGETHER)
    sums = runs.repartition(tasks, *keys).groupBy(*keys).agg(F.sum(total).cast(runs.schema[total].dataType).alias(total))
    return sums.select(*runs.columns)


def batches_stored(spark: SparkSession, folder: str) -> int:
    """How many batches have a complete run."""
    runs = numbered_folders(spark, f"{folder}/level=0", "run=")
    if runs and not path_exists(spark, f"{_run(folder, 0, runs[-1])}/_SUCCESS"):
        runs.pop()
    return runs[-1] + 1 if runs else 0


def _write(rows: DataFrame, path: str, count: int, bucket_by: str | None) -> None:
    if bucket_by is None:
        rows.write.mode("overwrite").parquet(path)
        return
    buckets = 1
    while buckets < MOST_BUCKETS and buckets * BUCKET_ROWS < count:
        buckets *= 2
    placed = rows.withColumns({"buckets": F.lit(buckets), "bucket": slot(bucket_by) % buckets})
    (placed.hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("buckets", "bucket").parquet(path))


def store_batch(rows: DataFrame, folder: str, batch_id: int, total: str, bucket_by: str | None = None) -> None:
    """Store the rows of a batch, whose ``total`` adds up over equal other
    columns, and merge the levels that it completes."""
    spark, schema = rows.sparkSession, rows.schema
    _write(rows, _run(folder, 0, batch_id), rows.count() if bucket_by else 0, bucket_by)
    level, number = 0, batch_id + 1
    while number % FAN == 0:
        parts = _complete_runs(spark, folder, [(level, number - FAN + i) for i in range(FAN)])
        level, number = level + 1, number // FAN
        merged = _read(spark, schema, parts)
        count = merged.count()  # from the files' footers
        _write(summed(merged, total, count), _run(folder, level, number - 1), count, bucket_by)
