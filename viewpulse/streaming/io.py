"""Stream sources, exactly-once batch sinks and reading their results.

Progress lives in the query's checkpoint.  Each micro-batch writes into its
own ``batch_id=<n>`` folder with overwrite, so when Spark replays a batch
after a failure the folder is simply rewritten: nothing is lost or doubled.
Readers combine the batch folders (latest value per key, or a sum).
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from viewpulse.sources.files import is_file, path_exists


def stream_table(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of a Parquet table (a folder of files, or one file).

    New files dropped into the folder arrive as new micro-batches.  A single
    file is addressed by a glob that matches only it, because the file
    source expects a folder.
    """
    schema = spark.read.parquet(source).schema
    path = source
    if is_file(spark, source):
        head, tail = posixpath.split(source.rstrip("/"))
        path = posixpath.join(head, f"[{tail[0]}]{tail[1:]}")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def batch_folder_writer(folder: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing each batch to ``folder/batch_id=<n>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")
    return write


STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
DEFAULT_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_available(writer, checkpoint: str, spark: SparkSession | None = None) -> None:
    """Process everything available now, then stop; raises if the query fails.

    With ``spark`` given (stateful queries), the query starts on the RocksDB
    state store, which keeps large state on local disk instead of executor
    memory, unless the session already names another provider.  The provider
    is fixed when the query starts, so the session setting is restored right
    after.
    """
    previous = spark.conf.get(STATE_STORE_KEY, None) if spark is not None else None
    switch = spark is not None and previous in (None, DEFAULT_STATE_STORE)
    if switch:
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_STATE_STORE)
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        if switch:
            spark.conf.set(STATE_STORE_KEY, previous or DEFAULT_STATE_STORE)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def read_batches(spark: SparkSession, folder: str, schema: StructType, parts: Sequence[str] = ()) -> DataFrame:
    """All batch folders with their ``batch_id``, or those below ``parts`` of
    ``folder`` alone; empty when none was written."""
    full = StructType(list(schema.fields) + [StructField("batch_id", LongType())])
    if not path_exists(spark, folder):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", folder).parquet(*(parts or [folder]))


def latest_per_key(batches: DataFrame, keys: Sequence[str], values: Sequence[str],
                   keep_batch: bool = False) -> DataFrame:
    """For every key, the values written by the latest batch."""
    latest = F.max_by(F.struct(*values, "batch_id"), F.col("batch_id")).alias("_v")
    picked = [F.col("_v")[v].alias(v) for v in values]
    if keep_batch:
        picked.append(F.col("_v")["batch_id"].alias("batch_id"))
    return batches.groupBy(*keys).agg(latest).select(*keys, *picked)


def numbered_folders(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Numbers of the folders ``<prefix><number>`` in ``folder``, ascending."""
    if not path_exists(spark, folder):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and name[len(prefix):].isdigit():
            found.append(int(name[len(prefix):]))
    return sorted(found)


def _finished_snapshots(spark: SparkSession, folder: str) -> dict[int, str]:
    """Folder of the snapshot up to each batch.  One whose write was interrupted
    lacks Spark's success marker and does not count."""
    if not path_exists(spark, folder):
        return {}
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    found = {name: re.fullmatch(r"upto=(\d+)(-\w+)?", name) for name in names}
    return {int(m[1]): f"{folder}/{name}" for name, m in found.items() if m and path_exists(spark, f"{folder}/{name}/_SUCCESS")}


def current_values(spark: SparkSession, output: str, schema: StructType, keys: Sequence[str],
                   values: Sequence[str], compact_every: int = 20) -> DataFrame:
    """The current result of an update log: the latest row per key.

    Reads the newest finished snapshot plus the batches after it.  When at
    least ``compact_every`` batches have arrived since that snapshot, a new one
    is written to a fresh ``snapshots/upto=<batch>-<id>`` folder (nothing is
    deleted), so reading the result stays proportional to the live keys.
    """
    updates, snapshots = f"{output}/updates", f"{output}/snapshots"
    full = StructType(list(schema.fields) + [StructField("batch_id", LongType())])
    finished = _finished_snapshots(spark, snapshots)
    upto = max(finished, default=-1)
    rows = read_batches(spark, updates, schema).where(F.col("batch_id") > upto)
    if finished:
        rows = spark.read.schema(full).parquet(finished[upto]).unionByName(rows)
    batch_ids = numbered_folders(spark, updates, "batch_id=")
    if batch_ids and batch_ids[-1] - upto >= compact_every:
        newest = batch_ids[-1]
        snapshot = latest_per_key(rows.where(F.col("batch_id") <= newest), keys, values, keep_batch=True)
        path = f"{snapshots}/upto={newest}-{uuid.uuid4().hex}"
        snapshot.write.mode("errorifexists").parquet(path)
        rows = spark.read.schema(full).parquet(path).unionByName(
            read_batches(spark, updates, schema).where(F.col("batch_id") > newest))
    return latest_per_key(rows, keys, values)
