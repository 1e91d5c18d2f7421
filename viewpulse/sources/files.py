"""Line inputs, text sinks and dataset copies.

Inputs arrive either as collected text files (one row per line) or as a
table with a ``value`` column holding the line plus lineage columns such
as ``file_name`` and ``line_no``.  Both become a DataFrame with ``value``.
"""

from __future__ import annotations

import re
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewpulse.sources.workspace import written


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def require_new(spark: SparkSession, path: str) -> None:
    """Stops a job before any work when its output folder exists already."""
    if path_exists(spark, path):
        raise FileExistsError(f"the output folder exists: {path}")


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def holds_parquet(spark: SparkSession, path: str) -> bool:
    """True for a ``.parquet`` path or a folder holding Parquet files."""
    if path.rstrip("/").endswith(".parquet"):
        return True
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath) or not fs.getFileStatus(hpath).isDirectory():
        return False
    jvm = spark.sparkContext._jvm
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(hpath, "*.parquet"))
    return found is not None and len(found) > 0


def read_lines(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Lines from text files (``value``, plus ``file_name``) or a Parquet table.

    Text is read with Spark's line reader, never the CSV reader, so quotes
    and commas stay part of the line.  ``fmt`` defaults to Parquet for a
    ``.parquet`` path or a folder of Parquet files, and to text otherwise.
    """
    fmt = fmt or ("parquet" if holds_parquet(spark, path) else "text")
    if fmt == "parquet":
        return spark.read.parquet(path)
    return spark.read.text(path).withColumn("file_name", F.input_file_name())


#: Splits whose first line numbers are sent to every task; more are joined by shuffling.
MOST_SPLITS_SENT = 1_000_000


def load_text_files(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """The line table of collected text files: ``file_name, line_no, value``.

    ``path`` is a file, a folder (read with all its subfolders) or a pattern;
    one that matches nothing fails, and a folder without files gives no rows.
    ``file_name`` is the file's path below ``root``, by default the given folder
    or the part of ``path`` before the file's name or the first wildcard.  A
    line ends at LF, CR or CRLF, and a byte-order mark that opens a file is
    dropped.  Files whose names start with '_' or '.' are not read.

    Large files are read in many splits.  Lines are numbered within their split
    and then moved up by the lines of the splits before it.
    """
    root = _normalise(spark, root or _root_of(spark, path))
    below = F.substring(_path_of(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))), len(_without_host(root)) + 2, 2**31 - 1)
    # Written, so that lines keep the split and the number they were read with.
    lines = written(spark.read.option("recursiveFileLookup", True).text(path).select(
        below.alias("file_name"), F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_line"), "value"), "text-files")
    splits = written(lines.groupBy("file_name", "_split").agg(F.min("_line").alias("_first"), F.count(F.lit(1)).alias("_lines")), "text-files")
    before = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("file_name", "_split", (F.coalesce(F.sum("_lines").over(before), F.lit(0)) - F.col("_first") + 1).alias("_start"))
    if splits.count() <= MOST_SPLITS_SENT:
        starts = F.broadcast(starts)
    return lines.join(starts, ["file_name", "_split"]).select("file_name", (F.col("_line") + F.col("_start")).cast("int").alias("line_no"), "value")


def _root_of(spark: SparkSession, path: str) -> str:
    """The folder that file names start from: ``path`` up to its first wildcard, or the folder of a single file."""
    fixed = list(takewhile(lambda part: not set(part) & set("*?[{"), path.rstrip("/").split("/")))
    whole = "/".join(fixed)
    if len(fixed) == len(path.rstrip("/").split("/")) and is_file(spark, path):
        whole = "/".join(fixed[:-1])
    return whole or ("/" if path.startswith("/") else ".")


_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def _path_of(address: Column) -> Column:
    return F.regexp_replace(address, _HOST, "")


def _without_host(address: str) -> str:
    return re.sub(_HOST, "", address)


def write_lines(df: DataFrame, path: str, value: str | Column = "value") -> None:
    """Write one text line per row into a new folder; refuses an existing one.

    Spark commits the files of a job atomically into ``path``; a run that
    stops midway leaves no committed result, and a rerun targets a new folder.
    """
    col = F.col(value) if isinstance(value, str) else value
    df.select(F.coalesce(col.cast("string"), F.lit("")).alias("value")).write.mode("errorifexists").text(path)


def _normalise(spark: SparkSession, path: str) -> str:
    """The full address of ``path``, however it is spelled."""
    fs, hpath = _fs(spark, path)
    uri = fs.makeQualified(hpath).toUri().normalize()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{uri.getPath().rstrip('/')}"


def paths_overlap(spark: SparkSession, a: str, b: str) -> bool:
    """True when two locations are equal or one lies inside the other."""
    a, b = _normalise(spark, a), _normalise(spark, b)
    return a == b or a.startswith(b + "/") or b.startswith(a + "/")


def copy_dataset(spark: SparkSession, source: str, target: str, fmt: str = "parquet") -> DataFrame:
    """Replace ``target`` with the rows of ``source``; return the target read back.

    Rows are copied as a multiset with their column names and types; file
    layout and order are Spark's.  Writing over a location that the same job
    reads would delete its input first, so overlapping paths are refused
    before anything is written.  Failures raise.
    """
    if paths_overlap(spark, source, target):
        raise ValueError(f"source and target overlap: {source!r}, {target!r}")
    spark.read.format(fmt).load(source).write.format(fmt).mode("overwrite").save(target)
    return spark.read.format(fmt).load(target)
