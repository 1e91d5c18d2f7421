"""Where jobs write their outputs, checkpoints and stream progress.

On a cluster every executor must see the same folder, so the root is the
one the cluster names in ``spark.checkpoint.dir``.  Only a local session
without that setting gets a private temporary folder (as in tests).
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


#: Folders made since ``intermediates_removed`` was entered.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def _configured_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found
    for getter in (lambda k: spark.conf.get(k, None), lambda k: sc.getConf().get(k, None)):
        value = getter("spark.checkpoint.dir")
        if value:
            return value
    return None


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs; also makes ``DataFrame.checkpoint`` usable."""
    sc = spark.sparkContext
    configured = _configured_dir(spark)
    if configured is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="viewpulse-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder for one run of ``job``."""
    path = f"{work_root(spark)}/viewpulse/{job}/{uuid.uuid4().hex}"
    made = _made.get()
    if made is not None:
        made.append(path)
    return path


@contextmanager
def intermediates_removed(spark: SparkSession) -> Iterator[None]:
    """On leaving, also after an error, removes the folders that ``new_run_dir``
    named inside, and no others.

    Results needed afterwards go to a folder named before entering; frames that
    read the removed ones no longer work.
    """
    made: list[str] = []
    token = _made.set(made)
    try:
        yield
    finally:
        _made.reset(token)
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def tasks_for(spark: SparkSession, rows: int, together: int) -> int:
    """How many tasks take ``rows`` with about ``together`` each; no fewer than run at once."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // together))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used where a plan reads the same intermediate several times (Spark would
    otherwise recompute it per branch) and where a long lineage should be cut
    so that a lost executor does not force recomputation from the input.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet to a fresh folder of ``job`` and read back.

    Like ``materialize`` it cuts the lineage, and the planner also learns the
    table's true size, so it can broadcast a small one and split the hot keys
    of a large one.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
