"""From raw documents to token ids for training a language model.

Each stage takes the documents that the one before kept, with the columns of
the table ``documents``, and is written before the next begins.  Null texts
count as empty, repeated rows are rows like others (near copies keep one of
them), further columns pass through whatever their names, and an empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm import bpe, decontamination, jobs, quality, simhash, surrogates
from viewpulse.sources.files import read_table
from viewpulse.sources.workspace import intermediates_removed, new_run_dir, written


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that the quality model rejects."""
    rows = docs.select("text", F.struct("*").alias("_row"))
    scored = quality.with_score(rows, "text", jobs.quality_model(spark, docs, tables))
    return scored.where(F.col("score") >= jobs.QUALITY_THRESHOLD).select("_row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one document of each SimHash group, the one with the smallest id."""
    return simhash.drop_near_duplicates(docs, "doc_id", "text", shingle_words=3, max_distance=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return decontamination.drop_leaks(docs, "doc_id", "text", read_table(spark, tables, "benchmark"), "item_id", "text")


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Gives personal data surrogates and counts the characters anew."""
    rows = docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("_row"))
    changed = surrogates.replace_personal_data(rows, "text", jobs.surrogate_key(spark))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long").alias("n_chars")}
    return changed.select(*[new.get(c, F.col("_row")[c].alias(c)) for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """``doc_id, ids``: the token ids of each document."""
    return bpe.encode_texts(docs, "doc_id", "text", bpe.read_vocabulary())


STAGES = [
    ("quality", keep_good_texts),
    ("near copies", keep_one_of_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over ``documents``; returns the last one's result.

    Only that stays in the work folder: earlier stages hold personal data."""
    result = new_run_dir(spark, "corpus")
    with intermediates_removed(spark):
        docs = read_table(spark, tables, "documents")
        for _, stage in STAGES[:-1]:
            docs = written(stage(spark, docs, tables), "corpus")
        _, last = STAGES[-1]
        docs = last(spark, docs, tables)
        docs.write.parquet(result)
    return spark.read.schema(docs.schema).parquet(result)
