"""Token ids of a corpus as ORC files in key order.

ORC stores the ids with integer run-length encoding in stripes that tasks read
in parallel; row indexes and Bloom filters on the key let a reader of a few
documents skip the rest.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewpulse.llm.pieces import PieceEncoder, groups_of_texts, is_word

TOKENIZER = "byte_bpe_50k.json"


def read_tokenizer(folder: str | None = None, name: str = TOKENIZER) -> str:
    """A tokenizer definition of the folder, by default the one that
    ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=1)
def _worker_encoder(tokenizer: str) -> Callable[[pa.StringArray, int], pa.ListArray]:
    """Built once in a Python worker, which keeps it and its memory for later tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already fills the cores
    from tokenizers import Tokenizer, pre_tokenizers

    model = Tokenizer.from_str(tokenizer)
    model.encode_special_tokens = True  # their names in a text are ordinary text
    if not _splits_into_pieces(json.loads(tokenizer)):
        def encode_whole(texts: pa.StringArray, end_id: int) -> pa.ListArray:
            found = model.encode_batch_fast([t or "" for t in texts.to_pylist()], add_special_tokens=False)
            return pa.array([[*one.ids, end_id] for one in found], pa.list_(pa.int32()))

        return encode_whole

    merger = Tokenizer.from_str(tokenizer)  # for words that need no more splitting
    merger.pre_tokenizer = pre_tokenizers.CharDelimiterSplit("\n")
    letters = _byte_letters()
    letters[ord("\n")] = ord("\n")
    width = np.zeros(model.get_vocab_size(), dtype=np.int64)  # a token's name has a character per byte
    for token, i in model.get_vocab().items():
        width[i] = len(token)

    def encode_words(words: list[str]) -> list[bytes]:
        """Encoded as lines of one text and told apart by their bytes."""
        lines = np.frombuffer("".join([w + "\n" for w in words]).encode(), dtype=np.uint8)
        found = merger.encode_batch_fast([letters[lines].tobytes().decode("utf-32-le")], add_special_tokens=False)
        ids = np.array(found[0].ids, dtype="<u4")
        ends = np.flatnonzero(lines == ord("\n")) - np.arange(len(words))
        stops = (4 * np.searchsorted(np.cumsum(width[ids]), ends, "right")).tolist()
        data = ids.tobytes()
        return [data[start:stop] for start, stop in zip([0, *stops], stops)]

    def encode(pieces: list[str]) -> list[bytes]:
        simple = [is_word(p) is not None for p in pieces]
        words = iter(encode_words(list(compress(pieces, simple))))
        others = iter(model.encode_batch_fast([p for p, s in zip(pieces, simple) if not s], add_special_tokens=False))
        return [next(words) if s else np.array(next(others).ids, dtype="<u4").tobytes() for s in simple]

    return PieceEncoder(encode)


def _splits_into_pieces(definition: dict) -> bool:
    """Whether texts are split as ``pieces`` expects, with nothing changed or set apart before."""
    split = definition["pre_tokenizer"] or {}
    return (split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
            and definition["normalizer"] is None and all(t["special"] for t in definition["added_tokens"]))


def _byte_letters() -> np.ndarray:
    """The character that stands for each byte in the vocabulary of a byte-level tokenizer."""
    shown = np.isin(np.arange(256), [*range(33, 127), *range(161, 173), *range(174, 256)])
    return np.where(shown, np.arange(256), 255 + np.cumsum(~shown)).astype("<u4")


def write_tokens(docs: DataFrame, key: str, text: str, tokenizer: str, path: str, end_id: int = 0) -> None:
    """Write ``(key, n_tokens, ids)`` in ascending key order to the new folder ``path``.

    Every whole text is encoded without special tokens and closed by
    ``end_id``; a null text is empty.  The part numbers in file names rise with the keys.
    Null keys come first, and repeated keys stand side by side.
    """
    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _worker_encoder(tokenizer)
        for batch in batches:
            at = 0
            for texts in groups_of_texts(batch.column(1).cast(pa.string())):
                ids = encode(texts, end_id)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), pc.list_value_length(ids).cast(pa.int64()), ids],
                                                 names=["key", "n_tokens", "ids"])
                at += len(texts)

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key")
    encoded = (ordered.mapInArrow(compute, f"key {rows.schema['key'].dataType.simpleString()}, n_tokens long, ids array<int>")
               .withColumnRenamed("key", key))
    (encoded.write.option("orc.bloom.filter.columns", key).option("orc.create.index", "true")
     .option("orc.compress", "ZSTD").orc(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.orc(path)


def _file_order(file: Column) -> Column:
    """Sorts file names by part number, which has more digits from 100,000 parts on."""
    return F.struct(F.regexp_extract(file, r"^part-(\d+)", 1).cast("long"), file)


def token_spans(spark: SparkSession, path: str, key: str) -> DataFrame:
    """``(key, start, n_tokens, ids_crc32)`` from the files of ``write_tokens``:
    each document's place in the sequence of all ids, and a checksum of its ids
    as little-endian unsigned 32-bit integers."""
    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(2)
            ends, data = ids.offsets.to_numpy() * 4, memoryview(ids.values.to_numpy()).cast("B")
            sums = [zlib.crc32(data[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(ends) // 4, pa.int64()), pa.array(sums, pa.int64())],
                names=["key", "file", "n_tokens", "ids_crc32"])

    rows = read_tokens(spark, path).select(F.col(key).alias("key"), F.col("_metadata.file_name").alias("file"), "ids")
    kind = rows.schema["key"].dataType.simpleString()
    spans = rows.mapInArrow(compute, f"key {kind}, file string, n_tokens long, ids_crc32 long")
    # One row per file is summed in file order; documents only within their file.
    before = Window.orderBy(_file_order(F.col("file"))).rowsBetween(Window.unboundedPreceding, -1)
    counts = read_tokens(spark, path).select(F.col("_metadata.file_name").alias("file"), "n_tokens")
    files = (counts.groupBy("file").agg(F.sum("n_tokens").alias("_tokens"))
             .select("file", F.coalesce(F.sum("_tokens").over(before), F.lit(0)).alias("_before")))
    earlier = Window.partitionBy("file").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    return (spans.withColumn("_within", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0))).join(files, "file")
            .select(F.col("key").alias(key), (F.col("_before") + F.col("_within")).alias("start"), "n_tokens", "ids_crc32"))
