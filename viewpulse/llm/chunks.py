"""Token ids of whole texts from the ids of their chunks.

Byte-level tokenizers split a text into pieces before merging bytes, and a
blank between two other characters always starts a piece.  Texts can thus be
cut before such blanks, and a chunk's ids are the same wherever it stands.
Words repeat, so most chunks are found in a bounded memory.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPACES = re.compile(r"\s\s")
_BEFORE_WORD = re.compile(r"(?= \S)")
#: Chunks remembered by a Python worker; long ones are not kept.
REMEMBERED, LONGEST = 1_000_000, 64
#: Characters of text that are encoded together.
TOGETHER = 1 << 19


def cut(text: str) -> list[str]:
    """``text`` in chunks that are tokenized independently."""
    if _SPACES.search(text):
        return _BEFORE_WORD.split(text)
    first, *rest = text.split(" ")
    return [first, *[" " + word for word in rest]]


class ChunkEncoder:
    """Encodes whole texts with ``encode``, which gives the ids of many chunks,
    each as little-endian unsigned 32-bit integers."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self.encode, self.known = encode, {}

    def __call__(self, texts: list[str]) -> list[bytes]:
        known = self.known
        if len(known) > REMEMBERED:  # forget what was learnt first
            for chunk in list(islice(known, REMEMBERED // 2)):
                del known[chunk]
        chunks = [cut(t) for t in texts]
        found = [list(map(known.get, one)) for one in chunks]
        new = {c for one, ids in zip(chunks, found) if None in ids for c, i in zip(one, ids) if i is None}
        if new:
            self._learn(new)
            found = [[known[c] for c in one] if None in ids else ids for one, ids in zip(chunks, found)]
            for chunk in new:
                if len(chunk) > LONGEST:
                    del known[chunk]
        return [b"".join(ids) for ids in found]

    def _learn(self, new: set[str]) -> None:
        """Marks after a letter are a piece of their own, so " end." needs only " end" and "."."""
        known, parts = self.known, {c: _marks_apart(c) for c in new}
        missing = [p for p in {p for both in parts.values() for p in both} if p not in known]
        ids = dict(zip(missing, self.encode(missing)))
        known.update({p: i for p, i in ids.items() if len(p) <= LONGEST})
        known.update({c: b"".join([ids.get(p) or known[p] for p in both]) for c, both in parts.items()})


def _marks_apart(chunk: str) -> tuple[str, ...]:
    stem = chunk.rstrip(".,;:!?$%&#*")
    return (stem, chunk[len(stem):]) if len(stem) < len(chunk) and stem[-1:].isalpha() else (chunk,)


def groups_of_texts(texts: pa.Array) -> Iterator[list[str]]:
    """The texts of a column, null ones as empty, in groups of bounded size."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= TOGETHER:
            yield held
            held, size = [], 0
    if held:
        yield held


def map_texts(docs: DataFrame, key: str, text: str, start: Callable[[], Callable[[list[str]], list[tuple]]],
              columns: list[pa.Field], schema: str) -> DataFrame:
    """``(key, *columns)``: ``start()`` runs once a task and gives a function
    from a group of texts to one tuple each."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = start()
        for batch in batches:
            at = 0
            for group in groups_of_texts(batch.column(1)):
                values = list(zip(*apply(group)))
                arrays = [pa.array(v, f.type) for v, f in zip(values, columns)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(group)), *arrays],
                                                 names=["key", *[f.name for f in columns]])
                at += len(group)

    return (rows.mapInArrow(compute, f"key {rows.schema['key'].dataType.simpleString()}, {schema}")
            .withColumnRenamed("key", key))
