"""Near-duplicate texts by SimHash, compared around the words of a covering code.

A text's fingerprint has 64 bits: bit i is set when more than half of its word
shingles have bit i set in their hash.  Near copies differ in few bits.

Two fingerprints within 3 bits differ in at most one bit of their lower or of
their upper half.  The 31 low bits of a half are a word of the perfect Hamming
code's space: every such word lies within one bit of exactly one code word.
Code words serve as anchors.  A fingerprint is copied to every anchor within
two bits (covering radius 1 plus the half's threshold 1), at most 16 per half,
so any two fingerprints in reach meet at the anchor of either one.  With 2**26
anchors per half the groups stay small; one that doesn't is cut into tiles.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.tiles import spanning_links, tile_groups, whole_runs
from viewpulse.operators.graph import connected_components
from viewpulse.sources.workspace import written

HASH_SEED = 42
#: Shingles counted at a time, which bounds the memory of a very long text.
PIECE = 1 << 16
#: Distinct fingerprints of one anchor that a block holds.
BLOCK_ROWS = 1024


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of one text as an unsigned number; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    count = max(len(words) - shingle_words + 1, 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, count, PIECE):
        piece = words[start:start + PIECE + shingle_words - 1]
        columns = [piece[i:] for i in range(min(shingle_words, len(words)))]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in zip(*columns)], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str, text: str, shingle_words: int = 3) -> DataFrame:
    """``(key, fingerprint)``: the 64 bits of each row's text as a signed long.

    Letters A-Z are lower-cased; words are runs of anything but ASCII white
    space.  A text with fewer words than a shingle is one shingle.
    """
    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)),
                                dtype=np.uint64, count=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             names=["key", "fingerprint"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(compute, f"key {rows.schema['key'].dataType.simpleString()}, fingerprint long")


#: Anchors of one half ``h``: with ``s`` the XOR of the positions of its set
#: bits, flipping position s gives the nearest code word, and flipping two
#: positions whose XOR is s gives each one at distance two.
_SYNDROME = " | ".join(
    f"shiftleft(bit_count(h & {sum(1 << (p - 1) for p in range(1, 32) if p >> k & 1)}) & 1, {k})" for k in range(5))
_ANCHORS = """transform(
    if(s = 0, array(0), filter(sequence(1, 31), i -> i = s or (i ^ s) > i)),
    i -> h ^ if(i = 0, 0, shiftleft(1, i - 1)) ^ if(i = s, 0, shiftleft(1, (i ^ s) - 1)))"""


def at_anchors(distinct: DataFrame) -> DataFrame:
    """Each fingerprint once per anchor in reach: ``(half, anchor, fingerprint)``."""
    halves = (distinct.select("fingerprint", F.explode(F.array(F.lit(0), F.lit(1))).alias("half"))
              .withColumn("h", F.expr("cast((if(half = 0, fingerprint, shiftrightunsigned(fingerprint, 32)) & 2147483647) as int)"))
              .withColumn("s", F.expr(_SYNDROME)))
    return halves.select("half", F.explode(F.expr(_ANCHORS)).alias("anchor"), "fingerprint")


def near_links(distinct: DataFrame, max_distance: int = 3) -> DataFrame:
    """``(fingerprint, linked)``: links that connect exactly the fingerprints
    connected by steps of up to ``max_distance`` bits, at most one per
    fingerprint and tile."""
    if not 0 <= max_distance <= 3:
        raise ValueError("the anchors cover distances of 0 to 3 bits")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_runs(batches, ["half", "anchor", "tile_a", "tile_b"]):
            values = table.column("fingerprint").to_numpy()
            bits = values.view(np.uint64)
            end = np.repeat(starts[1:], np.diff(starts))
            at, step, a, b = np.arange(len(bits)), 1, [], []
            while len(at := at[at + step < end[at]]):  # each row against the step-th after it in its tile
                near = at[np.bitwise_count(bits[at] ^ bits[at + step]) <= max_distance]
                a.append(near)
                b.append(near + step)
                step += 1
            if a:
                root = spanning_links(len(bits), np.concatenate(a), np.concatenate(b))
                linked = np.flatnonzero(root != np.arange(len(bits)))
                yield pa.RecordBatch.from_arrays([pa.array(values[linked]), pa.array(values[root[linked]])],
                                                 names=["fingerprint", "linked"])

    tiles = tile_groups(at_anchors(distinct), ["half", "anchor"], "fingerprint", BLOCK_ROWS)
    return tiles.mapInArrow(compare, "fingerprint long, linked long").distinct()


def near_duplicates(docs: DataFrame, key: str, text: str, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``(key, fingerprint, component)`` for every row of ``docs``.

    ``component`` is the smallest key among the texts reached by steps of up to
    ``max_distance`` differing bits.  Null and empty texts have fingerprint 0
    and link like any other; equal texts and repeated rows share a component; a
    null key is returned, and is never a component unless it has no other.
    Other columns are ignored.  A table without rows gives none.
    """
    prints = written(fingerprints(docs, key, text, shingle_words), "simhash")
    distinct = written(prints.groupBy("fingerprint").agg(F.min("key").alias("first")), "simhash")
    groups = connected_components(near_links(distinct.select("fingerprint"), max_distance), "fingerprint", "linked")
    labelled = (distinct.join(groups.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint", "left")
                .withColumn("component", F.coalesce("component", "fingerprint")))
    labelled = written(labelled, "simhash")
    smallest = written(labelled.groupBy("component").agg(F.min("first").alias("_smallest")), "simhash")
    named = written(labelled.join(smallest.hint("merge"), "component").select("fingerprint", "_smallest"), "simhash")
    return prints.join(named.hint("merge"), "fingerprint").select(
        F.col("key").alias(key), "fingerprint", F.col("_smallest").alias("component"))


def drop_near_duplicates(docs: DataFrame, key: str, text: str, shingle_words: int = 3,
                         max_distance: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the
    smallest key.  Rows that repeat the kept key stay, and so do null keys."""
    found = near_duplicates(docs, key, text, shingle_words, max_distance)
    dropped = found.where(F.col(key) != F.col("component")).select(key)
    return docs.join(dropped.hint("merge"), key, "left_anti").select(docs.columns)
