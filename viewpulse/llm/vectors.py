"""Near-duplicate vectors, found in cells of spherical k-means.

Every vector belongs to the cell of the centre it points to most.  Two vectors
within the threshold's angle may fall on both sides of a border, so a vector
is also shown, as a guest, in each earlier cell whose border is that near.  No
linked pair is missed, and each meets in one cell only.

In many dimensions most borders are that near, so every further cell or block
means further copies of the vectors.  Both are therefore as large as a task's
memory allows, and a task compares a block in slices.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.tiles import spanning_links, tile_groups, whole_runs
from viewpulse.operators.graph import connected_components
from viewpulse.sources.workspace import written

#: Vectors of a group per cell aimed at, and the bounds of the centres: number and sample.
CELL_ROWS, MOST_CELLS, SAMPLE_ROWS = 32_768, 1024, 20_000
#: Distinct vectors of one cell that a block holds.
BLOCK_ROWS = 32_768
#: Vectors of more numbers have smaller cells and blocks, so that a task's memory stays the same.
USUAL_LENGTH = 64
#: Cosines that a task holds at once.
LARGEST_PRODUCT = 2**22


def spherical_kmeans(vectors: np.ndarray, k: int, rounds: int = 10, seed: int = 7) -> np.ndarray:
    """``k`` unit centres of unit vectors."""
    centres = vectors[np.random.default_rng(seed).choice(len(vectors), k, replace=False)]
    for _ in range(rounds):
        cell = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, cell, vectors)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-12, sums / np.maximum(length, 1e-12), centres)
    return centres


def _unit(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _show_in_cells(rows: DataFrame, centres: dict[int, np.ndarray], threshold: float) -> DataFrame:
    """Each vector in its own cell and, as guest, in earlier cells within reach,
    by the centres of its length; lengths without centres are a single cell."""
    reach = math.sqrt(1 - threshold ** 2) + 1e-9
    # Centres are unit vectors; the margin outweighs the rounding of their products.
    apart = {n: np.sqrt(np.maximum(2 - 2 * (c @ c.T), 0)) + 1e-7 for n, c in centres.items()}

    def cells(vectors: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, cell and whether it is a guest there."""
        if length not in centres:
            return np.arange(len(vectors)), np.zeros(len(vectors), dtype=int), np.zeros(len(vectors), dtype=bool)
        nearness = _unit(vectors) @ centres[length].T
        home = nearness.argmax(axis=1)
        behind = nearness.max(axis=1, keepdims=True) - nearness
        shown = (behind <= reach * apart[length][home]) & (np.arange(len(centres[length])) < home[:, None])
        shown[np.arange(len(home)), home] = True
        row, cell = np.nonzero(shown)
        return row, cell, cell != home[row]

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 4096):
                part = pa.Table.from_batches([whole.slice(start, 4096)])
                lengths = part.column("length").to_numpy()
                for length in np.unique(lengths).tolist():
                    same = part.take(pa.array(np.flatnonzero(lengths == length))).combine_chunks()
                    row, cell, guest = cells(same.to_batches()[0].column("vector"), length)
                    out = same.take(pa.array(row)).combine_chunks()
                    out = out.append_column("cell", pa.array(cell, pa.int32())).append_column("guest", pa.array(guest))
                    yield from out.to_batches()

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(compute, f"{schema}, cell int, guest boolean")


def _near_pairs(left: np.ndarray, right: np.ndarray | None, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``left`` and ``right`` that are near each other, slice by slice;
    without ``right``, every two rows of ``left``."""
    others = left if right is None else right
    step = max(LARGEST_PRODUCT // max(len(others), 1), 1)
    for start in range(0, len(left), step):
        first = start if right is None else 0
        near = left[start:start + step] @ others[first:].T >= threshold
        x, y = np.nonzero(np.triu(near, 1) if right is None else near)
        if len(x):
            yield x + start, y + first


def _compare(threshold: float):
    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_runs(batches, ["group", "length", "cell", "tile_a", "tile_b"]):
            for a, b in zip(starts, starts[1:]):
                tile = table.slice(a, b - a).combine_chunks()
                block, node, copies = (tile.column(c).to_numpy() for c in ("block", "node", "copies"))
                unit = _unit(tile.column("vector").combine_chunks())
                tile_a, tile_b = (tile.column(c)[0].as_py() for c in ("tile_a", "tile_b"))
                left, right = np.flatnonzero(block == tile_a), np.flatnonzero(block == tile_b)
                every = np.arange(len(node))
                links, root = np.zeros(len(node)), every
                for x, y in _near_pairs(unit[left], None if tile_a == tile_b else unit[right], threshold):
                    x, y = left[x], right[y]
                    links += np.bincount(x, copies[y], len(node)) + np.bincount(y, copies[x], len(node))
                    root = spanning_links(len(node), np.append(x, every), np.append(y, root))
                on = np.flatnonzero(links)
                if len(on):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(node[on]), pa.array(links[on].astype(np.int64)), pa.array(node[root[on]])],
                        names=["node", "links", "linked"])

    return compute


def near_duplicates(rows: DataFrame, key: str, vector: str, group: str, threshold: float = 0.98) -> DataFrame:
    """``(key, n_links, component)`` for every row: how many other vectors of
    its ``group`` have a cosine of ``threshold`` or more with it, and the
    smallest key that it reaches by such links.

    Integer keys and groups.  A vector that is null, empty, zero or holds a null
    or non-finite component links with nothing, and neither does one without a
    group.  Vectors link with those of their own length.  Equal vectors are
    compared once and count as linked.  A null key stays without component unless
    linked to others.
    """
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col(group).isNotNull() & finite & F.exists(values, lambda x: x != 0), F.lit(False))
    rows = rows.select(F.col(key).cast("long").alias("key"), F.when(usable, F.col(group).cast("long")).alias("group"),
                       F.when(usable, F.col(vector)).alias("vector"))
    distinct = (rows.where(F.col("vector").isNotNull()).groupBy("group", "vector")
                .agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("copies"))
                .withColumn("node", F.xxhash64("group", "vector")).withColumn("length", F.size("vector")))
    distinct = written(distinct, "vectors")
    largest = distinct.groupBy("group", "length").count().groupBy("length").agg(F.max("count").alias("count"))
    counts = {r["length"]: r["count"] for r in largest.collect()}
    if counts:
        centres = {}
        for length, count in counts.items():
            cell_rows = max(CELL_ROWS * USUAL_LENGTH // max(length, USUAL_LENGTH), 1)
            if count > cell_rows:
                sample = distinct.where(F.col("length") == length).select("vector").orderBy("node").limit(SAMPLE_ROWS)
                sample = sample.toArrow().column("vector").combine_chunks()
                cells = min(math.ceil(count / cell_rows), MOST_CELLS, len(sample))
                centres[length] = spherical_kmeans(_unit(sample), cells)
        shown = _show_in_cells(distinct.select("group", "length", "node", "copies", "vector"), centres, threshold)
        block_rows = F.ceil(F.lit(BLOCK_ROWS * USUAL_LENGTH) / F.greatest("length", F.lit(USUAL_LENGTH)))
        tiles = tile_groups(shown, ["group", "length", "cell"], "node", block_rows, "guest")
        links = written(tiles.mapInArrow(_compare(threshold), "node long, links long, linked long"), "vectors")
    else:
        links = distinct.select("node", F.col("copies").alias("links"), F.col("node").alias("linked"))
    groups = connected_components(links, "node", "linked")
    named = (distinct.drop("vector").join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    named = written(named, "vectors")
    smallest = named.groupBy("component").agg(F.min("first").alias("smallest"))
    named = written(named.join(smallest, "component").select(
        "node", "smallest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "vectors")
    usable_node = F.when(F.col("vector").isNotNull(), F.xxhash64("group", "vector"))
    # Rows without a usable vector are kept apart: they would all share one null join key.
    rows = rows.select("key", usable_node.alias("node"))
    linked = rows.where(F.col("node").isNotNull()).join(named, "node").select("key", "n_links", F.col("smallest").alias("component"))
    alone = rows.where(F.col("node").isNull()).select("key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component"))
    return linked.unionByName(alone).withColumnRenamed("key", key)
