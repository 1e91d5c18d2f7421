"""Comparing the members of many groups, however large one of them is.

Rows that share a key form a group, and every two of them have to be compared.
``tile_groups`` deals the members of a large group into blocks and every pair
of blocks into a tile of its own, so a tile's size is bounded and a hot group
spreads over many tasks.  Inside a task, sorted tiles are read with
``whole_runs`` and compared with numpy; ``spanning_links`` then reduces the
links found to at most one per row, so output never grows with the square of
a group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tile_groups(rows: DataFrame, keys: list[str], member: str, block_rows: int | Column, guest: str | None = None) -> DataFrame:
    """Rows of groups with two or more members, once per tile they belong to,
    dealt and sorted by tile.

    Adds ``block`` (the row's own block) and ``tile_a <= tile_b`` (the pair of
    blocks that meet).  A group of up to ``block_rows`` is a single tile.  Two
    rows of different blocks meet in one tile only; rows of the same block
    count as met where ``tile_a = tile_b``.

    Rows marked by the boolean column ``guest`` meet those of their group that
    are not, but never each other: they have blocks of their own, numbered last.

    ``rows`` may come from a table that is much smaller, from which Spark guesses
    their size.  The join is therefore told to shuffle: sent to every task, the
    rows would all pass through the driver's memory.
    """
    visiting = F.col(guest) if guest else F.lit(False)
    sizes = (rows.groupBy(*keys).agg(F.count_if(~visiting).alias("_own"), F.count_if(visiting).alias("_guests"))
             .where("_own > 0 AND _own + _guests > 1"))
    own, guests = (F.ceil(F.col(n) / F.lit(block_rows)).cast("int") for n in ("_own", "_guests"))
    dealt = (rows.join(sizes.hint("merge"), keys)
             .withColumn("_own", own).withColumn("_guests", guests)
             .withColumn("block", F.when(visiting, F.col("_own") + F.pmod(F.xxhash64(member), "_guests"))
                         .otherwise(F.pmod(F.xxhash64(member), "_own")).cast("int"))
             .withColumn("_met", F.when(visiting, F.col("_own")).otherwise(F.col("_own") + F.col("_guests")))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_met") - 1)))
             .withColumn("tile_a", F.least("block", "_other"))
             .withColumn("tile_b", F.greatest("block", "_other"))
             .drop("_own", "_guests", "_met", "_other"))
    order = [*keys, "tile_a", "tile_b"]
    return dealt.repartition(*order).sortWithinPartitions(*order)


def whole_runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted batches regrouped so that no run of equal integer ``keys`` is cut,
    each with the start of every run and, last, the table's length."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        starts = _run_starts(held, keys)
        if len(starts) > 2:
            last = int(starts[-2])
            yield held.slice(0, last).combine_chunks(), starts[:-1]
            held = held.slice(last)
    if held is not None and held.num_rows:
        yield held.combine_chunks(), _run_starts(held, keys)


def _run_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    changed = np.zeros(max(table.num_rows - 1, 0), dtype=bool)
    for key in keys:
        values = table.column(key).to_numpy()
        changed |= values[1:] != values[:-1]
    return np.concatenate([[0], np.flatnonzero(changed) + 1, [table.num_rows]])


def spanning_links(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows the smallest row it reaches over the links ``a[i]-b[i]``."""
    root = np.arange(n)
    while True:
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if np.array_equal(root, before):
            return root
