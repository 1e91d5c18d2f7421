"""Dealing rows to shards on a consistent-hash ring with bounded loads.

The ring has 65,536 cells.  Every shard owns many points on it, and a cell
belongs to the first point at or after it.  A row goes to the owner of its
key's cell unless that shard is full; it then continues clockwise to the next
owner with room.  Most rows therefore stay where they are when a shard is
added, and no shard exceeds its capacity.

Only the number of rows per cell decides who overflows, so the ring is planned
over 65,536 counts at most, whatever the size of the data, and rows are placed
by their rank within their cell.  Rows that share a key are counted and ranked
in many parts, so a key that much of the table shares burdens no single task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewpulse.sources.workspace import written

CELLS = 1 << 16
#: Parts that the rows of one key are dealt to for ranking.
KEY_PARTS = 4096


@dataclass(frozen=True)
class Placement:
    """Rows ``first`` to ``last`` of a cell, by rank, take the shard's slots from ``slot`` on."""

    cell: int
    first: int
    last: int
    shard: int
    slot: int


def ring_owners(spark, shards: int, points_per_shard: int) -> list[int]:
    """The shard that owns each cell, walking clockwise to the next point.
    A shard's points stay where they are when others are added."""
    points = (spark.range(shards * points_per_shard)
              .select(F.floor(F.col("id") / points_per_shard).cast("int").alias("shard"),
                      F.pmod(F.xxhash64(F.lit("ring point"), "id"), F.lit(CELLS)).cast("int").alias("cell"))
              .groupBy("cell").agg(F.min("shard").alias("shard")).collect())
    at = {p.cell: p.shard for p in points}
    owner, owners = at[min(at)], [0] * CELLS
    for cell in range(CELLS - 1, -1, -1):
        owner = at.get(cell, owner)
        owners[cell] = owner
    return owners


def place(counts: dict[int, int], owners: list[int], capacity: list[int]) -> list[Placement]:
    """Fill the shards: every cell first offers its rows to its own owner, then
    what did not fit moves on, cell by cell, to the next owner with room."""
    used = [0] * len(capacity)
    placed, waiting = [], []

    def offer(cell: int, first: int, count: int, shard: int) -> int:
        taken = min(count - first, capacity[shard] - used[shard])
        if taken:
            placed.append(Placement(cell, first, first + taken - 1, shard, used[shard]))
            used[shard] += taken
        return first + taken

    for cell, count in sorted(counts.items()):
        first = offer(cell, 0, count, owners[cell])
        if first < count:
            waiting.append((cell, first, count))
    # The next cell whose owner has room; paths over full shards are shortened.
    after = [(c + 1) % len(owners) for c in range(len(owners))]
    for cell, first, count in waiting:
        at, passed = after[cell], [cell]
        while first < count:
            if used[owners[at]] < capacity[owners[at]]:
                first = offer(cell, first, count, owners[at])
            else:
                passed.append(at)
                at = after[at]
        for c in passed:
            after[c] = at
    return placed


def assign_shards(rows: DataFrame, key: str, shards: int, points_per_shard: int = 256,
                  slack: float = 0.0) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (its place in
    the shard, without gaps from 0), replacing columns of those names.

    A shard takes at most its equal share of the rows, times 1 + ``slack``.
    Without slack, row counts differ by one at most; with some, fewer rows move
    when shards are added.  Null keys count as one key.  Rows with equal keys
    start at one cell and overflow like others; which of them gets which slot
    is open.  A table without rows gives none.
    """
    if shards < 1 or slack < 0:
        raise ValueError("shards must be positive and slack not negative")
    spark = rows.sparkSession
    # Written, so that the parts stay the same between counting and ranking.
    rows = written(rows.drop("shard", "slot").select(
        "*", F.pmod(F.xxhash64(F.col(key)), F.lit(CELLS)).cast("int").alias("_cell"),
        F.xxhash64(F.col(key), F.lit("rank")).alias("_hash"),
        F.pmod(F.monotonically_increasing_id(), F.lit(KEY_PARTS)).cast("int").alias("_part")), "sharding")
    counts = {r["_cell"]: r["count"] for r in rows.groupBy("_cell").count().collect()}
    total = sum(counts.values())
    capacity = [int((total // shards + (s < total % shards)) * (1 + slack)) for s in range(shards)]
    plan = place(counts, ring_owners(spark, shards, points_per_shard), capacity)

    schema = T.StructType([T.StructField(n, t) for n, t in (
        ("_cell", T.IntegerType()), ("_first", T.LongType()), ("_last", T.LongType()),
        ("shard", T.IntegerType()), ("_slot", T.LongType()))])
    placements = spark.createDataFrame([(p.cell, p.first, p.last, p.shard, p.slot) for p in plan], schema)
    part = ["_cell", "_hash", "_part"]
    earlier = Window.partitionBy("_cell").orderBy("_hash", "_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(part).count().select(*part, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    ranked = (rows.withColumn("_rank", F.row_number().over(Window.partitionBy(part).orderBy("_part")) - 1)
              .join(parts, part).withColumn("_rank", F.col("_before") + F.col("_rank")))
    # At most a few placements per cell: bounded by the ring, not by the data.
    return (ranked.join(F.broadcast(placements), "_cell")
            .where(F.col("_rank").between(F.col("_first"), F.col("_last")))
            .withColumn("slot", F.col("_slot") + F.col("_rank") - F.col("_first"))
            .drop(*part, "_before", "_rank", "_first", "_last", "_slot"))
