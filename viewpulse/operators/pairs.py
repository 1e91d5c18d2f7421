"""Co-occurrence counting: for every two items sharing a group, a weighted count.

This is the shared-audience computation: groups are clients (or devices),
items are audience ids (or channels) and the weight is how often a group
lists an item.  The result for items a < b is ``sum over groups g of
w(g, a) * w(g, b)``.  Any exact method must visit every pair of items inside
a group, so the work per group is quadratic in its number of distinct items.

A handful of groups (test boxes, a client in thousands of lists) can hold
most of that work.  Spark's own skew handling looks at input bytes and
cannot see a group whose input is small but whose pairs are many, so the
groups are blocked explicitly:

* weights are first collapsed to one row per (group, item), so repeated
  listings never multiply the pair work;
* a group with ``d`` distinct items is split into ``ceil(d / block)`` blocks
  by a hash of the item; each item row is replicated once per block, and the
  self-join runs on ``(group, lower block, higher block)``.  Every join key
  then holds at most about two blocks of rows, so a hot group spreads over
  many tasks, while ordinary groups (one block) join as usual;
* both sides of the join are the same rows, so they are shuffled once;
* an item row is small but meets up to ``block`` others, so the tasks of the
  join follow the number of pairs (about ``PAIRS_TOGETHER`` each), not the
  size of its input, and the totals a task holds stay bounded.  Where items
  are few these totals repeat from task to task, so tasks are larger there;
* the list of hot groups is written first, so the planner knows its size: it
  is broadcast when it is small and joined by a shuffle when it is not;
* the weighted table feeds the degrees and the join, so it is written once to
  the checkpoint folder instead of being recomputed from the raw input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.sources.workspace import materialize, tasks_for, written

DEFAULT_BLOCK = 256
#: Pairs that one task of the join makes, about, and totals that it holds at most.
PAIRS_TOGETHER = 1_000_000
#: The same where items are so few that all their totals fit one task.
REPEATED_PAIRS_TOGETHER = 4_000_000
#: Items that one task of the join reads, about.
ITEMS_TOGETHER = 150_000


def weighted_items(edges: DataFrame, group: str, item: str, weight: str = "m") -> DataFrame:
    """One row per (group, item) with ``weight`` = the number of edge rows."""
    return edges.groupBy(group, item).agg(F.count(F.lit(1)).alias(weight))


def item_pairs_within_groups(
    weighted: DataFrame,
    group: str,
    item: str,
    weight: str = "m",
    block: int = DEFAULT_BLOCK,
    names: tuple[str, str] | None = None,
    materialized: bool = False,
    pairs_together: int | None = None,
) -> DataFrame:
    """Rows ``(group, item_1, item_2, weight_1, weight_2)`` for item_1 < item_2.

    ``weighted`` holds one row per (group, item); pass ``materialized=True``
    when it is already written (checkpointed).  Output columns are named
    ``<item>_1``/``<item>_2`` and ``<weight>_1``/``<weight>_2`` unless
    ``names`` gives the two item column names.
    """
    first, second = names or (f"{item}_1", f"{item}_2")
    weighted = weighted if materialized else materialize(weighted)
    degree = written(weighted.groupBy(group).agg(F.count(F.lit(1)).alias("_degree")), "pair-groups")
    n = F.col("_degree").cast("double")
    n_pairs, n_items = (int(total or 0) for total in degree.agg(F.sum(n * (n - 1) / 2), F.sum(n)).first())
    spark = weighted.sparkSession
    tasks = max(tasks_for(spark, n_pairs, pairs_together or PAIRS_TOGETHER), tasks_for(spark, n_items, ITEMS_TOGETHER))
    hot = written(degree.where(F.col("_degree") > block).select(
        group, F.ceil(F.col("_degree") / F.lit(block)).cast("int").alias("_blocks")), "pair-groups")
    blocks = F.coalesce("_blocks", F.lit(1))
    tagged = weighted.join(hot, group, "left").select(
        group, item, weight, F.pmod(F.xxhash64(item), blocks).cast("int").alias("_own"),
        F.explode(F.sequence(F.lit(0), blocks - 1)).alias("_other"))
    key = [group, "_low", "_high"]
    # Both sides of the join read this one shuffle, so they only differ in names.
    dealt = tagged.select(
        group, item, weight, "_own", F.least("_own", "_other").alias("_low"), F.greatest("_own", "_other").alias("_high")
    ).repartition(tasks, *key)
    left = dealt.select(*key, F.col(item).alias(first), F.col(weight).alias(f"{weight}_1"), F.col("_own").alias("_own_1"))
    right = dealt.select(*key, F.col(item).alias(second), F.col(weight).alias(f"{weight}_2"), F.col("_own").alias("_own_2"))
    # Two items of one block meet where both blocks are theirs, not again beside every other block.
    once = (F.col("_low") == F.col("_high")) | (F.col("_own_1") != F.col("_own_2"))
    # A task reads at most about ``ITEMS_TOGETHER`` rows, so one side fits its memory and neither is sorted.
    return left.join(right.hint("shuffle_hash"), key).where((F.col(first) < F.col(second)) & once).select(group, first, second, f"{weight}_1", f"{weight}_2")


def pair_totals(
    weighted: DataFrame,
    group: str,
    item: str,
    weight: str = "m",
    total: str = "total",
    block: int = DEFAULT_BLOCK,
    names: tuple[str, str] | None = None,
    materialized: bool = False,
) -> DataFrame:
    """``(item_1, item_2, total)`` with total = sum over groups of w1 * w2."""
    first, second = names or (f"{item}_1", f"{item}_2")
    weighted = weighted if materialized else materialize(weighted)
    # Each task sends a total for every two items it met, so with few items fewer tasks send less.
    n_items = weighted.select(item).distinct().count()
    together = REPEATED_PAIRS_TOGETHER if n_items * (n_items - 1) // 2 <= PAIRS_TOGETHER else PAIRS_TOGETHER
    pairs = item_pairs_within_groups(weighted, group, item, weight, block, (first, second), materialized=True, pairs_together=together)
    return pairs.groupBy(first, second).agg(
        F.sum(F.col(f"{weight}_1") * F.col(f"{weight}_2")).cast("bigint").alias(total)
    )


def group_pair_load(weighted: DataFrame, group: str, weight: str = "m") -> DataFrame:
    """Per group: entries (sum of weights), ids (distinct items) and
    pair_weight = sum over item pairs of w_a * w_b, computed without pairing
    as ((sum w)^2 - sum w^2) / 2."""
    w = F.col(weight).cast("decimal(38,0)")  # squares of large sums overflow 64 bits
    return weighted.groupBy(group).agg(
        F.sum(weight).cast("bigint").alias("entries"),
        F.count(F.lit(1)).alias("ids"),
        ((F.sum(w) * F.sum(w) - F.sum(w * w)) / 2).cast("bigint").alias("pair_weight"),
    )
