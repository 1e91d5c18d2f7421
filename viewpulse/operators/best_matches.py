"""Each user's best new items from a factor model, without scoring every item
for every user.

Items with similar factors form cells, about as many cells as a cell has items.
A user visits the cells whose mean factors match best, until these hold more
items than the user has seen by a fixed margin.  Every user therefore gets its
full number of new items in one pass, and the work follows the number of
listings.  Items of cells that a user does not visit are left out, so the last
ranks may differ from those of a full search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.sources.workspace import written

#: Users that meet a cell's items in one task.
USERS_PER_BLOCK = 4096
#: New items that a user is compared with at least, in cells of usual size.
CELLS_TO_MEET = 8
#: Numbers in a task's table of users or items by cells.
LARGEST_PRODUCT = 2**22


def item_cells(factors: DataFrame, seed: int = 3) -> DataFrame:
    """``factors`` (``id, features``) with its ``cell``: the nearest of some items
    drawn by hash.  A cell much larger than usual, as rare items with factors
    near zero form, is split by hash."""
    usual = max(math.isqrt(factors.count()), 1)
    # The square root of the number of items reaches the driver.
    drawn = factors.orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(usual).collect()
    centres = np.array([r.features for r in drawn])
    half_squares = (centres * centres).sum(axis=1) / 2
    at_once = max(LARGEST_PRODUCT // usual, 1)

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), at_once):
                part = batch.iloc[start:start + at_once]
                yield part.assign(near=np.argmax(np.stack(part["features"].to_list()) @ centres.T - half_squares, axis=1))

    near = factors.select("id", "features").mapInPandas(nearest, "id int, features array<float>, near long")
    slices = near.groupBy("near").agg(F.ceil(F.count(F.lit(1)) / F.lit(2 * usual)).alias("_slices"))
    cell = F.col("near") * 2**32 + F.pmod(F.xxhash64("id"), "_slices")
    return near.join(slices, "near").select("id", "features", cell.alias("cell"))


def _visits(users: DataFrame, cells: DataFrame) -> DataFrame:
    """``user, features, cell`` for every cell that a user (``user, features,
    seen``) visits."""
    rank = len(cells.first()["features"])
    # About twice the square root of the number of items reach the driver.
    found = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.array(*[
        F.avg(F.get("features", F.lit(i))) for i in range(rank)]).alias("mean")).orderBy("cell").collect()
    names, sizes = np.array([r.cell for r in found]), np.array([r.n for r in found])
    means = np.array([r["mean"] for r in found])
    margin = CELLS_TO_MEET * math.isqrt(int(sizes.sum()))
    at_once = max(LARGEST_PRODUCT // len(found), 1)

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), at_once):
                part = batch.iloc[start:start + at_once]
                best = np.argsort(-(np.stack(part["features"].to_list()) @ means.T), axis=1, kind="stable")
                held_before = np.cumsum(sizes[best], axis=1) - sizes[best]
                row, place = np.nonzero(held_before < part["seen"].to_numpy()[:, None] + margin)
                yield part.iloc[row][["user", "features"]].assign(cell=names[best[row, place]])

    return users.select("user", "features", "seen").mapInPandas(choose, "user int, features array<float>, cell long")


def best_unseen(user_factors: DataFrame, item_factors: DataFrame, seen: DataFrame, k: int) -> DataFrame:
    """``user, rank, item, score``: the ``k`` best items that each user has not
    seen, fewer only where fewer exist.

    Both factor tables hold ``id, features``; ``seen`` holds distinct ``user,
    item``.  Equal scores are ordered by item.
    """
    cells = written(item_cells(item_factors), "item_cells")
    counts = seen.groupBy("user").agg(F.count(F.lit(1)).alias("seen"))
    users = user_factors.withColumnRenamed("id", "user").join(counts, "user", "left").fillna(0, ["seen"])
    # At most a cell of items for each user and cell.
    known = (seen.join(cells.select(F.col("id").alias("item"), "cell"), "item")
             .groupBy("user", "cell").agg(F.collect_list("item").alias("known")))
    visits = written(_visits(users, cells).join(known, ["user", "cell"], "left"), "cell_visits")
    blocks = visits.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / F.lit(USERS_PER_BLOCK)).cast("int").alias("_blocks"))
    visitors = visits.join(blocks, "cell").withColumn("block", F.pmod(F.xxhash64("user"), "_blocks").cast("int"))
    items = cells.join(blocks, "cell").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))

    def match(visiting: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
        if visiting.empty:
            return pd.DataFrame({"user": [], "item": [], "score": []})
        offered = offered.sort_values("id", ignore_index=True)
        ids = offered["id"].to_numpy()
        scores = (np.stack(visiting["features"].to_list()) @ np.stack(offered["features"].to_list()).T).astype("float64")
        for row, known in enumerate(visiting["known"]):
            if known is not None:
                scores[row, np.searchsorted(ids, known)] = -np.inf
        best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        score = np.take_along_axis(scores, best, axis=1)
        row, place = np.nonzero(score > -np.inf)
        return pd.DataFrame({"user": visiting["user"].to_numpy()[row], "item": ids[best[row, place]], "score": score[row, place]})

    matched = (visitors.select("cell", "block", "user", "features", "known").groupBy("cell", "block")
               .cogroup(items.select("cell", "block", "id", "features").groupBy("cell", "block"))
               .applyInPandas(match, "user int, item int, score double"))
    order = Window.partitionBy("user").orderBy(F.desc("score"), "item")
    return matched.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("user", "rank", "item", "score")
