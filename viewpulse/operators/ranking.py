"""Top-k over a whole result and within groups.

``top_k`` plans as Spark's TakeOrderedAndProject: each task keeps its own k
best rows and only those travel, so no full sort happens.  ``top_k_per_group``
filters a row_number window, which Spark turns into a per-task group limit
before the shuffle.  Orders always end with a key so that ties are stable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank: str | None = None) -> DataFrame:
    """The first ``k`` rows in ``order``; with ``rank``, a 1-based position column."""
    best = df.orderBy(*order).limit(k)
    if rank is None:
        return best
    # At most k rows reach this window, so a single partition is bounded.
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], k: int, order: Sequence[Column], rank: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of every group in ``order``, with a 1-based ``rank``."""
    window = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(window)).where(F.col(rank) <= k)
