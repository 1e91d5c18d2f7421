"""Running totals within groups of any size.

A window over a group orders all of it in one task.  Here rows are first dealt
to tasks by ranges of group and order, so a group that holds a third of the
table spreads over a third of the tasks; each part then starts from the sum of
the parts before it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.sources.workspace import written


def in_parts(rows: DataFrame, group: str, order: list[str], job: str) -> DataFrame:
    """``rows`` written in ranges of ``group`` and ``order``, with the number of
    the range (``_part``) and a mark that tells equal rows apart (``_tie``)."""
    marked = rows.withColumn("_tie", F.monotonically_increasing_id())
    return written(marked.repartitionByRange(group, *order, "_tie").withColumn("_part", F.spark_partition_id()), job)


def with_running(parts: DataFrame, group: str, order: list[str], values: dict[str, str],
                 total: Callable[[str], Column] = F.sum, plus: Callable[[Column, Column], Column] = Column.__add__) -> DataFrame:
    """Rows of ``in_parts`` with one column for each of ``values`` (new name: column):
    its ``total`` over the group's rows up to and including this one.

    ``total`` may be any aggregate whose results for two parts ``plus`` combines.
    """
    parted = [group, "_part"]
    within = Window.partitionBy(parted).orderBy(*order, "_tie").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = parts.groupBy(parted).agg(*[total(column).alias(f"_{name}") for name, column in values.items()])
    before = sums.select(*parted, *[total(f"_{name}").over(earlier).alias(f"_{name}") for name in values])
    summed = parts.withColumns({name: total(column).over(within) for name, column in values.items()}).join(before, parted)
    return summed.withColumns({name: F.coalesce(plus(F.col(name), F.col(f"_{name}")), F.col(name)) for name in values}).drop(
        *[f"_{name}" for name in values])
