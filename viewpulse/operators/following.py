"""What an entity does next, without ordering its whole history in one task.

Events are ordered inside short blocks of time only, so a device that sends a
large share of all events spreads over many tasks.  Each block passes one row
on, and what a block lacks is taken from the blocks after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.sources.workspace import written

MINUTE = 60 * 1_000_000


def next_in_session(events: DataFrame, entity: str, micros: str, order: list[str], value: str, name: str,
                    where: Column | None = None, gap_minutes: int = 30, block_minutes: int = 5) -> DataFrame:
    """``events`` with ``name``: the ``value`` of the entity's first later event
    that meets ``where``, or null where its session ends before one.

    A session ends before a gap of more than ``gap_minutes``; ``micros`` holds
    an event's time.  Events of one time follow ``order``, and events equal in
    entity, time and ``order`` are copies that count once.
    """
    if not 0 < block_minutes <= gap_minutes:
        raise ValueError("a block must not be longer than the gap between sessions")
    wanted = F.col(value) if where is None else F.when(where, F.col(value))
    block = [entity, "_block"]
    # Written, as events are parsed from long lines and needed twice.  Dropping
    # copies, the order within blocks and their summary all keep the layout they are dealt in.
    marked = written(events.withColumns({"_block": F.floor(F.col(micros) / (block_minutes * MINUTE)), "_wanted": wanted}), "next-event")
    dealt = marked.repartition(*block).dropDuplicates([*block, micros, *order])
    latest_first = [F.desc(c) for c in (micros, *order)]
    after = Window.partitionBy(*block).orderBy(*latest_first).rowsBetween(Window.unboundedPreceding, -1)
    here = dealt.withColumn("_here", F.last("_wanted", ignorenulls=True).over(after))

    first_wanted = F.min(F.when(F.col("_wanted").isNotNull(), F.struct(micros, *order, "_wanted"))).getField("_wanted")
    blocks = dealt.groupBy(*block).agg(F.min(micros).alias("_first"), F.max(micros).alias("_last"), first_wanted.alias("_found"))
    # From here on there is one row per entity and block: bounded by the time span, not by the events.
    in_time = Window.partitionBy(entity).orderBy("_block")
    opens = F.coalesce(F.col("_first") - F.lag("_last").over(in_time) > gap_minutes * MINUTE, F.lit(True))
    numbered = blocks.withColumn("_opens", opens.cast("int")).withColumn("_session", F.sum("_opens").over(in_time))
    later = Window.partitionBy(entity, "_session").orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    carried = numbered.select(*block, F.last("_found", ignorenulls=True).over(later).alias("_carried"))
    return (here.join(carried, block).withColumn(name, F.coalesce("_here", "_carried"))
            .drop("_block", "_wanted", "_here", "_carried"))
