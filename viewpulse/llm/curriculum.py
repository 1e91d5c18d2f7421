"""Mixing sources to target weights that change while a model trains.

Every source has a schedule of weights over training time, from 0 to 1.  The
area under the schedule is the source's share of all words.  The source's
documents are laid out one after another in an order of their own, again from
the start when they run out, until the words that the source owes are reached.
A document stands where the schedule has demanded as many words as lie before
its middle, so early weight brings documents early; sorting by that position
mixes all sources in the proportions wanted at each moment.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.llm.running import in_parts, with_running
from viewpulse.sources.workspace import written


@dataclass(frozen=True)
class Schedule:
    """Weights at points of training time, ``(time, weight)``, from time 0 to 1,
    with straight lines between them.  Weights are positive."""

    points: tuple[tuple[float, float], ...]

    def __post_init__(self):
        times = [t for t, _ in self.points]
        if len(times) < 2 or times[0] != 0 or times[-1] != 1 or any(a >= b for a, b in zip(times, times[1:])):
            raise ValueError("times must rise from 0 to 1")
        if any(w <= 0 for _, w in self.points):
            raise ValueError("weights must be positive")

    @property
    def area(self) -> float:
        return sum(self._areas())

    def _areas(self) -> list[float]:
        return [(t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in zip(self.points, self.points[1:])]

    def time_of(self, demand: Column) -> Column:
        """When the area up to that time reaches ``demand``, a share of the whole area."""
        wanted, before, time = demand * F.lit(self.area), 0.0, None
        for (t0, w0), (t1, w1), area in zip(self.points, self.points[1:], self._areas()):
            rest = F.greatest(wanted - F.lit(before), F.lit(0.0))
            root = F.sqrt(F.greatest(F.lit(w0 * w0) + rest * F.lit(2 * (w1 - w0) / (t1 - t0)), F.lit(0.0)))
            here = F.lit(t0) + rest * 2 / (F.lit(w0) + root)
            time = here if time is None else F.when(wanted >= F.lit(before), here).otherwise(time)
            before += area
        return F.least(time, F.lit(1.0))


def source_targets(sizes: DataFrame, source: str, schedules: list[Schedule], most_repeats: int) -> DataFrame:
    """``sizes`` (one row per source with ``source_size``) with ``schedule``, its
    number in ``schedules``, and ``target``, the words the mix owes the source.

    Sources take the schedules in turn, in code-point order, a null source last.
    They share the words of all sources by the area of their schedules.  No
    source owes more than ``most_repeats`` times its words; the others share the
    excess in the same way.
    """
    areas = F.element_at(F.array(*[F.lit(s.area) for s in schedules]), F.col("schedule") + 1)
    in_turn = Window.orderBy(F.asc_nulls_last(source))
    # One row per source reaches these windows.
    shared = (sizes.withColumn("schedule", ((F.row_number().over(in_turn) - 1) % len(schedules)).cast("int"))
              .withColumn("_weight", areas).withColumn("_most", F.col("source_size") * most_repeats)
              .withColumn("_full", F.col("_most") / F.col("_weight"))
              .withColumn("_all", F.sum("source_size").over(Window.partitionBy())))
    # Words per weight if all sources that fill up sooner are full already.  Those
    # that stay below their own limit agree on the highest such level.
    by_full = Window.orderBy("_full", F.asc_nulls_last(source))
    sooner = F.coalesce(F.sum("_most").over(by_full.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    others = F.sum("_weight").over(Window.orderBy(F.desc("_full"), F.desc_nulls_first(source))
                                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    level = shared.withColumn("_level", (F.col("_all") - sooner) / others)
    common = F.max(F.when(F.col("_level") < F.col("_full"), F.col("_level"))).over(Window.partitionBy())
    target = F.least(F.col("_most").cast("double"), common * F.col("_weight"))  # least() skips a null level: all are full
    return level.withColumn("target", target).select(source, "source_size", "schedule", "target")


def mix(rows: DataFrame, key: str, source: str, size: str, schedules: list[Schedule], most_repeats: int = 3) -> DataFrame:
    """``rows`` with ``source_size``, ``target`` (both in words, of the row's
    source), ``taken`` (words the mix takes from the row, repeats counted) and
    ``positions`` (training times from 0 to 1, one per use), replacing columns
    of those names, and sorted by first position; rows left out come last.

    ``size`` holds a row's words; null counts as 0.  Whole rows are taken, so a
    source's words differ from its target by half a row at most.  Null sources
    are one source.  The order within a source depends on ``key`` and ``size``
    alone, so reruns agree; equal rows are interchangeable.  A table without
    rows gives none.
    """
    if not schedules or most_repeats < 1:
        raise ValueError("schedules must not be empty and most_repeats be positive")
    marked = written(rows.drop("source_size", "target", "taken", "positions").withColumns({
        "_words": F.coalesce(F.col(size), F.lit(0)).cast("long"), "_order": F.xxhash64(F.col(key), F.lit("mix")),
        "_source": F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))}), "mix")
    sizes = marked.groupBy("_source", source).agg(F.sum("_words").alias("source_size"))
    owed = source_targets(sizes.drop("_source"), source, schedules, most_repeats).withColumn(
        "_source", F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))).drop(source)
    order = ["_order", "_words"]
    laid = with_running(in_parts(marked, "_source", order, "mix"), "_source", order, {"_upto": "_words"})
    middle = F.col("_upto") - F.col("_words") / 2
    uses = F.ceil(F.try_divide(F.col("target") - middle, F.col("source_size")))
    found = laid.join(owed, "_source").withColumn("_uses", F.greatest(F.coalesce(uses, F.lit(0)), F.lit(0)).cast("int"))
    demand = F.transform(F.sequence(F.lit(0), F.col("_uses") - 1), lambda i: (i * F.col("source_size") + middle) / F.col("target"))
    times = F.lit(None)
    for number, schedule in enumerate(schedules):
        times = F.when(F.col("schedule") == number, F.transform(demand, schedule.time_of)).otherwise(times)
    positions = F.when(F.col("_uses") > 0, times).otherwise(F.array().cast("array<double>"))
    mixed = found.withColumns({"taken": F.col("_uses") * F.col("_words"), "positions": positions})
    # Rows left out share a position; the other keys spread them over tasks.
    return mixed.orderBy(F.asc_nulls_last(F.get("positions", F.lit(0))), "_order", "_tie").select(
        *marked.drop("_words", "_order", "_source").columns, "source_size", "target", "taken", "positions")


def training_order(mixed: DataFrame) -> DataFrame:
    """The rows of ``mix`` once per use, with its ``position``, in the order of training."""
    return mixed.withColumn("position", F.explode("positions")).drop("positions").orderBy("position")
