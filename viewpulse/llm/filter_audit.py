"""How filters interact when they are applied one after another.

A filter that comes late finds little left to remove, so what it is worth
depends on the order.  The outcome of every order follows from the set of
filters that a row fails.  Rows are therefore counted per such set, and each
set stands for one wide integer whose 64-bit fields hold the outcomes of all
steps of all orders.  Adding these integers, each times its count, adds all
outcomes at once; no field can overflow below 2**64 rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELD_BITS = 64
OUTCOMES = ("kept", "removed", "redundant", "unique_fails")


def _outcomes(failed: int, step_filter: int, earlier: int) -> Iterator[bool]:
    """What a step does to a row that fails the filters ``failed``, after the filters ``earlier``."""
    gone, fails = bool(failed & earlier), bool(failed & step_filter)
    yield not gone and not fails
    yield not gone and fails
    yield gone and fails
    yield failed == step_filter


def packed_outcomes(failed: int, filters: int) -> int:
    """The outcomes of every step of every order, one field each: first all
    orders and steps of ``kept``, then those of the other ``OUTCOMES``."""
    fields = np.zeros((len(OUTCOMES), len(list(permutations(range(filters)))), filters), dtype="<u8")
    for o, order in enumerate(permutations(range(filters))):
        earlier = 0
        for s, f in enumerate(order):
            fields[:, o, s] = list(_outcomes(failed, 1 << f, earlier))
            earlier |= 1 << f
    return int.from_bytes(fields.tobytes(), "little")


def unpack(total: int, filters: int) -> np.ndarray:
    """The fields of a sum of packed outcomes: outcome, order, step."""
    orders = len(list(permutations(range(filters))))
    size = len(OUTCOMES) * orders * filters * FIELD_BITS // 8
    return np.frombuffer(total.to_bytes(size, "little"), dtype="<u8").reshape(len(OUTCOMES), orders, filters).astype("int64")


def audit(rows: DataFrame, part: str, failures: dict[str, Column], groups: dict[str, Column]) -> DataFrame:
    """For each value of ``part``, each order of the filters and each step:
    ``part, filter_order, step, kept, removed, redundant, unique_fails``, one
    ``<group>_lost`` for each of ``groups`` and ``shapley``, all row counts.

    ``failures`` names the filters, a letter each, and says which rows they
    remove; ``groups`` marks rows whose loss is of interest.  Null means no in
    both.  ``redundant`` rows fail the step's filter but were removed before,
    ``unique_fails`` fail no other filter, and ``shapley`` adds up what the
    filter removes over all orders.  A null part is a part of its own; without
    rows there are no parts.
    """
    names, lost = "".join(failures), list(groups)
    failed = reduce(Column.__add__, [F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(failures.values())])
    marks = [F.coalesce(mark, F.lit(False)).alias(f"_{name}") for name, mark in groups.items()]
    # At most one row per part, set of filters and combination of groups.
    counts = rows.select(part, failed.alias("_failed"), *marks).groupBy(part, "_failed", *[f"_{n}" for n in lost]).count()
    orders = list(permutations(range(len(names))))

    def outcomes_of_part(found: pd.DataFrame) -> pd.DataFrame:
        packed = {failed: packed_outcomes(failed, len(names)) for failed in found["_failed"].unique().tolist()}

        def total(chosen: pd.DataFrame) -> np.ndarray:
            return unpack(sum(n * packed[f] for f, n in zip(chosen["_failed"].tolist(), chosen["count"].tolist())), len(names))

        kept, removed, redundant, unique = total(found)
        by_filter = np.bincount(np.ravel(orders), weights=removed.ravel(), minlength=len(names)).astype("int64")
        result = {
            part: [found[part].iloc[0]] * removed.size,
            "filter_order": np.repeat(["".join(names[f] for f in order) for order in orders], len(names)),
            "step": np.tile(np.arange(1, len(names) + 1), len(orders)),
            "kept": kept.ravel(), "removed": removed.ravel(), "redundant": redundant.ravel(), "unique_fails": unique.ravel()}
        for name in lost:
            result[f"{name}_lost"] = total(found[found[f"_{name}"]])[1].ravel()
        return pd.DataFrame(result | {"shapley": by_filter[np.ravel(orders)]})

    numbers = [*OUTCOMES, *[f"{name}_lost" for name in lost], "shapley"]
    schema = (f"`{part}` {rows.schema[part].dataType.simpleString()}, filter_order string, step int, "
              + ", ".join(f"{n} long" for n in numbers))
    return counts.groupBy(part).applyInPandas(outcomes_of_part, schema)


def with_copies_marked(rows: DataFrame, key: str, text_digest: str, name: str) -> DataFrame:
    """``rows`` with the flag ``name``: a row with a smaller ``key`` has the same
    digest.  Null keys come after all others and digests must not be null."""
    first = rows.groupBy(text_digest).agg(F.min(key).alias("_first"))
    # One row per digest on the right: a digest shared by many rows is split where it is too large.
    later = F.coalesce(F.col(key) > F.col("_first"), F.col("_first").isNotNull())
    return rows.join(first, text_digest).withColumn(name, later).drop("_first")
