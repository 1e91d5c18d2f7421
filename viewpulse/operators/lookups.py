"""Looking up facts about keys of which a few are very common.

A word that most texts hold would bring its rows together in one task when they
are shuffled by word.  Such words are few, so their facts are sent to every
task instead, and only the other rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys whose facts are sent to every task, at most.
MOST_SENT = 10_000


def look_up(rows: DataFrame, facts: DataFrame, key: str, count: str, total: int) -> DataFrame:
    """``rows`` joined with ``facts``, which holds one row per ``key``.

    ``count`` says how often the key occurs and ``total`` how often all do, so no
    more than ``MOST_SENT`` keys can hold more than their part of the total.
    """
    common = F.col(count) > total / MOST_SENT
    sent = F.broadcast(facts.where(common))
    others = rows.join(F.broadcast(facts.where(common).select(key)), key, "left_anti")
    return rows.join(sent, key).unionByName(others.join(facts.where(~common), key))
