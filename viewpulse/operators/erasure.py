"""Taking requested ids out of lines, and leaving all else as it was.

Two texts name the same id when they are equal once stripped of blanks and
control characters at both ends, whatever the case of ASCII letters.  Lines are
looked up by their parts, so neither the requests nor the hits have to fit
into one task, and nothing is written on the way.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.functions.fields import JAVA_TRIM_CHARS

_KEY = ["_file", "_line", "_hash"]


def folded_id(text: Column) -> Column:
    return F.translate(F.trim(text, F.lit(JAVA_TRIM_CHARS)), string.ascii_uppercase, string.ascii_lowercase)


def _with_hits(lines: DataFrame, parts: Column, requests: DataFrame) -> DataFrame:
    """``lines`` with ``_hits``: the positions in ``parts`` that hold a requested
    id, or null for none.  ``requests`` has one column ``id``; blank ones are ignored."""
    # A line's text is part of its key: lines alike in all three have the same hits.
    keyed = lines.withColumns({"_file": F.coalesce("file_name", F.lit("")), "_line": F.coalesce("line_no", F.lit(0)), "_hash": F.xxhash64("value")})
    wanted = requests.select(folded_id(F.col("id")).alias("_id")).where("_id != ''").distinct()
    # Most parts are no ids; those of another length need not be moved.
    least, most = wanted.agg(F.min(F.length("_id")), F.max(F.length("_id"))).first()
    if least is None:
        return lines.withColumn("_hits", F.lit(None).cast("array<int>"))
    named = (keyed.select(*_KEY, F.posexplode(parts).alias("_at", "_part")).where(F.length("_part") >= least).select(*_KEY, "_at", folded_id(F.col("_part")).alias("_id"))
             .where(F.length("_id").between(least, most)))
    hits = named.join(wanted, "_id", "left_semi").groupBy(*_KEY).agg(F.collect_set("_at").alias("_hits"))
    return keyed.join(hits, _KEY, "left").drop(*_KEY)


def erase_log_lines(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """``lines`` without those that hold a requested id in any field."""
    return _with_hits(lines, F.split("value", r"\|", -1), requests).where("_hits IS NULL").drop("_hits").select(*lines.columns)


def erase_audience_lines(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """``lines`` without the requested ids in their client lists.

    The other entries keep their order and spelling, empty ones included; a line
    that loses entries and keeps none, or only empty ones, is dropped.
    """
    fields = F.split("value", r"\|", 3)
    clients = F.split(F.get(fields, F.lit(1)), "\t", -1)
    found = _with_hits(lines, clients, requests)
    staying = F.array_except(F.sequence(F.lit(0), F.size(clients) - 1), F.col("_hits"))
    # The list is split once per line and handed on, not split again for every entry.
    kept = F.get(F.transform(F.array(clients), lambda entries: F.transform(staying, lambda at: F.get(entries, at))), F.lit(0))
    found = found.withColumn("_kept", F.when(F.col("_hits").isNotNull(), kept))
    shorter = F.concat_ws("|", F.get(fields, F.lit(0)), F.array_join("_kept", "\t"), F.get(fields, F.lit(2)))
    return (found.where(F.col("_hits").isNull() | F.exists("_kept", lambda client: client != ""))
            .withColumn("value", F.when(F.col("_hits").isNull(), F.col("value")).otherwise(shorter)).select(*lines.columns))
