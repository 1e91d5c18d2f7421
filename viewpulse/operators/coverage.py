"""Counting the texts that hold a whole set of words.

Each set is looked up by its rarest word, and only the texts found that way are
checked for the other words.  No set meets every text, and words that no set
asks for are dropped before anything is shuffled.  A set and a text that meet
are compared on the spot, so what is shuffled grows with the sets and the texts,
not with their meetings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.sources.workspace import written

#: Texts of one word that are looked through together.
TEXTS_TOGETHER = 10_000
#: Tasks that the texts of any one word are dealt to when words are filtered.
SLOTS = 64
LETTERS_AND_DIGITS = r"[\p{L}\p{Nd}]+"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def folded_words(text: Column) -> Column:
    """The distinct runs of letters and digits in ``text``, with only A-Z in lower case."""
    folded = F.when(text.rlike(r"[^\x00-\x7F]"), F.translate(text, _CAPITALS, _SMALL)).otherwise(F.lower(text))
    return F.array_distinct(F.regexp_extract_all(folded, F.lit(LETTERS_AND_DIGITS), F.lit(0)))


def count_holders(sets: DataFrame, words: str, texts: DataFrame, text: str, holders: str) -> DataFrame:
    """``sets`` with ``holders``: how many rows of ``texts`` hold all of the set's
    ``words`` (an array as ``folded_words`` gives it), in any order.

    Equal rows of ``texts`` count each time.  A set without words, or with a
    word that no text holds, has no holders.
    """
    # Sets can be long, so their words travel with a number.
    numbered = written(sets.withColumn("_set", F.monotonically_increasing_id()), "coverage")
    # In two steps, as a number given beside explode() would count words, not texts.
    each = (texts.select(F.monotonically_increasing_id().alias("_text"), folded_words(F.col(text)).alias("_words"))
            .select("_text", F.explode("_words").alias("_word")))
    frequency = each.groupBy("_word").agg(F.count(F.lit(1)).alias("_texts"))
    asked = numbered.select("_set", F.explode(words).alias("_word")).join(frequency, "_word", "left").fillna(0, "_texts")
    by_rarity = (asked.groupBy("_set").agg(F.sort_array(F.collect_list(F.struct("_texts", "_word"))).alias("_asked"))
                 .select("_set", F.get("_asked._texts", F.lit(0)).alias("_texts"), F.col("_asked._word").alias("_words")))
    by_rarity = written(by_rarity, "coverage")
    single = by_rarity.where(F.size("_words") == 1).select("_set", F.col("_texts").alias(holders))
    # The texts of a common word are dealt to several tasks, and each of them gets the sets that start from it.
    several = (by_rarity.where((F.size("_words") > 1) & (F.col("_texts") > 0))
               .withColumn("_parts", F.ceil(F.col("_texts") / TEXTS_TOGETHER)))

    # Only words of sets that need a second look are kept, with their parts if a set starts from
    # them.  Every word is listed once per slot, so common ones meet their texts in many tasks.
    wanted = (several.select("_parts", F.posexplode("_words").alias("_place", "_word"))
              .groupBy("_word").agg(F.max(F.when(F.col("_place") == 0, F.col("_parts"))).alias("_parts"))
              .withColumn("_slot", F.explode(F.sequence(F.lit(0), F.lit(SLOTS - 1)))))
    held = (each.withColumn("_slot", (F.col("_text") % SLOTS).cast("int")).join(wanted, ["_word", "_slot"])
            .groupBy("_text").agg(F.collect_list(F.struct("_word", "_parts")).alias("_held")))
    dealt = (held.select("_text", F.col("_held._word").alias("_held"), F.explode(F.filter("_held", lambda w: w["_parts"].isNotNull())).alias("_rarest"))
             .select("_held", F.col("_rarest._word").alias("_word"), F.pmod("_text", "_rarest._parts").alias("_part")))
    starts = several.select("_set", "_words", F.get("_words", F.lit(0)).alias("_word"),
                            F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)).alias("_part"))
    found = (starts.join(dealt, ["_word", "_part"]).where(F.forall("_words", lambda w: F.array_contains("_held", w)))
             .groupBy("_set").agg(F.count(F.lit(1)).alias(holders)))
    return (numbered.join(single.unionByName(found), "_set", "left")
            .withColumn(holders, F.coalesce(holders, F.lit(0))).drop("_set"))
