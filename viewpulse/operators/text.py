"""Guide text: tokens, words and their counts.

Tokens are the pieces between single U+0020 spaces, split like Java's
``String.split(" ")``: trailing empty pieces are dropped, an empty line is
one empty token and doubled spaces give empty tokens.  A word is a token
made only of ASCII letters, digits and underscore; any other token is
dropped whole, never cleaned.  All of it runs as JVM expressions and
partial aggregation, so a hot word costs one row per task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.functions.fields import STRICT_WORD_PATTERN, WORD_PATTERN, is_word, java_split
from viewpulse.operators.lookups import look_up
from viewpulse.operators.ranking import top_k_per_group
from viewpulse.sources.workspace import written


def token_array(value: str | Column = "value") -> Column:
    return java_split(value, " ")


def word_array(value: str | Column = "value", pattern: str = WORD_PATTERN) -> Column:
    return F.filter(token_array(value), lambda t: t.rlike(pattern))


def tokenize(lines: DataFrame, value: str = "value") -> DataFrame:
    """One ``token`` row per token occurrence, text untouched."""
    return lines.select(F.explode(token_array(value)).alias("token"))


def filter_words(tokens: DataFrame, token: str = "token") -> DataFrame:
    """The tokens that are words, as ``word``."""
    return tokens.where(is_word(token)).select(F.col(token).alias("word"))


def words(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = (),
          pattern: str = WORD_PATTERN) -> DataFrame:
    """One ``word`` row per word occurrence (plus the ``keep`` columns)."""
    return lines.select(*keep, F.explode(word_array(value, pattern)).alias("word"))


def word_count(lines: DataFrame, value: str = "value") -> DataFrame:
    """``word, total``: occurrences of every distinct word."""
    return words(lines, value).groupBy("word").agg(F.count(F.lit(1)).alias("total"))


def word_bigrams(lines: DataFrame, value: str = "value") -> DataFrame:
    """``first, second, total`` for adjacent tokens of a line that are both words."""
    toks = F.col("_t")
    staged = lines.select(token_array(value).alias("_t"))
    pairs = F.arrays_zip(F.slice(toks, 1, F.greatest(F.size(toks) - 1, F.lit(0))),
                         F.slice(toks, 2, F.greatest(F.size(toks) - 1, F.lit(0))))
    exploded = staged.select(F.explode(pairs).alias("_p")).select(
        F.col("_p").getField("0").alias("first"), F.col("_p").getField("1").alias("second"))
    return (
        exploded.where(is_word("first", STRICT_WORD_PATTERN) & is_word("second", STRICT_WORD_PATTERN))
        .groupBy("first", "second").agg(F.count(F.lit(1)).alias("total"))
    )


def word_document_frequency(lines: DataFrame, value: str = "value", file_name: str = "file_name") -> DataFrame:
    """Per word: occurrences, rows containing it and distinct files among them.

    A row gives each word occurrence with a mark on the first of its kind in
    the row; marks and occurrences are summed before anything is shuffled.
    """
    found = word_array(value, STRICT_WORD_PATTERN)
    once = F.transform(F.array_distinct("_w"), lambda x: F.struct(x.alias("word"), F.lit(0).alias("_n"), F.lit(1).alias("_row")))
    each = F.transform("_w", lambda x: F.struct(x.alias("word"), F.lit(1).alias("_n"), F.lit(0).alias("_row")))
    per_row = (lines.select(file_name, found.alias("_w")).select(file_name, F.explode(F.concat(once, each)).alias("_x"))
               .select(file_name, "_x.*").groupBy("word", file_name).agg(F.sum("_n").alias("_n"), F.sum("_row").alias("_row")))
    return per_row.groupBy("word").agg(
        F.sum("_n").cast("bigint").alias("occurrences"),
        F.sum("_row").cast("bigint").alias("lines"),
        F.count(file_name).alias("files"),
    )


def vocabulary_stats(lines: DataFrame, value: str = "value") -> DataFrame:
    """One row: lines, tokens, words and distinct words.

    Per-line counts and the words are unioned into one input so that a single
    aggregate computes all four numbers.
    """
    per_line = lines.select(
        F.lit(1).alias("_l"), F.size(token_array(value)).alias("_t"),
        F.size(word_array(value, STRICT_WORD_PATTERN)).alias("_w"), F.lit(None).cast("string").alias("word"),
    )
    distinct_words = words(lines, value, pattern=STRICT_WORD_PATTERN).distinct().select(
        F.lit(0).alias("_l"), F.lit(0).alias("_t"), F.lit(0).alias("_w"), "word")
    both = per_line.unionByName(distinct_words)
    return both.agg(
        F.sum("_l").cast("bigint").alias("lines"),
        F.coalesce(F.sum("_t"), F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce(F.sum("_w"), F.lit(0)).cast("bigint").alias("words"),
        F.count("word").alias("distinct_words"),
    ).select(F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"), "tokens", "words", "distinct_words")


def dropped_tokens(lines: DataFrame, value: str = "value") -> DataFrame:
    """Non-empty tokens that are not words, with their occurrences."""
    toks = tokenize(lines, value)
    return (
        toks.where((F.col("token") != "") & ~is_word("token", STRICT_WORD_PATTERN))
        .groupBy("token").agg(F.count(F.lit(1)).alias("total"))
    )


def _counted_words(texts: DataFrame, key: list[str], value: str) -> DataFrame:
    """``key, word, _n``: each text's distinct words with their occurrences,
    counted within the text's row, so that a task holds one text at a time."""
    sorted_words = texts.select(*key, F.sort_array(word_array(value)).alias("_w"))
    firsts = F.transform("_w", lambda w, i: F.when((i == 0) | (w != F.get("_w", i - 1)), F.struct(w.alias("word"), i.alias("_at"))))
    runs = sorted_words.select(*key, F.size("_w").alias("_size"), F.filter(firsts, lambda r: r.isNotNull()).alias("_runs"))
    counted = F.transform("_runs", lambda r, i: F.struct(
        r["word"].alias("word"), (F.coalesce(F.get("_runs", i + 1)["_at"], F.col("_size")) - r["_at"]).cast("long").alias("_n")))
    return runs.select(*key, F.explode(counted).alias("_c")).select(*key, "_c.*")


def keywords(texts: DataFrame, key: list[str], k: int, value: str = "value") -> DataFrame:
    """``key, rank, word, score``: the ``k`` words that set each text apart.

    A word scores its occurrences in the text times the logarithm of how many
    texts there are for each that holds it.  Equal scores rank by word.  Each
    ``key`` names one text.
    """
    found = written(_counted_words(texts, key, value), "keywords")
    n_texts = texts.count()
    holding = written(found.groupBy("word").agg(F.count(F.lit(1)).alias("_texts")), "keywords")
    scored = look_up(found, holding, "word", "_texts", found.count()).withColumn("score", F.col("_n") * F.log(F.lit(n_texts) / F.col("_texts")))
    # Rounded, as the same score may come from different counts.  Shuffled by text
    # first: few texts have many more than k words, and a task that reads the stored
    # words would have to sort all of a large file to leave out the others.
    best = top_k_per_group(scored.repartition(*key), key, k, [F.desc(F.round("score", 9)), F.asc("word")])
    return best.select(*key, F.col("rank").cast("int"), "word", "score")
