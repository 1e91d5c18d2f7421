"""Jobs over the guide's programme synopses (word statistics)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.operators import text as T
from viewpulse.operators.ranking import top_k
from viewpulse.sources.files import read_table

GUIDE_TEXT = "guide_text_lines"
TOP_WORDS = 100
KEYWORDS = 5


def text_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, GUIDE_TEXT)


# DuckDB: tokens split on single spaces like Java (trailing empty pieces
# dropped); words are tokens of ASCII letters, digits and underscore.
TEXT_TOKENS_SQL = r"""
WITH toks AS (
  SELECT row_number() OVER () AS rid, file_name, line_no, value,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS t
  FROM guide_text_lines),
tokens AS (SELECT rid, file_name, unnest(t) AS token FROM toks),
words AS (SELECT rid, file_name, token AS word FROM tokens WHERE regexp_full_match(token, '[A-Za-z0-9_]+'))
"""


def tokenize(spark: SparkSession, tables: str) -> DataFrame:
    """Every space-separated token of every line."""
    return T.tokenize(text_lines(spark, tables))


TOKENS_SQL = TEXT_TOKENS_SQL + "SELECT token FROM tokens"


def filter_words(spark: SparkSession, tables: str) -> DataFrame:
    """Every word occurrence."""
    return T.filter_words(tokenize(spark, tables))


WORDS_SQL = TEXT_TOKENS_SQL + "SELECT word FROM words"


def word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of every distinct word."""
    return T.word_count(text_lines(spark, tables))


WORD_COUNT_SQL = TEXT_TOKENS_SQL + "SELECT word, count(*) AS total FROM words GROUP BY 1"


def word_lines(counts: DataFrame) -> DataFrame:
    """'word:n' lines."""
    return counts.select(F.concat_ws(":", "word", F.col("total").cast("string")).alias("value"))


def word_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every word with its count as 'word:n' lines (the whole vocabulary)."""
    return word_lines(word_count(spark, tables))


WORD_LINES_SQL = TEXT_TOKENS_SQL + "SELECT word || ':' || count(*)::VARCHAR AS value FROM words GROUP BY word"


def top_words(spark: SparkSession, tables: str, k: int = TOP_WORDS) -> DataFrame:
    """The ``k`` most frequent words, ties by word."""
    ranked = top_k(word_count(spark, tables), k, [F.desc("total"), F.asc("word")], rank="rank")
    return ranked.select(F.col("rank").cast("int"), "word", "total")


TOP_WORDS_SQL = (TEXT_TOKENS_SQL + "SELECT CAST(row_number() OVER (ORDER BY total DESC, word) AS INTEGER) AS rank, "
                 "word, total FROM (SELECT word, count(*) AS total FROM words GROUP BY 1) ORDER BY rank LIMIT 100")


def daily_word_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Word occurrences per export day (the date folder of the file)."""
    lines = text_lines(spark, tables).withColumn(
        "day", F.regexp_extract("file_name", r"(?:^|/)guide-text/(\d{4}-\d{2}-\d{2})(?:/|$)", 1))
    return T.words(lines, keep=("day",)).groupBy("day", "word").agg(F.count(F.lit(1)).alias("total"))


DAILY_WORD_COUNTS_SQL = (TEXT_TOKENS_SQL + "SELECT regexp_extract(file_name, 'guide-text/([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) "
                         "AS day, word, count(*) AS total FROM words GROUP BY 1, 2")


def word_document_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """Per word: occurrences, rows and files containing it."""
    return T.word_document_frequency(text_lines(spark, tables))


WORD_DOCUMENT_FREQUENCY_SQL = (TEXT_TOKENS_SQL + "SELECT word, count(*) AS occurrences, count(DISTINCT rid) AS lines, "
                               "count(DISTINCT file_name) AS files FROM words GROUP BY 1")


def vocabulary_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Lines, tokens, words and distinct words of the whole text."""
    return T.vocabulary_stats(text_lines(spark, tables))


VOCABULARY_STATS_SQL = (TEXT_TOKENS_SQL + "SELECT (SELECT count(*) FROM toks) AS lines, "
                        "(SELECT count(*) FROM tokens) AS tokens, (SELECT count(*) FROM words) AS words, "
                        "(SELECT count(DISTINCT word) FROM words) AS distinct_words")


def dropped_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Non-empty tokens the word rule drops, with counts, to audit cleaning."""
    return T.dropped_tokens(text_lines(spark, tables))


DROPPED_TOKENS_SQL = (TEXT_TOKENS_SQL + "SELECT token, count(*) AS total FROM tokens WHERE token <> '' "
                      "AND NOT regexp_full_match(token, '[A-Za-z0-9_]+') GROUP BY 1")


def word_bigrams(spark: SparkSession, tables: str) -> DataFrame:
    """Adjacent word pairs within a line, with counts."""
    return T.word_bigrams(text_lines(spark, tables))


WORD_BIGRAMS_SQL = (TEXT_TOKENS_SQL + ", adjacent AS (SELECT t[i] AS first, t[i + 1] AS second FROM "
                    "(SELECT t, unnest(generate_series(1, len(t) - 1)) AS i FROM toks WHERE len(t) > 1)) "
                    "SELECT first, second, count(*) AS total FROM adjacent WHERE regexp_full_match(first, '[A-Za-z0-9_]+') "
                    "AND regexp_full_match(second, '[A-Za-z0-9_]+') GROUP BY 1, 2")


def synopsis_keywords(spark: SparkSession, tables: str, k: int = KEYWORDS) -> DataFrame:
    """The ``k`` words that set each programme synopsis apart from the others, as tags for the guide."""
    synopses = text_lines(spark, tables).select("file_name", "line_no", "value").dropDuplicates(["file_name", "line_no"])
    return T.keywords(synopses, ["file_name", "line_no"], k)


SYNOPSIS_KEYWORDS_SQL = TEXT_TOKENS_SQL.replace("FROM guide_text_lines", "FROM (SELECT DISTINCT ON (file_name, line_no) * FROM guide_text_lines)").replace(
    "SELECT rid, file_name, unnest(t)", "SELECT rid, file_name, line_no, unnest(t)").replace(
    "SELECT rid, file_name, token AS word", "SELECT rid, file_name, line_no, token AS word") + """,
counts AS (SELECT file_name, line_no, word, count(*) AS n FROM words GROUP BY 1, 2, 3),
scored AS (SELECT *, n * ln((SELECT count(*) FROM toks) / count(*) OVER (PARTITION BY word)) AS score FROM counts)
SELECT file_name, line_no, CAST(row_number() OVER (PARTITION BY file_name, line_no ORDER BY round(score, 9) DESC, word) AS INTEGER) AS rank,
       word, score FROM scored QUALIFY rank <= 5
"""
