"""Column expressions for the line formats.

The collected files are plain delimited text with no quoting.  Their
producers follow Java string conventions, so the rules here mirror them:

* ``java_split`` splits like ``String.split``: trailing empty fields are
  dropped, an empty string is one empty field and a string made only of
  delimiters has no fields.  Spark's ``split`` keeps trailing empties, which
  would invent phantom empty fields and clients.
* ``parse_int32`` accepts what ``Integer.parseInt(s.trim())`` accepts: an
  optional sign and ASCII digits (leading zeros allowed) within 32 bits,
  after stripping every character up to U+0020 from both ends (tabs too).
* ``day_hour`` is the first 13 characters of ``created``; shorter values
  stop the job, because a truncated bucket would be silently wrong.

All of them are JVM expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ColumnLike = Column | str

# Java's String.trim() removes every code point from U+0000 to U+0020.
JAVA_TRIM_CHARS = "".join(chr(code) for code in range(0x21))
_SIGNED_DIGITS = r"^[+-]?[0-9]+$"
# A word: ASCII letters, digits and underscore only.  Java's '$' also
# matches before one final line terminator, which the word rule keeps.
WORD_PATTERN = r"^\w+$"
# Without that exception.
STRICT_WORD_PATTERN = r"^\w+\z"


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_split(c: ColumnLike, delimiter: str) -> Column:
    """Split ``c`` on a literal one-character delimiter like Java's split."""
    c = _col(c)
    stripped = F.rtrim(c, F.lit(delimiter))
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, re.escape(delimiter), -1))
    )


def parse_int32(c: ColumnLike) -> Column:
    """Strict 32-bit integer, or null where Java's parseInt(trim) would throw."""
    stripped = F.trim(_col(c), F.lit(JAVA_TRIM_CHARS))
    return F.when(stripped.rlike(_SIGNED_DIGITS), stripped.try_cast("int"))


def require(df: DataFrame, condition: Column, message: Column) -> DataFrame:
    """Keep every row, but fail the job on the first row where ``condition``
    is not true.  A filter (unlike a projected column) is never pruned away,
    so the check runs even when no parsed field is read afterwards."""
    return df.where(F.when(F.coalesce(condition, F.lit(False)), F.lit(True)).otherwise(F.raise_error(message)))


def day_hour(created: ColumnLike) -> Column:
    """Date-hour bucket: the first 13 characters, verbatim; fails when shorter."""
    created = _col(created)
    message = F.concat(F.lit("created shorter than 13 characters: '"), F.coalesce(created, F.lit("<null>")), F.lit("'"))
    return F.when(F.length(created) >= 13, F.substring(created, 1, 13)).otherwise(F.raise_error(message))


def is_word(token: ColumnLike, pattern: str = WORD_PATTERN) -> Column:
    """True for a non-empty token made only of ASCII word characters."""
    return _col(token).rlike(pattern)


# SQL body of to_day_with_hour; Spark inlines SQL functions, so the call can
# be used in GROUP BY and keeps whole-stage codegen.
TO_DAY_WITH_HOUR_SQL = (
    "CREATE OR REPLACE TEMPORARY FUNCTION to_day_with_hour(created STRING) RETURNS STRING "
    "RETURN CASE WHEN length(created) >= 13 THEN substring(created, 1, 13) "
    "ELSE raise_error(concat('created shorter than 13 characters: ''', coalesce(created, '<null>'), '''')) END"
)


def register_functions(spark: SparkSession) -> None:
    """Make the bucket function callable by name from SQL in this session."""
    spark.sql(TO_DAY_WITH_HOUR_SQL)
