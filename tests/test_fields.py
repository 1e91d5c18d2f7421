import pytest
from pyspark.sql import functions as F

from viewpulse.functions.fields import day_hour, is_word, java_split, parse_int32, register_functions


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("value,expected", [
    ("", [""]),
    ("|||", []),
    ("a|b", ["a", "b"]),
    ("a|b||", ["a", "b"]),
    ("a||b", ["a", "", "b"]),
    ("|a", ["", "a"]),
])
def test_java_split_drops_only_trailing_empty_fields(spark, value, expected):
    assert _one(spark, lambda c: java_split(c, "|"), value) == expected


def test_java_split_tab(spark):
    assert _one(spark, lambda c: java_split(c, "\t"), "u1\t\tu2\t\t") == ["u1", "", "u2"]
    assert _one(spark, lambda c: java_split(c, "\t"), "\t") == []


@pytest.mark.parametrize("value,expected", [
    ("7", 7), ("+7", 7), ("007", 7), (" 7", 7), ("\t7 ", 7), ("-1", -1), ("2147483647", 2147483647),
    ("-2147483648", -2147483648), ("0000000000000000007", 7),
    ("7.0", None), ("1e2", None), ("", None), ("2147483648", None), ("abc", None), ("ch12", None), ("+", None),
    ("7 7", None),
])
def test_parse_int32_matches_java_parse_int_after_trim(spark, value, expected):
    assert _one(spark, parse_int32, value) == expected


def test_day_hour_is_verbatim_prefix(spark):
    assert _one(spark, day_hour, "2026-03-04T21:00:00") == "2026-03-04T21"


def test_day_hour_fails_on_short_created(spark):
    with pytest.raises(Exception, match="shorter than 13"):
        _one(spark, day_hour, "2026-03-04")


@pytest.mark.parametrize("token,expected", [
    ("the", True), ("sat_1", True), ("42", True), ("cat,", False), ("café", False), ("", False),
    ("don't", False), ("a\tb", False), ("word\n", True),
])
def test_is_word(spark, token, expected):
    assert _one(spark, is_word, token) is expected


def test_sql_function_fails_on_short_created(spark):
    register_functions(spark)
    assert spark.sql("SELECT to_day_with_hour('2026-03-04T21:05') AS h").first().h == "2026-03-04T21"
    with pytest.raises(Exception, match="shorter than 13"):
        spark.sql("SELECT to_day_with_hour('2026-03-04') AS h").collect()
