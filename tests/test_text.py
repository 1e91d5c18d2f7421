from tests.conftest import lines_df
from viewpulse.operators import text as T

# Invented synopsis lines with doubled spaces, tabs, punctuation and accents.
LINES = ["the cat  the", "The cat, sat_1 42", "", "a\tb café don't the", "   "]


def test_word_counts(spark):
    counts = {r.word: r.total for r in T.word_count(lines_df(spark, LINES)).collect()}
    assert counts == {"the": 3, "cat": 1, "The": 1, "sat_1": 1, "42": 1}


def test_tokens_keep_empty_pieces(spark):
    tokens = [r.token for r in T.tokenize(lines_df(spark, LINES)).collect()]
    assert tokens[:4] == ["the", "cat", "", "the"]
    assert tokens.count("") == 2  # doubled space and the empty line; the all-space line gives none


def test_bigrams_do_not_cross_dropped_tokens(spark):
    rows = {(r.first, r.second): r.total for r in T.word_bigrams(lines_df(spark, ["a b  c", "x y, z", "p q"])).collect()}
    assert rows == {("a", "b"): 1, ("p", "q"): 1}


def test_vocabulary_stats(spark):
    r = T.vocabulary_stats(lines_df(spark, LINES)).first()
    assert (r.lines, r.tokens, r.words, r.distinct_words) == (5, 13, 7, 5)


def test_document_frequency(spark):
    df = lines_df(spark, ["a a b", "a", "a"], file_name="guide-text/2026-03-02/x.txt")
    rows = {r.word: (r.occurrences, r.lines, r.files) for r in T.word_document_frequency(df).collect()}
    assert rows == {"a": (4, 3, 1), "b": (1, 1, 1)}


def test_dropped_tokens(spark):
    rows = {r.token: r.total for r in T.dropped_tokens(lines_df(spark, LINES)).collect()}
    assert rows == {"cat,": 1, "a\tb": 1, "café": 1, "don't": 1}


def test_keywords_are_ranked_without_sorting_stored_files(spark):
    texts = spark.createDataFrame([(1, "b a b c"), (2, "a"), (3, ""), (4, "c c c")], "id int, value string")
    best = T.keywords(texts, ["id"], 2)
    assert [(r.id, r["rank"], r.word, round(r.score, 6)) for r in best.orderBy("id", "rank").collect()] == [
        (1, 1, "b", 2.772589), (1, 2, "a", 0.693147), (2, 1, "a", 0.693147), (4, 1, "c", 2.079442)]
    plan = best._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("WindowGroupLimit") < plan.index("Exchange")
