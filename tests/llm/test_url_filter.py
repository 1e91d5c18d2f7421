import random

from viewpulse.llm import url_filter as U

RULES = [U.Rule("org/", True), U.Rule("example.org/es/", False), U.Rule("example.org/en/1", False)]


def test_addresses_and_rules(spark):
    cases = {
        "https://WWW.Example.ORG/es/5?x=/fr/": ("www.example.org", "/es/5", "example.org/es/", "block"),
        "http://example.org/en/12#a": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?es/": ("example.org", "", None, "allow"),
        "x://a://b/c": ("a:", "//b/c", None, "allow"),
        "http://a\nB/c\nd": ("a\nb", "/c\nd", None, "allow"),
        "http://ÄB.org/": ("Äb.org", "/", "org/", "allow"),
        "no address/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "mine") for u in cases], "url string, host string")
    got = U.judge(pages, "url", RULES, None)
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in got.collect()} == cases
    assert got.columns == ["url", "host", "path", "rule", "block_score", "verdict"]


def test_model_judges_unseen_addresses(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    rows = []
    for _ in range(600):
        bad = rng.random() < 0.5
        rows.append((f"http://{word()}.{'casino' if bad and rng.random() < 0.5 else word()}.test/{'win-big' if bad else 'news'}/{word()}", bad))
    model = U.train(spark.createDataFrame(rows[:400] + [(None, None)], "url string, bad boolean"), "url", "bad")
    held = U.judge(spark.createDataFrame(rows[400:], "url string, bad boolean"), "url", [], model).collect()
    assert sum((r.verdict == "block") == r.bad for r in held) > 0.95 * len(held)
    one_sided = spark.createDataFrame([("http://a/", True)], "url string, bad boolean")
    assert U.train(one_sided, "url", "bad") is None and U.train(one_sided.limit(0), "url", "bad") is None


def test_a_repeated_address_does_not_crowd_out_the_others(spark):
    rows = [("http://hot.test/", True)] * 500 + [(f"http://{i}.test/win", True) for i in range(40)] + [(f"http://{i}.test/news", False) for i in range(40)]
    model = U.train(spark.createDataFrame(rows, "url string, bad boolean"), "url", "bad", max_rows=81)
    seen = spark.createDataFrame([("http://x.test/win",), ("http://x.test/news",)], "url string")
    assert [r.verdict for r in U.judge(seen, "url", [], model).collect()] == ["block", "allow"]
