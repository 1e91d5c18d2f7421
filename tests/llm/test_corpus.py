"""The jobs over whole tables and the pipeline's stages, on small tables made up for the test."""

import zlib
from pathlib import Path

import pytest

import corpus_pipeline
from viewpulse.llm import jobs
from viewpulse.sources.workspace import work_root

GOOD = "the river runs past the old mill and children walk along its quiet bank every morning "
BAD = "BUY $$$ now!!! click click click free free %% win "


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, (GOOD if i % 2 else BAD) * (1 + i % 3) + f"part{i} of{i * 7} tale{i * 3}", "en", "web", 5) for i in range(60)]
    docs += [(100, None, None, None, None), (101, "", "en", "web", 0), (1, docs[1][1], "en", "web", 5),
             (103, GOOD + "mail ann.lee@mail.com of the miller today", "en", "web", 5)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 1 - i % 2) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, "which of the nine bridges did the cartographer leave out")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    urls = ["https://a.example.org/es/x", "http://EXAMPLE.org/en/12?q", "https://shop.com/de/1", "https://shop.com/fr/1", "https://b.org",
            "https://notexample.org/es/1", "no address", None, "https://else.net/x"]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{folder}/pages.parquet")
    return folder


def test_rules_decide_addresses(spark, tables):
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in jobs.url_verdicts(spark, tables).collect()}
    assert got[0] == ("a.example.org", "/es/x", "example.org/es/", "block")
    assert got[1] == ("example.org", "/en/12", "example.org/en/1", "block")
    assert got[2][2:] == ("com/de/", "block") and got[3][2:] == ("com/fr/", "allow")
    assert got[5][2:] == ("org/", "allow")
    assert got[6][:3] == got[7][:3] == ("", "", None) and got[8][2] is None
    assert {v[3] for v in got.values()} <= {"allow", "block"} and len(got) == 9


def test_quality_of_every_document(spark, tables):
    got = jobs.document_quality(spark, tables).collect()
    assert len(got) == 64
    for r in got:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)
    held = [r for r in got if r.held_out and r.doc_id < 60]
    assert held and all(r.predicted == r.doc_id % 2 for r in held)


def test_stages_keep_further_columns(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").selectExpr("*", "'s' AS score", "'n' AS n_replaced", "'r' AS _found")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, docs, tables)
        assert got.columns == docs.columns
        rows = got.collect()
        assert rows and {(r.score, r.n_replaced, r["_found"]) for r in rows} == {("s", "n", "r")}
        assert stage(spark, docs.limit(0), tables).count() == 0


def test_pipeline_leaves_only_its_result(spark, tables):
    root = Path(work_root(spark).removeprefix("file:")) / "viewpulse"
    before = set(root.glob("*/*"))
    result = corpus_pipeline.run(spark, tables)
    kept = {r.doc_id for r in result.collect()}
    assert 103 in kept and not kept & set(range(0, 60, 2))
    assert len(set(root.glob("*/*")) - before) == 1
