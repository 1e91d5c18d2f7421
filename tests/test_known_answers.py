"""Jobs over a few invented lines with answers worked out by hand."""

import pytest

from tests.conftest import lines_df
from viewpulse.operators import audience as A
from viewpulse.plans import audience_jobs, cli, load_jobs, log_jobs, text_jobs


def _guide(spark, folder, values):
    rows = lines_df(spark, values).selectExpr("file_name", "line_no", "cast(null as timestamp_ntz) AS received_at", "value")
    rows.write.parquet(f"{folder}/guide_log_lines.parquet")
    return folder


def test_a_tag_counts_once_per_line(spark, scratch_dir):
    tables = _guide(spark, scratch_dir, ["2026-03-02 10:00:00|d|p|x|news,news,,film|7", "2026-03-02 10:00:00|d|p|x|film|7"])
    assert {r.tag: r.lines for r in log_jobs.category_tag_counts(spark, tables).collect()} == {"news": 1, "film": 2}


def test_log_table_keeps_lines_without_created(spark, scratch_dir):
    tables = _guide(spark, scratch_dir, ["|d|p|x|c|7", "2026-03-02 10:00:00|d|p|x|c|8"])
    rows = load_jobs.log_table_load(spark, tables).collect()
    assert sorted((r.created, r.day, r.channel) for r in rows) == [("", "", 7), ("2026-03-02 10:00:00", "2026-03-02", 8)]


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_sessions_do_not_depend_on_the_time_zone(spark, scratch_dir, zone):
    times = ["02:20:00", "02:50:00", "03:20:00.5", "03:20:00", "05:00:00"]  # the night clocks change in Berlin
    tables = _guide(spark, scratch_dir, [f"2026-03-29 {t}|d|p|x|c|7" for t in times])
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        sessions = log_jobs.device_sessions(spark, tables).collect()
        minutes = log_jobs.device_daily_minutes(spark, tables).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert sorted((r.session, r.lines) for r in sessions) == [(1, 4), (2, 1)]
    assert [(r.sessions, round(r.minutes, 3)) for r in minutes] == [(2, 60.008)]


def test_heavily_repeated_listings_pair_up(spark):
    lines = ["1|" + "\t".join(["u"] * 3000), "2|" + "\t".join(["u"] * 3000)]
    assert A.client_pairs(A.parse_audiences(lines_df(spark, lines))).count() == 9_000_000


def test_pair_job_refuses_an_existing_folder_before_any_work(spark, scratch_dir):
    with pytest.raises(FileExistsError):
        audience_jobs.pair_job(spark, "/no/such/tables", output=scratch_dir)
    with pytest.raises(FileExistsError):
        cli.pair_job(spark, "/no/such/lines", scratch_dir)


def test_a_load_run_again_replaces_itself(spark, scratch_dir):
    lines_df(spark, ["bad", "2026-03-02 10:00:00|d|p|x|c|7"]).write.parquet(f"{scratch_dir}/export_log_lines.parquet")
    output = f"{scratch_dir}/out"
    for load in ("monday", "monday", "tuesday"):
        assert load_jobs.export_log_quarantine(spark, scratch_dir, output, load).count() == 1
    assert spark.read.parquet(f"{output}/logs").count() == 2


def test_words_end_where_the_token_ends(spark, scratch_dir):
    rows = [("guide-text/2026-03-02/a.txt", 1, "one one two\n"), ("guide-text/2026-03-02/b.txt", 1, "one")]
    spark.createDataFrame(rows, "file_name string, line_no int, value string").write.parquet(f"{scratch_dir}/guide_text_lines.parquet")
    found = {r.word: (r.occurrences, r.lines, r.files) for r in text_jobs.word_document_frequency(spark, scratch_dir).collect()}
    assert found == {"one": (3, 2, 2)}
    assert [tuple(r) for r in text_jobs.top_words(spark, scratch_dir).collect()] == [(1, "one", 3), (2, "two\n", 1)]
    assert [r.token for r in text_jobs.dropped_tokens(spark, scratch_dir).collect()] == ["two\n"]
    assert text_jobs.word_count(spark, scratch_dir).count() == 2
