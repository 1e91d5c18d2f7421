import io
import os
import subprocess
import sys

import pytest

from tests.conftest import lines_df
from viewpulse.operators import logs as L
from viewpulse.plans import audience_jobs, cli, load_jobs
from viewpulse.sources.files import copy_dataset, paths_overlap, write_lines
from viewpulse.sources.workspace import intermediates_removed, new_run_dir, work_root, written

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_copy_replaces_target(spark, scratch_dir):
    src, dst = f"{scratch_dir}/src", f"{scratch_dir}/dst"
    lines_df(spark, ["a", "b", "b"]).write.parquet(src)
    lines_df(spark, ["old"] * 5).write.parquet(dst)
    back = copy_dataset(spark, src, dst)
    assert sorted(r.value for r in back.collect()) == ["a", "b", "b"]


@pytest.mark.parametrize("a,b", [("/x/y", "/x/y"), ("/x/y", "/x/y/z"), ("file:/x/y/", "/x/y/z"),
                                 ("/x/y", "/x//y"), ("/x/y", "/x/./y/z"), ("/x/y", "/x/z/../y")])
def test_overlapping_paths_refused(spark, a, b):
    assert paths_overlap(spark, a, b)
    with pytest.raises(ValueError):
        copy_dataset(spark, a, b)


def test_text_sink_refuses_existing_folder(spark, scratch_dir):
    df = lines_df(spark, ["x"])
    write_lines(df, f"{scratch_dir}/out")
    with pytest.raises(Exception):
        write_lines(df, f"{scratch_dir}/out")


def test_pair_job_round_trip(spark, scratch_dir):
    # Audience lists made up for the test.
    src = f"{scratch_dir}/aud"
    lines_df(spark, ["A|u1\tu2", "B|u2", "C|u1\tu2"]).write.parquet(src)
    cli.pair_job(spark, src, f"{scratch_dir}/pairs")
    assert sorted(r.value for r in spark.read.text(f"{scratch_dir}/pairs").collect()) == ["A,B,1", "A,C,2", "B,C,1"]


def test_reports_print_header_and_rows(spark, scratch_dir):
    # Log lines made up for the test.
    src = f"{scratch_dir}/logs"
    rows = ["2015-04-01 20:00:01|x|y|acme|news|7", "2015-04-01 21:15:00|x|y|acme|sport|12",
            "2015-04-01 20:59:59|x|y|beta|news| 7"]
    lines_df(spark, rows).write.parquet(src)
    out = io.StringIO()
    cli.log_report(spark, src, out)
    assert out.getvalue().splitlines() == ["3", "Channel     ,    total  ", "7,2", "12,1"]
    out = io.StringIO()
    cli.hour_report(spark, src, out)
    assert out.getvalue().splitlines() == ["group by hour     ,    total  ", "2015-04-01 20,2", "2015-04-01 21,1"]


def test_reports_read_plain_text_files(spark, scratch_dir):
    # Invented log lines written as text files, as collectors deliver them.
    rows = ["2015-04-01 20:00:01|x|y|acme|news|7", "2015-04-01 20:15:00|x|y|acme|sport|+7",
            "2015-04-01 21:00:00|x|y|beta|news|12"]
    write_lines(lines_df(spark, rows), f"{scratch_dir}/text-logs")
    out = io.StringIO()
    cli.channel_report(spark, f"{scratch_dir}/text-logs", out)
    assert out.getvalue().splitlines() == ["Channel     ,    total  ", "7,2", "12,1"]


def test_word_job_prints_every_word(spark, scratch_dir):
    # Text made up for the test: 300 words seen twice and one seen 300 times.
    src = f"{scratch_dir}/text"
    lines_df(spark, [f"w{i} w{i} x" for i in range(300)]).write.parquet(src)
    out = io.StringIO()
    cli.word_job(spark, src, out=out)
    printed = out.getvalue().splitlines()
    assert len(printed) == 301 and "x:300" in printed and "w7:2" in printed


@pytest.mark.parametrize("command", ["log-report", "channel-report", "hour-report", "pair-job", "word-job"])
def test_usage_without_input(command):
    done = subprocess.run([sys.executable, "-m", "viewpulse", command], cwd=REPO, capture_output=True, text=True)
    assert done.returncode == 1 and "usage" in done.stderr


def test_incremental_loads_in_any_order_with_reloads(spark, sf001, scratch_dir):
    lines = spark.read.parquet(f"{sf001}/guide_log_lines.parquet")
    days = sorted(r[0] for r in lines.selectExpr("regexp_extract(file_name, 'pv/([^/]+)/', 1)").distinct().collect())
    table = f"{scratch_dir}/daily"
    order = days[::-1] + days[:3]  # every file day once, then three reloaded
    for day in order:
        load_jobs.upsert_daily_counts(lines.where(lines.file_name.startswith(f"pv/{day}/")), table)
    got = {(r.day, r.channel): r.total for r in load_jobs.daily_counts_table(spark, table).collect()}
    batch = (L.parse_logs(lines).selectExpr("substring(created, 1, 10) AS day", "channel")
             .groupBy("day", "channel").count())
    assert got == {(r.day, r.channel): r["count"] for r in batch.collect()}


def test_audience_validation_splits_lines(spark):
    lines = lines_df(spark, ["A|u1", "", "A", "A|", "A||", "A||x", "|u1"])
    valid, malformed = audience_jobs.split_audience_lines(lines)
    assert sorted(r.value for r in malformed.collect()) == sorted(["", "A", "A|", "A||"])
    assert sorted(r.value for r in valid.collect()) == sorted(["A|u1", "A||x", "|u1"])


def test_channel_audiences_feed_the_pair_job(spark, scratch_dir):
    # Log lines made up for the test: one device far beyond a line's length on channel 7.
    views = ["a|p|x|c|7"] * 250 + ["a|p|x|c|8"] * 3 + ["b|p|x|c|8"] * 100 + ["b|p|x|c|7", "|p|x|c|9"]
    rows = lines_df(spark, [f"2026-03-02 10:00:00|{v}" for v in views])
    rows.selectExpr("*", "cast(null as timestamp_ntz) AS received_at").write.parquet(f"{scratch_dir}/guide_log_lines.parquet")
    counted = load_jobs.channel_audiences(spark, scratch_dir, output=f"{scratch_dir}/lines")
    assert {(r.channel, r.device, r.lines) for r in counted.collect()} == {(7, "a", 250), (8, "a", 3), (8, "b", 100), (7, "b", 1)}
    written = [r.value for r in spark.read.text(f"{scratch_dir}/lines").collect()]
    assert len(written) == 6 and max(v.count("\t") for v in written) == 99
    cli.pair_job(spark, f"{scratch_dir}/lines", f"{scratch_dir}/pairs")
    assert [r.value for r in spark.read.text(f"{scratch_dir}/pairs").collect()] == ["7,8,850"]


def test_report_limit_on_the_command_line(spark, scratch_dir):
    # Log lines made up for the test.
    lines_df(spark, ["t|d|p|x|c|7", "t|d|p|x|c|7", "t|d|p|x|c|8"]).write.parquet(f"{scratch_dir}/logs")
    run = lambda *args: subprocess.run([sys.executable, "-m", "viewpulse", "channel-report", *args], cwd=REPO, capture_output=True, text=True)
    assert run(f"{scratch_dir}/logs", "--limit", "1").stdout.splitlines() == ["Channel     ,    total  ", "7,2"]
    for bad in (["--limit"], ["--limit", "few"], ["--limit", "0"]):
        done = run(f"{scratch_dir}/logs", *bad)
        assert done.returncode == 1 and "usage" in done.stderr


def test_work_root_uses_the_configured_checkpoint_folder(spark):
    root = work_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    first, second = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert first != second and first.startswith(root)


def test_only_folders_made_inside_are_removed(spark):
    before, kept = written(spark.range(3), "test"), new_run_dir(spark, "test")
    with pytest.raises(KeyError), intermediates_removed(spark):
        inside = written(before, "test")
        inside.write.parquet(kept)
        raise KeyError
    assert before.count() == spark.read.parquet(kept).count() == 3
    folder = os.path.dirname(inside.inputFiles()[0].removeprefix("file://"))
    assert not os.path.exists(folder)


def test_rerun_of_a_load_replaces_its_bad_lines(spark, scratch_dir):
    lines_df(spark, ["2026-03-02 10:00:00|d|p|x|c|7"]).write.parquet(f"{scratch_dir}/guide_log_lines.parquet")
    lines_df(spark, ["a|b|c|d|e|7", "bad"]).write.parquet(f"{scratch_dir}/export_log_lines.parquet")
    output = f"{scratch_dir}/out"
    for load in ("monday", "monday", "tuesday"):
        report = load_jobs.all_sources_channel_report(spark, scratch_dir, output, load)
        assert [tuple(r) for r in report.collect()] == [(7, 1, 1, 2)]
    assert spark.read.parquet(f"{output}/quarantine").groupBy("load").count().count() == 2
    assert spark.read.parquet(f"{output}/quarantine").count() == 2
