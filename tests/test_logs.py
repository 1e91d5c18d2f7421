import pytest
from pyspark.sql import functions as F

from tests.conftest import lines_df
from viewpulse.operators import logs as L
from viewpulse.plans import load_jobs, log_jobs

# Invented log lines covering padding, signs, extra fields, empty fields and quotes.
GOOD = [
    "2015-04-01 20:00:01|x|y|acme|news|7",
    "2015-04-01 20:15:00|x|y|acme|sport|12",
    "2015-04-01 20:59:59|x|y|beta|news|\t7 |extra",
    "2015-04-01 21:00:00|||||007",
    "2015-04-02 20:30:00|x|y| beta |film|12",
    "2015-04-02 20:31:00|x|y|acme|film|+3",
    '2015-04-02T20:32:00|x|y|"acme|film|-1',
]
BAD = ["", "t|x|y|p|c", "t|x|y|p|c|", "t|x|y|p|c|abc", "t|x|y|p|c|7.0", "t|x|y|p|c|2147483648"]


def test_parse_keeps_fields_verbatim(spark):
    rows = L.parse_logs(lines_df(spark, GOOD)).collect()
    assert [r.provider for r in rows] == ["acme", "acme", "beta", "", " beta ", "acme", '"acme']
    assert [r.channel for r in rows] == [7, 12, 7, 7, 12, 3, -1]


def test_counts_and_rankings(spark):
    logs = L.parse_logs(lines_df(spark, GOOD))
    assert [tuple(r) for r in L.top_channels(logs, 1000).collect()] == [(7, 3), (12, 2), (-1, 1), (3, 1)]
    assert [tuple(r) for r in L.top_hours(logs, 1000).collect()] == [
        ("2015-04-01 20", 3), ("2015-04-02 20", 2), ("2015-04-01 21", 1), ("2015-04-02T20", 1)]
    assert L.total_count(logs).first().total == 7
    assert [tuple(r) for r in L.top_channels(logs, 0).collect()] == []


def test_empty_input_counts_zero(spark):
    assert L.total_count(L.parse_logs(lines_df(spark, []))).first().total == 0


@pytest.mark.parametrize("bad", BAD)
def test_any_bad_line_fails_even_a_bare_count(spark, bad):
    with pytest.raises(Exception, match="malformed log line"):
        L.total_count(L.parse_logs(lines_df(spark, GOOD + [bad]))).collect()


def test_short_created_fails_only_hour_queries(spark):
    logs = L.parse_logs(lines_df(spark, GOOD + ["2015-04-01|x|y|p|c|7"]))
    assert L.total_count(logs).first().total == 8
    assert L.top_channels(logs, 10).count() == 4
    with pytest.raises(Exception, match="shorter than 13"):
        L.top_hours(logs, 10).collect()


def test_line_status_reasons(spark):
    df = L.with_log_fields(lines_df(spark, BAD + GOOD[:1] + ["a|b|c|d||x"]))
    status = [r.status for r in df.collect()]
    assert status == ["missing_channel", "missing_channel", "missing_channel", "bad_channel", "bad_channel",
                      "bad_channel", "ok", "bad_channel"]


def test_sql_view_and_function(spark):
    log_jobs.register_log_view(spark, L.parse_logs(lines_df(spark, GOOD)))
    rows = {r.day_hour: r.total for r in spark.sql(log_jobs.HOURLY_COUNT_QUERY).collect()}
    assert rows == {"2015-04-01 20": 3, "2015-04-02 20": 2, "2015-04-01 21": 1, "2015-04-02T20": 1}
    assert spark.sql("SELECT to_day_with_hour('2026-03-04 21:00') AS h").first().h == "2026-03-04 21"


def test_top_k_plan_avoids_full_sort(spark, sf001):
    plan = log_jobs.count_by_channel(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan or "TakeOrdered" in plan


def test_parse_prunes_columns_at_scan(spark, sf001):
    plan = log_jobs.total_count(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:string>" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_unlimited_channel_totals_sum_to_line_count(spark, sf001):
    total = log_jobs.total_count(spark, sf001).first().total
    summed = log_jobs.count_by_provider(spark, sf001).agg(F.sum("total")).first()[0]
    assert total == summed == spark.read.parquet(f"{sf001}/guide_log_lines.parquet").count()


def test_odd_tables_run(spark, odd_dir):
    # The odd copy holds repeated rows and keys; guide lines there are valid.
    assert log_jobs.dedup_channel_counts(spark, odd_dir).count() > 0
    assert log_jobs.late_log_lines(spark, odd_dir).where("lateness_hours <= 0").count() == 0


def test_sessions_chain_across_buckets_and_split_on_long_gaps(spark):
    from datetime import datetime, timedelta

    # Invented view times: one device viewing every 20 minutes for 10 hours
    # (one session over many 30-minute buckets), then gaps of exactly 30
    # minutes (same session) and of 30 minutes and 1 microsecond (new one).
    start = datetime(2026, 3, 2, 0, 0, 0)
    times = [start + timedelta(minutes=20 * i) for i in range(31)]
    last = times[-1]
    times += [last + timedelta(minutes=30), last + timedelta(minutes=60, microseconds=1)]
    times += [last + timedelta(minutes=60, microseconds=1)]  # a repeated line
    rows = [("lab", t) for t in times] + [("other", start), ("other", start + timedelta(hours=5))]
    views = spark.createDataFrame(rows, "device string, ts timestamp_ntz")
    got = sorted((r.device, r.session, r.lines, r.session_start, r.session_end)
                 for r in L.sessions(views, "device", "ts").collect())
    assert got == [
        ("lab", 1, 32, start, last + timedelta(minutes=30)),
        ("lab", 2, 2, last + timedelta(minutes=60, microseconds=1), last + timedelta(minutes=60, microseconds=1)),
        ("other", 1, 1, start, start),
        ("other", 2, 1, start + timedelta(hours=5), start + timedelta(hours=5)),
    ]


def test_sessions_are_read_off_the_time_order_without_grouping_again(spark):
    views = spark.sql("SELECT 'lab' AS device, timestamp_ntz'2026-03-02 00:00:00' AS ts, 7 AS channel UNION ALL "
                      "SELECT 'lab', timestamp_ntz'2026-03-02 00:29:00', 3 UNION ALL SELECT 'lab', timestamp_ntz'2026-03-02 00:31:00', 1")
    found = L.sessions(views, "device", "ts", first_of=("channel",))
    assert [(r.session, r.lines, r.channel) for r in found.collect()] == [(1, 3, 7)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Window") < plan.index("Aggregate") and plan.count("Aggregate") == 1


def test_partner_quality_and_collector_laws(spark, sf001):
    quality = load_jobs.export_partner_quality(spark, sf001)
    assert quality.where("lines != valid + missing_channel + bad_channel").count() == 0
    lateness = log_jobs.collector_lateness(spark, sf001)
    assert lateness.where("late_lines > lines OR late_share < 0 OR late_share > 1").count() == 0
    total_late = lateness.agg(F.sum("late_lines")).first()[0]
    assert total_late == log_jobs.late_log_lines(spark, sf001).count()
