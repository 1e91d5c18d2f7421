"""Erasing requested devices from lines, by hand."""

from pyspark.sql import functions as F

from tests.conftest import lines_df
from viewpulse.operators.erasure import erase_audience_lines, erase_log_lines
from viewpulse.plans.load_jobs import erase_devices

TABLE = "file_name string, line_no int, value string"


def _values(df):
    return [r.value for r in df.orderBy("line_no").collect()]


def test_log_lines_with_a_requested_id_in_any_field_go(spark):
    # Device numbers made up for the test.
    requests = spark.createDataFrame([(" Box-7\t",), ("",), (None,), ("ÄB-1",)], "id string")
    lines = ["t|box-7|p", "t|x|p|a|b|7|\x01BOX-7 ", "t|box-77|p", "t| |p", "", "t|äb-1|p", "t|Äb-1|p", "box-7"]
    rows = lines_df(spark, lines)
    got = erase_log_lines(rows.unionByName(rows), requests)
    kept = ["t|box-77|p", "t| |p", "", "t|äb-1|p"]
    assert _values(got) == [v for v in kept for _ in range(2)] and got.columns == rows.columns
    assert _values(erase_log_lines(got, requests)) == _values(got)
    assert _values(erase_log_lines(rows, requests.limit(0))) == lines


def test_clients_leave_their_lists_and_all_else_stays(spark):
    requests = spark.createDataFrame([("box-7",), ("id",)], "id string")
    lines = {"id|a\tbox-7\t\tb\t": "id|a\t\tb\t", "id|BOX-7 \tc|more|": "id|c|more|", "id|box-7": None, "id|\tbox-7\t": None,
             "id|\t\t": "id|\t\t", "id": "id", "": "", "id||": "id||", "x|a\ta\tbox-7\ta\tbox-7": "x|a\ta\ta"}
    got = erase_audience_lines(lines_df(spark, list(lines)), requests)
    assert _values(got) == [v for v in lines.values() if v is not None]
    assert _values(erase_audience_lines(got, requests)) == _values(got)


def test_lines_without_name_or_number_are_erased_too(spark):
    lines = spark.createDataFrame([(None, None, "t|box-7|p"), (None, 1, "t|b|p"), (None, None, None)], TABLE)
    requests = spark.createDataFrame([("box-7",)], "id string")
    assert {r.value for r in erase_log_lines(lines, requests).collect()} == {"t|b|p", None}


def test_requests_are_worked_out_once_for_all_tables(spark, scratch_dir):
    # Device numbers made up for the test.
    tables = {"guide_log_lines": ["t|box-7|p", "t|b|p"], "export_log_lines": ["t|BOX-7|p", "t|c|p"], "audience_lines": ["id|a\tbox-7", "id|box-7"]}
    for name, lines in tables.items():
        lines_df(spark, lines).write.parquet(f"{scratch_dir}/{name}.parquet")
    asked, kept = spark.sparkContext.accumulator(0), spark.sparkContext._jsc.getPersistentRDDs().size()

    def counted(device):
        asked.add(1)
        return device

    requests = spark.createDataFrame([("box-7",), (" Box-7",), (None,)], "id string").select(F.udf(counted)("id").alias("id"))
    got = erase_devices(spark, scratch_dir, requests)
    assert {(r.source, r.value) for r in got.collect()} == {("guide_log_lines", "t|b|p"), ("export_log_lines", "t|c|p"), ("audience_lines", "id|a")}
    assert asked.value == 3 and spark.sparkContext._jsc.getPersistentRDDs().size() == kept
