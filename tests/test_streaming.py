import glob
import os
import random
import shutil

import pytest
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tests.compare import assert_same
from tests.conftest import lines_df
from viewpulse.plans import audience_jobs, log_jobs, text_jobs
from viewpulse.streaming import jobs as S
from viewpulse.streaming.io import current_values


def _split_into_files(spark, table, scratch, parts, seed):
    spark.read.parquet(table).repartition(parts).write.parquet(f"{scratch}/split")
    files = sorted(glob.glob(f"{scratch}/split/*.parquet"))
    random.Random(seed).shuffle(files)
    return files


def _arrive(files, incoming):
    os.makedirs(incoming, exist_ok=True)
    for i, f in enumerate(files):
        shutil.copy(f, os.path.join(incoming, f"arrival-{len(os.listdir(incoming)):04d}-{i}.parquet"))


@pytest.mark.parametrize("job,table,sql", [
    (S.streaming_channel_counts, "guide_log_lines", log_jobs.CHANNEL_COUNTS_SQL),
    (S.streaming_common_pairs, "audience_lines", audience_jobs.COMMON_PAIRS_SQL),
    (S.streaming_word_count, "guide_text_lines", text_jobs.WORD_COUNT_SQL),
    (S.streaming_dedup_logs, "guide_log_lines", log_jobs.DEDUP_LOG_LINES_SQL),
    (S.streaming_hour_window_counts, "guide_log_lines", S.HOUR_WINDOW_COUNTS_SQL),
], ids=["channels", "pairs", "words", "dedup", "hour_windows"])
def test_stream_with_restart_equals_batch(spark, sf001, scratch_dir, job, table, sql):
    files = _split_into_files(spark, f"{sf001}/{table}.parquet", scratch_dir, 6, seed=len(table))
    incoming, output = f"{scratch_dir}/incoming", f"{scratch_dir}/out"
    _arrive(files[:3], incoming)
    job(spark, sf001, source=incoming, output=output, max_files_per_trigger=1)
    _arrive(files[3:], incoming)  # the job stopped; more files arrive; it is started again
    result = job(spark, sf001, source=incoming, output=output, max_files_per_trigger=2)
    assert_same(result, sf001, sql)


def test_quarantine_stream_never_stops(spark, scratch_dir):
    # Invented partner lines: one good, one header, one cut short.
    incoming = f"{scratch_dir}/incoming"
    lines_df(spark, ["2026-03-02 10:00:00|d|p|prov|cat|7", "created|device|page|provider|category|channel",
                     "2026-03-02 10:00:00|d|p"]).write.parquet(incoming)
    out = f"{scratch_dir}/out"
    loaded = S.streaming_log_quarantine(spark, "", source=incoming, output=out)
    assert [tuple(r) for r in loaded.collect()] == [("2026-03-02 10:00:00", "prov", "cat", 7)]
    reasons = sorted(r.reason for r in spark.read.parquet(f"{out}/quarantine").collect())
    assert reasons == ["bad_channel", "missing_channel"]


def test_invalid_guide_line_stops_the_stream(spark, scratch_dir):
    incoming = f"{scratch_dir}/incoming"
    lines_df(spark, ["2026-03-02 10:00:00|d|p|prov|cat|7", "2026-03-02 10:00:00|d|p|prov|cat|x7"]).write.parquet(incoming)
    with pytest.raises(Exception, match="malformed log line"):
        S.streaming_channel_counts(spark, "", source=incoming, output=f"{scratch_dir}/out")


def test_late_lines_are_counted_apart(spark, scratch_dir):
    # Invented: one line on time, one 3 hours late, one 2 hours late (kept).
    incoming = f"{scratch_dir}/incoming"
    rows = [("pv/2026-03-02/10/a.log", 1, "2026-03-02 10:05:00|d|p|x|c|7"),
            ("pv/2026-03-02/10/a.log", 2, "2026-03-02T07:59:59.250|d|p|x|c|7"),
            ("pv/2026-03-02/10/a.log", 3, "2026-03-02 08:00:00|d|p|x|c|7")]
    spark.createDataFrame(rows, "file_name string, line_no int, value string").write.parquet(incoming)
    out = f"{scratch_dir}/out"
    counts = {(str(r.window_start), r.total) for r in S.streaming_hour_window_counts(spark, "", source=incoming, output=out).collect()}
    assert counts == {("2026-03-02 10:00:00", 1), ("2026-03-02 08:00:00", 1)}
    assert S.late_lines_dropped(spark, out) == 1


def test_update_log_snapshots_keep_the_result(spark, sf001, scratch_dir):
    files = _split_into_files(spark, f"{sf001}/guide_log_lines.parquet", scratch_dir, 6, seed=3)
    incoming, output = f"{scratch_dir}/incoming", f"{scratch_dir}/out"
    _arrive(files, incoming)
    S.streaming_channel_counts(spark, sf001, source=incoming, output=output, max_files_per_trigger=1)
    schema = StructType([StructField("channel", IntegerType()), StructField("total", LongType())])
    first = current_values(spark, output, schema, ["channel"], ["total"], compact_every=2)
    assert os.path.isdir(f"{output}/snapshots")
    again = current_values(spark, output, schema, ["channel"], ["total"], compact_every=2)
    assert_same(first, sf001, log_jobs.CHANNEL_COUNTS_SQL)
    assert_same(again, sf001, log_jobs.CHANNEL_COUNTS_SQL)


def test_interrupted_snapshot_is_ignored(spark, scratch_dir):
    schema = StructType([StructField("channel", IntegerType()), StructField("total", LongType())])
    for batch, total in enumerate([3, 5]):
        spark.createDataFrame([(7, total)], schema).write.parquet(f"{scratch_dir}/updates/batch_id={batch}")
    os.makedirs(f"{scratch_dir}/snapshots/upto=1")  # as a stopped write leaves it
    got = current_values(spark, scratch_dir, schema, ["channel"], ["total"], compact_every=20)
    assert [tuple(r) for r in got.collect()] == [(7, 5)]


def test_copies_are_dropped_across_batches_and_replays(spark, scratch_dir):
    # Invented lines: copies of the same file hour, of a file without an hour and of a line without a number.
    schema = "file_name string, line_no int, received_at timestamp_ntz, value string"
    hour, other = "pv/2026-03-02/10/a.log", "loose.log"
    first = spark.createDataFrame([(hour, 1, None, "x"), (hour, 1, None, "x"), (other, 1, None, "y"), (hour, None, None, "z")], schema)
    second = spark.createDataFrame([(hour, 1, None, "x"), (other, 1, None, "y"), (hour, None, None, "z"), (hour, 2, None, "x"),
                                    ("pv/2026-03-02/11/a.log", 1, None, "x")], schema)
    write = S.first_arrivals_writer(f"{scratch_dir}/lines")
    for batch_id, batch in [(0, first), (0, first), (1, second), (1, second)]:  # each batch is replayed once
        write(batch, batch_id)
    got = [(r.file_name, r.line_no, r.batch_id) for r in spark.read.parquet(f"{scratch_dir}/lines").collect()]
    assert sorted(got, key=str) == sorted([(hour, 1, 0), (other, 1, 0), (hour, None, 0), (hour, 2, 1),
                                           ("pv/2026-03-02/11/a.log", 1, 1)], key=str)
