import glob

from viewpulse.streaming import jobs as S
from viewpulse.streaming import levels as V


def test_runs_hold_every_earlier_batch_once():
    for batch_id in range(600):
        runs = V.runs_before(batch_id)
        held = [b for level, number in runs for b in range(number * V.FAN ** level, (number + 1) * V.FAN ** level)]
        assert sorted(held) == list(range(batch_id)) and len(runs) <= (V.FAN - 1) * 4


def test_sums_over_levels_buckets_and_replays(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(V, "FAN", 2)
    monkeypatch.setattr(V, "BUCKET_ROWS", 4)
    expected = {}
    for batch_id in range(5):
        rows = [(f"c{(batch_id * 3 + i) % 11}", "a", 1 + i) for i in range(9)]
        for client, _, m in rows:
            expected[client] = expected.get(client, 0) + m
        batch = spark.createDataFrame(rows, S._LISTING_SCHEMA)
        for _ in range(2):  # each batch is replayed once
            V.store_batch(batch, scratch_dir, batch_id, "m", bucket_by="client")
    assert V.batches_stored(spark, scratch_dir) == 5
    everything = V.read_before(spark, scratch_dir, S._LISTING_SCHEMA, 5)
    assert {r[0]: r[1] for r in everything.groupBy("client").sum("m").collect()} == expected
    slots = [r[0] for r in spark.createDataFrame([("c3",)], "client string").select(V.slot("client")).collect()]
    touched = V.read_before(spark, scratch_dir, S._LISTING_SCHEMA, 5, slots)
    assert touched.where("client = 'c3'").groupBy().sum("m").first()[0] == expected["c3"]
    assert 0 < touched.select("client").distinct().count() < len(expected)
    # A merge that was cut off is not used: its parts are.
    merged = everything.inputFiles()
    monkeypatch.setattr(V, "path_exists", lambda spark, path: False)
    apart = V.read_before(spark, scratch_dir, S._LISTING_SCHEMA, 5)
    assert {r[0]: r[1] for r in apart.groupBy("client").sum("m").collect()} == expected
    assert apart.inputFiles() != merged and glob.glob(f"{scratch_dir}/level=2/run=0/_SUCCESS")


def test_rows_are_shuffled_before_they_are_added_up(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(V, "SUMMED_TOGETHER", 20, raising=False)
    for batch_id in range(2):
        changes = spark.range(1000).selectExpr("cast(id AS string) AS ca_id_1", "'z' AS ca_id_2", f"id + {batch_id} AS total")
        V.store_batch(changes, f"{scratch_dir}/pair_changes", batch_id, "total")
    totals = S.current_pair_totals(spark, scratch_dir)
    plan = totals._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("HashAggregate") < plan.index("Exchange")
    assert totals.rdd.getNumPartitions() >= 100
    assert {r.ca_id_1: r.total for r in totals.collect()} == {str(i): 2 * i + 1 for i in range(1000)}
