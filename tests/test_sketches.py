from pyspark.sql import functions as F

from tests.compare import duckdb_rows, spark_rows
from viewpulse.plans import audience_jobs, log_jobs, sketch_jobs, text_jobs


def test_distinct_devices_within_bounds(spark, sf001):
    exact = duckdb_rows(sf001, sketch_jobs.DISTINCT_DEVICES_PER_CHANNEL_SQL).set_index("channel")["devices_estimate"]
    got = spark_rows(sketch_jobs.approx_distinct_devices_per_channel(spark, sf001)).set_index("channel")["devices_estimate"]
    assert set(got.index) == set(exact.index)
    got = got.reindex(exact.index)
    rel = (got - exact).abs() / exact
    assert (rel <= 0.05).mean() >= 0.95 and rel.max() <= 0.15
    assert ((got - exact).abs()[exact < 100] <= 2).all()


def test_distinct_words_within_two_percent(spark, sf001):
    exact = duckdb_rows(sf001, sketch_jobs.DISTINCT_WORDS_SQL).iloc[0, 0]
    got = sketch_jobs.approx_distinct_words(spark, sf001).first()[0]
    assert abs(got - exact) <= 0.02 * exact


def test_quantiles_within_rank_error(spark, sf001):
    per_device = duckdb_rows(sf001, log_jobs.GUIDE_LOG_FIELDS_SQL + "SELECT count(*) AS v FROM logs WHERE device <> '' GROUP BY device")
    values = sorted(per_device.v)
    d = len(values)
    for row in sketch_jobs.approx_device_view_quantiles(spark, sf001).collect():
        below = sum(1 for v in values if v < row.lines_at_q)
        at_most = sum(1 for v in values if v <= row.lines_at_q)
        assert below - 0.01 * d <= row.q * d <= at_most + 0.01 * d


def test_heavy_hitters_rules(spark, sf001):
    counts = duckdb_rows(sf001, log_jobs.CHANNEL_COUNTS_SQL).set_index("channel")["total"]
    n = counts.sum()
    got = {r.channel: r.total_estimate for r in sketch_jobs.approx_channel_heavy_hitters(spark, sf001).collect()}
    assert set(counts[counts >= 0.01 * n].index) <= set(got)
    assert all(counts[c] >= 0.005 * n and abs(got[c] - counts[c]) <= 0.001 * n for c in got)


def test_sample_never_exceeds_counts(spark, sf001):
    counts = duckdb_rows(sf001, log_jobs.CHANNEL_COUNTS_SQL).set_index("channel")["total"]
    sample = sketch_jobs.sampled_channel_report(spark, sf001)
    rows = sample.collect()
    assert all(r.sampled <= counts[r.channel] and r.total_estimate == 100 * r.sampled for r in rows)
    assert abs(sum(r.sampled for r in rows) - 0.01 * counts.sum()) < 5 * (0.01 * counts.sum()) ** 0.5


def test_minhash_pairs_meet_recall_and_precision(spark, sf001):
    exact = duckdb_rows(sf001, audience_jobs.JACCARD_PAIRS_SQL)
    got = spark_rows(sketch_jobs.minhash_similar_pairs(spark, sf001))
    merged = exact.merge(got, on=["ca_id_1", "ca_id_2"], how="right")
    assert merged.jaccard.notna().all() and (merged.jaccard >= 0.3).all()
    assert ((merged.jaccard - merged.jaccard_estimate).abs() <= 0.1).all()
    high = exact[exact.jaccard >= 0.6]
    found = high.merge(got, on=["ca_id_1", "ca_id_2"])
    assert len(found) >= 0.95 * len(high)


def test_word_document_frequency_laws(spark, sf001):
    df = text_jobs.word_document_frequency(spark, sf001)
    assert df.where((F.col("files") > F.col("lines")) | (F.col("lines") > F.col("occurrences"))).count() == 0
