"""What devices do next, compared with a walk through each device's events."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import lines_df
from viewpulse.operators.following import MINUTE, next_in_session
from viewpulse.plans import search_jobs, viewing_jobs

SCHEMA = "device string, time long, file string, line int, kind string"


def _walk(events, wanted):
    """The kind of the next event of the same session that is ``wanted``."""
    found, devices = {}, defaultdict(list)
    for event in set(events):
        devices[event[0]].append(event)
    for members in devices.values():
        members.sort(key=lambda e: e[1:4])
        for i, event in enumerate(members):
            found[event] = None
            for before, after in zip(members[i:], members[i + 1:]):
                if after[1] - before[1] > 30 * MINUTE:
                    break
                if wanted(after[4]):
                    found[event] = after[4]
                    break
    return found


@pytest.mark.parametrize("block_minutes", [1, 5, 30])
def test_next_event_equals_a_walk(spark, block_minutes):
    rng = random.Random(block_minutes)
    steps = [0, 1, MINUTE, 5 * MINUTE, 29 * MINUTE, 30 * MINUTE, 30 * MINUTE + 1, 90 * MINUTE]
    events = []
    for device in "abc":
        at = -200 * MINUTE
        for _ in range(150):
            at += rng.choice(steps)
            events.append((device, at, rng.choice("xy"), rng.randrange(50), rng.choice("123ss")))
    events = list({e[:4]: e for e in events}.values())
    table = spark.createDataFrame(events + events[:40], SCHEMA)
    for where, wanted in ((None, lambda kind: True), (F.col("kind") != "s", lambda kind: kind != "s")):
        got = next_in_session(table, "device", "time", ["file", "line"], "kind", "next", where, block_minutes=block_minutes).collect()
        assert len(got) == len(events) and {tuple(r)[:5]: r.next for r in got} == _walk(events, wanted)


def _guide(spark, folder, values):
    rows = lines_df(spark, values).selectExpr("file_name", "line_no", "cast(null as timestamp_ntz) AS received_at", "value")
    rows.write.parquet(f"{folder}/guide_log_lines.parquet")
    return folder


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_moves_and_searches_by_hand(spark, scratch_dir, zone):
    # Log lines made up for the test, in the night when clocks change in Berlin.
    search = "/search?q=fox%20den&page=2"
    tables = _guide(spark, scratch_dir, [f"2026-03-29 {at}|{device}|{page}|p|c|{channel}" for at, device, page, channel in [
        ("01:50:00", "a", search, 1), ("01:59:59.5", "a", search, 1), ("02:20:00", "a", "/p", 2), ("02:50:00", "a", "/p", 2),
        ("03:20:01", "a", search, 3), ("02:00:00", "b", search, 4), ("02:00:00", "b", "/p", 2), ("02:10:00", "", "/p", 9)]])
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        moves = viewing_jobs.channel_transitions(spark, tables).collect()
        led = search_jobs.search_term_channels(spark, tables).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert sorted(map(tuple, moves)) == [(1, 2, 1), (4, 2, 1)]
    assert list(map(tuple, led)) == [("fox%20den", 2, 3, 2)]


def test_blocks_longer_than_the_gap_are_refused(spark):
    with pytest.raises(ValueError):
        next_in_session(spark.createDataFrame([], SCHEMA), "device", "time", ["line"], "kind", "next", block_minutes=31)


def test_retention_over_more_days_than_one_bitmap_holds(spark, scratch_dir):
    days = {"a": ["2025-12-30", "2026-01-01", "2026-04-09"], "b": ["2025-12-30", "2025-12-30"], "c": ["2026-02-29", "2026-02-28"]}
    tables = _guide(spark, scratch_dir, [f"{day}|{device}|p|x|y|7" for device, seen in days.items() for day in seen])
    got = {(str(r.first_day), r.days_later): (r.devices, r.share) for r in viewing_jobs.device_retention(spark, tables).collect()}
    assert got == {("2025-12-30", 0): (2, 1.0), ("2025-12-30", 2): (1, 0.5), ("2025-12-30", 100): (1, 0.5), ("2026-02-28", 0): (1, 1.0)}
