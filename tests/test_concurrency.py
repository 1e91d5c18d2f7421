"""Overlapping stays and missing deliveries, compared with plain counts."""

import random
from datetime import datetime, timedelta

from tests.conftest import lines_df
from viewpulse.operators.concurrency import DAY, MINUTE, daily_peaks
from viewpulse.operators.delivery import delivery_gaps

EPOCH = datetime(1970, 1, 1)


def _peaks(stays):
    days = {}
    for key, start, end in stays:
        for day in range(start // DAY, (end - 1) // DAY + 1) if end > start else ():
            days.setdefault((key, day), []).append((max(start, day * DAY), min(end, (day + 1) * DAY)))
    found = {}
    for (key, day), parts in days.items():
        present = {at: sum(a <= at < b for a, b in parts) for at, _ in parts}
        peak = max(present.values())
        found[key, (EPOCH + timedelta(days=day)).date()] = (peak, EPOCH + timedelta(microseconds=min(at for at in present if present[at] == peak)))
    return found


def test_peaks_equal_a_count_at_every_arrival(spark):
    rng = random.Random(3)
    starts = [rng.choice([-1, 0, 1]) * DAY + rng.choice([-30, -1, 0, 1, 600]) * MINUTE + rng.randrange(3) * 500_001 for _ in range(300)]
    stays = [(rng.randrange(3), start, start + rng.choice([0, 1, MINUTE, 30 * MINUTE, -start % DAY % (31 * MINUTE)])) for start in starts]
    got = daily_peaks(spark.createDataFrame(stays, "channel int, a long, b long"), "channel", "a", "b").collect()
    assert {(r.channel, r.day): (r.peak, r.peak_at) for r in got} == _peaks(stays)


def test_missing_files_and_lines_by_hand(spark):
    # File names made up for the test; the collector "b" stops after its first hour.
    files = {"pv/2026-03-01/23/a.log": [1, 2, 130], "pv/2026-03-02/00/b.log": [1, 1, 2], "pv/2026-03-02/01/a.log": [2],
             "pv/2026-03-02/24/c.log": [5], "pv/2026-02-30/01/c.log": [5], "other.log": [5], "pv/2026-03-02/00/a.log": [0, -3]}
    rows = [(name, line) for name, lines in files.items() for line in lines]
    got = delivery_gaps(spark.createDataFrame(rows, "file_name string, line_no int")).collect()
    assert sorted((r.collector, r.hour.day, r.hour.hour, r.file_missing, r.missing_lines) for r in got) == [
        ("a", 1, 23, False, 127), ("a", 2, 1, False, 1), ("b", 1, 23, True, None), ("b", 2, 1, True, None)]
    assert delivery_gaps(lines_df(spark, ["x"], "other.log")).collect() == []
