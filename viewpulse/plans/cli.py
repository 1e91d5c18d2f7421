"""Command-line jobs, for ``spark-submit`` or ``python -m viewpulse``.

    viewpulse log-report <lines>            total, header, busiest 1000 channels
    viewpulse channel-report <lines>        header, busiest 1000 channels
    viewpulse hour-report <lines>           header, busiest 1000 date-hour buckets
    viewpulse pair-job <lines> <out-dir>    'id1,id2,n' text files in a new folder
    viewpulse word-job <lines> [out-dir]    every 'word:n', written or printed

Reports take ``--limit N`` for another number of rows.

``<lines>`` is a folder or glob of text files, or a Parquet table with a
``value`` column.  Reports print a limited number of rows, and only these
reach the driver; the word job writes files, or streams the
vocabulary to stdout one partition at a time.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import SparkSession

from viewpulse.operators import audience as A
from viewpulse.operators import logs as L
from viewpulse.operators import text as T
from viewpulse.plans.audience_jobs import pair_lines
from viewpulse.plans.log_jobs import CHANNEL_HEADER, HOUR_HEADER, REPORT_LIMIT
from viewpulse.plans.text_jobs import word_lines
from viewpulse.sources.files import read_lines, require_new, write_lines

USAGE = {
    "log-report": "usage: viewpulse log-report <lines> [--limit N]",
    "channel-report": "usage: viewpulse channel-report <lines> [--limit N]",
    "hour-report": "usage: viewpulse hour-report <lines> [--limit N]",
    "pair-job": "usage: viewpulse pair-job <lines> <output-folder>",
    "word-job": "usage: viewpulse word-job <lines> [output-folder]",
}


def _session() -> SparkSession:
    # No web UI: batch jobs are watched through logs and event logs.
    return SparkSession.builder.appName("viewpulse").config("spark.ui.enabled", "false").getOrCreate()


def _print_ranked(rows, key: str, out) -> None:
    for row in rows:
        print(f"{row[key]},{row['total']}", file=out)


def log_report(spark: SparkSession, path: str, out=sys.stdout, k: int = REPORT_LIMIT) -> None:
    """Print the line count, the header and the ``k`` busiest channels.

    The parsed logs are read once and kept (memory, then disk) for both
    actions; every line is validated before anything is printed.
    """
    logs = L.parse_logs(read_lines(spark, path)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total = L.total_count(logs).first()["total"]
        ranked = L.top_channels(logs, k).collect()
    finally:
        logs.unpersist()
    print(total, file=out)
    print(CHANNEL_HEADER, file=out)
    _print_ranked(ranked, "channel", out)


def channel_report(spark: SparkSession, path: str, out=sys.stdout, k: int = REPORT_LIMIT) -> None:
    ranked = L.top_channels(L.parse_logs(read_lines(spark, path)), k).collect()
    print(CHANNEL_HEADER, file=out)
    _print_ranked(ranked, "channel", out)


def hour_report(spark: SparkSession, path: str, out=sys.stdout, k: int = REPORT_LIMIT) -> None:
    ranked = L.top_hours(L.parse_logs(read_lines(spark, path)), k).collect()
    print(HOUR_HEADER, file=out)
    _print_ranked(ranked, "day_hour", out)


def pair_job(spark: SparkSession, path: str, output: str) -> None:
    require_new(spark, output)
    pairs = A.common_pairs(A.parse_audiences(read_lines(spark, path)))
    write_lines(pair_lines(pairs), output)


def word_job(spark: SparkSession, path: str, output: str | None = None, out=sys.stdout) -> None:
    if output:
        require_new(spark, output)
    lines = word_lines(T.word_count(read_lines(spark, path)))
    if output:
        write_lines(lines, output)
        return
    for row in lines.toLocalIterator():
        print(row["value"], file=out)


def _take_limit(args: list[str]) -> int | None:
    """Remove ``--limit N`` from ``args``; None when N is no positive number."""
    if "--limit" not in args:
        return REPORT_LIMIT
    at = args.index("--limit")
    value = "".join(args[at + 1:at + 2])
    del args[at:at + 2]
    return int(value) if value.isdecimal() and int(value) > 0 else None


def main(argv: Sequence[str] | None = None) -> int:
    argv = list(sys.argv[1:] if argv is None else argv)
    if not argv or argv[0] not in USAGE:
        print("usage: viewpulse {" + ",".join(USAGE) + "} ...", file=sys.stderr)
        return 1
    command, args = argv[0], argv[1:]
    limit = _take_limit(args) if command.endswith("-report") else REPORT_LIMIT
    needed = 2 if command == "pair-job" else 1
    if len(args) < needed or limit is None:
        print(USAGE[command], file=sys.stderr)
        return 1
    spark = _session()
    if command == "log-report":
        log_report(spark, args[0], k=limit)
    elif command == "channel-report":
        channel_report(spark, args[0], k=limit)
    elif command == "hour-report":
        hour_report(spark, args[0], k=limit)
    elif command == "pair-job":
        pair_job(spark, args[0], args[1])
    else:
        word_job(spark, args[0], args[1] if len(args) > 1 else None)
    return 0
