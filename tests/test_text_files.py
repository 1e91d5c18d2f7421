"""Loading collected text files with file and line numbers."""

import gzip
import os

import pytest
from pyspark.errors import AnalysisException

from viewpulse.sources.files import load_text_files


def _write(folder, files):
    for name, content in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as out:
            out.write(content)


def _rows(table):
    return sorted((r.file_name, r.line_no, r.value) for r in table.collect())


@pytest.fixture()
def tiny_splits(spark):
    settings = {"spark.sql.files.maxPartitionBytes": "64", "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_line_numbers_run_on_across_splits(spark, scratch_dir, tiny_splits):
    lines = {f"day {d}/a+b%20{d}.txt": [f"{'é ' * (i % 9)}{i}" for i in range(300)] for d in range(2)}
    _write(scratch_dir, {name: "\n".join(values).encode() for name, values in lines.items()})
    expected = sorted((name, i, v) for name, values in lines.items() for i, v in enumerate(values, 1))
    assert spark.read.option("recursiveFileLookup", True).text(scratch_dir).rdd.getNumPartitions() > 20
    assert _rows(load_text_files(spark, scratch_dir)) == expected


@pytest.mark.parametrize("end", ["\n", "\r", "\r\n"])
def test_every_line_end_wherever_a_split_falls(spark, scratch_dir, tiny_splits, end):
    # Lines of growing length put the line ends at every place around the split borders.
    lines = ["x" * (i % 13) for i in range(200)]
    _write(scratch_dir, {"a.txt": b"\xef\xbb\xbf" + end.join(lines + [""]).encode()})
    assert _rows(load_text_files(spark, scratch_dir)) == [("a.txt", i, v) for i, v in enumerate(lines, 1)]


def test_lines_stay_as_they_are(spark, scratch_dir):
    content = ' a ,"b|\t\n\n   \nid|value\n x﻿ y'
    _write(scratch_dir, {"a.txt": content.encode(), "empty.txt": b"", "packed.txt.gz": gzip.compress(b"1\n2\n")})
    assert _rows(load_text_files(spark, scratch_dir)) == sorted(
        [("a.txt", i, v) for i, v in enumerate(content.split("\n"), 1)] + [("packed.txt.gz", 1, "1"), ("packed.txt.gz", 2, "2")])


def test_a_file_a_folder_or_a_pattern(spark, scratch_dir):
    _write(scratch_dir, {"x/1/a.txt": b"a", "x/2/b.txt": b"b", "y/c.txt": b"c"})
    names = lambda path, **more: [name for name, _, _ in _rows(load_text_files(spark, path, **more))]
    assert names(scratch_dir) == names("file:" + scratch_dir + "/") == ["x/1/a.txt", "x/2/b.txt", "y/c.txt"]
    assert names(f"{scratch_dir}/x/1/a.txt") == ["a.txt"]
    assert names(f"{scratch_dir}/x/*/*.txt") == ["1/a.txt", "2/b.txt"]
    assert names(f"{scratch_dir}/x/1/a.txt", root=scratch_dir) == ["x/1/a.txt"]
    os.mkdir(f"{scratch_dir}/none")
    assert names(f"{scratch_dir}/none") == []
    for missing in ("nowhere", "x/*/*.csv"):
        with pytest.raises(AnalysisException):
            load_text_files(spark, f"{scratch_dir}/{missing}")
