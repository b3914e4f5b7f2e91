"""Quoted CSV read in small blocks against Python's own CSV reader."""

from __future__ import annotations

import csv
import os
import random

import pytest
from pyspark.sql.types import StructType

from logweave.sources.csv_records import csv_records
from logweave.sources.files import read_quoted_csv

SCHEMA = StructType().add("id", "long").add("note", "string").add("tag", "string")


def write_file(path, rows, header=("id", "note", "tag")):
    with open(path, "w", encoding="utf-8", newline="") as f:
        csv.writer(f, quoting=csv.QUOTE_ALL, lineterminator="\n").writerows([header, *rows])


@pytest.mark.parametrize("block_bytes", [37, 200, 5_000, 1 << 20])
def test_blocks_of_any_size_give_the_same_rows(spark, scratch, block_bytes):
    rng = random.Random(3)
    expected = []
    for number in range(3):
        rows = [(i * 3 + number, "".join(rng.choices(['a', 'é', ' ', ',', '"', '\n', '\n\n', '""'], k=rng.choice([1, 5, 90]))) + "z", "t\n")
                for i in range(40)]
        write_file(os.path.join(scratch, f"{number}.csv"), rows, header=("id", "no\nte", "tag") if number else ("id", "note", "tag"))
        expected += rows
    rows, rejects = read_quoted_csv(spark, scratch, SCHEMA, block_bytes=block_bytes)
    assert sorted(tuple(r) for r in rows.collect()) == sorted(expected)
    assert rejects.count() == 0


def test_one_file_is_read_by_many_tasks(spark, scratch):
    path = os.path.join(scratch, "one.csv")
    write_file(path, [(i, "two\nlines", "x") for i in range(2_000)])
    lines = csv_records(spark, path, block_bytes=4_000)
    assert lines.count() == 2_000
    rows, _ = read_quoted_csv(spark, path, SCHEMA, block_bytes=4_000)
    assert rows.rdd.getNumPartitions() >= os.path.getsize(path) // 4_000


def test_rejects_blank_lines_and_files_without_header(spark, scratch):
    path = os.path.join(scratch, "odd.csv")
    with open(path, "w", newline="") as f:
        f.write('1, "a\r\nb" ,\r\n\r\nx,"y",z\n   \n2,"",w\n3,"no\nend",q,too many\n')
    rows, rejects = read_quoted_csv(spark, path, SCHEMA, header=False, block_bytes=10)
    assert sorted(tuple(r) for r in rows.collect()) == [(1, "a\r\nb", None), (2, "", "w")]
    assert sorted(r.raw for r in rejects.collect()) == ['3,"no\nend",q,too many', 'x,"y",z']


def test_empty_file(spark, scratch):
    path = os.path.join(scratch, "none.csv")
    open(path, "w").close()
    assert csv_records(spark, path).count() == 0
