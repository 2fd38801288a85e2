"""CSV files with line breaks in quoted texts, read in small splits, and tables that follow their files."""

from __future__ import annotations

import csv
import os
import random
import tempfile

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from grantscope.sources.quoted import read_quoted_records
from grantscope.sources.sinks import write_files

FIELDS = StructType([StructField(c, StringType()) for c in "abc"])


@pytest.fixture()
def small_splits(spark):
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def write_rows(folder, name, rows, end="\n"):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        csv.writer(f, lineterminator=end).writerows(rows)


def read_back(spark, folder, preamble=0):
    rows = read_quoted_records(spark, folder, FIELDS, preamble).collect()
    return sorted((r.source_file.rsplit("/", 1)[1], r.a or "", r.b or "", r.c or "") for r in rows)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_texts_over_lines_and_splits(spark, small_splits, end):
    random.seed(3)
    folder, expected = tempfile.mkdtemp(prefix="quoted-"), []
    pieces = ["\n", '"', ",", " ", "\r\n", "\\", "word", "é", '""', "\n\n", "'"]
    for name in ("a.csv", "b.csv"):
        rows = [[str(i), "".join(random.choices(pieces, k=random.randint(0, 40))), " x "] for i in range(300)]
        rows[150][1] = "long text\n" * 300  # fills several splits
        write_rows(folder, name, [["title", "", ""], ["made", "", ""], ["a", "b", "c"], *rows], end)
        expected += [(name, *row) for row in rows]
    assert read_back(spark, folder, preamble=3) == sorted(expected)


def test_line_break_at_every_place_around_a_border(spark, small_splits):
    folder, expected = tempfile.mkdtemp(prefix="border-"), []
    for at in range(495, 520):
        rows = [["x" * (at - 8), "one\ntwo\n", "z"], ["next", "", ""]]
        write_rows(folder, f"{at}.csv", rows)
        expected += [(f"{at}.csv", *row) for row in rows]
    assert read_back(spark, folder) == sorted(expected)


def test_odd_files(spark, small_splits):
    folder = tempfile.mkdtemp(prefix="odd-")
    texts = {"empty.csv": "", "blank.csv": "\n\n", "short.csv": "1\n", "wide.csv": "1,2,3,4\n", "open.csv": '1,"a\nb'}
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(text)
    expected = [("open.csv", "1", "a\nb", ""), ("short.csv", "1", "", ""), ("wide.csv", "1", "2", "3")]
    assert read_back(spark, folder) == expected
    long = tempfile.mkdtemp(prefix="preamble-")
    write_rows(long, "a.csv", [["t" * 600, "", ""], ["g", "", ""], ["a", "b", "c"], ["1", "2", "3"]])
    with pytest.raises(Exception, match="does not fit in the file's first split"):
        read_back(spark, long, preamble=3)


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_named_table_follows_its_files(spark, file_format):
    name, folder = f"followed_{file_format}", tempfile.mkdtemp(prefix="named-")
    first, second = spark.range(3).selectExpr("id", "'x' AS k"), spark.range(7).selectExpr("id", "'y' AS k", "1.5D AS more")
    write_files(first, f"{folder}/one", file_format, table_name=name)
    write_files(first, f"{folder}/two", file_format)
    with pytest.raises(ValueError, match="table exists"):
        write_files(second, f"{folder}/three", file_format, table_name=name)
    for target in ("two", "three"):
        write_files(second, f"{folder}/{target}", file_format, "overwrite", ["k"], name)
        assert sorted(r.id for r in spark.table(name).collect()) == list(range(7))
        assert dict(spark.table(name).dtypes) == {"id": "bigint", "k": "string", "more": "double"}
    assert spark.read.format(file_format).option("header", True).load(f"{folder}/one").count() == 3
