"""Newer overrides in a published table, and a withdrawn export file, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import tempfile
from uuid import uuid4

import pytest

from grantscope.plans import corrections
from grantscope.plans.enrichment import enrich_projects
from grantscope.sources.schemas import EXPORT_FILES_DDL, WIDE_TABLE_DDL
from grantscope.sources.tables import load_dimensions


def files_of(df):
    """{partition: its files} of a table with one partition column, by folder name."""
    found = {}
    for path in df.inputFiles():
        part, name = path.split("/")[-2:]
        found.setdefault(part, set()).add(path)
    return found


def test_only_partitions_of_changed_names_are_written(spark, small):
    table, folder = f"names_{uuid4().hex}", tempfile.mkdtemp(prefix="names-")
    dims = load_dimensions(spark, small)
    corrections.publish_by_name(enrich_projects(spark, small, "pipeline"), table, folder)
    before = files_of(spark.table(table))
    changed = corrections.apply_overrides(spark, table, folder, dims, "corrected")
    parts = changed.select(corrections.dealt("countryname", corrections.PARTS)).distinct().collect()
    touched = {f"name_part={r[0]}" for r in parts}
    after = files_of(spark.table(table))
    assert touched and {p for p in before if before[p] != after[p]} == touched
    expected, found = enrich_projects(spark, small), spark.table(table).drop("name_part")
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
    assert corrections.apply_overrides(spark, table, folder, dims, "corrected").isEmpty()
    assert files_of(spark.table(table)) == after


@pytest.fixture()
def landed(spark):
    """Two files: the later one revises P1, adds P2 and a project without an id."""
    fields = WIDE_TABLE_DDL.count(",") + 1

    def record(pid, grant, file_id, record_no):
        values = dict(zip(range(fields), [None] * fields)) | {0: pid, 2: "Nowhere", 16: grant, fields - 2: file_id, fields - 1: record_no}
        return tuple(values.values())

    rows = [record("P1", "5", 1, 4), record("P3", "1", 1, 5), record("P1", "7", 2, 4), record("P2", "9", 2, 5)]
    rows += [record("P2", "9", 2, 5), record(None, "2", 2, 6)]
    days = [dt.datetime(2020, 1, d) for d in (1, 2)]
    manifest = [(n, f"{n}.csv", "wide", day, day, None, 1) for n, day in enumerate(days, 1)]
    return spark.createDataFrame(rows, WIDE_TABLE_DDL), spark.createDataFrame(manifest, EXPORT_FILES_DDL)


def test_withdrawn_file(spark, small, landed):
    records, manifest = landed
    name = uuid4().hex
    tables = corrections.PublishedTables(f"r_{name}", f"s_{name}", tempfile.mkdtemp(prefix="published-"))
    tables.create(records, load_dimensions(spark, small), manifest)
    assert corrections.latest_arrival(manifest) == 2
    report = {tuple(r) for r in tables.withdraw(spark, 2, manifest).collect()}
    assert report == {
        ("P1", "reverted", 1, 4, 7, 5),
        ("P2", "removed", None, None, 9, None),
        (None, "removed", None, None, 2, None),
    }
    assert {(r.pid, r.grantamt) for r in spark.table(tables.state).collect()} == {("P1", 5), ("P3", 1)}
    assert {r.file_id for r in spark.table(tables.records).collect()} == {1}
    tables.load(records.where("file_id = 2"), load_dimensions(spark, small), manifest)
    grants = {(r.pid, r.grantamt) for r in spark.table(tables.state).collect()}
    assert grants == {("P1", 7), ("P3", 1), ("P2", 9), (None, 2)}
    assert spark.table(tables.records).count() == 6
