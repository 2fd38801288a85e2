"""Files published once complete, with records and entries landing in any order, made up for the test."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pytest

from grantscope.sources.schemas import (
    EXPORT_FILES_DDL,
    METADATA_DDL,
    OVERRIDES_DDL,
    REGISTRY_DDL,
    WIDE_FIELDS,
    WIDE_TABLE_DDL,
)
from grantscope.sources.tables import Dimensions
from grantscope.streaming.complete import held_files, published_records, start_complete_files
from grantscope.streaming.intake import landed_records

DAY = dt.datetime(2020, 1, 1)


class Intake:
    """A landing folder and the stream over it, which is started anew for every arrival."""

    def __init__(self, spark):
        self.spark, self.root = spark, tempfile.mkdtemp()
        self.dims = Dimensions.from_frames(
            spark.createDataFrame([("PER", "Americas", "Upper middle income", None, None)], METADATA_DDL),
            spark.createDataFrame([("PER", "PE", "604", "Peru", "Republic of Peru", None)], REGISTRY_DDL),
            spark.createDataFrame([], OVERRIDES_DDL),
        )
        self.land([], [])

    def land(self, records, entries):
        rows = [
            tuple({"pid": f"P{n}", "countryname": "Peru", "grantamt": "5"}.get(c) for c in WIDE_FIELDS) + (f, n)
            for f, n in records
        ]
        files = [(f, "", layout, DAY, DAY, declared, 0) for f, layout, declared in entries]
        for name, data, schema in [("records", rows, WIDE_TABLE_DDL), ("entries", files, EXPORT_FILES_DDL)]:
            self.spark.createDataFrame(data, schema).coalesce(1).write.mode("append").parquet(f"{self.root}/{name}")

    def run(self):
        start_complete_files(
            landed_records(self.spark, f"{self.root}/records", 9),
            landed_records(self.spark, f"{self.root}/entries", 9, EXPORT_FILES_DDL),
            self.dims,
            f"{self.root}/intake",
            f"{self.root}/checkpoint",
        ).awaitTermination()

    def published(self):
        return sorted((r.file_id, r.record_no) for r in published_records(self.spark, f"{self.root}/intake").collect())

    def held(self):
        return {r.file_id: tuple(r)[1:] for r in held_files(self.spark, f"{self.root}/intake").collect()}


def test_published_when_complete(spark):
    intake = Intake(spark)
    intake.land([(1, n) for n in range(1, 5)] + [(2, 4)], [(2, "wide", 5), (3, "wide", None), (4, "narrow", 0)])
    intake.run()
    assert intake.published() == []
    assert intake.held() == {1: (False, None, 4), 2: (True, 5, 1)}
    # A repeated record does not make a file complete.
    intake.land([(1, 4), (2, 4), (2, 4), (2, 5), (3, 9)], [(1, "wide", 5)])
    intake.run()
    assert intake.published() == [(3, 9)]
    assert intake.held() == {1: (True, 5, 4), 2: (True, 5, 2)}
    intake.land([(1, 5), (3, 9), (3, 10)], [])
    intake.run()
    assert intake.published() == [(1, 4), (1, 5), (3, 9), (3, 10)]
    row = published_records(spark, f"{intake.root}/intake").where("file_id = 1").first()
    assert (row.country_code, row.grantamt, row.exported_at) == ("PER", 5, DAY)


def test_stopped_batch_is_repeated(spark, monkeypatch):
    intake = Intake(spark)
    intake.land([(1, 4)], [(1, "wide", 2)])
    intake.run()
    intake.land([(1, 5)], [])
    with monkeypatch.context() as patch:
        # The batch stops after it has stored its records and counts.
        patch.setattr("grantscope.streaming.complete.enrich", lambda *_: 1 / 0)
        with pytest.raises(Exception, match="division"):
            intake.run()
    assert intake.published() == []
    intake.run()
    assert intake.published() == [(1, 4), (1, 5)]
    assert intake.held() == {}


def test_many_small_files_share_their_storage(spark):
    intake = Intake(spark)
    intake.land([(f, n) for f in range(60) for n in (3, 4)], [(f, "wide", 2) for f in range(60)])
    intake.run()
    assert intake.published() == [(f, 4) for f in range(60)]
    assert len(list(Path(intake.root, "intake").rglob("*.parquet"))) < 60
