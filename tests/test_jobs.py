"""File readers, sinks and the batch job, through real files in a fresh folder."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from grantscope.plans import enrichment, jobs
from grantscope.sources import exports, sinks
from grantscope.sources.tables import Dimensions

# Invented country names and codes, made up for these tests.
REGISTRY = [
    ("NOR", "NR", "901", "Norvania", "Kingdom of Norvania", None),
    ("SOL", "SL", "902", "Solmark", "Republic of Solmark", "Solmarkia"),
]
METADATA = [
    ("NOR", "Region A", "High income", None, "Norvania"),
    ("SOL", "Region B", "Low income", "note, with comma", "Solmark"),
    ("XGR", None, None, None, "Group of things"),
]
OVERRIDES = [("corrected", "The Group", "XGR", "group")]

HEADER = (
    "pid,regionname,countryname,projectstatus,project_name,pdo,impagency,cons_serv_reqd_ind,url,"
    "boardapprovaldate,closingdate,projectfinancialtype,curr_project_cost,curr_ibrd_commitment,"
    "curr_ida_commitment,curr_total_commit,grantamt,borrower,lendinginstr,"
    "envassesmentcategorycode,esrc_ovrl_risk_rate,sector1,sector2,sector3,theme1,theme2"
)


def record(pid, country, grant, approval="2020-03-01T00:00:00Z"):
    fields = [pid, "Reg", country, "Active", "Name", "Objective", "Agency", "N", "u"]
    fields += [approval, "2024-01-01T00:00:00Z", "Grants", "100", "50", "50", "100", grant]
    fields += ["b", "l", "B", "Low", "s1", "", "", "t1", ""]
    return ",".join(fields)


def write_export(folder, name, rows, blank_in_preamble=False):
    lines = ["Projects and operations export"]
    if blank_in_preamble:
        lines.append("")
    lines += ["Generated 2021-01-01T00:00:00Z", HEADER, *rows]
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


@pytest.fixture()
def dims(spark):
    registry = spark.createDataFrame(
        REGISTRY, "alpha_3 string, alpha_2 string, numeric_code string, name string, "
        "official_name string, common_name string"
    )
    metadata = spark.createDataFrame(
        METADATA, "country_code string, region string, income_group string, "
        "special_notes string, table_name string"
    )
    overrides = spark.createDataFrame(
        OVERRIDES, "profile string, countryname string, country_code string, kind string"
    )
    return Dimensions(metadata, registry, overrides, 3, 2, 1)


@pytest.fixture()
def exports_folder():
    folder = tempfile.mkdtemp(prefix="exports-")
    write_export(folder, "a.csv", [record("P1", "Norvania", "10"), record("P2", "SOLMARK", "5")])
    write_export(
        folder,
        "b.csv",
        [record("P3", "The Group", "7"), record("P4", "Nowhere", "junk"), "P5,Reg"],
        blank_in_preamble=True,
    )
    # Too many fields: the extra one is cut and the row kept.
    write_export(folder, "c.csv", [record("P6", "nr", '"1,200"') + ",extra"])
    return folder


def test_preamble_is_removed_from_every_file(spark, exports_folder):
    rows = exports.read_wide_export(spark, exports_folder)
    assert sorted(r["pid"] for r in rows.collect()) == ["P1", "P2", "P3", "P4", "P5", "P6"]


def test_preamble_of_one_file_in_many_splits(spark):
    folder = tempfile.mkdtemp(prefix="exports-")
    write_export(folder, "big.csv", [record(f"P{i:04d}", "Norvania", str(i)) for i in range(400)])
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        rows = exports.read_wide_export(spark, folder)
        assert rows.rdd.getNumPartitions() > 5
        pids = [r["pid"] for r in rows.collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert sorted(pids) == [f"P{i:04d}" for i in range(400)]


def test_records_are_numbered_within_their_file_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="exports-")
    write_export(folder, "big.csv", [record(f"P{i:04d}", "Norvania", str(i)) for i in range(400)])
    write_export(folder, "small.csv", [record("Q1", "Solmark", "1")], blank_in_preamble=True)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        rows = exports.read_wide_export(spark, folder, preamble=0, numbered=True).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    big = sorted((r["record_no"], r["pid"]) for r in rows if r["source_file"].endswith("big.csv"))
    assert [n for n, _ in big] == list(range(1, 404))
    assert [p for _, p in big[3:]] == [f"P{i:04d}" for i in range(400)]
    small = sorted((r["record_no"], r["pid"]) for r in rows if r["source_file"].endswith("small.csv"))
    assert small[-1] == (4, "Q1")  # the blank line is not a record


def test_parquet_input_loses_no_rows(spark, exports_folder):
    target = os.path.join(tempfile.mkdtemp(prefix="pq-"), "t")
    exports.read_wide_export(spark, exports_folder).drop("source_file").write.parquet(target)
    again = exports.read_wide_export(spark, target, file_format="parquet")
    assert again.count() == 6


def test_lenient_fields_and_resolution(spark, exports_folder, dims):
    rows = jobs.enriched_table(exports.read_wide_export(spark, exports_folder), dims)
    got = {r["pid"]: r for r in rows.collect()}
    assert got["P1"]["country_code"] == "NOR" and got["P1"]["income_group"] == "High income"
    assert got["P2"]["country_code"] == "SOL"  # registry match ignores case
    assert got["P3"]["country_code"] == "XGR" and got["P3"]["income_group"] is None
    assert got["P4"]["country_code"] is None and got["P4"]["grantamt"] is None
    assert "P5" not in got  # too few fields: no country, so not kept
    assert got["P6"]["grantamt"] is None  # thousands separator is not an amount
    assert str(got["P1"]["boardapprovaldate"]) == "2020-03-01"


def test_csv_in_table_out_reads_back_equal(spark, exports_folder, dims):
    target = os.path.join(tempfile.mkdtemp(prefix="out-"), "enriched")
    records = exports.read_wide_export(spark, exports_folder)
    jobs.run_batch_job(records, dims, target, file_format="csv", table_name="enriched_csv_check")
    back = jobs.read_enriched(spark, target, "csv")
    expected = jobs.enriched_table(records, dims)
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
    assert spark.table("enriched_csv_check").count() == expected.count()
    with open([os.path.join(target, f) for f in os.listdir(target) if f.endswith(".csv")][0]) as f:
        assert f.readline().startswith("pid,regionname,countryname")


def test_existing_target_fails_unchanged(spark, exports_folder, dims):
    target = os.path.join(tempfile.mkdtemp(prefix="out-"), "enriched")
    records = exports.read_wide_export(spark, exports_folder)
    jobs.run_batch_job(records, dims, target)
    before = sorted(os.listdir(target))
    with pytest.raises(FileExistsError):
        jobs.run_batch_job(records, dims, target)
    assert sorted(os.listdir(target)) == before
    jobs.run_batch_job(records, dims, target, mode="overwrite")
    assert jobs.read_enriched(spark, target).count() == 5


def test_repeated_metadata_code_fails_before_writing(spark, exports_folder, dims):
    doubled = Dimensions(
        dims.metadata.unionByName(dims.metadata.where(F.col("country_code") == "NOR")),
        dims.registry,
        dims.overrides,
        4,
        2,
        1,
    )
    target = os.path.join(tempfile.mkdtemp(prefix="out-"), "enriched")
    with pytest.raises(jobs.DimensionError):
        jobs.run_batch_job(exports.read_wide_export(spark, exports_folder), doubled, target)
    assert sinks.target_state(spark, target) == "absent"


def test_alias_with_two_codes_fails_before_writing(spark, exports_folder, dims):
    clash = spark.createDataFrame(
        [("ZZZ", "ZZ", "999", "norvania", "Elsewhere", None)], dims.registry.schema
    )
    bad = Dimensions(dims.metadata, dims.registry.unionByName(clash), dims.overrides, 3, 3, 1)
    target = os.path.join(tempfile.mkdtemp(prefix="out-"), "enriched")
    with pytest.raises(jobs.DimensionError):
        jobs.run_batch_job(exports.read_wide_export(spark, exports_folder), bad, target)
    assert sinks.target_state(spark, target) == "absent"


def test_metadata_csv_with_mark_trailing_comma_and_line_breaks(spark):
    folder = tempfile.mkdtemp(prefix="meta-")
    text = (
        '﻿"Country Code","Region","IncomeGroup","SpecialNotes","TableName",\n'
        '"NOR","Region A","High income","A note\n\nover lines","Norvania",\n'
        '"XGR","","","","Group",\n'
    )
    with open(os.path.join(folder, "m.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    meta = exports.read_country_metadata(spark, folder)
    rows = {r["country_code"]: r for r in meta.collect()}
    assert set(rows) == {"NOR", "XGR"}
    assert rows["XGR"]["income_group"] is None
    assert meta.columns == ["country_code", "region", "income_group", "special_notes", "table_name"]


def test_roundtrip_over_tables_equals_enrichment(spark, medium):
    back = jobs.etl_roundtrip(spark, medium)
    expected = enrichment.enrich_projects(spark, medium)
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_partitioned_write_keeps_groups_apart(spark, medium):
    back = jobs.write_enriched_partitioned(spark, medium)
    expected = enrichment.enrich_projects(spark, medium)
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
    assert dict(back.dtypes)["income_group"] == "string"
    assert back.where(F.col("income_group").isNull()).count() == expected.where(
        F.col("income_group").isNull()
    ).count()


def test_decimal_amounts_option(spark, exports_folder, dims):
    from decimal import Decimal

    from grantscope.operators.enrich import enrich

    records = exports.read_wide_export(spark, exports_folder).where(F.col("countryname").isNotNull())
    rows = {r["pid"]: r for r in enrich(records, dims, decimal_amounts=True).collect()}
    assert rows["P6"]["grantamt"] == Decimal("1200.00")
    assert rows["P1"]["grantamt"] == Decimal("10.00")
    assert rows["P4"]["grantamt"] is None


def test_metadata_csv_with_inferred_types(spark):
    folder = tempfile.mkdtemp(prefix="meta-")
    with open(os.path.join(folder, "m.csv"), "w", encoding="utf-8") as f:
        f.write('"Country Code","Region","IncomeGroup","SpecialNotes","TableName",\n')
        f.write('"NOR","Region A","High income","","Norvania",\n')
    meta = exports.read_country_metadata(spark, folder, infer_types=True)
    assert meta.columns == ["country_code", "region", "income_group", "special_notes", "table_name"]
    assert meta.first()["country_code"] == "NOR"


def test_file_pattern_selects_exports(spark, exports_folder):
    rows = exports.read_wide_export(spark, exports_folder, path_glob="a.csv")
    assert sorted(r["pid"] for r in rows.collect()) == ["P1", "P2"]


@pytest.mark.parametrize("file_format", ["orc", "json", "parquet"])
def test_batch_job_round_trips_in_other_formats(spark, exports_folder, dims, file_format):
    target = os.path.join(tempfile.mkdtemp(prefix="fmt-"), "enriched")
    records = exports.read_wide_export(spark, exports_folder)
    jobs.run_batch_job(records, dims, target, file_format=file_format)
    back = jobs.read_enriched(spark, target, file_format)
    expected = jobs.enriched_table(records, dims)
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_reading_one_income_partition_returns_that_group(spark, medium, scratch):
    from grantscope.sources.tables import load_dimensions, read_projects

    target = os.path.join(scratch, "by-income")
    jobs.run_batch_job(
        read_projects(spark, medium), load_dimensions(spark, medium), target, partition_by=["income_group"]
    )
    expected = enrichment.enrich_projects(spark, medium).where(F.col("income_group") == "High income")
    pruned = jobs.read_enriched(spark, target).where(F.col("income_group") == "High income")
    assert "PartitionFilters: [isnotnull(income_group" in pruned._jdf.queryExecution().executedPlan().toString()
    assert pruned.exceptAll(expected).count() == 0 and expected.exceptAll(pruned).count() == 0
    one_folder = spark.read.parquet(os.path.join(target, "income_group=High income"))
    assert one_folder.count() == expected.count()


def test_dimensions_from_other_sources(spark, exports_folder, dims):
    from_csv = tempfile.mkdtemp(prefix="meta-")
    with open(os.path.join(from_csv, "m.csv"), "w", encoding="utf-8") as f:
        f.write('"Country Code","Region","IncomeGroup","SpecialNotes","TableName",\n')
        f.write('"NOR","Region A","Upper middle income","","Norvania",\n')
    built = Dimensions.from_frames(
        exports.read_country_metadata(spark, from_csv), dims.registry, dims.overrides
    )
    assert (built.metadata_rows, built.registry_rows, built.overrides_rows) == (1, 2, 1)
    rows = {r["pid"]: r for r in jobs.enriched_table(exports.read_wide_export(spark, exports_folder), built).collect()}
    assert rows["P1"]["income_group"] == "Upper middle income"
