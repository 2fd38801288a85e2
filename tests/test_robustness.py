"""Long chains, failed reruns, changed lookups, blanks in text files and letter case."""

from __future__ import annotations

import random
import shutil

import pytest
from pyspark.sql import functions as F

from grantscope.functions import alias_key
from grantscope.operators.graph import connected_components
from grantscope.plans import history, jobs
from grantscope.sources import sinks
from grantscope.sources.tables import load_dimensions, read_projects


def test_long_chain_is_one_component(spark):
    names = [f"n{i:03}" for i in range(500)]
    chain = random.Random(4).sample(names, 500)
    links = [(a, f"k{i}") for i in range(499) for a in (chain[i], chain[i + 1])]
    nodes = spark.createDataFrame([(n,) for n in [*names, "single"]], "node string")
    found = connected_components(nodes, spark.createDataFrame(links, "node string, key string"))
    sizes = {(r.component, r["size"]) for r in found.collect()}
    assert sizes == {("n000", 500), ("single", 1)}


@pytest.mark.parametrize("table", [None, "kept_table"])
def test_failed_overwrite_keeps_the_old_table(spark, scratch, table):
    target = f"{scratch}/keep-{table}"
    sinks.write_files(spark.range(5), target, table_name=table)
    failing = spark.range(9).select(
        F.when(F.col("id") == 8, F.raise_error("stopped")).otherwise(F.col("id")).alias("id")
    )
    with pytest.raises(Exception, match="stopped"):
        sinks.write_files(failing, target, mode="overwrite", table_name=table)
    assert spark.read.parquet(target).count() == 5
    sinks.write_files(spark.range(7), target, mode="overwrite", table_name=table)
    assert spark.read.parquet(target).count() == 7
    assert table is None or spark.table(table).count() == 7


def test_csv_keeps_blanks(spark, odd, scratch):
    target = f"{scratch}/csv-blanks"
    records, dims = read_projects(spark, odd), load_dimensions(spark, odd)
    jobs.run_batch_job(records, dims, target, file_format="csv")
    back = jobs.read_enriched(spark, target, "csv").select("countryname")
    expected = jobs.enriched_table(records, dims).select("countryname")
    assert back.exceptAll(expected).isEmpty() and expected.exceptAll(back).isEmpty()


def test_changed_metadata_is_noticed(spark, small, scratch):
    folder = f"{scratch}/changing"
    shutil.copytree(small, folder, copy_function=shutil.copyfile)
    jobs.validate_dimensions(load_dimensions(spark, folder))
    metadata = spark.read.parquet(f"{small}/country_metadata.parquet")
    twice = metadata.union(metadata.limit(1)).toPandas()
    twice.to_parquet(f"{scratch}/twice.parquet")
    shutil.copyfile(f"{scratch}/twice.parquet", f"{folder}/country_metadata.parquet")
    with pytest.raises(jobs.DimensionError):
        jobs.validate_dimensions(load_dimensions(spark, folder))


def test_state_table_is_unchanged_by_repeated_updates(spark, small, scratch):
    target = f"{scratch}/state"
    updates = history.state_candidates(spark, small)
    history.update_state_table(updates, target)
    first = sorted(map(str, spark.read.parquet(target).collect()))
    history.update_state_table(updates.where("file_id % 2 = 0"), target)
    assert sorted(map(str, spark.read.parquet(target).collect())) == first


def test_letters_are_lowered_one_by_one(spark):
    row = spark.range(1).select(alias_key(F.lit("İΟΔΟΣ A")).alias("k")).first()
    assert row.k == "iοδοσ a"
