"""Corrections of published tables: newer overrides, and export files taken back.

`PublishedTables` are a catalog table of enriched records, one partition per export file, and one of the
current state, one row per project, dealt out by project id. The records keep every version of a
project, so a file can be taken back: its partition leaves the first table, and the projects whose
current row came from it get their latest remaining version.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.operators.enrich import attach_country_code, attach_income_group, enrich, keep_records
from grantscope.operators.history import ORDER_FIELDS, latest_per_key, with_export_time
from grantscope.operators.lineage import checkpointed, sized_for_broadcast
from grantscope.sources.partitions import (
    create_partitioned,
    dealt,
    partition_values,
    replace_partitions,
)
from grantscope.sources.schemas import ENRICHED_FIELDS, LOCATION_FIELDS
from grantscope.sources.tables import DEFAULT_PROFILE, Dimensions

#: Partitions of a table whose rows are dealt out by name or project.
PARTS = 64

RECORD_FIELDS = [*ENRICHED_FIELDS, *LOCATION_FIELDS]
STATE_FIELDS = [*ENRICHED_FIELDS, "exported_at", *LOCATION_FIELDS]


def publish_by_name(enriched: DataFrame, table: str, folder: str) -> None:
    """Publish enriched rows, dealt out by country name, so that `apply_overrides` can change some names."""
    rows = enriched.select(*ENRICHED_FIELDS, dealt("countryname", PARTS).alias("name_part"))
    create_partitioned(rows, table, folder, "name_part")


def apply_overrides(
    spark: SparkSession, table: str, folder: str, dims: Dimensions, profile: str = DEFAULT_PROFILE
) -> DataFrame:
    """Bring a table of `publish_by_name` up to the overrides in `dims`; return what changed.

    Names are resolved once each, not once per record. Only partitions that hold a changed name
    are written, and within them only rows of changed names differ. A second run returns no rows.
    """
    published = spark.table(table)
    grants = F.sum(F.col("grantamt").cast("decimal(38,0)")).try_cast("bigint")
    names = published.groupBy(
        "name_part",
        "countryname",
        F.col("country_code").alias("old_country_code"),
        F.col("income_group").alias("old_income_group"),
    ).agg(F.count(F.lit(1)).alias("records"), grants.alias("total_grant"))
    resolved = attach_income_group(attach_country_code(names, dims, profile), dims)
    same = F.col("old_country_code").eqNullSafe(F.col("country_code")) & F.col(
        "old_income_group"
    ).eqNullSafe(F.col("income_group"))
    changed = sized_for_broadcast(
        resolved.where(~same).select(
            "name_part",
            "countryname",
            "old_country_code",
            F.col("country_code").alias("new_country_code"),
            "old_income_group",
            F.col("income_group").alias("new_income_group"),
            "records",
            "total_grant",
        )
    )
    parts = partition_values(changed, "name_part")
    now = changed.select("countryname", "new_country_code", "new_income_group", F.lit(True).alias("is_new")).distinct()
    rows = published.where(F.col("name_part").isin(parts)).join(now, "countryname", "left")
    for name in ("country_code", "income_group"):
        rows = rows.withColumn(name, F.when(F.col("is_new"), F.col(f"new_{name}")).otherwise(F.col(name)))
    replace_partitions(rows.select(*published.columns), table, folder, "name_part", parts)
    return changed.drop("name_part")


@dataclass(frozen=True)
class PublishedTables:
    """Names of the catalog tables of records and current state, and the folder of their files."""

    records: str
    state: str
    folder: str

    def create(self, landed: DataFrame, dims: Dimensions, manifest: DataFrame) -> None:
        """Publish landed wide records and the current state that follows from them."""
        rows = enrich(keep_records(landed), dims).select(*RECORD_FIELDS)
        create_partitioned(rows, self.records, f"{self.folder}/records", "file_id")
        state = _latest(landed.sparkSession.table(self.records), manifest)
        create_partitioned(state, self.state, f"{self.folder}/state", "pid_part")

    def withdraw(self, spark: SparkSession, file_id: int, manifest: DataFrame) -> DataFrame:
        """Take an export file back; return the projects whose current row came from it.

        `outcome` is 'reverted' where another file has the project and 'removed' where none has.
        Both tables are then as if the file had never landed. Withdrawing it again changes nothing.
        """
        state, is_gone = spark.table(self.state), F.col("file_id") == file_id
        old = sized_for_broadcast(
            state.where(is_gone).select(F.col("pid").alias("old_pid"), "pid_part", F.col("grantamt").alias("grant_before"))
        )
        same_project = F.col("pid").eqNullSafe(F.col("old_pid"))
        others = spark.table(self.records).where(~is_gone).join(old, same_project, "left_semi")
        restored = checkpointed(_latest(others, manifest))
        report = checkpointed(
            old.drop("pid_part").join(restored, same_project, "left").select(
                F.col("old_pid").alias("pid"),
                F.when(F.col("file_id").isNull(), "removed").otherwise("reverted").alias("outcome"),
                *LOCATION_FIELDS,
                "grant_before",
                F.col("grantamt").alias("grant_after"),
            )
        )
        parts = partition_values(old, "pid_part")
        rest = state.where(F.col("pid_part").isin(parts) & ~is_gone)
        self._replace_state(rest.unionByName(restored), parts)
        spark.sql(f"ALTER TABLE {self.records} DROP IF EXISTS PARTITION (file_id = {int(file_id)})")
        spark.catalog.refreshTable(self.records)
        return report

    def load(self, landed: DataFrame, dims: Dimensions, manifest: DataFrame) -> None:
        """Add the landed wide records of whole files, or put them in the place of earlier loads.

        Loading a file that is there already changes nothing, nor does the order of files.
        """
        spark = landed.sparkSession
        rows = checkpointed(enrich(keep_records(landed), dims).select(*RECORD_FIELDS))
        replace_partitions(rows, self.records, f"{self.folder}/records", "file_id", partition_values(rows, "file_id"))
        newest = checkpointed(_latest(rows, manifest))
        parts = partition_values(newest, "pid_part")
        state = spark.table(self.state).where(F.col("pid_part").isin(parts))
        merged = latest_per_key(state.unionByName(newest), "pid", ORDER_FIELDS, [*STATE_FIELDS, "pid_part"])
        self._replace_state(merged, parts)

    def _replace_state(self, rows: DataFrame, parts: list[int]) -> None:
        replace_partitions(rows, self.state, f"{self.folder}/state", "pid_part", parts)


def _latest(records: DataFrame, manifest: DataFrame) -> DataFrame:
    """The latest exported version of each project, with its partition."""
    dated = with_export_time(records, manifest)
    return latest_per_key(dated, "pid", ORDER_FIELDS, STATE_FIELDS).withColumn("pid_part", dealt("pid", PARTS))


def latest_arrival(manifest: DataFrame) -> int | None:
    """The wide export file that arrived last, of several the one with the largest id."""
    row = manifest.where("layout = 'wide'").orderBy(F.desc("arrived_at"), F.desc("file_id")).first()
    return row and row.file_id
