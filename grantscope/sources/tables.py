"""Readers for the landed tables and the three country dimensions.

Projects and their manifest grow with the data and are always read lazily, so
filters and column selections reach the Parquet scan. The dimensions are small
fixed lists; `Dimensions` counts each one and only hints a broadcast when
the count stays under a bound, otherwise Spark plans an ordinary shuffle join.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.functions import alias_key
from grantscope.sources.schemas import (
    EXPORT_FILES_DDL,
    METADATA_DDL,
    NARROW_TABLE_DDL,
    OVERRIDES_DDL,
    REGISTRY_DDL,
    WIDE_TABLE_DDL,
)

PROFILES = ("pipeline", "notebook", "corrected")
DEFAULT_PROFILE = "corrected"

# Largest dimension, in rows, that is shipped to every task as a broadcast.
BROADCAST_ROW_LIMIT = 200_000

# Registry fields that a name or code may match, ignoring letter case.
ALIAS_FIELDS = ["alpha_2", "alpha_3", "numeric_code", "name", "official_name", "common_name"]

# Declared layouts of the landed tables; reading with them skips schema inference.
TABLE_SCHEMAS = {
    "projects": WIDE_TABLE_DDL,
    "projects_narrow": NARROW_TABLE_DDL,
    "export_files": EXPORT_FILES_DDL,
    "country_metadata": METADATA_DDL,
    "iso_registry": REGISTRY_DDL,
    "name_overrides": OVERRIDES_DDL,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a table folder, under its declared layout when it has one."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def read_projects(spark: SparkSession, folder: str) -> DataFrame:
    """Wide export records as landed: 26 text fields plus file_id and record_no."""
    return read_table(spark, folder, "projects")


def read_projects_narrow(spark: SparkSession, folder: str) -> DataFrame:
    """Narrow export records as landed: typed values plus file_id and record_no."""
    return read_table(spark, folder, "projects_narrow")


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """The landing manifest: one row per landed file."""
    return read_table(spark, folder, "export_files")


@dataclass
class Dimensions:
    """The country metadata, the ISO registry and the manual name overrides.

    `*_rows` are upper bounds on the row counts; they decide whether a join
    side may be broadcast.
    """

    metadata: DataFrame
    registry: DataFrame
    overrides: DataFrame
    metadata_rows: int | None = None
    registry_rows: int | None = None
    overrides_rows: int | None = None
    broadcast_limit: int = BROADCAST_ROW_LIMIT
    _cache: dict = field(default_factory=dict, repr=False)

    @classmethod
    def from_frames(
        cls, metadata: DataFrame, registry: DataFrame, overrides: DataFrame
    ) -> "Dimensions":
        """Dimensions from any three DataFrames, counted so broadcasts stay bounded.

        Use it for dimensions read from other sources, such as the published
        metadata CSV (`sources.exports.read_country_metadata`).
        """
        return cls(
            metadata=metadata,
            registry=registry,
            overrides=overrides,
            metadata_rows=metadata.count(),
            registry_rows=registry.count(),
            overrides_rows=overrides.count(),
        )

    def small(self, bound: int | None) -> bool:
        return bound is not None and bound <= self.broadcast_limit

    def bounded(self, df: DataFrame, bound: int | None) -> DataFrame:
        """Broadcast `df` when its proven row bound is small, else leave it to Spark."""
        if self.small(bound):
            return F.broadcast(df)
        return df

    def gathered(self, df: DataFrame, bound: int | None) -> DataFrame:
        """`df` in one partition when it is small, so grouping it needs no shuffle.

        A bounded dimension is cheaper to deduplicate in one task than through
        an exchange; a large one keeps its partitions.
        """
        return df.coalesce(1) if self.small(bound) else df

    def metadata_by_code(self) -> DataFrame:
        """One row per country code: `_meta_code`, `region`, `income_group`.

        Codes are unique in a valid metadata table; if one repeats, the smallest
        values win so that the join can never multiply project rows.
        """
        if "metadata" not in self._cache:
            m = (
                self.gathered(self.metadata, self.metadata_rows)
                .where(F.col("country_code").isNotNull())
                .groupBy(F.col("country_code").alias("_meta_code"))
                .agg(
                    F.min(F.struct("income_group", "region")).alias("_m"),
                )
                .select(
                    "_meta_code",
                    F.col("_m.region").alias("region"),
                    F.col("_m.income_group").alias("income_group"),
                )
            )
            self._cache["metadata"] = self.bounded(m, self.metadata_rows)
        return self._cache["metadata"]

    def aliases(self) -> DataFrame:
        """Case-folded registry aliases: `_alias`, `_alias_code`, one row per alias.

        Every code and name of a record points at its alpha_3. An alias that
        belongs to two records (which `alias_conflicts` reports) resolves to the
        smallest code, so rows are never multiplied.
        """
        if "aliases" not in self._cache:
            pairs = self.gathered(self.registry, self.registry_rows).select(
                F.col("alpha_3").alias("_alias_code"),
                F.explode(F.array(*[alias_key(F.col(c)) for c in ALIAS_FIELDS])).alias("_alias"),
            ).where(F.col("_alias").isNotNull())
            a = pairs.groupBy("_alias").agg(F.min("_alias_code").alias("_alias_code"))
            bound = None if self.registry_rows is None else self.registry_rows * len(ALIAS_FIELDS)
            self._cache["aliases"] = self.bounded(a, bound)
        return self._cache["aliases"]

    def alias_pairs(self) -> DataFrame:
        """Every distinct (alias, alpha_3) pair of the registry, case-folded."""
        return (
            self.registry.select(
                F.col("alpha_3"),
                F.explode(F.array(*[alias_key(F.col(c)) for c in ALIAS_FIELDS])).alias("alias"),
            )
            .where(F.col("alias").isNotNull())
            .distinct()
        )

    def overrides_all(self) -> DataFrame:
        """Exact-name overrides of every profile: `_ov_profile`, `_ov_name`, `_ov_code`."""
        if "overrides_all" not in self._cache:
            o = self.gathered(self.overrides, self.overrides_rows).groupBy(
                F.col("profile").alias("_ov_profile"), F.col("countryname").alias("_ov_name")
            ).agg(F.min("country_code").alias("_ov_code"))
            self._cache["overrides_all"] = self.bounded(o, self.overrides_rows)
        return self._cache["overrides_all"]

    def overrides_for(self, profile: str) -> DataFrame:
        """Exact-name overrides of one profile: `_ov_name`, `_ov_code`."""
        key = ("overrides", profile)
        if key not in self._cache:
            o = (
                self.gathered(self.overrides, self.overrides_rows)
                .where(F.col("profile") == F.lit(profile))
                .groupBy(F.col("countryname").alias("_ov_name"))
                .agg(F.min("country_code").alias("_ov_code"))
            )
            self._cache[key] = self.bounded(o, self.overrides_rows)
        return self._cache[key]


def load_dimensions(spark: SparkSession, folder: str) -> Dimensions:
    """Read the three dimension tables of a table folder as they are now, and count their rows."""
    return Dimensions.from_frames(
        metadata=read_table(spark, folder, "country_metadata"),
        registry=read_table(spark, folder, "iso_registry"),
        overrides=read_table(spark, folder, "name_overrides"),
    )
