"""Field lists and schemas of the export layouts and of the enriched table."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 26 text fields of a wide export record, in file order.
WIDE_FIELDS = [
    "pid",
    "regionname",
    "countryname",
    "projectstatus",
    "project_name",
    "pdo",
    "impagency",
    "cons_serv_reqd_ind",
    "url",
    "boardapprovaldate",
    "closingdate",
    "projectfinancialtype",
    "curr_project_cost",
    "curr_ibrd_commitment",
    "curr_ida_commitment",
    "curr_total_commit",
    "grantamt",
    "borrower",
    "lendinginstr",
    "envassesmentcategorycode",
    "esrc_ovrl_risk_rate",
    "sector1",
    "sector2",
    "sector3",
    "theme1",
    "theme2",
]

# The five money fields, in export order.
AMOUNT_FIELDS = [
    "curr_project_cost",
    "curr_ibrd_commitment",
    "curr_ida_commitment",
    "curr_total_commit",
    "grantamt",
]

DATE_FIELDS = ["boardapprovaldate", "closingdate"]

# The 10 fields of the older narrow layout, in file order.
NARROW_FIELDS = ["pid", "regionname", "countryname", *DATE_FIELDS, *AMOUNT_FIELDS]

# Columns that locate a landed record: the file it came from and its 1-based position.
LOCATION_FIELDS = ["file_id", "record_no"]

# Columns of an enriched project row.
ENRICHED_FIELDS = [
    "pid",
    "regionname",
    "countryname",
    *DATE_FIELDS,
    *AMOUNT_FIELDS,
    "country_code",
    "income_group",
]

# Raw texts that identify one version of a project record.
VERSION_FIELDS = ["pid", "regionname", "countryname", *DATE_FIELDS, *AMOUNT_FIELDS]


def wide_schema() -> StructType:
    """The wide layout with every field as text, so nothing is lost at the scan."""
    return StructType([StructField(n, StringType(), True) for n in WIDE_FIELDS])


def narrow_schema(amount_type: DataType | None = None) -> StructType:
    """The narrow layout: text names, timestamp dates and typed money."""
    amount_type = amount_type or IntegerType()
    fields = [StructField(n, StringType(), True) for n in ("pid", "regionname", "countryname")]
    fields += [StructField(n, TimestampType(), True) for n in DATE_FIELDS]
    fields += [StructField(n, amount_type, True) for n in AMOUNT_FIELDS]
    return StructType(fields)


ENRICHED_DDL = (
    "pid string, regionname string, countryname string, boardapprovaldate date, "
    "closingdate date, curr_project_cost bigint, curr_ibrd_commitment bigint, "
    "curr_ida_commitment bigint, curr_total_commit bigint, grantamt bigint, "
    "country_code string, income_group string"
)

# Declared layouts of the landed Parquet tables.
WIDE_TABLE_DDL = ", ".join(f"{n} string" for n in WIDE_FIELDS) + ", file_id bigint, record_no bigint"

NARROW_TABLE_DDL = (
    "pid string, regionname string, countryname string, boardapprovaldate timestamp, "
    "closingdate timestamp, "
    + ", ".join(f"{n} int" for n in AMOUNT_FIELDS)
    + ", file_id bigint, record_no bigint"
)

EXPORT_FILES_DDL = (
    "file_id bigint, file_path string, layout string, exported_at timestamp, "
    "arrived_at timestamp, declared_records bigint, byte_size bigint"
)

METADATA_DDL = (
    "country_code string, region string, income_group string, special_notes string, "
    "table_name string"
)

REGISTRY_DDL = (
    "alpha_3 string, alpha_2 string, numeric_code string, name string, official_name string, "
    "common_name string"
)

OVERRIDES_DDL = "profile string, countryname string, country_code string, kind string"

__all__ = [
    "EXPORT_FILES_DDL",
    "METADATA_DDL",
    "NARROW_TABLE_DDL",
    "OVERRIDES_DDL",
    "REGISTRY_DDL",
    "WIDE_TABLE_DDL",
    "AMOUNT_FIELDS",
    "DATE_FIELDS",
    "ENRICHED_DDL",
    "ENRICHED_FIELDS",
    "LOCATION_FIELDS",
    "NARROW_FIELDS",
    "VERSION_FIELDS",
    "WIDE_FIELDS",
    "narrow_schema",
    "wide_schema",
]
