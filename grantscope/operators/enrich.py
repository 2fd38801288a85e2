"""Cleaning and enrichment of landed export records.

The resolution rule for a country name is: the override of the exact name in
the chosen profile, else the registry record whose code or name equals the
name ignoring letter case, else NULL. Nothing is trimmed. The income group then
comes from the country metadata by code.

The rule is applied as three left joins against bounded dimensions, so the
project records are scanned once and never shuffled for enrichment, however
skewed their country names are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.functions import (
    alias_key,
    parse_amount,
    parse_amount_decimal,
    parse_export_date,
    utc_date,
)
from grantscope.sources.schemas import AMOUNT_FIELDS, DATE_FIELDS, ENRICHED_FIELDS
from grantscope.sources.tables import DEFAULT_PROFILE, Dimensions

PREAMBLE_RECORDS = 3


def skip_preamble(records: DataFrame, preamble: int = PREAMBLE_RECORDS) -> DataFrame:
    """Drop the first `preamble` records of every landed file (by `record_no`)."""
    return records.where(F.col("record_no") > F.lit(preamble))


def keep_records(records: DataFrame, preamble: int = PREAMBLE_RECORDS) -> DataFrame:
    """Records that enrichment keeps: past the preamble and with a country name."""
    return skip_preamble(records, preamble).where(F.col("countryname").isNotNull())


def clean_wide(records: DataFrame, decimal_amounts: bool = False) -> DataFrame:
    """Replace the wide layout's date and money texts by typed values.

    Amounts are bigint by default (plain integers only); with
    `decimal_amounts` they are decimal(20,2) and also accept thousands
    separators and fractions. Every other column is carried unchanged, so
    callers can still group by raw fields; Spark prunes the ones they do not
    use down to the scan.
    """
    present = set(records.columns)
    amount = parse_amount_decimal if decimal_amounts else parse_amount
    typed = {c: parse_export_date(c) for c in DATE_FIELDS if c in present}
    typed.update({c: amount(c) for c in AMOUNT_FIELDS if c in present})
    return records.withColumns(typed)


def clean_narrow(records: DataFrame) -> DataFrame:
    """Narrow records: UTC calendar dates and money widened to bigint."""
    present = set(records.columns)
    typed = {c: utc_date(c) for c in DATE_FIELDS if c in present}
    typed.update({c: F.col(c).cast("bigint") for c in AMOUNT_FIELDS if c in present})
    return records.withColumns(typed)


def attach_country_code(
    records: DataFrame,
    dims: Dimensions,
    profile: str = DEFAULT_PROFILE,
    name_col: str = "countryname",
    profile_col: str | None = None,
) -> DataFrame:
    """Add `country_code` and `code_source` ('override', 'registry' or NULL).

    With `profile_col`, each row is resolved under the profile named in that
    column instead of the fixed `profile`.
    """
    if profile_col is None:
        overrides = dims.overrides_for(profile)
        on_override = F.col(name_col) == F.col("_ov_name")
    else:
        overrides = dims.overrides_all()
        on_override = (F.col(profile_col) == F.col("_ov_profile")) & (
            F.col(name_col) == F.col("_ov_name")
        )
    aliases = dims.aliases()
    joined = records.join(overrides, on_override, "left").join(
        aliases, alias_key(F.col(name_col)) == F.col("_alias"), "left"
    )
    return joined.select(
        *[F.col(c) for c in records.columns],
        F.coalesce(F.col("_ov_code"), F.col("_alias_code")).alias("country_code"),
        F.when(F.col("_ov_code").isNotNull(), F.lit("override"))
        .when(F.col("_alias_code").isNotNull(), F.lit("registry"))
        .alias("code_source"),
    )


def attach_income_group(records: DataFrame, dims: Dimensions) -> DataFrame:
    """Add `income_group`, the metadata `region` and `has_metadata` by country code."""
    meta = dims.metadata_by_code()
    return records.join(meta, F.col("country_code") == F.col("_meta_code"), "left").select(
        *[F.col(c) for c in records.columns],
        "region",
        "income_group",
        F.col("_meta_code").isNotNull().alias("has_metadata"),
    )


def enrich(
    kept: DataFrame,
    dims: Dimensions,
    profile: str = DEFAULT_PROFILE,
    typed: bool = False,
    profile_col: str | None = None,
    decimal_amounts: bool = False,
) -> DataFrame:
    """Resolve codes and attach income groups to already-kept records.

    `kept` must hold `countryname`; with `typed=False` its dates and amounts are
    wide-layout texts and are parsed here (as decimals with `decimal_amounts`).
    All input columns are carried through, plus `country_code`, `code_source`,
    `income_group`, `region` and `has_metadata`.
    """
    cleaned = kept if typed else clean_wide(kept, decimal_amounts)
    coded = attach_country_code(cleaned, dims, profile, profile_col=profile_col)
    return attach_income_group(coded, dims)


def enriched_wide(
    records: DataFrame, dims: Dimensions, profile: str = DEFAULT_PROFILE
) -> DataFrame:
    """Kept wide records, cleaned and enriched, with every raw column carried."""
    return enrich(keep_records(records), dims, profile)


def enriched_narrow(
    records: DataFrame, dims: Dimensions, profile: str = DEFAULT_PROFILE
) -> DataFrame:
    """Kept narrow records, cleaned and enriched the same way as wide ones."""
    return enrich(clean_narrow(keep_records(records)), dims, profile, typed=True)


def enriched_columns(df: DataFrame, *extra: str) -> DataFrame:
    """The enriched table's columns, in order, plus any `extra` columns."""
    return df.select(*ENRICHED_FIELDS, *extra)
