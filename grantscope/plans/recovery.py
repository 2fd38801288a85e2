"""Countries of records that name none, or none that is known, by the names in their project texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.functions import parse_amount
from grantscope.operators.enrich import attach_country_code, attach_income_group, skip_preamble
from grantscope.operators.mentions import codes_in_texts
from grantscope.plans.sql import with_enriched
from grantscope.sources.schemas import LOCATION_FIELDS
from grantscope.sources.tables import DEFAULT_PROFILE, Dimensions, load_dimensions, read_projects

TEXT_FIELDS = ["project_name", "pdo", "impagency", "borrower"]
NAME_FIELDS = ["name", "official_name", "common_name"]


def country_names(dims: Dimensions, profile: str = DEFAULT_PROFILE) -> DataFrame:
    """`name` and `code` of every country in the registry and the overrides, without group names."""
    registry = dims.registry.select(F.explode(F.array(*NAME_FIELDS)).alias("name"), F.col("alpha_3").alias("code"))
    overrides = dims.overrides.where((F.col("profile") == profile) & (F.col("kind") == "country"))
    return registry.union(overrides.select("countryname", "country_code")).dropna()


def recover_missing_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Records without a country code, with the codes of all countries that their texts name.

    A record gets a country, and with it an income group, only if its texts name exactly one.
    """
    dims = load_dimensions(spark, folder)
    coded = attach_country_code(skip_preamble(read_projects(spark, folder)), dims)
    lost = coded.where(F.col("country_code").isNull())
    bound = dims.registry_rows * len(NAME_FIELDS) + dims.overrides_rows
    found = codes_in_texts(
        lost, LOCATION_FIELDS, TEXT_FIELDS, country_names(dims), bound if dims.small(bound) else None
    )
    codes = F.coalesce("found_codes", F.array().cast("array<string>"))
    recovered = (
        lost.select("pid", *LOCATION_FIELDS, "countryname", parse_amount("grantamt").alias("grantamt"))
        .join(found, LOCATION_FIELDS, "left")
        .withColumn("found_codes", codes)
        .withColumn("country_code", F.when(F.size("found_codes") == 1, F.col("found_codes")[0]))
    )
    return attach_income_group(recovered, dims).select(
        "pid", *LOCATION_FIELDS, "countryname", "found_codes", "country_code", "income_group", "grantamt"
    )


# Check of the job above, as a DuckDB statement over the landed tables.
_WORDS = r"regexp_extract_all(lower({}), '[\p{{L}}\p{{M}}\p{{Nd}}]+')"
RECOVER_MISSING_COUNTRIES_SQL = with_enriched(
    f""", codes AS (SELECT DISTINCT countryname, country_code FROM enriched_all),
lost AS (SELECT p.*, row_number() OVER () AS id FROM projects p LEFT JOIN codes c USING (countryname)
  WHERE record_no > 3 AND c.country_code IS NULL),
names AS (SELECT DISTINCT {_WORDS.format('name')} AS name, code FROM (
  SELECT unnest([name, official_name, common_name]) AS name, alpha_3 AS code FROM iso_registry
  UNION ALL SELECT countryname, country_code FROM name_overrides WHERE profile = 'corrected' AND kind = 'country')),
texts AS (SELECT text, {_WORDS.format('text')} AS words
  FROM (SELECT DISTINCT unnest([project_name, pdo, impagency, borrower]) AS text FROM lost)),
places AS (SELECT *, unnest(range(1, len(words) + 1)) AS s FROM texts),
finds AS (SELECT text, s, s + len(name) AS e, code FROM places JOIN names ON name[1] = words[s]
  WHERE words[s:s + len(name) - 1] = name),
outer_finds AS (SELECT * FROM finds f WHERE NOT EXISTS (FROM finds g
  WHERE g.text = f.text AND g.s <= f.s AND g.e >= f.e AND g.e - g.s > f.e - f.s)),
found AS (SELECT id, list_sort(list(DISTINCT code)) AS codes
  FROM (SELECT id, unnest([project_name, pdo, impagency, borrower]) AS text FROM lost) JOIN outer_finds USING (text) GROUP BY id),
recovered AS (SELECT *, coalesce(codes, []) AS found_codes, CASE WHEN len(codes) = 1 THEN codes[1] END AS country_code
  FROM lost LEFT JOIN found USING (id))
SELECT pid, file_id, record_no, countryname, found_codes, country_code, md.income_group,
  CASE WHEN regexp_full_match(grantamt, '-?[0-9]+') THEN TRY_CAST(grantamt AS BIGINT) END AS grantamt
FROM recovered LEFT JOIN md ON md.meta_code = country_code"""
)
