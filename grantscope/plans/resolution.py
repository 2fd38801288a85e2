"""Name-resolution jobs and dimension checks over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.functions import alias_key
from grantscope.operators import fuzzy, graph, resolve
from grantscope.operators.history import with_export_time
from grantscope.plans.enrichment import enriched_rows
from grantscope.plans.history import bounded_manifest
from grantscope.plans.sql import ALIASES_CTE, with_enriched
from grantscope.sources.tables import DEFAULT_PROFILE, load_dimensions, read_projects, read_table


def country_name_map(spark: SparkSession, folder: str) -> DataFrame:
    """Name-to-code table of each override profile, with where each code came from."""
    return resolve.country_name_map(read_projects(spark, folder), load_dimensions(spark, folder))


def resolve_iso_names(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct kept names that a registry code or name matches, ignoring case."""
    names = resolve.kept_names(read_projects(spark, folder))
    return resolve.resolve_registry_names(names, load_dimensions(spark, folder))


def resolve_names_library_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Code of each distinct kept name in every release of the country lookup library."""
    names = resolve.kept_names(read_projects(spark, folder))
    return resolve.resolve_names_by_release(names, read_table(spark, folder, "iso_registry_releases"))


def unresolved_iso_names(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct kept names that the registry cannot resolve, before overrides."""
    names = resolve.kept_names(read_projects(spark, folder))
    return resolve.unresolved_registry_names(names, load_dimensions(spark, folder))


def lookup_iso_record(spark: SparkSession, folder: str) -> DataFrame:
    """Whole registry records for kept names equal to a registry short name."""
    names = resolve.kept_names(read_projects(spark, folder))
    return resolve.lookup_registry_record(names, load_dimensions(spark, folder))


def alias_code_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Registry check: case-folded aliases that belong to two or more codes."""
    return resolve.alias_conflicts(load_dimensions(spark, folder))


def metadata_duplicate_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension check: country codes listed more than once in the metadata."""
    return resolve.repeated_metadata_codes(load_dimensions(spark, folder))


def names_for_code(
    spark: SparkSession, folder: str, code: str = "XHC", profile: str = DEFAULT_PROFILE
) -> DataFrame:
    """Every name that the mapping of `profile` sends to `code`; empty when unused."""
    return (
        country_name_map(spark, folder)
        .where((F.col("profile") == F.lit(profile)) & (F.col("country_code") == F.lit(code)))
        .select("countryname", "country_code")
    )


def audit_code_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    """Per profile, how many names the mapping holds against how many codes."""
    return resolve.code_uniqueness(country_name_map(spark, folder))


def duplicate_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes that two or more names map to, per profile."""
    return resolve.shared_codes(country_name_map(spark, folder))


def override_registry_clashes(spark: SparkSession, folder: str) -> DataFrame:
    """Group-name overrides that point at a single economy's code."""
    return resolve.group_overrides_on_economies(load_dimensions(spark, folder))


def name_code_components(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of country spellings tied together by sharing a code in any profile."""
    name_map = resolve.country_name_map(read_projects(spark, folder), load_dimensions(spark, folder))
    nodes = name_map.select("countryname").distinct()
    links = name_map.where(F.col("country_code").isNotNull()).select(
        "countryname", F.concat_ws("\u0000", "profile", "country_code").alias("key")
    )
    return graph.connected_components(nodes, links, node="countryname", key="key")


def suggest_codes_for_unresolved(
    spark: SparkSession, folder: str, max_distance: int = 3
) -> DataFrame:
    """Nearest registry name (within `max_distance` edits) for each unresolved name."""
    dims = load_dimensions(spark, folder)
    names = (
        enriched_rows(spark, folder)
        .where(F.col("country_code").isNull())
        .select("countryname")
        .distinct()
        .withColumn("query", F.trim(F.lower("countryname")))
    )
    candidates = dims.registry.select(
        "alpha_3",
        F.explode(F.array(F.lower("name"), F.lower("official_name"), F.lower("common_name"))).alias(
            "text"
        ),
    ).where(F.col("text").isNotNull())
    nearest = fuzzy.nearest_within(
        names.select("query").distinct(),
        candidates,
        max_distance,
        query_col="query",
        text_col="text",
        label_col="alpha_3",
    )
    return names.join(nearest, "query", "left").select(
        "countryname", F.col("alpha_3").alias("suggested_code"), "distance"
    )


def override_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Per profile and override: records and grants it resolves, and what the registry says.

    `records` and `total_grant` count the kept records spelled exactly as the
    override; `registry_code` is the code the registry alone would give that
    spelling (NULL when none). Unused overrides show 0 records; an override
    whose code differs from a non-NULL registry code changes an answer the
    registry would have given.
    """
    dims = load_dimensions(spark, folder)
    kept = enriched_rows(spark, folder)
    per_name = kept.groupBy(F.col("countryname").alias("_name")).agg(
        F.count(F.lit(1)).alias("records"), F.sum("grantamt").alias("total_grant")
    )
    overrides = dims.overrides.select("profile", "countryname", "country_code", "kind").distinct()
    registry = overrides.join(
        dims.aliases(), alias_key(F.col("countryname")) == F.col("_alias"), "left"
    )
    used = registry.join(per_name, F.col("countryname") == F.col("_name"), "left")
    return used.select(
        "profile",
        "countryname",
        "country_code",
        "kind",
        F.coalesce("records", F.lit(0).cast("bigint")).alias("records"),
        "total_grant",
        F.col("_alias_code").alias("registry_code"),
    )


# Checks of the jobs above, as DuckDB statements over the landed tables.
_KEPT_NAMES = "names AS (SELECT DISTINCT countryname FROM projects WHERE record_no > 3 AND countryname IS NOT NULL)"

_NAME_MAP_CTES = f"""{_KEPT_NAMES},{ALIASES_CTE},
ov AS (SELECT profile, countryname AS ov_name, min(country_code) AS ov_code FROM name_overrides GROUP BY ALL),
every AS (
  SELECT p.profile, n.countryname FROM names n, (VALUES ('pipeline'), ('notebook'), ('corrected')) p(profile)
  UNION SELECT profile, countryname FROM name_overrides
  WHERE profile IN ('pipeline', 'notebook', 'corrected')
),
name_map AS (
  SELECT e.profile, e.countryname, coalesce(ov.ov_code, al.alias_code) AS country_code,
    CASE WHEN ov.ov_code IS NOT NULL THEN 'override'
         WHEN al.alias_code IS NOT NULL THEN 'registry' END AS source
  FROM every e
  LEFT JOIN ov ON e.profile = ov.profile AND e.countryname = ov.ov_name
  LEFT JOIN al ON lower(e.countryname) = al.alias
)"""

COUNTRY_NAME_MAP_SQL = f"WITH {_NAME_MAP_CTES}\nSELECT * FROM name_map"

RESOLVE_ISO_NAMES_SQL = f"""WITH {_KEPT_NAMES},{ALIASES_CTE}
SELECT countryname, alias_code AS alpha_3 FROM names JOIN al ON lower(countryname) = alias"""

RESOLVE_NAMES_LIBRARY_PARITY_SQL = f"""WITH {_KEPT_NAMES}
SELECT r.release, n.countryname, (
  SELECT min(a.alpha_3) FROM iso_registry_releases a
  WHERE a.release = r.release AND lower(a.alias_text) = lower(n.countryname)) AS alpha_3
FROM names n, (SELECT DISTINCT release FROM iso_registry_releases) r"""

UNRESOLVED_ISO_NAMES_SQL = f"""WITH {_KEPT_NAMES},{ALIASES_CTE}
SELECT countryname FROM names WHERE lower(countryname) NOT IN (SELECT alias FROM al)"""

LOOKUP_ISO_RECORD_SQL = f"""WITH {_KEPT_NAMES}
SELECT n.countryname, r.alpha_2, r.alpha_3, r.numeric_code, r.name, r.official_name, r.common_name
FROM names n JOIN iso_registry r ON n.countryname = r.name"""

ALIAS_CODE_CONFLICTS_SQL = """SELECT alias, count(DISTINCT alpha_3) AS codes FROM (
  SELECT alpha_3, unnest([lower(alpha_2), lower(alpha_3), lower(numeric_code), lower(name),
                          lower(official_name), lower(common_name)]) AS alias
  FROM iso_registry) AS a
WHERE alias IS NOT NULL GROUP BY alias HAVING count(DISTINCT alpha_3) >= 2"""

METADATA_DUPLICATE_CODES_SQL = """SELECT country_code, count(*) AS records FROM country_metadata
WHERE country_code IS NOT NULL GROUP BY country_code HAVING count(*) >= 2"""

NAMES_FOR_CODE_SQL = f"""WITH {_NAME_MAP_CTES}
SELECT countryname, country_code FROM name_map WHERE profile = 'corrected' AND country_code = 'XHC'"""

AUDIT_CODE_UNIQUENESS_SQL = f"""WITH {_NAME_MAP_CTES},
per_code AS (SELECT profile, country_code, count(*) AS n FROM name_map
             WHERE country_code IS NOT NULL GROUP BY ALL)
SELECT m.profile, count(*) AS names, count(m.country_code) AS coded_names,
  coalesce(any_value(c.distinct_codes), 0) AS distinct_codes,
  coalesce(any_value(c.shared_codes), 0) AS shared_codes
FROM name_map m LEFT JOIN (
  SELECT profile, count(*) AS distinct_codes, count(*) FILTER (WHERE n > 1) AS shared_codes
  FROM per_code GROUP BY profile) c ON m.profile = c.profile
GROUP BY m.profile"""

DUPLICATE_CODES_SQL = f"""WITH {_NAME_MAP_CTES}
SELECT profile, country_code, count(*) AS names FROM name_map
WHERE country_code IS NOT NULL GROUP BY ALL HAVING count(*) >= 2"""

OVERRIDE_REGISTRY_CLASHES_SQL = """SELECT DISTINCT o.profile, o.countryname, o.country_code,
  CASE WHEN o.country_code IN (SELECT alpha_3 FROM iso_registry) THEN 'registry' ELSE 'metadata' END
    AS economy_source
FROM name_overrides o
WHERE o.kind = 'group' AND (
  o.country_code IN (SELECT alpha_3 FROM iso_registry)
  OR o.country_code IN (SELECT country_code FROM country_metadata WHERE region IS NOT NULL))"""

OVERRIDE_USAGE_SQL = with_enriched(
    """,
per_name AS (SELECT countryname AS name, count(*) AS records, CAST(sum(grantamt) AS BIGINT) AS total_grant
             FROM enriched_all GROUP BY countryname),
o AS (SELECT DISTINCT profile, countryname, country_code, kind FROM name_overrides)
SELECT o.profile, o.countryname, o.country_code, o.kind, coalesce(p.records, 0) AS records,
  p.total_grant, a.alias_code AS registry_code
FROM o LEFT JOIN al a ON lower(o.countryname) = a.alias
LEFT JOIN per_name p ON o.countryname = p.name"""
)


def codes_as_exported(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's code under the registry release in force at its export, beside today's code."""
    rows = with_export_time(enriched_rows(spark, folder), bounded_manifest(spark, folder)).select(
        "pid", "file_id", "record_no", "exported_at", "countryname", "country_code", "code_source", "grantamt"
    )
    coded = resolve.codes_by_release(rows, read_table(spark, folder, "iso_registry_releases"))
    return coded.select(
        "pid",
        "file_id",
        "record_no",
        "exported_at",
        "countryname",
        "release",
        "code_then",
        F.col("country_code").alias("code_now"),
        "grantamt",
    )


CODES_AS_EXPORTED_SQL = with_enriched(
    """, dated AS (SELECT e.*, f.exported_at, (SELECT max(release) FROM iso_registry_releases r
    WHERE CAST(split_part(r.release, '.', 1) AS INTEGER) <= year(timezone('UTC', f.exported_at))) AS release
  FROM enriched_all e LEFT JOIN export_files f USING (file_id)),
names AS (SELECT release, lower(alias_text) AS alias, min(alpha_3) AS code FROM iso_registry_releases GROUP BY ALL)
SELECT pid, file_id, record_no, timezone('UTC', exported_at) AS exported_at, countryname, d.release,
  CASE WHEN code_source = 'override' THEN country_code ELSE n.code END AS code_then, country_code AS code_now, grantamt
FROM dated d LEFT JOIN names n ON n.release = d.release AND n.alias = lower(countryname)"""
)
