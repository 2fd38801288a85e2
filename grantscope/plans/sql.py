"""SQL statements of the enrichment rule, used to check the DataFrame jobs.

They run on DuckDB over views named after the landed tables and restate the
rules independently of the Spark code: kept records, the override / registry /
metadata resolution, and the text parsing of dates and amounts.
"""

from __future__ import annotations


def overrides_cte(profile: str = "corrected") -> str:
    return f"""
ov AS (
  SELECT countryname AS ov_name, min(country_code) AS ov_code
  FROM name_overrides WHERE profile = '{profile}' GROUP BY countryname
)"""


ALIASES_CTE = """
al AS (
  SELECT alias, min(alpha_3) AS alias_code FROM (
    SELECT alpha_3, unnest([lower(alpha_2), lower(alpha_3), lower(numeric_code), lower(name),
                            lower(official_name), lower(common_name)]) AS alias
    FROM iso_registry) AS a
  WHERE alias IS NOT NULL GROUP BY alias
)"""

METADATA_CTE = """
md AS (
  SELECT country_code AS meta_code, min(region) AS region, min(income_group) AS income_group
  FROM country_metadata WHERE country_code IS NOT NULL GROUP BY country_code
)"""


def sql_date(c: str) -> str:
    return (
        f"CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ]|$)') "
        f"THEN TRY_CAST(substr({c}, 1, 10) AS DATE) END"
    )


def sql_amount(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '-?[0-9]+') THEN TRY_CAST({c} AS BIGINT) END"


AMOUNTS = [
    "curr_project_cost",
    "curr_ibrd_commitment",
    "curr_ida_commitment",
    "curr_total_commit",
    "grantamt",
]

ENRICHED_COLUMNS = (
    "pid, regionname, countryname, boardapprovaldate, closingdate, curr_project_cost, "
    "curr_ibrd_commitment, curr_ida_commitment, curr_total_commit, grantamt, country_code, "
    "income_group"
)


def enriched_ctes(profile: str = "corrected", table: str = "projects") -> str:
    """CTEs ending in `enriched_all`: kept wide records, typed and enriched.

    Raw columns other than the dates and amounts are carried unchanged.
    """
    replaced = ",\n    ".join(
        [f"{sql_date(f'k.{c}')} AS {c}" for c in ("boardapprovaldate", "closingdate")]
        + [f"{sql_amount(f'k.{c}')} AS {c}" for c in AMOUNTS]
    )
    return f"""
kept AS (
  SELECT * FROM {table} WHERE record_no > 3 AND countryname IS NOT NULL
),{overrides_cte(profile)},{ALIASES_CTE},{METADATA_CTE},
coded AS (
  SELECT k.* REPLACE (
    {replaced}),
    coalesce(ov.ov_code, al.alias_code) AS country_code,
    CASE WHEN ov.ov_code IS NOT NULL THEN 'override'
         WHEN al.alias_code IS NOT NULL THEN 'registry' END AS code_source
  FROM kept k
  LEFT JOIN ov ON k.countryname = ov.ov_name
  LEFT JOIN al ON lower(k.countryname) = al.alias
),
enriched_all AS (
  SELECT c.*, md.income_group, md.region, md.meta_code IS NOT NULL AS has_metadata
  FROM coded c LEFT JOIN md ON c.country_code = md.meta_code
)"""


def narrow_ctes(profile: str = "corrected") -> str:
    """CTEs ending in `enriched_all` for the narrow layout."""
    return f"""
kept AS (
  SELECT * FROM projects_narrow WHERE record_no > 3 AND countryname IS NOT NULL
),{overrides_cte(profile)},{ALIASES_CTE},{METADATA_CTE},
coded AS (
  SELECT k.* REPLACE (
    CAST(timezone('UTC', k.boardapprovaldate) AS DATE) AS boardapprovaldate,
    CAST(timezone('UTC', k.closingdate) AS DATE) AS closingdate,
    CAST(k.curr_project_cost AS BIGINT) AS curr_project_cost,
    CAST(k.curr_ibrd_commitment AS BIGINT) AS curr_ibrd_commitment,
    CAST(k.curr_ida_commitment AS BIGINT) AS curr_ida_commitment,
    CAST(k.curr_total_commit AS BIGINT) AS curr_total_commit,
    CAST(k.grantamt AS BIGINT) AS grantamt),
    coalesce(ov.ov_code, al.alias_code) AS country_code
  FROM kept k
  LEFT JOIN ov ON k.countryname = ov.ov_name
  LEFT JOIN al ON lower(k.countryname) = al.alias
),
enriched_all AS (
  SELECT c.*, md.income_group, md.region, md.meta_code IS NOT NULL AS has_metadata
  FROM coded c LEFT JOIN md ON c.country_code = md.meta_code
)"""


def share_sql(part: str, whole: str, scale: int = 10) -> str:
    """`100 * part / whole` rounded half away from zero, in exact integer arithmetic."""
    p = f"CAST({part} AS HUGEINT)"
    w = f"CAST({whole} AS HUGEINT)"
    return (
        f"CASE WHEN {p} IS NULL OR {w} IS NULL OR {w} = 0 THEN NULL ELSE "
        f"CAST(sign({p}) * sign({w}) * ((abs({p}) * {200 * scale} + abs({w})) // (2 * abs({w}))) "
        f"AS DOUBLE) / {scale} END"
    )


def with_enriched(body: str, profile: str = "corrected") -> str:
    return f"WITH {enriched_ctes(profile)}\n{body}"


def grant_report_sql(rows_cte: str, keys: list[str] | None = None) -> str:
    """Grant report over a CTE named `rows` with income_group and grantamt."""
    keys = keys or []
    k = "".join(f"{x}, " for x in keys)
    part = f"PARTITION BY {', '.join(keys)}" if keys else ""
    return f"""WITH {rows_cte},
totals AS (
  SELECT {k}income_group, CAST(sum(grantamt) AS BIGINT) AS total_grant
  FROM rows WHERE income_group IS NOT NULL GROUP BY {k}income_group
)
SELECT {k}income_group, total_grant,
  {share_sql('total_grant', f'sum(total_grant) OVER ({part})')} AS share_pct
FROM totals"""
