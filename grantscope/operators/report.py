"""Grant and commitment reports over enriched rows.

Every report is a grouped aggregate, which Spark splits into a map-side partial
and a final aggregate, so a hot group costs one partial row per task rather than
one shuffled row per record. Shares are computed over the aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.functions.parse import share_sql
from grantscope.sources.schemas import AMOUNT_FIELDS


def grants_by_income_group(enriched: DataFrame, *keys: str) -> DataFrame:
    """Grant totals and shares per income group, unclassified rows left out.

    `keys` optionally name outer grouping columns (such as a profile or a year);
    shares are then taken within each combination of them. Output is sorted by
    the keys, then total ascending with NULL first, then income group. A total beyond 64 bits,
    which only junk amounts reach, is NULL.
    """
    totals = (
        enriched.where(F.col("income_group").isNotNull())
        .groupBy(*keys, "income_group")
        .agg(F.sum(F.col("grantamt").cast("decimal(38,0)")).try_cast("bigint").alias("total_grant"))
    )
    return with_share(totals, "total_grant", "share_pct", *keys).orderBy(
        *keys, F.col("total_grant").asc_nulls_first(), "income_group"
    )


def with_share(
    totals: DataFrame, value: str, name: str, *keys: str, digits: int = 1
) -> DataFrame:
    """Add `name`: each row's percentage of the sum of `value` within `keys`.

    Runs on aggregated rows, whose number is bounded by the number of groups.
    """
    over = f"PARTITION BY {', '.join(f'`{k}`' for k in keys)}" if keys else ""
    whole = f"sum(`{value}`) OVER ({over})"
    return totals.select("*", F.expr(share_sql(f"`{value}`", whole, digits)).alias(name))


def commitments_by_income_group(enriched: DataFrame) -> DataFrame:
    """Record count and all five money sums per income group, NULL as a group."""
    return enriched.groupBy("income_group").agg(
        F.count(F.lit(1)).alias("records"),
        *[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in AMOUNT_FIELDS],
    )
