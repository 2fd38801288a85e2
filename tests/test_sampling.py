"""The review sample: a subset of the rows, near the asked fraction, repeatable."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from grantscope.plans import enrichment
from grantscope.sources.schemas import ENRICHED_FIELDS, LOCATION_FIELDS


@pytest.mark.parametrize("fraction", [0.01, 0.2])
def test_sample_is_subset_near_fraction_and_repeatable(spark, medium, fraction):
    rows = enrichment.enriched_rows(spark, medium).where(F.col("income_group").isNotNull())
    rows = rows.select(*ENRICHED_FIELDS, *LOCATION_FIELDS)
    sample = enrichment.sample_projects_by_income(spark, medium, fraction=fraction, seed=7)
    assert sample.columns == [*ENRICHED_FIELDS, *LOCATION_FIELDS]
    # Every sampled row is an input row, at most as often as it was landed.
    assert sample.exceptAll(rows).count() == 0
    sizes = {r["income_group"]: r["count"] for r in rows.groupBy("income_group").count().collect()}
    got = {r["income_group"]: r["count"] for r in sample.groupBy("income_group").count().collect()}
    for group, n in sizes.items():
        k = got.get(group, 0)
        assert abs(k - n * fraction) <= 3 * math.sqrt(n * fraction) + 1, group
    again = enrichment.sample_projects_by_income(spark, medium, fraction=fraction, seed=7).repartition(5)
    assert again.exceptAll(sample).count() == 0 and sample.exceptAll(again).count() == 0
    other = enrichment.sample_projects_by_income(spark, medium, fraction=fraction, seed=8)
    assert other.exceptAll(sample).count() > 0
