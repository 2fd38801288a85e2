"""Breakdown reports against independent SQL statements."""

from __future__ import annotations

import pytest

from grantscope.plans import breakdowns as b
from tests.compare import assert_same

CASES = [
    (b.grants_by_country, b.GRANTS_BY_COUNTRY_SQL, False),
    (b.top_countries_by_grant, b.TOP_COUNTRIES_BY_GRANT_SQL, True),
    (b.rank_countries_within_income_group, b.RANK_COUNTRIES_WITHIN_INCOME_GROUP_SQL, False),
    (b.grants_by_approval_year, b.GRANTS_BY_APPROVAL_YEAR_SQL, False),
    (b.cumulative_grants_by_year, b.CUMULATIVE_GRANTS_BY_YEAR_SQL, False),
    (b.yoy_grant_growth, b.YOY_GRANT_GROWTH_SQL, False),
    (b.yearly_income_share, b.YEARLY_INCOME_SHARE_SQL, False),
    (b.grants_by_region_and_income, b.GRANTS_BY_REGION_AND_INCOME_SQL, False),
    (b.project_duration_by_income_group, b.PROJECT_DURATION_BY_INCOME_GROUP_SQL, False),
    (b.date_range_by_country, b.DATE_RANGE_BY_COUNTRY_SQL, False),
    (b.status_by_income_group, b.STATUS_BY_INCOME_GROUP_SQL, False),
    (b.financing_type_mix, b.FINANCING_TYPE_MIX_SQL, False),
    (b.lending_instrument_by_income, b.LENDING_INSTRUMENT_BY_INCOME_SQL, False),
    (b.sector_grants, b.SECTOR_GRANTS_SQL, False),
    (b.theme_counts, b.THEME_COUNTS_SQL, False),
    (b.env_category_by_region, b.ENV_CATEGORY_BY_REGION_SQL, False),
    (b.risk_rating_by_income, b.RISK_RATING_BY_INCOME_SQL, False),
    (b.impute_income_from_region, b.IMPUTE_INCOME_FROM_REGION_SQL, False),
    (b.grants_by_lender_region_and_income, b.GRANTS_BY_LENDER_REGION_AND_INCOME_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_matches_sql(spark, request, which, job, sql, ordered):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql, ordered=ordered)
