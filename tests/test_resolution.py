"""Resolution tables and dimension checks against independent SQL statements."""

from __future__ import annotations

import pytest

from grantscope.plans import resolution as r
from tests.compare import assert_same

CASES = [
    (r.country_name_map, r.COUNTRY_NAME_MAP_SQL),
    (r.resolve_iso_names, r.RESOLVE_ISO_NAMES_SQL),
    (r.resolve_names_library_parity, r.RESOLVE_NAMES_LIBRARY_PARITY_SQL),
    (r.unresolved_iso_names, r.UNRESOLVED_ISO_NAMES_SQL),
    (r.lookup_iso_record, r.LOOKUP_ISO_RECORD_SQL),
    (r.alias_code_conflicts, r.ALIAS_CODE_CONFLICTS_SQL),
    (r.metadata_duplicate_codes, r.METADATA_DUPLICATE_CODES_SQL),
    (r.names_for_code, r.NAMES_FOR_CODE_SQL),
    (r.audit_code_uniqueness, r.AUDIT_CODE_UNIQUENESS_SQL),
    (r.duplicate_codes, r.DUPLICATE_CODES_SQL),
    (r.override_registry_clashes, r.OVERRIDE_REGISTRY_CLASHES_SQL),
    (r.override_usage, r.OVERRIDE_USAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def test_resolved_and_unresolved_partition_the_names(spark, medium):
    resolved = r.resolve_iso_names(spark, medium).select("countryname")
    unresolved = r.unresolved_iso_names(spark, medium)
    from grantscope.operators.resolve import kept_names
    from grantscope.sources.tables import read_projects

    names = kept_names(read_projects(spark, medium))
    assert resolved.count() + unresolved.count() == names.count()
    assert resolved.intersect(unresolved).count() == 0


def test_resolution_ignores_letter_case(spark, medium):
    from pyspark.sql import functions as F

    from grantscope.operators.resolve import resolve_registry_names
    from grantscope.sources.tables import load_dimensions

    dims = load_dimensions(spark, medium)
    names = r.resolve_iso_names(spark, medium)
    flipped = names.select(F.upper("countryname").alias("countryname"), "alpha_3")
    again = resolve_registry_names(flipped.select("countryname"), dims)
    assert flipped.exceptAll(again).count() == 0
