"""Countries found in project texts: against SQL, and on texts made up for the test."""

from __future__ import annotations

import pytest

from grantscope.operators.mentions import codes_in_texts
from grantscope.plans.recovery import RECOVER_MISSING_COUNTRIES_SQL, recover_missing_countries
from tests.compare import assert_same

NAMES = [("Guinea", "GIN"), ("Papua New Guinea", "PNG"), ("New Guinea Coast", "NGC"), ("Côte d'Ivoire", "CIV")]
NAMES += [("Niger", "NER"), ("Twin", "AAA"), ("twin", "BBB"), ("...", "DOT"), ("Türkiye", "TUR")]


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(recover_missing_countries(spark, folder), folder, RECOVER_MISSING_COUNTRIES_SQL)


@pytest.mark.parametrize(
    "first,second,codes",
    [
        ("Roads in Papua New Guinea", None, ["PNG"]),
        ("Papua New Guinea and Guinea", "", ["GIN", "PNG"]),
        ("Papua New Guinea Coast", None, ["NGC", "PNG"]),
        ("Papua New", "Guinea", ["GIN"]),
        ("CÔTE D IVOIRE", "cote d'ivoire", ["CIV"]),
        ("Nigeria, Niger-Delta", None, ["NER"]),
        ("TWIN twin", None, ["AAA", "BBB"]),
        ("TÜRKİYE", None, ["TUR"]),
        ("... ", None, None),
        (None, None, None),
        ("water " * 50_000 + "guinea", None, ["GIN"]),
    ],
)
def test_finds_by_hand(spark, first, second, codes):
    names = spark.createDataFrame(NAMES, "name string, code string")
    # The record stands there twice, as after a repeated load.
    records = spark.createDataFrame([(1, first, second)] * 2, "id int, a string, b string")
    for bound in (None, len(NAMES)):
        found = codes_in_texts(records, ["id"], ["a", "b"], names, bound).collect()
        assert [r.found_codes for r in found] == ([codes] if codes else [])


def test_no_names(spark):
    names = spark.createDataFrame([], "name string, code string")
    records = spark.createDataFrame([(1, "Guinea")], "id int, a string")
    assert codes_in_texts(records, ["id"], ["a"], names).count() == 0
