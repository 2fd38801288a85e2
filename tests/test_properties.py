"""Generated text against plain-Python statements of the parsing rules, and the command line."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from grantscope.functions import parse_amount, parse_export_date

ALPHABET = "0123456789-,. T:Z+\n"
INT64_MIN, INT64_MAX = -(2**63), 2**63 - 1


def expected_amount(text):
    if text is None or not re.fullmatch(r"-?[0-9]+", text):
        return None
    value = int(text)
    return value if INT64_MIN <= value <= INT64_MAX else None


def expected_date(text):
    """The date rule as `yyyy-MM-dd` text, or None; year 0 is valid (proleptic calendar)."""
    if text is None or not re.match(r"[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ]|$)", text) or (
        len(text) > 10 and text[10] not in "T "
    ):
        return None
    year, month, day = int(text[:4]), int(text[5:7]), int(text[8:10])
    try:
        # Year 0 follows the same leap rule as 2000 (both divisible by 400).
        dt.date(year or 2000, month, day)
    except ValueError:
        return None
    return text[:10]


amount_text = st.one_of(
    st.none(),
    st.text(alphabet=ALPHABET, max_size=22),
    st.integers(min_value=-(2**64), max_value=2**64).map(str),
)

date_text = st.one_of(
    st.none(),
    st.text(alphabet=ALPHABET, max_size=25),
    st.builds(
        lambda y, m, d, tail: f"{y:04d}-{m:02d}-{d:02d}{tail}",
        st.integers(0, 9999),
        st.integers(0, 13),
        st.integers(0, 32),
        st.sampled_from(["", "T00:00:00Z", " 10:00:00", "T23:00:00-05:00", "X", "\n"]),
    ),
)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(amount_text, min_size=200, max_size=400))
def test_amount_rule_matches_plain_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r["v"] for r in df.select(parse_amount("text").alias("v")).collect()]
    assert got == [expected_amount(t) for t in texts]


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(date_text, min_size=200, max_size=400))
def test_date_rule_matches_plain_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    parsed = parse_export_date("text").cast("string").alias("v")
    got = [r["v"] for r in df.select(parsed).collect()]
    assert got == [expected_date(t) for t in texts]


def test_command_line_enrich_and_report(spark, small, scratch, capsys):
    import os

    from grantscope.__main__ import main
    from grantscope.plans import enrichment, jobs

    target = os.path.join(scratch, "cli-enriched")
    assert main(["enrich", "--tables", small, "--target", target]) == 0
    back = jobs.read_enriched(spark, target)
    expected = enrichment.enrich_projects(spark, small)
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
    assert main(["report", "--tables", small]) == 0
    assert "income_group" in capsys.readouterr().out


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(
        st.tuples(
            st.integers(-(10**15), 10**15),
            st.integers(-(10**15), 10**15).filter(lambda d: d != 0),
        ),
        min_size=100,
        max_size=200,
    )
)
def test_share_rounds_half_away_from_zero_exactly(spark, pairs):
    from fractions import Fraction

    from pyspark.sql import functions as F

    from grantscope.functions import percent_share

    def expected(n, d):
        q = Fraction(100 * n, d) * 10
        rounded = (abs(q) + Fraction(1, 2)).__floor__()
        return float((rounded if q >= 0 else -rounded)) / 10

    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    got = [r["s"] for r in df.select(percent_share(F.col("n"), F.col("d")).alias("s")).collect()]
    assert got == [expected(n, d) for n, d in pairs]


def test_command_line_runs_a_job_by_name(spark, small, scratch):
    import os

    from grantscope.__main__ import main
    from grantscope.plans import breakdowns

    target = os.path.join(scratch, "cli-grants-by-country")
    assert main(["run", "grants_by_country", "--tables", small, "--output", target]) == 0
    back = spark.read.parquet(target)
    expected = breakdowns.grants_by_country(spark, small)
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


word = st.text(alphabet="abcdeÁÉáé xyz'", min_size=1, max_size=8)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(st.tuples(word, word), min_size=1, max_size=6, unique_by=lambda t: t[0].lower()),
    st.lists(st.tuples(st.booleans(), st.integers(0, 5), st.sampled_from(["same", "upper", "pad", "cut"])),
             min_size=5, max_size=30),
)
def test_resolution_rule_matches_plain_python(spark, records, picks):
    """Made-up registries and spellings: override by exact name, else alias ignoring case."""
    from grantscope.operators.enrich import attach_country_code
    from grantscope.sources.tables import Dimensions

    registry = []
    aliases = {}
    for i, (name, official) in enumerate(records):
        code = f"C{i:02d}"
        row = (code, f"{i:02d}", f"{900 + i}", name, official or name, None)
        keys = {x.lower() for x in row[:5] if x}
        if any(k in aliases and aliases[k] != code for k in keys):
            continue  # keep every alias on one code, as a valid registry does
        registry.append(row)
        for k in keys:
            aliases[k] = code
    overrides = [("corrected", registry[0][3], "OVR", "country")]
    names = []
    for use_override, index, how in picks:
        base = registry[index % len(registry)][3]
        text = {"same": base, "upper": base.upper(), "pad": f" {base}", "cut": base[:-1] or base}[how]
        names.append(registry[0][3] if use_override else text)
    reg = spark.createDataFrame(
        registry, "alpha_3 string, alpha_2 string, numeric_code string, name string, "
        "official_name string, common_name string"
    )
    ov = spark.createDataFrame(overrides, "profile string, countryname string, country_code string, kind string")
    meta = spark.createDataFrame([], "country_code string, region string, income_group string")
    dims = Dimensions(meta, reg, ov, 0, len(registry), len(overrides))
    df = spark.createDataFrame([(n,) for n in names], "countryname string")
    got = {r["countryname"]: r["country_code"] for r in attach_country_code(df, dims).collect()}
    for n in names:
        expected = "OVR" if n == overrides[0][1] else aliases.get(n.lower())
        assert got[n] == expected, n
