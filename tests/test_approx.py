"""Sketches against exact counts, clusters against a union-find, suggestions against brute force."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from grantscope.operators import fuzzy
from grantscope.operators.enrich import keep_records
from grantscope.plans import approx, enrichment, resolution
from grantscope.sources.tables import read_projects


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_distinct_estimates_within_five_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = {
        r["regionname"]: r
        for r in keep_records(read_projects(spark, folder))
        .groupBy("regionname")
        .agg(F.count_distinct("countryname").alias("n"), F.count_distinct("pid").alias("p"))
        .collect()
    }
    got = approx.approx_distinct_names_by_region(spark, folder).collect()
    assert {r["regionname"] for r in got} == set(exact)
    for r in got:
        e = exact[r["regionname"]]
        assert abs(r["approx_names"] - e["n"]) <= 0.05 * e["n"]
        assert abs(r["approx_pids"] - e["p"]) <= 0.05 * e["p"]


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_quantiles_hold_rank_bound(spark, request, which):
    folder = request.getfixturevalue(which)
    values = {}
    for r in (
        enrichment.enrich_projects(spark, folder)
        .where(F.col("income_group").isNotNull() & F.col("grantamt").isNotNull())
        .select("income_group", "grantamt")
        .collect()
    ):
        values.setdefault(r["income_group"], []).append(r["grantamt"])
    got = approx.approx_grant_quantiles_by_income(spark, folder).collect()
    assert {r["income_group"] for r in got} == set(values)
    for r in got:
        vals = sorted(values[r["income_group"]])
        n = len(vals)
        assert r["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_heavy_names(spark, request, which):
    folder = request.getfixturevalue(which)
    kept = keep_records(read_projects(spark, folder))
    n = kept.count()
    exact = {r["countryname"]: r["c"] for r in kept.groupBy("countryname").agg(F.count("*").alias("c")).collect()}
    got = {r["countryname"]: r["approx_records"] for r in approx.approx_heavy_country_names(spark, folder).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.009 * n and abs(v - exact[k]) <= 0.001 * n for k, v in got.items())


def _union_find_components(name_map_rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    holders = {}
    for r in name_map_rows:
        parent.setdefault(r["countryname"], r["countryname"])
        if r["country_code"] is not None:
            holders.setdefault((r["profile"], r["country_code"]), []).append(r["countryname"])
    for names in holders.values():
        for other in names[1:]:
            a, b = find(names[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for name in parent:
        groups.setdefault(find(name), []).append(name)
    out = {}
    for members in groups.values():
        smallest = min(members)
        for m in members:
            out[m] = (smallest, len(members))
    return out


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_components_match_union_find(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = _union_find_components(resolution.country_name_map(spark, folder).collect())
    got = {
        r["countryname"]: (r["component"], r["size"])
        for r in resolution.name_code_components(spark, folder).collect()
    }
    assert got == expected


def _levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_nearest_within_matches_brute_force(spark):
    # Made-up spellings, including accents, short strings and an empty one.
    queries = ["norvania", "norvaina", "solmrk", "xx", "", "zélora", "zelora", "far away name"]
    cands = [("norvania", "NOR"), ("solmark", "SOL"), ("zélora", "ZEL"), ("xy", "XYZ"), ("xz", "XZA"), ("a", "AAA")]
    q = spark.createDataFrame([(x,) for x in queries], "query string")
    c = spark.createDataFrame(cands, "text string, label string")
    got = {r["query"]: (r["label"], r["distance"]) for r in fuzzy.nearest_within(q, c, 3).collect()}
    for x in queries:
        scored = sorted((_levenshtein(x, t), lab) for t, lab in cands)
        d, lab = scored[0]
        assert got[x] == ((lab, d) if d <= 3 else (None, None)), x


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_suggestions_match_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    from grantscope.sources.tables import load_dimensions

    registry = load_dimensions(spark, folder).registry.collect()
    cands = []
    for r in registry:
        for t in (r["name"], r["official_name"], r["common_name"]):
            if t is not None:
                cands.append((t.lower(), r["alpha_3"]))
    got = {r["countryname"]: (r["suggested_code"], r["distance"])
           for r in resolution.suggest_codes_for_unresolved(spark, folder).collect()}
    for name, value in got.items():
        q = name.lower().strip(" ")
        d, lab = min((_levenshtein(q, t), lab) for t, lab in cands)
        assert value == ((lab, d) if d <= 3 else (None, None)), name
