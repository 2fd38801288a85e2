"""Country-name resolution tables and the checks run on them.

The name map is built from the distinct kept names, so its size follows the
number of spellings, not the number of records; the registry and override
lists it joins against are bounded dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantscope.functions import alias_key, utc_date
from grantscope.operators.enrich import attach_country_code, keep_records
from grantscope.operators.lineage import sized_for_broadcast
from grantscope.sources.tables import PROFILES, Dimensions


def kept_names(records: DataFrame) -> DataFrame:
    """Distinct non-NULL country names of kept records, compared exactly."""
    return keep_records(records).select("countryname").distinct()


def country_name_map(records: DataFrame, dims: Dimensions, profiles=PROFILES) -> DataFrame:
    """(profile, countryname, country_code, source) for every kept or override name.

    Override names that no record uses are included, so collisions among the
    manual codes are visible too.
    """
    names = kept_names(records).select(
        F.explode(F.array(*[F.lit(p) for p in profiles])).alias("profile"), "countryname"
    )
    listed = dims.overrides.where(F.col("profile").isin(list(profiles))).select(
        "profile", "countryname"
    )
    every = names.unionByName(listed).distinct()
    coded = attach_country_code(every, dims, profile_col="profile")
    return coded.select(
        "profile", "countryname", "country_code", F.col("code_source").alias("source")
    )


def resolve_registry_names(names: DataFrame, dims: Dimensions) -> DataFrame:
    """Names that equal a registry code or name ignoring case, with that alpha_3."""
    return names.join(
        dims.aliases(), alias_key(F.col("countryname")) == F.col("_alias"), "inner"
    ).select("countryname", F.col("_alias_code").alias("alpha_3"))


def resolve_names_by_release(names: DataFrame, releases: DataFrame) -> DataFrame:
    """(release, countryname, alpha_3) for every release and name; NULL where no alias matches.

    `releases` holds (release, alpha_3, alias_text). Letter case is ignored, and
    the alphabetically first code wins.
    """
    codes = releases.groupBy("release", alias_key(F.col("alias_text")).alias("_alias")).agg(
        F.min("alpha_3").alias("alpha_3")
    )
    every = names.crossJoin(F.broadcast(releases.select("release").distinct()))
    every = every.withColumn("_alias", alias_key(F.col("countryname")))
    return every.join(codes, ["release", "_alias"], "left").select(
        "release", "countryname", "alpha_3"
    )


def unresolved_registry_names(names: DataFrame, dims: Dimensions) -> DataFrame:
    """Names that match no registry code or name, even ignoring case."""
    return names.join(
        dims.aliases(), alias_key(F.col("countryname")) == F.col("_alias"), "left_anti"
    )


def lookup_registry_record(names: DataFrame, dims: Dimensions) -> DataFrame:
    """Whole registry records whose short name equals a name exactly."""
    registry = dims.bounded(
        dims.registry.select(
            F.col("name").alias("_reg_name"),
            "alpha_2",
            "alpha_3",
            "numeric_code",
            "name",
            "official_name",
            "common_name",
        ),
        dims.registry_rows,
    )
    return names.join(registry, F.col("countryname") == F.col("_reg_name"), "inner").select(
        "countryname", "alpha_2", "alpha_3", "numeric_code", "name", "official_name", "common_name"
    )


def alias_conflicts(dims: Dimensions) -> DataFrame:
    """Case-folded aliases that would resolve to two or more different codes."""
    return (
        dims.alias_pairs()
        .groupBy("alias")
        .agg(F.count_distinct("alpha_3").alias("codes"))
        .where(F.col("codes") >= 2)
    )


def repeated_metadata_codes(dims: Dimensions) -> DataFrame:
    """Metadata codes held by two or more rows; empty when the income join is safe."""
    return (
        dims.metadata.where(F.col("country_code").isNotNull())
        .groupBy("country_code")
        .agg(F.count(F.lit(1)).alias("records"))
        .where(F.col("records") >= 2)
    )


def code_uniqueness(name_map: DataFrame) -> DataFrame:
    """Per profile: names, names with a code, distinct codes, codes shared by names."""
    per_code = (
        name_map.where(F.col("country_code").isNotNull())
        .groupBy("profile", "country_code")
        .agg(F.count(F.lit(1)).alias("names"))
    )
    code_stats = per_code.groupBy("profile").agg(
        F.count(F.lit(1)).alias("distinct_codes"),
        F.count_if(F.col("names") > 1).alias("shared_codes"),
    )
    name_stats = name_map.groupBy("profile").agg(
        F.count(F.lit(1)).alias("names"),
        F.count("country_code").alias("coded_names"),
    )
    return name_stats.join(code_stats, "profile", "left").select(
        "profile",
        "names",
        "coded_names",
        F.coalesce("distinct_codes", F.lit(0)).alias("distinct_codes"),
        F.coalesce("shared_codes", F.lit(0)).alias("shared_codes"),
    )


def shared_codes(name_map: DataFrame) -> DataFrame:
    """(profile, country_code, names) for codes that two or more names map to."""
    return (
        name_map.where(F.col("country_code").isNotNull())
        .groupBy("profile", "country_code")
        .agg(F.count(F.lit(1)).alias("names"))
        .where(F.col("names") >= 2)
    )


def group_overrides_on_economies(dims: Dimensions) -> DataFrame:
    """Group-name overrides whose code belongs to a single economy.

    An economy code is a registry alpha_3 or a metadata code with a region.
    """
    registry_codes = dims.registry.select(F.col("alpha_3").alias("_code")).distinct()
    economy_codes = (
        dims.metadata.where(F.col("region").isNotNull())
        .select(F.col("country_code").alias("_code"))
        .distinct()
    )
    groups = dims.overrides.where(F.col("kind") == F.lit("group"))
    in_registry = groups.join(
        dims.bounded(registry_codes, dims.registry_rows),
        F.col("country_code") == F.col("_code"),
        "left_semi",
    )
    in_metadata = groups.join(
        dims.bounded(economy_codes, dims.metadata_rows),
        F.col("country_code") == F.col("_code"),
        "left_semi",
    )
    tagged = in_registry.select("*", F.lit("registry").alias("economy_source")).unionByName(
        in_metadata.select("*", F.lit("metadata").alias("economy_source"))
    )
    # A code in both lists is reported once, as a registry code.
    return (
        tagged.groupBy("profile", "countryname", "country_code")
        .agg(F.max("economy_source").alias("economy_source"))
        .select("profile", "countryname", "country_code", "economy_source")
    )


def codes_by_release(enriched: DataFrame, releases: DataFrame) -> DataFrame:
    """Add `release` and `code_then`: the code of each record under the registry of its export year.

    `enriched` holds exported_at, country_code and code_source. The release in force in a year is the last
    one up to it: years and releases are put on one line, along which the latest release is carried
    on. Overrides do not depend on releases.
    """
    known = releases.select(F.split_part("release", F.lit("."), F.lit(1)).cast("int").alias("_year"), "release")
    years = enriched.select(F.year(utc_date("exported_at")).alias("_year")).distinct()
    line = known.distinct().unionByName(years.where("_year IS NOT NULL"), allowMissingColumns=True)
    in_force = (
        line.select("_year", F.max("release").over(Window.partitionBy(F.lit(0)).orderBy("_year")).alias("release"))
        .distinct()
    )
    aliases = releases.groupBy(
        F.col("release").alias("_release"), alias_key("alias_text").alias("_alias")
    ).agg(F.min("alpha_3").alias("_release_code"))
    dated = enriched.withColumn("_year", F.year(utc_date("exported_at"))).join(
        sized_for_broadcast(in_force), "_year", "left"
    )
    same = (F.col("release") == F.col("_release")) & (alias_key("countryname") == F.col("_alias"))
    override = F.when(F.col("code_source") == "override", F.col("country_code"))
    return dated.join(sized_for_broadcast(aliases), same, "left").select(
        *[enriched[c] for c in enriched.columns],
        "release",
        F.coalesce(override, "_release_code").alias("code_then"),
    )
