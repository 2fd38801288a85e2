"""How many projects each export year held, gained and lost, from small stored summaries.

One summary per export month holds a sketch of the project ids and one of the grant amounts. Both have a
bounded size and can be merged, so any span of months is answered without reading records again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantscope.functions import parse_amount, utc_date
from grantscope.operators.enrich import keep_records
from grantscope.plans.history import bounded_manifest
from grantscope.plans.jobs import fresh_target
from grantscope.sources.tables import read_projects

#: Base 2 logarithm of the ids that a sketch keeps: counts are off by 0.8% in the standard deviation.
ID_SKETCH_SIZE = 14
#: Accuracy of the amount sketches: ranks are off by less than 0.5%.
AMOUNT_SKETCH_SIZE = 800


def store_month_summaries(
    records: DataFrame, manifest: DataFrame, target: str, months: list[int] | None = None
) -> None:
    """Write the summary of each export month (as 202003) to its own partition of `target`.

    After a late file, pass its month in `months`: only records of that month's files are read, and only
    its partition is replaced. Running it again changes nothing. Records of files that `manifest` does not
    list, or without a project id, do not count.
    """
    day = utc_date("exported_at")
    files = manifest.select("file_id", (F.year(day) * 100 + F.month(day)).alias("month"))
    if months is not None:
        files = files.where(F.col("month").isin(months))
    (
        keep_records(records)
        .where(F.col("pid").isNotNull())
        .select("file_id", "pid", parse_amount("grantamt").alias("amount"))
        .join(files, "file_id")
        .groupBy("month")
        .agg(
            # Hashed first, since the sketch would leave out an empty id.
            F.theta_sketch_agg(F.xxhash64("pid"), ID_SKETCH_SIZE).alias("ids"),
            F.kll_sketch_agg_bigint("amount", AMOUNT_SKETCH_SIZE).alias("amounts"),
        )
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(target)
    )


def _only_in(ids: str, others: str) -> Column:
    """Estimated number of ids in one sketch but not in the other; a missing sketch holds none."""
    alone = F.theta_sketch_estimate(ids)
    rest = F.theta_sketch_estimate(F.theta_difference(ids, others))
    return F.coalesce(F.when(F.col(others).isNull(), alone).otherwise(rest), F.lit(0))


def yearly_turnover(summaries: DataFrame) -> DataFrame:
    """Projects, new and gone projects and the median grant of each export year, from month summaries.

    Years without records between others are listed with no projects.
    """
    dated = summaries.withColumn("year", F.floor(F.col("month") / 100).cast("int"))
    years = dated.groupBy("year").agg(
        F.theta_union_agg("ids", ID_SKETCH_SIZE).alias("ids"),
        F.kll_merge_agg_bigint("amounts", AMOUNT_SKETCH_SIZE).alias("amounts"),
    )
    span = dated.agg(F.min("year").alias("first"), F.max("year").alias("last"))
    every_year = span.select(F.explode(F.sequence("first", "last")).alias("year"))
    # One row per year, so a single window over all of them is small.
    compared = every_year.join(years, "year", "left").withColumn("before", F.lag("ids").over(Window.orderBy("year")))
    median = F.when(F.kll_sketch_get_n_bigint("amounts") > 0, F.kll_sketch_get_quantile_bigint("amounts", F.lit(0.5)))
    return compared.select(
        "year",
        F.coalesce(F.theta_sketch_estimate("ids"), F.lit(0)).cast("long").alias("approx_projects"),
        _only_in("ids", "before").cast("long").alias("approx_new"),
        _only_in("before", "ids").cast("long").alias("approx_gone"),
        median.alias("median_grant"),
    )


def approx_project_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise every export month, then report each year from the stored summaries alone."""
    target = fresh_target(spark, "month-summaries")
    store_month_summaries(read_projects(spark, folder), bounded_manifest(spark, folder), target)
    return yearly_turnover(spark.read.schema("ids binary, amounts binary, month int").parquet(target))
