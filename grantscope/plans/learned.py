"""A learned classifier for records that the lookups leave without an income group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.operators import learn
from grantscope.plans.enrichment import enriched_rows
from grantscope.sources.schemas import ENRICHED_FIELDS


def predict_income_group_learned(spark: SparkSession, folder: str) -> DataFrame:
    """Unclassified enriched records with an income group predicted by a learned model.

    The model is fitted on every classified record; see `operators.learn`.
    """
    rows = enriched_rows(spark, folder)
    carried = list(dict.fromkeys([*ENRICHED_FIELDS, *learn.CATEGORICAL]))
    classified = rows.where(F.col("income_group").isNotNull()).select(*carried)
    model = learn.fit_income_model(classified)
    unclassified = rows.where(F.col("income_group").isNull()).select(*carried)
    return learn.predict_income(model, unclassified).select(
        *ENRICHED_FIELDS, "predicted_income_group", "probability"
    )
