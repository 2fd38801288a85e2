"""The learned income-group model, measured by accuracy on held-out classified records."""

from __future__ import annotations

from pyspark.sql import functions as F

from grantscope.operators import learn
from grantscope.plans import learned
from grantscope.plans.enrichment import enriched_rows


def test_held_out_accuracy_beats_majority_class(spark, medium):
    rows = enriched_rows(spark, medium).where(F.col("income_group").isNotNull())
    # Hold out whole spellings, so the model must generalise to names it never saw.
    bucket = F.abs(F.xxhash64("countryname")) % 5
    train, test = rows.where(bucket != 0), rows.where(bucket == 0)
    model = learn.fit_income_model(train)
    scored = learn.predict_income(model, test.select(*test.columns))
    n = scored.count()
    correct = scored.where(F.col("predicted_income_group") == F.col("income_group")).count()
    majority = test.groupBy("income_group").count().agg(F.max("count")).first()[0]
    assert n > 0 and correct / n > majority / n + 0.05


def test_predictions_cover_every_unclassified_record(spark, medium):
    predicted = learned.predict_income_group_learned(spark, medium)
    unclassified = enriched_rows(spark, medium).where(F.col("income_group").isNull()).count()
    assert predicted.count() == unclassified
    assert predicted.where(F.col("predicted_income_group").isNull()).count() == 0
    probs = predicted.agg(F.min("probability"), F.max("probability")).first()
    assert 0.0 <= probs[0] <= probs[1] <= 1.0
