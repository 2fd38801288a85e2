"""A learned income-group classifier for records the lookups leave unclassified.

Features are what a record carries besides its code: hashed character
trigrams of the country spelling (so variants and misspellings of a known
name land near it), the lender region, lending instrument and financing
type. A multinomial logistic regression is fitted with Spark MLlib, whose
gradient steps are aggregated across executors, on every classified record.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    OneHotEncoder,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.operators.lineage import checkpointed

CATEGORICAL = ["regionname", "lendinginstr", "projectfinancialtype"]
TRIGRAM_FEATURES = 1 << 14


def name_trigrams(c: Column) -> Column:
    """Character trigrams of a lower-cased, space-padded name."""
    padded = F.concat(F.lit("  "), F.lower(F.coalesce(c, F.lit(""))), F.lit("  "))
    return F.transform(
        F.sequence(F.lit(1), F.length(padded) - 2), lambda i: F.substring(padded, i, 3)
    )


def prepare(rows: DataFrame) -> DataFrame:
    """Add the model's raw inputs; categorical NULLs become their own value."""
    return rows.withColumns(
        {"_trigrams": name_trigrams(F.col("countryname"))}
        | {f"_{c}": F.coalesce(F.col(c), F.lit("(none)")) for c in CATEGORICAL}
    )


def income_pipeline(max_iter: int = 12, reg: float = 1e-3) -> Pipeline:
    # One indexer for all categorical inputs: a single pass over the rows.
    indexers = [
        StringIndexer(
            inputCols=[f"_{c}" for c in CATEGORICAL],
            outputCols=[f"_{c}_ix" for c in CATEGORICAL],
            handleInvalid="keep",
        )
    ]
    encoder = OneHotEncoder(
        inputCols=[f"_{c}_ix" for c in CATEGORICAL],
        outputCols=[f"_{c}_vec" for c in CATEGORICAL],
        handleInvalid="keep",
    )
    trigrams = HashingTF(inputCol="_trigrams", outputCol="_tri_vec", numFeatures=TRIGRAM_FEATURES)
    features = VectorAssembler(
        inputCols=["_tri_vec", *[f"_{c}_vec" for c in CATEGORICAL]], outputCol="_features"
    )
    label = StringIndexer(inputCol="income_group", outputCol="_label")
    model = LogisticRegression(
        featuresCol="_features",
        labelCol="_label",
        weightCol="_records",
        predictionCol="_prediction",
        probabilityCol="_probability",
        family="multinomial",
        maxIter=max_iter,
        regParam=reg,
    )
    return Pipeline(stages=[*indexers, encoder, trigrams, features, label, model])


def fit_income_model(classified: DataFrame, **kwargs) -> PipelineModel:
    """Fit on rows with a known `income_group`.

    Records with the same inputs and group are fitted once, weighted by their
    number. Spellings and categories repeat a lot, so what the optimizer reads
    in every step grows far more slowly than the records.
    """
    distinct = classified.groupBy("countryname", *CATEGORICAL, "income_group").agg(
        F.count(F.lit(1)).cast("double").alias("_records")
    )
    return income_pipeline(**kwargs).fit(prepare(checkpointed(distinct)))


def predict_income(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows plus `predicted_income_group` and its `probability`."""
    labels = model.stages[-2].labels
    scored = model.transform(prepare(rows))
    named = IndexToString(
        inputCol="_prediction", outputCol="predicted_income_group", labels=labels
    ).transform(scored)
    probability = F.array_max(vector_to_array(F.col("_probability")))
    return named.select(*rows.columns, "predicted_income_group", probability.alias("probability"))
