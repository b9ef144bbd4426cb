"""Judging and calibrating the classifier on rows that it was not fitted on."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlens.operators.model import PROBABILITY_COLUMNS, incident_pipeline


def cross_scored(rows: DataFrame, text_col: str, penalties: list[float], folds: int) -> DataFrame:
    """``rows`` (with ``label`` and ``fold``) plus ``scores``: the class
    probabilities under each penalty, by models fitted on the other folds only.

    Term weights belong to the fit, so each fold has its own; the penalties
    share them and the prepared rows."""
    *prepare, regression = incident_pipeline(text_col).getStages()
    judged = []
    for fold in range(folds):
        train = rows.filter(F.col("fold") != fold)
        features = Pipeline(stages=prepare).fit(train)
        vectors = features.transform(train).select("vector", "label").persist()
        scored = features.transform(rows.filter(F.col("fold") == fold))
        for i, penalty in enumerate(penalties):
            one = regression.copy({regression.regParam: penalty, regression.probabilityCol: f"_p{i}",
                                   regression.rawPredictionCol: f"_raw{i}", regression.predictionCol: f"_class{i}"})
            scored = one.fit(vectors).transform(scored)
        vectors.unpersist()
        judged.append(scored.select(*rows.columns, F.array(
            *[vector_to_array(f"_p{i}") for i in range(len(penalties))]).alias("scores")))
    return reduce(DataFrame.unionByName, judged)


def likeliest(probabilities) -> F.Column:
    """The index of the largest probability, the first of equal ones."""
    return (F.array_position(probabilities, F.array_max(probabilities)) - 1).cast("int")


def calibrated(model: PipelineModel, rows: DataFrame) -> PipelineModel:
    """``model`` with its probabilities replaced by calibrated ones.

    For each class, isotonic regression on ``rows`` (with ``label``) finds the
    non-decreasing function of the class's probability that is closest to 1 for
    rows of the class and 0 for others. The four values are divided by their
    sum, or are equal if all are 0. The result is scored, saved and loaded like
    any other model."""
    *prepare, regression = model.stages
    regression = regression.copy({regression.probabilityCol: "raw_probability", regression.predictionCol: "raw_prediction"})
    stages = [*prepare, regression]
    judged = PipelineModel(stages).transform(rows).select("raw_probability", "label").persist()
    for i, name in enumerate(PROBABILITY_COLUMNS):
        curve = IsotonicRegression(featuresCol="raw_probability", featureIndex=i, labelCol="of_class", predictionCol=f"calibrated_{name}")
        stages.append(curve.fit(judged.withColumn("of_class", (F.col("label") == i).cast("double"))))
    judged.unpersist()
    values = [f"calibrated_{p}" for p in PROBABILITY_COLUMNS]
    total, shares = " + ".join(values), [f"share_{p}" for p in PROBABILITY_COLUMNS]
    parts = ", ".join(f"if({total} > 0, {v} / ({total}), {1 / len(values)}D) AS {s}" for v, s in zip(values, shares))
    largest = f"CAST(array_position(array({', '.join(shares)}), greatest({', '.join(shares)})) - 1 AS DOUBLE)"
    stages += [SQLTransformer(statement=f"SELECT *, {parts} FROM __THIS__"),
               SQLTransformer(statement=f"SELECT *, {largest} AS prediction FROM __THIS__"),
               VectorAssembler(inputCols=shares, outputCol="probability")]
    return PipelineModel(stages)


def calibration_error(scored: DataFrame, ranges: int = 10) -> DataFrame:
    """Per class (``label``): rows, rows of the class, and how far its
    ``probability`` is from the truth. Rows are sorted into equal ranges of the
    probability; the error is the sum over ranges of the difference between
    expected and actual rows of the class, divided by all rows."""
    each = scored.select(F.col("label").alias("truth"), F.posexplode("probability").alias("label", "p"))
    sums = each.groupBy("label", F.least(F.floor(F.col("p") * ranges), F.lit(ranges - 1)).alias("range")).agg(
        F.count("*").alias("n"), F.count_if(F.col("truth") == F.col("label")).alias("n_class"), F.sum("p").alias("expected"))
    return sums.groupBy("label").agg(F.sum("n").alias("n"), F.sum("n_class").alias("n_class"), (
        F.sum(F.abs(F.col("expected") - F.col("n_class"))) / F.sum("n")).alias("error"))
