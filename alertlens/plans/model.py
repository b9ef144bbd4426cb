"""Jobs that fit, evaluate, persist and apply the incident classifier."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlens.functions.labels import CLASS_NAMES, class_name
from alertlens.operators import model as M
from alertlens.operators.cleaning import clean_alerts
from alertlens.plans.training import cleaned_training_rows, usable_rows
from alertlens.plans.wire import alerts
from alertlens.session import shared_folder
from alertlens.sources.tables import read_table
from alertlens.sources.training import read_training_csv

log = logging.getLogger(__name__)


def incident_model(spark: SparkSession, folder: str) -> PipelineModel:
    """The classifier fitted on every usable labelled row, raw Tweet text."""
    return M.fit(usable_rows(spark, folder), "Tweet")


def cleaned_model(spark: SparkSession, folder: str) -> PipelineModel:
    """The classifier fitted on the cleaned training set."""
    return M.fit(cleaned_training_rows(spark, folder), "body")


def _holdout_split(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    rows = cleaned_training_rows(spark, folder)
    is_test = F.coalesce(F.col("Columnid").try_cast("bigint") % 5 == 0, F.lit(False))
    return rows.filter(~is_test), rows.filter(is_test)


def holdout_model(spark: SparkSession, folder: str) -> PipelineModel:
    """The classifier fitted on the cleaned rows kept for training."""
    return M.fit(_holdout_split(spark, folder)[0], "body")


def _predictions(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    return (M.score(model, rows)
            .select(*keep, F.col("label").cast("int").alias("label"),
                    F.col("prediction").cast("int").alias("prediction")))


def train_incident_model(spark: SparkSession, folder: str, model_path: str | None = None,
                         overwrite: bool = False) -> DataFrame:
    """Fit on the usable rows, save the model, log its training accuracy, and
    predict the training rows."""
    model = incident_model(spark, folder)
    log.info("training accuracy: %.4f", model.stages[-1].summary.accuracy)
    M.save(model, model_path or shared_folder(spark, "models", "incident", fresh=True), overwrite)
    return _predictions(model, usable_rows(spark, folder), ["Columnid"])


def train_from_export(spark: SparkSession, path: str, model_path: str | None = None,
                      overwrite: bool = False) -> DataFrame:
    """Fit on the exported CSV files in ``path`` and save the model; one row
    tells how many rows were read, left out and used, and how many of those
    the saved model predicts as labelled."""
    rows = read_training_csv(spark, path)
    model = M.fit(M.usable_training_rows(rows), "Tweet")
    saved = M.load(M.save(model, model_path or shared_folder(spark, "models", "incident", fresh=True), overwrite))
    good_label = F.coalesce(F.col("sentiment").between(0, len(CLASS_NAMES) - 1), F.lit(False))
    checked = rows.select("sentiment", F.col("Tweet").isNotNull().alias("has_text"), good_label.alias("good_label"),
                          F.coalesce("Tweet", F.lit("")).alias("Tweet"))
    used = F.col("has_text") & F.col("good_label")
    counts = M.score(saved, checked).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~F.col("has_text")).alias("n_no_text"),
        F.count_if(F.col("has_text") & ~F.col("good_label")).alias("n_bad_label"),
        F.count_if(used).alias("n_used"),
        F.count_if(used & (F.col("prediction") == F.col("sentiment"))).alias("correct"))
    return counts.withColumn("accuracy", F.try_divide("correct", "n_used"))


def _accuracy(predictions: DataFrame) -> DataFrame:
    agg = predictions.agg(F.count(F.lit(1)).alias("n"),
                          F.count_if(F.col("prediction") == F.col("label")).alias("correct"))
    return agg.withColumn("accuracy", F.col("correct") / F.col("n"))


def model_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Training accuracy, computed from predictions (so it survives a reload)."""
    return _accuracy(_predictions(incident_model(spark, folder), usable_rows(spark, folder), ["Columnid"]))


def holdout_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions of the held-out model on the held-out rows."""
    _, test = _holdout_split(spark, folder)
    return _predictions(holdout_model(spark, folder), test, ["Columnid"])


def holdout_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Training and test row counts and accuracy on the held-out rows."""
    train, _ = _holdout_split(spark, folder)
    n_train = train.count()
    return (_accuracy(holdout_predictions(spark, folder))
            .select(F.lit(n_train).cast("bigint").alias("n_train"),
                    F.col("n").alias("n_test"), "correct", "accuracy"))


def _classes(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(i, n) for i, n in enumerate(CLASS_NAMES)], "label int, class_name string")


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out rows per (label, prediction), all 16 pairs present."""
    k = len(CLASS_NAMES)
    grid = spark.createDataFrame([(a, b) for a in range(k) for b in range(k)], "label int, prediction int")
    counts = holdout_predictions(spark, folder).groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    return (grid.join(counts, ["label", "prediction"], "left")
            .select("label", "prediction", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def class_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class precision, recall and F1 on the held-out rows."""
    pred = holdout_predictions(spark, folder)
    support = pred.groupBy("label").agg(F.count(F.lit(1)).alias("support"),
                                        F.count_if(F.col("prediction") == F.col("label")).alias("tp"))
    predicted = pred.groupBy(F.col("prediction").alias("label")).agg(F.count(F.lit(1)).alias("n_pred"))
    df = (_classes(spark).join(support, "label", "left").join(predicted, "label", "left")
          .na.fill(0, ["support", "tp", "n_pred"]))
    precision = F.when(F.col("n_pred") > 0, F.col("tp") / F.col("n_pred")).otherwise(0.0)
    recall = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(0.0)
    df = df.withColumns({"precision": precision, "recall": recall})
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    return df.select("label", "class_name", F.col("support").cast("bigint").alias("support"),
                     F.col("tp").cast("bigint").alias("tp"), "precision", "recall", f1.alias("f1"))


# Languages of the documents benchmark, by label index.
BENCHMARK_LANGUAGES = ["de", "en", "es", "fr"]


def model_quality_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The same five stages predicting a document's language on held-out documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    label = F.array_position(F.array(*[F.lit(x) for x in BENCHMARK_LANGUAGES]), F.col("lang")) - 1
    docs = (docs.filter(F.col("lang").isin(BENCHMARK_LANGUAGES) & F.col("text").isNotNull())
            .withColumn("label", label.cast("double")))
    is_test = F.col("doc_id") % 5 == 0
    train, test = docs.filter(~is_test), docs.filter(is_test)
    model = M.fit(train, "text")
    n_train = train.count()
    return (_accuracy(_predictions(model, test, ["doc_id"]))
            .select(F.lit(n_train).cast("bigint").alias("n_train"), F.col("n").alias("n_test"),
                    "correct", "accuracy"))


def classify(spark: SparkSession, folder: str, model: PipelineModel | None = None) -> DataFrame:
    """Cleaned alert bodies scored by ``model``, or by one fitted on the cleaned training set."""
    bodies = clean_alerts(alerts(spark, folder, keep=["text"])).select("id", "body")
    scored = M.score(model or cleaned_model(spark, folder), bodies)
    return scored.select("id", *M.PROBABILITY_COLUMNS,
                         F.col("prediction").cast("int").alias("prediction"),
                         class_name(F.col("prediction")).alias("class_name"))


def model_save(spark: SparkSession, folder: str, model_path: str | None = None,
               overwrite: bool = False) -> DataFrame:
    """Save the fitted classifier and list the stages read back from the saved folder."""
    path = M.save(incident_model(spark, folder),
                  model_path or shared_folder(spark, "models", "incident", fresh=True), overwrite)
    meta = spark.read.json(f"{path}/stages/*/metadata")
    return meta.select(F.lit(path).alias("path"), F.col("class").alias("stage_class"),
                       F.col("uid").alias("stage_uid"), F.col("sparkVersion").alias("spark_version"))


def model_load(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Score the usable rows with the in-memory model and with its saved and
    reloaded copy (loaded once for the query)."""
    model = incident_model(spark, folder)
    path = M.save(model, model_path or shared_folder(spark, "models", "incident", fresh=True))
    reloaded = M.load(path)
    # score each row with both models in one lineage: no join, no row ids
    before = M.score(model, usable_rows(spark, folder)).select(
        "Columnid", "Tweet",
        F.col("prediction").cast("int").alias("prediction_before"),
        F.array_max("probability").alias("p_before"))
    after = M.score(reloaded, before)
    return after.select("Columnid", "prediction_before",
                        F.col("prediction").cast("int").alias("prediction_after"),
                        "p_before", F.array_max("probability").alias("p_after"))


def logistic_fit(spark: SparkSession, folder: str) -> DataFrame:
    """The fitted regression per class: intercept, non-zero and total
    coefficient weight, plus iterations run and the final training loss."""
    lr = incident_model(spark, folder).stages[-1]
    coef = lr.coefficientMatrix.toArray()
    summary = lr.summary
    history = summary.objectiveHistory
    rows = [(i, CLASS_NAMES[i], float(lr.interceptVector[i]), int((coef[i] != 0).sum()),
             float((coef[i] ** 2).sum() ** 0.5), int(summary.totalIterations), float(history[-1]))
            for i in range(coef.shape[0])]
    return spark.createDataFrame(rows, "label int, class_name string, intercept double, "
                                       "n_nonzero int, l2_norm double, iterations int, final_loss double")
