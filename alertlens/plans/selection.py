"""Jobs that choose the classifier's settings, calibrate it, and say which
labels to correct and which alerts to label next."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlens.functions.labels import class_name
from alertlens.operators import model as M
from alertlens.operators.cleaning import clean_alerts
from alertlens.operators.selection import calibrated, calibration_error, cross_scored, likeliest
from alertlens.plans.model import cleaned_model
from alertlens.plans.training import cleaned_training_rows
from alertlens.plans.wire import alerts
from alertlens.session import shared_folder
from alertlens.sinks.interim import stored


def _in_folds(spark: SparkSession, folder: str, folds: int) -> DataFrame:
    """The cleaned training rows, each in one fold by its number in the export
    (by a hash of it where it isn't a number)."""
    number = F.coalesce(F.col("Columnid").try_cast("bigint"), F.crc32("Columnid"))
    return stored(cleaned_training_rows(spark, folder).select(
        "Columnid", "body", "label", F.pmod(number, F.lit(folds)).cast("int").alias("fold")), "training-folds")


def tune_classifier(spark: SparkSession, folder: str, penalties: tuple[float, ...] = (0.0, 0.001, 0.01, 0.1), folds: int = 3,
                    model_path: str | None = None, overwrite: bool = False) -> DataFrame:
    """Choose the penalty on squared weights by cross-validation, then fit it on
    all rows and save that model. One row per penalty: rows predicted, how many
    of them correctly, and whether it was chosen (the smaller one of equals)."""
    rows, penalties = _in_folds(spark, folder, folds), sorted(penalties)
    judged = cross_scored(rows, "body", penalties, folds)
    right = [F.count_if(likeliest(F.col("scores")[i]) == F.col("label")) for i in range(len(penalties))]
    n, *correct = judged.agg(F.count("*"), *right).first()
    best = correct.index(max(correct))
    M.save(M.fit(rows, "body", penalty=penalties[best]), model_path or shared_folder(spark, "models", "tuned", fresh=True), overwrite)
    return spark.createDataFrame([(p, n, c, c / n, i == best) for i, (p, c) in enumerate(zip(penalties, correct))],
                                 "reg_param double, n bigint, correct bigint, accuracy double, chosen boolean")


def find_label_errors(spark: SparkSession, folder: str, folds: int = 3) -> DataFrame:
    """Training rows whose label differs from the likeliest class under a model
    that never saw them, for a person to check."""
    judged = cross_scored(_in_folds(spark, folder, folds), "body", [0.0], folds)
    p = F.col("scores")[0]
    return judged.select("Columnid", "body", F.col("label").cast("int").alias("label"), likeliest(p).alias("predicted"),
                         F.get(p, F.col("label").cast("int")).alias("p_label")).filter("predicted <> label")


def calibrate_classifier(spark: SparkSession, folder: str, model_path: str | None = None, overwrite: bool = False) -> DataFrame:
    """Make 0.8 mean right in eight of ten cases: fit on three fifths of the
    rows, calibrate on one, save that model, and report each class's
    calibration error before and after on the last fifth."""
    rows = _in_folds(spark, folder, 5)
    plain = M.fit(rows.filter("fold > 1"), "body")
    path = M.save(calibrated(plain, rows.filter("fold = 1")), model_path or shared_folder(spark, "models", "calibrated", fresh=True), overwrite)
    before, after = (calibration_error(M.score(m, rows.filter("fold = 0"))) for m in (plain, M.load(path)))
    return before.withColumnRenamed("error", "error_before").join(after.select("label", F.col("error").alias("error_after")), "label") \
        .select(class_name(F.col("label")).alias("class_name"), "n", "n_class", "error_before", "error_after")


def _wording(body: Column) -> Column:
    """A body without case and with every number alike."""
    return F.regexp_replace(F.lower(body), "[0-9]+", "0")


def next_alerts_to_label(spark: SparkSession, folder: str, most: int = 200, model: PipelineModel | None = None) -> DataFrame:
    """The wordings new to the training set about which the classifier is least
    sure, each shown by its alert with the smallest id. Only those are scored."""
    known = cleaned_training_rows(spark, folder).select(_wording(F.col("body")).alias("wording"))
    bodies = clean_alerts(alerts(spark, folder, keep=["text"])).select("id", "body", _wording(F.col("body")).alias("wording"))
    new = bodies.groupBy("wording").agg(F.min(F.struct("id", "body")).alias("alert"), F.count("*").alias("n_alerts")) \
        .join(known, "wording", "left_anti").select("wording", "alert.*", "n_alerts")
    p = F.sort_array("probability", asc=False)
    return M.score(model or cleaned_model(spark, folder), new).select("wording", "id", "body", "n_alerts", (p[0] - p[1]).alias("margin")) \
        .orderBy("margin", "wording").limit(most)
