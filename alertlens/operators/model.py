"""The five-stage incident classifier: fit, score, save and load.

Tokenizer -> StopWordsRemover -> HashingTF(65,536) -> IDF(minDocFreq=1) ->
multinomial LogisticRegression (intercept, standardisation, by default no
regularisation, at most 10 iterations, tolerance 1e-6). Fitting and scoring
run on the executors; scoring fuses into one projection of the plan, so a
streaming query applies the same fitted model batch after batch.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlens.functions.labels import CLASS_NAMES
from alertlens.operators.features import hashing_tf, stop_words_remover, tokenizer

PROBABILITY_COLUMNS = ["p_fires", "p_robbery", "p_accident", "p_crime"]

# Working columns of a calibrated model: the regression's own output and each class's calibrated value.
CALIBRATION_COLUMNS = ["raw_probability", "raw_prediction", *[f"calibrated_{p}" for p in PROBABILITY_COLUMNS],
                       *[f"share_{p}" for p in PROBABILITY_COLUMNS]]

# Columns of a scored alert: the alert, its split and location, the class
# probabilities and the predicted class index.
SCORED_COLUMNS = ["id", "created_at", "text", "location", "Tweet", "lat", "lng", "geocoded",
                  *PROBABILITY_COLUMNS, "prediction"]


def incident_pipeline(text_col: str = "Tweet", label_col: str = "label",
                      max_iter: int = 10, penalty: float = 0.0) -> Pipeline:
    """The stages to fit; ``penalty`` weighs the squared coefficients."""
    lr = LogisticRegression(featuresCol="vector", labelCol=label_col, maxIter=max_iter,
                            regParam=penalty, elasticNetParam=0.0, tol=1e-6,
                            fitIntercept=True, standardization=True, family="multinomial")
    return Pipeline(stages=[
        tokenizer(text_col),
        stop_words_remover(),
        hashing_tf(),
        IDF(inputCol="tf", outputCol="vector", minDocFreq=1),
        lr,
    ])


def usable_training_rows(labelled: DataFrame, text_col: str = "Tweet",
                         label_col: str = "sentiment") -> DataFrame:
    """Rows that can train: non-null text, label 0 to 3; adds a double ``label``."""
    label = F.col(label_col)
    return (labelled.filter(F.col(text_col).isNotNull() & label.between(0, len(CLASS_NAMES) - 1))
            .withColumn("label", label.cast("double")))


def fit(rows: DataFrame, text_col: str = "Tweet", label_col: str = "label", penalty: float = 0.0) -> PipelineModel:
    """Fit the pipeline; the rows are kept at hand for its several passes."""
    rows = rows.select(text_col, label_col).persist()
    try:
        return incident_pipeline(text_col, label_col, penalty=penalty).fit(rows)
    finally:
        rows.unpersist()


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``probability`` (array of four doubles), the four class
    probabilities and ``prediction`` (double), dropping working columns."""
    working = ["tokens", "filtered_words", "tf", "vector", "rawPrediction", *CALIBRATION_COLUMNS]
    out = model.transform(df).withColumn("probability", vector_to_array("probability"))
    out = out.withColumns({name: F.col("probability")[i] for i, name in enumerate(PROBABILITY_COLUMNS)})
    return out.drop(*working)


# A saved pipeline is complete once its metadata folder is committed.
_SAVED_MARKER = "metadata/_SUCCESS"


def save(model: PipelineModel, root: str, overwrite: bool = False) -> str:
    """Persist the fitted pipeline as a new version under ``root``.

    When ``root`` already holds a saved model, saving again fails unless
    ``overwrite`` is asked for; then the new version supersedes the old one
    for ``load``. Nothing is deleted, so a failed save leaves the previous
    model loadable. Returns the version folder.
    """
    from pyspark.sql import SparkSession
    from alertlens.sinks import versioned
    spark = SparkSession.getActiveSession()
    if versioned.committed_versions(spark, root, _SAVED_MARKER) and not overwrite:
        raise FileExistsError(f"a model is already saved under {root}; pass overwrite=True to replace it")
    path = versioned.new_version_path(root)
    model.write().save(path)
    return path


def load(root: str) -> PipelineModel:
    """Load the newest saved version under ``root`` (or a version folder itself)."""
    from pyspark.sql import SparkSession
    from alertlens.sinks import versioned
    path = versioned.current_version(SparkSession.getActiveSession(), root, _SAVED_MARKER)
    return PipelineModel.load(path or root)
