"""Jobs over the labelled training table: profiling, cleaning and the
classifier's features as inspectable long tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alertlens.functions import text as tx
from alertlens.functions.labels import class_name, typed_class_name
from alertlens.operators.cleaning import split_alerts
from alertlens.operators.features import (document_frequency, hashed, sparse_entries, terms,
                                          token_rows, tokenizer)
from alertlens.operators.model import usable_training_rows
from alertlens.plans.wire import alerts, timed_alerts
from alertlens.sources.tables import table_path
from alertlens.sources.training import read_training_table


def labelled(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled training table, columns in export order."""
    return read_training_table(spark, table_path(folder, "labelled_alerts"))


def usable_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that can train: non-null Tweet, sentiment 0 to 3, repeats kept."""
    return usable_training_rows(labelled(spark, folder))


def cleaned_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Unusable rows dropped, the body cleaned like alert bodies, empty bodies
    dropped, and one row kept per Columnid, as rows that share it are copies."""
    rows = usable_training_rows(labelled(spark, folder))
    rows = rows.withColumn("body", tx.clean_body(F.col("Tweet"))).filter(F.col("body") != "")
    return rows.dropDuplicates(["Columnid"])


def _per_columnid(spark: SparkSession, folder: str) -> DataFrame:
    return labelled(spark, folder).filter(F.col("Tweet").isNotNull()).dropDuplicates(["Columnid"])


def label_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Each labelled row's class name from its label."""
    return labelled(spark, folder).select("Columnid", "sentiment",
                                          class_name(F.col("sentiment")).alias("class_name"))


# Class names as the hand-typed column folds them: 0 fire, 1 robbery, 2 accident, 3 crime.
_TYPED_NAMES = ["fire", "robbery", "accident", "crime"]


def label_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per label value, rows without text, rows whose typed class agrees."""
    s = F.col("sentiment")
    expected = F.element_at(F.array(*[F.lit(n) for n in _TYPED_NAMES]), (s + 1).cast("int"))
    agree = F.when(s.between(0, 3), typed_class_name(F.col("type_incident")) == expected)
    counts = labelled(spark, folder).groupBy("sentiment").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("Tweet").isNull()).alias("n_no_text"),
        F.count_if(F.coalesce(agree, F.lit(False))).alias("n_agree"))
    # one row per distinct label value, so the global window sees a handful of rows
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))


def clean_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """The usable, deduplicated, cleaned training rows."""
    return cleaned_training_rows(spark, folder).select("Columnid", "body", "sentiment")


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """The classifier's tokens of each labelled body, by position."""
    df = tokenizer("Tweet").transform(_per_columnid(spark, folder))
    return token_rows(df, "Columnid", "tokens")


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens left after removing English stop words, renumbered."""
    return token_rows(terms(_per_columnid(spark, folder), "Tweet"), "Columnid", "filtered_words")


def hashing_tf(spark: SparkSession, folder: str) -> DataFrame:
    """Term counts of each labelled body in the 65,536 hashed buckets."""
    df = hashed(_per_columnid(spark, folder), "Tweet")
    return sparse_entries(df, "tf", ["Columnid"], "bucket", "tf")


def idf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """IDF of each bucket seen in the usable rows (every row counted)."""
    rows = usable_rows(spark, folder).select("Tweet")
    n_docs = rows.count()
    entries = sparse_entries(hashed(rows.withColumn("_doc", F.monotonically_increasing_id()), "Tweet"),
                             "tf", ["_doc"], "bucket", "tf")
    return document_frequency(entries, n_docs).select("bucket", "df", "idf")


def tf_idf(spark: SparkSession, folder: str) -> DataFrame:
    """Alert body term counts weighted by the training set's IDF. The IDF
    table has one row per hashed bucket, at most 65,536 by construction, so
    it is broadcast without a count."""
    bodies = split_alerts(alerts(spark, folder, keep=["text"])).select("id", "Tweet")
    entries = sparse_entries(hashed(bodies, "Tweet"), "tf", ["id"], "bucket", "tf")
    weights = F.broadcast(idf_weights(spark, folder).select("bucket", "idf"))
    return (entries.join(weights, "bucket")
            .select("id", "bucket", (F.col("tf") * F.col("idf")).alias("weight"))
            .filter(F.col("weight") != 0.0))


def class_top_terms(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most frequent non-empty filtered terms per class (ties by term).
    The per-class limit runs inside each map task before the shuffle."""
    words = (terms(usable_rows(spark, folder), "Tweet")
             .select("sentiment", F.explode("filtered_words").alias("term"))
             .filter(F.col("term") != ""))
    counts = words.groupBy("sentiment", "term").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("sentiment").orderBy(F.col("n").desc(), F.col("term").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("sentiment", "rank", "term", "n"))


def vocabulary_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per week (its Monday): alerts, their terms, terms that no training row
    has, and alerts without any known term; tells when to label and train again."""
    known = (terms(usable_rows(spark, folder), "Tweet")
             .select(F.explode("filtered_words").alias("term")).distinct().withColumn("known", F.lit(True)))
    bodies = timed_alerts(spark, folder).filter(F.col("text").isNotNull()).select(
        "id", F.to_date(F.date_trunc("week", "created_at_ts")).alias("week"), tx.body_line(F.col("text")).alias("Tweet"))
    words = terms(bodies, "Tweet").select(
        "id", "week", F.explode_outer(F.filter("filtered_words", lambda w: w != "")).alias("term"))
    per_alert = (words.join(known, "term", "left").groupBy("id", "week")
                 .agg(F.count("term").alias("n_terms"), F.count("known").alias("n_known")))
    weeks = per_alert.groupBy("week").agg(
        F.count(F.lit(1)).alias("n_alerts"), F.sum("n_terms").alias("n_terms"),
        F.sum(F.col("n_terms") - F.col("n_known")).alias("n_unseen"), F.count_if(F.col("n_known") == 0).alias("n_blind"))
    return weeks.withColumn("unseen_share", F.try_divide("n_unseen", "n_terms"))
