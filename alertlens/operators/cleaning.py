"""The documented cleaning of alert text, shared by training and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlens.functions import text as tx
from alertlens.operators.filters import drop_handle_only, drop_retweets


def split_alerts(alerts: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``location`` (raw place line or '') and ``Tweet`` (raw body line)."""
    t = F.col(text_col)
    return alerts.withColumns({"location": tx.place_line(t), "Tweet": tx.body_line(t)})


def clean_alerts(alerts: DataFrame, text_col: str = "text") -> DataFrame:
    """Drop retweets and handle-only texts (judged on the raw text), split,
    clean the body, and drop alerts whose cleaned body is empty.

    Row filters run on the raw text before the split, because collapsing
    white space first would destroy the line breaks the split depends on.
    """
    df = drop_handle_only(drop_retweets(alerts.filter(F.col(text_col).isNotNull()), text_col), text_col)
    df = split_alerts(df, text_col).withColumn("body", tx.clean_body(F.col("Tweet")))
    return df.filter(F.col("body") != "")
