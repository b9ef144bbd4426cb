"""Jobs that filter and clean alert text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlens.functions import text as tx
from alertlens.operators import filters
from alertlens.operators.cleaning import clean_alerts, split_alerts
from alertlens.plans.wire import alerts
from alertlens.sources.tables import read_table


def _bodies(spark: SparkSession, folder: str) -> DataFrame:
    return split_alerts(alerts(spark, folder).filter(F.col("text").isNotNull()))


def strip_links(spark: SparkSession, folder: str) -> DataFrame:
    """Each alert body with web links removed."""
    return _bodies(spark, folder).select("id", tx.strip_links(F.col("Tweet")).alias("body"))


def strip_emojis(spark: SparkSession, folder: str) -> DataFrame:
    """Each alert body with emoji, variation selectors and joiners removed."""
    return _bodies(spark, folder).select("id", tx.strip_emojis(F.col("Tweet")).alias("body"))


def strip_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Each alert body with HTML tags, entities, mentions and hashtags removed."""
    return _bodies(spark, folder).select("id", tx.strip_tags(F.col("Tweet")).alias("body"))


def clean_alert_text(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned body per kept alert, the place line kept raw."""
    return clean_alerts(alerts(spark, folder)).select("id", "location", "body")


def drop_retweets(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts that are not retweets."""
    return filters.drop_retweets(alerts(spark, folder)).select("id", "text")


def drop_mentions_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts without a mention or hashtag."""
    return filters.drop_mentions_hashtags(alerts(spark, folder)).select("id", "text")


def drop_handle_only(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts that are not made only of screen names."""
    return filters.drop_handle_only(alerts(spark, folder)).select("id", "text")


def english_only(spark: SparkSession, folder: str) -> DataFrame:
    """English alerts, by tag or by share of English stop words."""
    return filters.english_only(alerts(spark, folder)).select("id", "lang", "english_share")


def author_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts posted by accounts on the active watchlist."""
    watchlist = read_table(spark, folder, "watchlist")
    return filters.author_filter(alerts(spark, folder), watchlist).select("id", "author")
