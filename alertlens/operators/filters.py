"""Row filters on alerts: retweets, mentions and hashtags, handle-only
messages, language and watched accounts."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlens.functions import text as tx


def drop_retweets(alerts: DataFrame, text_col: str = "text") -> DataFrame:
    """Drop texts starting, case-sensitively, with 'RT @' and a word character."""
    return alerts.filter(~tx.is_retweet(F.col(text_col)))


def drop_mentions_hashtags(alerts: DataFrame, text_col: str = "text") -> DataFrame:
    """Drop texts with '@' or '#' plus a word character at the start or after white space."""
    return alerts.filter(~tx.has_mention_or_hashtag(F.col(text_col)))


def drop_handle_only(alerts: DataFrame, text_col: str = "text") -> DataFrame:
    """Drop texts made only of screen names and white space."""
    return alerts.filter(~tx.is_handle_only(F.col(text_col)))


@lru_cache(maxsize=1)
def _english_stop_words() -> tuple[str, ...]:
    from pyspark.ml.feature import StopWordsRemover
    return tuple(StopWordsRemover.loadDefaultStopWords("english"))


def english_stop_words() -> list[str]:
    """The 181 standard English stop words of Spark ML's StopWordsRemover
    (read from Spark, which needs an active session)."""
    return list(_english_stop_words())


def english_share(text_col: str = "text") -> F.Column:
    """Share of a text's white-space tokens that are English stop words (exact match)."""
    words = F.array(*[F.lit(w) for w in english_stop_words()])
    tokens = tx.word_tokens(F.col(text_col))
    hits = F.size(F.filter(tokens, lambda t: F.array_contains(words, t)))
    return F.when(F.size(tokens) > 0, hits / F.size(tokens))


def english_only(alerts: DataFrame, text_col: str = "text", lang_col: str = "lang",
                 threshold: float = 0.1) -> DataFrame:
    """Keep English alerts: by tag when it is known ('en' keeps, any other tag
    except 'und' drops), otherwise when at least ``threshold`` of the tokens
    are English stop words. Adds ``english_share`` (null when the tag decided)."""
    lang = F.col(lang_col)
    undecided = lang.isNull() | (lang == "und")
    df = alerts.withColumn("english_share", F.when(undecided, english_share(text_col)))
    keep = F.when(~undecided, lang == "en").otherwise(
        F.coalesce(F.col("english_share") >= threshold, F.lit(False)))
    return df.filter(keep)


def account_key(col: F.Column) -> F.Column:
    """Account name folded for comparison: white space trimmed, one leading '@' removed, lower-cased."""
    trimmed = F.regexp_replace(col, f"^{tx.WHITE_SPACE}+|{tx.WHITE_SPACE}+\\z", "")
    return F.lower(F.regexp_replace(trimmed, "^@", ""))


def watched_accounts(watchlist: DataFrame) -> DataFrame:
    """Distinct folded names of accounts with any active watchlist row."""
    return (watchlist.filter(F.col("active"))
            .select(account_key(F.col("account")).alias("account_key"))
            .distinct())


def author_filter(alerts: DataFrame, watchlist: DataFrame, author_col: str = "author") -> DataFrame:
    """Keep alerts whose author, folded, is a watched account (semi join)."""
    watched = watched_accounts(watchlist)
    keyed = alerts.withColumn("_account_key", account_key(F.col(author_col)))
    return (keyed.join(watched, keyed["_account_key"] == watched["account_key"], "left_semi")
            .drop("_account_key"))
