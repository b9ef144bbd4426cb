"""Alert text: lines, place and body, cleaning patterns and place keys.

An alert's text is a place line, a line break and a body. The split follows
the rule the classifier was trained with: when more than one line is
non-empty, the place is raw line 0 and the body raw line 1 (even when blank);
otherwise there is no place and the body is the whole text. Nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = "[ \\t\\n\\x0B\\f\\r]"

# Cleaning patterns (Java regular expressions).
LINK = "https?://[^ \\t\\n\\x0B\\f\\r]+"
EMOJI = "[\\x{1F000}-\\x{1FAFF}\\x{2600}-\\x{27BF}\\x{FE0F}\\x{200D}]"
HTML_TAG = "</?[A-Za-z!][^>]*>"
HTML_ENTITY = "&#?\\w+;"
MENTION_OR_HASHTAG = "(^|" + WHITE_SPACE + ")[@#]\\w+"
RETWEET = "^RT @\\w"
HANDLE = "@\\w+"


def lines(text: Column) -> Column:
    """Pieces of the text split at each line feed, empty pieces kept."""
    return F.split(text, "\n", -1)


def line_count(text: Column) -> Column:
    """Number of non-empty pieces; a piece of spaces counts, null text gives null."""
    return F.when(text.isNotNull(), F.size(F.filter(lines(text), lambda p: p != "")))


def place_line(text: Column) -> Column:
    """Raw line 0 when more than one line is non-empty, else ''."""
    return F.when(line_count(text) > 1, F.get(lines(text), 0)).otherwise(F.lit(""))


def body_line(text: Column) -> Column:
    """Raw line 1 when more than one line is non-empty, else the whole text."""
    return F.when(line_count(text) > 1, F.get(lines(text), 1)).otherwise(text)


def collapse_white_space(col: Column) -> Column:
    """Each run of white space made one space, then trimmed."""
    return F.trim(F.regexp_replace(col, WHITE_SPACE + "+", " "))


def place_key(location: Column) -> Column:
    """Join key of a place name: lower-cased, white space collapsed, trimmed."""
    return collapse_white_space(F.lower(location))


def _blank(col: Column, pattern: str) -> Column:
    return F.regexp_replace(col, pattern, " ")


def strip_links(body: Column) -> Column:
    return collapse_white_space(_blank(body, LINK))


def strip_emojis(body: Column) -> Column:
    return collapse_white_space(_blank(body, EMOJI))


def _blank_tags(body: Column) -> Column:
    return _blank(_blank(_blank(body, HTML_TAG), HTML_ENTITY), MENTION_OR_HASHTAG)


def strip_tags(body: Column) -> Column:
    """Remove HTML tags, entities, mentions and hashtags."""
    return collapse_white_space(_blank_tags(body))


def clean_body(body: Column) -> Column:
    """The full body cleaning: links, then tags, entities, mentions and hashtags,
    then emoji, each replaced by a space; white space collapsed and trimmed."""
    return collapse_white_space(_blank(_blank_tags(_blank(body, LINK)), EMOJI))


def is_retweet(text: Column) -> Column:
    return F.coalesce(text.rlike(RETWEET), F.lit(False))


def has_mention_or_hashtag(text: Column) -> Column:
    return F.coalesce(text.rlike(MENTION_OR_HASHTAG), F.lit(False))


def is_handle_only(text: Column) -> Column:
    """Only handles and white space, and at least one handle. Handles are removed
    one by one: a single pattern for the whole text would recurse once for each."""
    rest = F.regexp_replace(text, HANDLE + "|" + WHITE_SPACE, "")
    return F.coalesce(text.rlike(HANDLE) & (rest == ""), F.lit(False))


def word_tokens(text: Column) -> Column:
    """Lower-cased text split at white-space runs, empty tokens dropped."""
    return F.filter(F.split(F.lower(text), WHITE_SPACE + "+", -1), lambda t: t != "")
