"""Decoding bus records into alerts, and setting bad records aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertlens.functions.payload import is_utf8, parse_alert_json, utf8_text
from alertlens.schemas import ALERT_FIELDS, CORRUPT_COLUMN
from alertlens.sources.bus import ALERT_TOPIC

DIGITS = "^[0-9]+\\z"


def _reason(value: Column, utf8: Column, parsed: Column) -> Column:
    """The first reason a record cannot become an alert with a numeric id."""
    return (F.when(value.isNull(), "null_value")
            .when(F.length(value) == 0, "empty_value")
            .when(~utf8, "not_utf8")
            .when(parsed.isNull() | parsed[CORRUPT_COLUMN].isNotNull(), "not_json_object")
            .when(parsed["id"].isNull(), "missing_id")
            .when(parsed["text"].isNull(), "missing_text")
            .when(~parsed["id"].rlike(DIGITS) | parsed["id"].try_cast("bigint").isNull(), "bad_id"))


def decode_records(records: DataFrame) -> DataFrame:
    """Add the decoded value and alert fields to each bus record.

    Adds ``value_text`` (UTF-8, invalid bytes as U+FFFD), ``valid_utf8``,
    ``corrupt`` (value null, empty, not UTF-8 or not one JSON object), the
    alert fields (null when corrupt), ``reason`` (why the record cannot be an
    alert with a numeric id, null when it can) and ``usable`` (non-null id and
    text, any id spelling).
    """
    value = F.col("value")
    text = utf8_text(value)
    utf8 = is_utf8(value)
    parse_ok = value.isNotNull() & (F.length(value) > 0) & utf8
    decoded = F.struct(text.alias("value_text"), utf8.alias("valid_utf8"),
                       F.when(parse_ok, parse_alert_json(text)).alias("_alert"))
    # A one-element generator keeps the JSON parse in one place: filters on the
    # decoded fields cannot be pushed below it and re-parse the value.
    df = records.select(*records.columns, F.inline(F.array(decoded)))
    alert = F.col("_alert")
    parse_ok = value.isNotNull() & (F.length(value) > 0) & F.col("valid_utf8")
    corrupt = ~parse_ok | alert.isNull() | alert[CORRUPT_COLUMN].isNotNull()
    df = df.withColumn("corrupt", corrupt)
    fields = {name: F.when(~F.col("corrupt"), alert[name]) for name in ALERT_FIELDS}
    df = df.withColumns(fields).withColumns({
        "reason": _reason(value, F.col("valid_utf8"), alert),
        "usable": F.col("id").isNotNull() & F.col("text").isNotNull(),
    })
    return df.drop("_alert")


def alert_records(records: DataFrame, topic: str = ALERT_TOPIC) -> DataFrame:
    """Decoded records of the alert topic (repeats kept)."""
    return decode_records(records.filter(F.col("topic") == topic))


def usable_alert_records(records: DataFrame, topic: str = ALERT_TOPIC,
                         numeric_id: bool = False) -> DataFrame:
    """Alert-topic records holding an alert: non-null id and text; with
    ``numeric_id`` the id must also be all digits and fit a bigint."""
    df = alert_records(records, topic).filter(F.col("usable"))
    if numeric_id:  # ids equal as numbers are one alert
        df = df.filter(F.col("reason").isNull()).withColumn("id", F.col("id").try_cast("bigint").cast("string"))
    return df


def quarantine(records: DataFrame, topic: str = ALERT_TOPIC) -> DataFrame:
    """Alert-topic records that cannot become an alert, with the first reason:
    null_value, empty_value, not_utf8, not_json_object, missing_id,
    missing_text or bad_id."""
    return (alert_records(records, topic)
            .filter(F.col("reason").isNotNull())
            .select("partition", "offset", "reason", "value_text"))
