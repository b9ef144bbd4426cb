"""Declared schemas of every input and output; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# Message-bus record, in the layout Spark's Kafka source produces.
BUS_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

ALERT_FIELDS = ["author", "created_at", "id", "lang", "text"]

# JSON value of one alert. Numbers in a string field keep their digits.
CORRUPT_COLUMN = "_corrupt_record"
ALERT_JSON = T.StructType(
    [T.StructField(name, T.StringType()) for name in ALERT_FIELDS]
    + [T.StructField(CORRUPT_COLUMN, T.StringType())]
)

SEARCH_ITEM = T.StructType([T.StructField(name, T.StringType()) for name in ALERT_FIELDS])

SEARCH_PAGE = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("query", T.StringType()),
    T.StructField("data", T.ArrayType(SEARCH_ITEM)),
    T.StructField("meta", T.StructType([
        T.StructField("newest_id", T.StringType()),
        T.StructField("oldest_id", T.StringType()),
        T.StructField("result_count", T.IntegerType()),
    ])),
    T.StructField("errors", T.ArrayType(T.StructType([
        T.StructField("title", T.StringType()),
        T.StructField("detail", T.StringType()),
    ]))),
])

# The labelled training export, columns in file order.
TRAINING_ROW = T.StructType([
    T.StructField("Columnid", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("Tweet", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("type_incident", T.StringType()),
    T.StructField("sentiment", T.IntegerType()),
])

GAZETTEER = T.StructType([
    T.StructField("place", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("kind", T.StringType()),
    T.StructField("district", T.StringType()),
])

WATCHLIST = T.StructType([
    T.StructField("account", T.StringType()),
    T.StructField("desk", T.StringType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("added_at", T.TimestampType()),
])

# One search-index document.
INDEX_DOCUMENT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("Tweet", T.StringType()),
    T.StructField("geo", T.ArrayType(T.FloatType())),
    T.StructField("prediction", T.StringType()),
])

INDEXED_DOCUMENT = T.StructType(
    INDEX_DOCUMENT.fields + [T.StructField("indexed_at", T.TimestampType())])

INDEX_DOCUMENT_COLUMNS = [f.name for f in INDEX_DOCUMENT.fields]
INDEXED_DOCUMENT_COLUMNS = [f.name for f in INDEXED_DOCUMENT.fields]
