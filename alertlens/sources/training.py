"""The labelled training export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alertlens.schemas import TRAINING_ROW


def read_training_csv(spark: SparkSession, path: str, quoted_empty_is_null: bool = False) -> DataFrame:
    """Read the export: header row skipped, seven columns by position.

    Quoted fields may hold commas, doubled quotes and line breaks; a
    sentiment that is not an integer becomes null and no row is dropped.
    An unquoted empty field is null; a quoted empty field ("") stays an
    empty string unless ``quoted_empty_is_null``.
    """
    reader = spark.read
    if not quoted_empty_is_null:
        # a null marker that cannot occur in text, so only unquoted empty fields are null
        reader = reader.option("nullValue", "\u0000")
    return (reader.schema(TRAINING_ROW)
            .option("header", "true")
            .option("multiLine", "true")
            .option("quote", '"')
            .option("escape", '"')
            .option("mode", "PERMISSIVE")
            .option("enforceSchema", "true")
            .csv(path))


def read_training_table(spark: SparkSession, path: str) -> DataFrame:
    """The same rows from a landed Parquet copy of the export."""
    return spark.read.schema(TRAINING_ROW).parquet(path)
