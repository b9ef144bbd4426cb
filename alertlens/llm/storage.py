"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from alertlens.session import shared_folder


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` as Parquet under ``spark.checkpoint.dir`` and read it
    back: later steps neither repeat its work nor depend on the executors
    that did it."""
    spark = frame.sparkSession
    path = shared_folder(spark, "tables", name, fresh=True)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
