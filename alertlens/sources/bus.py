"""Bus records: the alert topic, read from Kafka or from a landed folder.

Both paths give Spark's Kafka record layout (key, value, topic, partition,
offset, timestamp, timestampType), so every later step is the same. The
folder stand-in is what a connector-less environment, a replay or a backfill
reads; its ``max_files_per_trigger`` bounds each micro-batch the way
``maxOffsetsPerTrigger`` bounds a Kafka read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlens.schemas import BUS_RECORD

ALERT_TOPIC = "incident_alerts"
BUS_COLUMNS = [f.name for f in BUS_RECORD.fields]


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of landed bus records (Parquet)."""
    return spark.read.schema(BUS_RECORD).parquet(path)


def stream_landed(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a landed bus folder, oldest files first."""
    reader = spark.readStream.schema(BUS_RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder).select(*BUS_COLUMNS)


def read_kafka(spark: SparkSession, servers: str, topic: str = ALERT_TOPIC,
               starting_offsets: str = "earliest") -> DataFrame:
    """Batch read of one topic from Kafka (needs the spark-sql-kafka package)."""
    return (spark.read.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .load())


def stream_kafka(spark: SparkSession, servers: str, topic: str = ALERT_TOPIC,
                 max_offsets_per_trigger: int | None = 100,
                 starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to one topic from the earliest offset, with a per-trigger cap.

    Committed offsets live in the query's checkpoint, so a restarted query
    resumes after the last committed batch. If offsets it needs are gone from
    the topic, the query fails instead of skipping them.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    return reader.load()


def topic_records(records: DataFrame, topic: str = ALERT_TOPIC) -> DataFrame:
    """Records of one topic, all seven columns unchanged (pushed into the scan)."""
    return records.filter(F.col("topic") == topic).select(*BUS_COLUMNS)
