"""From raw documents to training sequences, in five written stages.

Each stage takes the documents that its predecessor kept and returns the
columns of ``documents``; the last returns where each piece of text lies in
the packed sequences. ``run`` writes every stage's result to the shared
folder named by ``spark.checkpoint.dir`` and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlens.llm.mixing import WORD, mixture
from alertlens.llm.near_duplicates import near_duplicate_versions
from alertlens.llm.packing import packed_sequences
from alertlens.llm.quality_classifier import fitted, scored
from alertlens.llm.storage import stored
from alertlens.llm.substrings import without_repeated_passages

LEAST_QUALITY = 0.5


def _set_aside(docs: DataFrame, *names: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with columns of these names renamed, and what gives all columns back."""
    free = "_" * (1 + max(map(len, docs.columns)))
    renamed = {c: free + c for c in docs.columns if c.lower() in names}
    return docs.withColumnsRenamed(renamed), [F.col(renamed.get(c, c)).alias(c) for c in docs.columns]


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = fitted(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    docs, columns = _set_aside(docs, "score")
    return scored(docs, model).where(F.col("score") >= LEAST_QUALITY).select(columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    gone = near_duplicate_versions(docs, shingle=5, percent=80).where("not kept").select(
        F.col("doc_id").alias("gone_id"), "version")
    return docs.join(gone, (docs["doc_id"] == gone["gone_id"]) & (F.xxhash64(docs["text"]) == gone["version"]), "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds; drop
    documents of which nothing is left."""
    docs, columns = _set_aside(docs, "n_words", "n_removed", "_version")
    cut = without_repeated_passages(docs, window=50).where("n_removed = 0 or n_removed < n_words")
    length = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", length).select(columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of words.
    Rows alike in id, source and size get the same number of copies."""
    copies = mixture(docs, weights=(5, 2, 1), most_copies=3).where("copies > 0") \
        .select("doc_id", "source", "size", "copies").distinct()
    size = F.coalesce(F.regexp_count(docs["text"], F.lit(WORD)), F.lit(0)).cast("long")
    alike = docs["doc_id"].eqNullSafe(copies["doc_id"]) & docs["source"].eqNullSafe(copies["source"]) & (size == copies["size"])
    return docs.join(copies, alike).select(*(docs[c] for c in docs.columns), F.explode(
        F.sequence(F.lit(1), copies["copies"])).alias("copy_number")).drop("copy_number")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packed_sequences(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mixture", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
