"""Text features of the incident classifier, as Spark ML stages and as rows.

The classifier's first four stages are Spark ML's Tokenizer,
StopWordsRemover (standard English list, case ignored), HashingTF
(MurmurHash3 x86 32-bit, seed 42, 65,536 buckets) and IDF with
``ln((N + 1) / (df + 1))``. The helpers here run the same stages and
expose their output as long tables (one row per token or bucket) for
inspection and reporting.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, StopWordsRemover, Tokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUM_FEATURES = 65_536

# A sparse ML vector seen through its JSON form (Spark writes a vector as
# its storage struct: type, size, indices, values).
_SPARSE_JSON = T.StructType([T.StructField("v", T.StructType([
    T.StructField("type", T.ByteType()),
    T.StructField("size", T.IntegerType()),
    T.StructField("indices", T.ArrayType(T.IntegerType())),
    T.StructField("values", T.ArrayType(T.DoubleType())),
]))])


def tokenizer(input_col: str, output_col: str = "tokens") -> Tokenizer:
    return Tokenizer(inputCol=input_col, outputCol=output_col)


def stop_words_remover(input_col: str = "tokens", output_col: str = "filtered_words") -> StopWordsRemover:
    return StopWordsRemover(inputCol=input_col, outputCol=output_col, caseSensitive=False,
                            stopWords=StopWordsRemover.loadDefaultStopWords("english"))


def hashing_tf(input_col: str = "filtered_words", output_col: str = "tf") -> HashingTF:
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=NUM_FEATURES)


def terms(df: DataFrame, text_col: str) -> DataFrame:
    """Add ``tokens`` and ``filtered_words`` (text must be non-null)."""
    return stop_words_remover().transform(tokenizer(text_col).transform(df))


def hashed(df: DataFrame, text_col: str) -> DataFrame:
    """Add ``tokens``, ``filtered_words`` and the sparse term counts ``tf``."""
    return hashing_tf().transform(terms(df, text_col))


def sparse_entries(df: DataFrame, vector_col: str, keys: list[str],
                   index_name: str = "bucket", value_name: str = "value") -> DataFrame:
    """One row per stored entry of a sparse vector column (JVM-side, no UDF)."""
    parsed = F.from_json(F.to_json(F.struct(F.col(vector_col).alias("v"))), _SPARSE_JSON)
    return (df.select(*keys, parsed["v"].alias("_v"))
            .select(*keys, F.inline(F.arrays_zip(F.col("_v.indices").alias(index_name),
                                                 F.col("_v.values").alias(value_name)))))


def token_rows(df: DataFrame, key: str, array_col: str) -> DataFrame:
    """(key, position, token) rows of an array column, positions from 0."""
    return df.select(key, F.posexplode(array_col).alias("position", "token"))


def document_frequency(hashed_rows: DataFrame, n_docs: int) -> DataFrame:
    """IDF per bucket from one (doc, bucket) row per document and bucket:
    df = documents with the bucket, idf = ln((N + 1) / (df + 1))."""
    return (hashed_rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
            .withColumn("idf", F.log((F.lit(float(n_docs)) + 1.0) / (F.col("df") + 1.0))))
