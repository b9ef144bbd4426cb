"""Stages of the corpus pipeline on made-up documents."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline as stages


def test_mixing_keeps_documents_without_an_id(spark):
    rows = [(None, "a b c", "x"), (None, "d e", "x"), (4, "f g", "x"), (4, "f g", "x"), (4, "h", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert Counter(map(tuple, stages.mix_sources(spark, docs, "").collect())) == Counter(rows)


def test_rows_that_share_an_id_are_judged_by_their_own_text(spark):
    first, other = (" ".join(f"{x}{i}" for i in range(30)) for x in "ab")
    docs = spark.createDataFrame([(1, first), (2, first), (2, other), (None, first)], "doc_id long, text string")
    got = stages.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert Counter(map(tuple, got)) == Counter([(1, first), (2, other), (None, first)])


def test_extra_columns_stay(spark, data_root):
    extra = {n: F.lit(i) for i, n in enumerate(["score", "n_words", "n_removed", "copies", "copy", "size", "version", "_version"])}
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").limit(40).withColumns(extra)
    for stage in (stages.keep_good, stages.keep_one_of_near_duplicates, stages.cut_repeated_passages, stages.mix_sources):
        got = stage(spark, docs, f"{data_root}/odd")
        assert got.columns == docs.columns
        assert {tuple(r) for r in got.select(*extra).collect()} == {tuple(range(len(extra)))}, stage
