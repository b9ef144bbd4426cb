"""The quality classifier on held-out labels, and quality rules against plain counts."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa

from alertlens.llm.quality_classifier import document_quality, fit, scored
from alertlens.llm.quality_rules import counts, document_rules, judged, posteriors

TEXTS = [None, "", " \n\n", "a b c\na b c\n \n\na b c x", "é ü# *|*\nÉ", "A b.\nA b.\n A b.", "x" * 9000, "a a a a a"]


def test_scores_separate_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = document_quality(spark, folder).where("held_out").join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean([[g > b for b in bad] for g in good]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_scores_without_a_model_and_of_odd_texts(spark, data_root):
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, score string")
    assert {r.score for r in scored(frame, None).collect()} == {0.5}
    assert document_quality(spark, f"{data_root}/odd").where("score is null or score not between 0 and 1").count() == 0


def test_a_few_labels_are_enough_for_a_model(spark):
    # Made-up texts.
    good, bad = "the harbor was calm in the morning " * 9, ["$$$ win cash now !!! " * 9, "@@ ## $$ !! " * 9]
    labelled = spark.createDataFrame([(good, 1), (bad[0], 0), (bad[1], 0)], "text string, quality int")
    texts = spark.createDataFrame([(1, "the harbor was calm"), (0, "win cash now !!!")], "doc_id int, text string")
    assert {r.doc_id: r.score > 0.5 for r in scored(texts, fit(labelled)).collect()} == {1: True, 0: False}
    assert fit(labelled.where("quality = 0")) is None


def plain(text):
    text = text or ""
    words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), text.split("\n")
    full = [x for x in lines if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(zip(words, words[1:], words[2:]))
    again = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(full) - len(set(full)), len(again))


def test_counts_equal_plain_ones(spark, data_root):
    texts = TEXTS + [r.text for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").select("text").collect()]
    found = counts(pa.array(texts, pa.string()))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for i, text in enumerate(texts):
        assert tuple(found[n][i] for n in names) == plain(text)


def test_votes_of_better_rules_weigh_more():
    pick = np.random.default_rng(1)
    truth = pick.random(20_000) < 0.7
    votes = np.column_stack([np.where(pick.random(len(truth)) < sure, truth, ~truth).astype(int)
                             for sure in (0.95, 0.9, 0.6, 0.6)])
    votes[pick.random(votes.shape) < 0.2] = -1
    good = posteriors(votes, np.ones(len(votes)))
    assert ((good > 0.5) == truth).mean() > 0.92


def test_rules_keep_good_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = document_rules(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id") \
        .where("not base_failed").collect()
    assert np.mean([r.kept for r in rows if r.quality == 1]) > 0.98
    assert np.mean([r.kept for r in rows if r.quality == 0]) < 0.3
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert judged(empty).count() == 0
