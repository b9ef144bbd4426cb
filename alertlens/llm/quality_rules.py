"""Quality rules whose reliability is estimated from the corpus.

Each rule votes that a text is good or bad, or abstains. No rule is trusted
fully: expectation-maximisation estimates from the votes alone how often each
rule votes what on good and on bad texts, and the posterior probability of
being good decides, instead of the demand that all rules pass. Only the
counts of vote patterns, at most 3 to the number of rules, leave the executors.

Texts with under ``FEWEST`` words, or mostly made of repeated 3-word windows,
fail outright. A null or empty text has no words and so fails.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlens.llm import words as w
from alertlens.llm.storage import stored

FEWEST = 50
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_stops", "n_plain"]

#: (good if, bad if) for each rule; it abstains if neither holds.
RULES = [
    ("n_symbols < 0.02 * n_words", "n_symbols > 0.2 * n_words"),
    ("n_plain > 0.95 * n_words", "n_plain < 0.8 * n_words"),
    ("n_repeat_words < 0.1 * n_words", "n_repeat_words > 0.3 * n_words"),
    ("n_lines > 2 and n_dup_lines = 0", "n_dup_lines > 0.3 * n_lines"),
    ("n_capitals < 0.1 * word_chars", "n_capitals > 0.4 * word_chars"),
    ("word_chars between 3 * n_words and 10 * n_words", "word_chars not between 2 * n_words and 15 * n_words"),
    ("n_stops between 0.03 * n_words and 0.4 * n_words", "n_words >= 50 and n_stops < 0.01 * n_words"),
]

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_CAPITAL = np.zeros(256, dtype=bool)
_CAPITAL[65:91] = True
_STOP = np.zeros(256, dtype=bool)
_STOP[list(b".!?")] = True
#: How a plain word ends: in a letter, a digit or a punctuation mark.
_PLAIN = w.ALPHANUMERIC | _CAPITAL | _STOP
_PLAIN[list(b",;:'\")")] = True
_LINE = np.ones(256, dtype=bool)
_LINE[10] = False


def _per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[first])


def _own(values: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that differ between texts."""
    return w.mix(values + w.mix(text.astype(np.uint64) + np.uint64(1)))


def counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The numbers the rules look at, for each text."""
    words = w.split(texts)
    text, chars = words.text_of_word(), np.append(0, np.cumsum((words.data & 0xC0) != 0x80))
    inside = np.append(0, np.cumsum(w.SPACED[words.data]))

    at = w.whole_runs(words, 3)
    _, number, times = np.unique(_own(w.runs(w.hashes(words), 3)[at], text[at]), return_inverse=True, return_counts=True)
    repeated = np.zeros(len(text), dtype=bool)
    for shift in range(3):
        repeated[at[times[number] > 1] + shift] = True

    lines = w.split(texts, _LINE)
    full = inside[lines.end] > inside[lines.start]
    line_text = lines.text_of_word()
    _, earliest = np.unique(_own(w.hashes(lines), line_text)[full], return_index=True)
    again = np.ones(int(full.sum()), dtype=bool)
    again[earliest] = False
    return {
        "n_words": np.diff(words.first), "word_chars": _per_text(chars[words.end] - chars[words.start], words.first),
        "n_symbols": _per_text(_SYMBOL[words.data], words.text),
        "n_dup_lines": np.bincount(line_text[full][again], minlength=len(texts)),
        "n_repeat_words": _per_text(repeated, words.first),
        "n_lines": np.bincount(line_text[full], minlength=len(texts)),
        "n_capitals": _per_text(_CAPITAL[words.data], words.text),
        "n_stops": _per_text(_STOP[words.data[words.end - 1]], words.first),
        "n_plain": _per_text(_PLAIN[words.data[words.end - 1]], words.first),
    }


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in w.slices(batches):
        found = counts(rows.column("text"))
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), *(pa.array(found[c].astype(np.int64)) for c in COUNTS)], ["doc_id", *COUNTS])


def posteriors(votes: np.ndarray, times: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The probability of good for each vote pattern (1 good, 0 bad, -1 abstains).

    Starts from the share of good votes, so that class 1 stays the good one."""
    cast = votes >= 0
    good = (0.5 + (votes == 1).sum(1)) / (1 + cast.sum(1))
    for _ in range(rounds):
        before, logs = good, []
        for belief in (1 - good, good):
            weight = belief * times
            rates = np.array([[(weight[votes[:, r] == v].sum() + 1) / (weight.sum() + 3) for v in (-1, 0, 1)]
                              for r in range(votes.shape[1])])
            logs.append(np.log((weight.sum() + 1) / (times.sum() + 2))
                        + np.log(rates[np.arange(votes.shape[1]), votes + 1]).sum(1))
        good = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))
        if np.abs(good - before).max() < 1e-9:
            break
    return good


def judged(documents: DataFrame) -> DataFrame:
    """Per row of ``documents``: doc_id, the counts, ``base_failed``, the
    probability ``good`` and ``kept``."""
    spark = documents.sparkSession
    vote = [F.expr(f"case when {bad} then 0 when {good} then 1 else -1 end") for good, bad in RULES]
    rows = stored(documents.select("doc_id", "text").mapInArrow(
        _counted, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)).withColumns({
            "base_failed": F.expr(f"n_words < {FEWEST} or 100 * n_repeat_words > 50 * n_words"),
            "votes": F.concat_ws(",", *(v.cast("string") for v in vote))}), "votes")
    patterns = rows.groupBy("votes").count().collect()  # at most 3 ** len(RULES)
    if not patterns:
        return rows.drop("votes").withColumns({"good": F.lit(0.0), "kept": F.lit(False)})
    votes = np.array([[int(v) for v in p.votes.split(",")] for p in patterns])
    good = posteriors(votes, np.array([p["count"] for p in patterns], float))
    known = spark.createDataFrame([(p.votes, float(g)) for p, g in zip(patterns, good)], "votes string, good double")
    return rows.join(F.broadcast(known), "votes").drop("votes") \
        .withColumn("kept", ~F.col("base_failed") & (F.col("good") >= 0.5))


def document_rules(spark, folder: str) -> DataFrame:
    """The counts behind the quality rules, and which documents stay."""
    return judged(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "good")
