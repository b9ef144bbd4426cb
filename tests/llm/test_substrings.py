"""Passage removal against a word-by-word version on made-up texts."""

import random
import re
from hashlib import sha256

import pyarrow as pa

from alertlens.llm import words as w
from alertlens.llm.substrings import repeated_passages, without_repeated_passages

SCHEMA = "doc_id long, text string, bucket string, n_words string"


def expected(rows, window):
    """Removed places per row, by comparing every window with all earlier ones."""
    words = {d: re.findall(r"[^\x20\x09-\x0D]+", t or "") for d, t in rows}
    seen, gone = set(), {d: set() for d in words}
    for d in sorted(words):
        for i in range(len(words[d]) - window + 1):
            part = tuple(words[d][i:i + window])
            if part in seen:
                gone[d].update(range(i, i + window))
            seen.add(part)
    return {d: (len(ws), len(gone[d]), [x for i, x in enumerate(ws) if i not in gone[d]])
            for d, ws in words.items()}


def check(spark, rows, window):
    frame = spark.createDataFrame([(d, t, "x", "y") for d, t in rows], SCHEMA).repartition(3)
    got = {r.doc_id: (r.n_words, r.n_removed, re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
           for r in without_repeated_passages(frame, window).collect()}
    assert got == expected(rows, window)


def test_equals_comparison_of_all_windows(spark):
    pick = random.Random(3)
    passages = [[pick.choice("abcdefgh") * pick.randint(1, 3) for _ in range(pick.randint(5, 60))] for _ in range(8)]
    rows = []
    for d in range(120):
        words = []
        for _ in range(pick.randint(0, 5)):
            words += pick.choice(passages)[pick.randint(0, 4):] if pick.random() < 0.5 else \
                [str(pick.randint(0, 10**6)) for _ in range(pick.randint(1, 30))]
        rows.append((d * 7 - 20, pick.choice([" ", "\n", " \t "]).join(words)))
    check(spark, rows, 20)
    check(spark, rows, 5)


def test_odd_texts(spark):
    same = " ".join(f"é{i}" for i in range(30))
    check(spark, [(1, None), (2, ""), (3, " \n "), (4, same), (5, same), (6, "a " * 60), (7, "a " * 19),
                  (8, "x" * 100_000), (9, same + " "), (10, "tail " + same)], 20)


def test_shared_ids_null_ids_and_empty_table(spark):
    text = " ".join(map(str, range(25)))
    frame = spark.createDataFrame([(1, text, "p", None), (1, text, "q", None), (None, text, None, None),
                                   (2, text, None, None), (2, "other", None, None)], SCHEMA)
    got = sorted((r.doc_id or 0, r.n_words, r.n_removed, r.bucket or "") for r in
                 without_repeated_passages(frame).collect())
    assert got == [(0, 25, 0, ""), (1, 25, 0, "p"), (1, 25, 0, "q"), (2, 1, 0, ""), (2, 25, 25, "")]
    assert without_repeated_passages(frame.limit(0)).count() == 0


def test_patterned_words_keep_their_own_hashes():
    even, odd = "a", "b"
    for _ in range(11):  # words whose sums modulo a power of two are equal for any base
        even, odd = even + odd, odd + even
    words = w.split(pa.array([f"{even} {odd} {even}"]))
    first, second, third = w.hashes(words)
    assert first == third != second


def test_digests_are_those_of_the_kept_words(spark, data_root):
    got = {r.doc_id: tuple(r)[1:] for r in repeated_passages(spark, f"{data_root}/sf0.001").collect()}
    rows = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text").collect()
    want = expected([(r.doc_id, r.text) for r in rows], 20)
    assert got == {d: (n, gone, sha256(" ".join(kept).encode()).hexdigest()) for d, (n, gone, kept) in want.items()}
