"""Edge cases of the column expressions, on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from alertlens.functions import text as tx
from alertlens.functions.labels import class_name, typed_class_name
from alertlens.functions.time import parse_iso_utc

SPLITS = [
    ("A\nB", 2, "A", "B"),
    ("A\nB\nC", 3, "A", "B"),
    ("A\n\nB", 2, "A", ""),
    ("\nA\nB", 2, "", "A"),
    ("A\n ", 2, "A", " "),
    ("A\r\nB", 2, "A\r", "B"),
    ("A\n", 1, "", "A\n"),
    ("", 0, "", ""),
]


def test_line_count_and_split(spark):
    df = spark.createDataFrame([(s,) for s, *_ in SPLITS], "t string")
    rows = df.select("t", tx.line_count(F.col("t")).alias("n"), tx.place_line(F.col("t")).alias("p"),
                     tx.body_line(F.col("t")).alias("b")).collect()
    got = {r.t: (r.n, r.p, r.b) for r in rows}
    for s, n, p, b in SPLITS:
        assert got[s] == (n, p, b), s


def test_null_text_has_null_line_count(spark):
    df = spark.createDataFrame([(None,)], "t string")
    assert df.select(tx.line_count(F.col("t"))).first()[0] is None


@pytest.mark.parametrize("fn,value,want", [
    (tx.strip_links, "see https://t.example/x now", "see now"),
    (tx.strip_links, "http status", "http status"),
    (tx.strip_emojis, "fire \U0001F6A8 here", "fire here"),
    (tx.strip_emojis, "café ö", "café ö"),
    (tx.strip_tags, "<b>fire</b> a &amp; b", "fire a b"),
    (tx.strip_tags, "1 < 2 > 0", "1 < 2 > 0"),
    (tx.strip_tags, "a & b", "a & b"),
    (tx.strip_tags, "fire #nyc @desk", "fire"),
    (tx.strip_tags, "me@example.com", "me@example.com"),
    (tx.clean_body, "Fire\thttps://x.example/1 #tag <i>now</i> \U0001F525‍", "Fire now"),
])
def test_cleaning(spark, fn, value, want):
    df = spark.createDataFrame([(value,)], "t string")
    assert df.select(fn(F.col("t"))).first()[0] == want


@pytest.mark.parametrize("value,retweet,mention,handles", [
    ("RT @desk: fire", True, True, False),
    ("ART @desk", False, True, False),
    ("rt @desk", False, True, False),
    (" RT @desk", False, True, False),
    ("@a @b", False, True, True),
    ("@a fire", False, True, False),
    ("", False, False, False),
    ("# alone", False, False, False),
    ("me@example.com", False, False, False),
])
def test_row_filters(spark, value, retweet, mention, handles):
    df = spark.createDataFrame([(value,)], "t string")
    r = df.select(tx.is_retweet(F.col("t")), tx.has_mention_or_hashtag(F.col("t")),
                  tx.is_handle_only(F.col("t"))).first()
    assert tuple(r) == (retweet, mention, handles)


def test_place_key_folds_case_and_white_space(spark):
    df = spark.createDataFrame([("  Harbor\t STREET\r",), ("harbor street",)], "p string")
    keys = {r[0] for r in df.select(tx.place_key(F.col("p"))).collect()}
    assert keys == {"harbor street"}


def test_iso_times(spark):
    values = ["2023-01-13T16:47:28.000Z", "2023-01-13T16:47:28Z", "2023-01-13T16:47:28.123456Z",
              "Tue Jan 13 16:47:28 +0000 2026", "nope", "", None, "2023-02-30T00:00:00Z"]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [r[0] for r in df.select(parse_iso_utc(F.col("c"))).collect()]
    assert got[0] == dt.datetime(2023, 1, 13, 16, 47, 28)
    assert got[1] == dt.datetime(2023, 1, 13, 16, 47, 28)
    assert got[2] == dt.datetime(2023, 1, 13, 16, 47, 28, 123456)
    assert got[3:] == [None] * 5


def test_class_names(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (3.0,), (7.0,), (None,)], "p double")
    assert [r[0] for r in df.select(class_name(F.col("p"))).collect()] == [
        "fires", "robbery", "accident", "crime", "crime", "crime"]
    typed = spark.createDataFrame([("Fires",), (" fire",), ("Accidents ",), ("CRIME",)], "t string")
    assert [r[0] for r in typed.select(typed_class_name(F.col("t"))).collect()] == [
        "fire", "fire", "accident", "crime"]
