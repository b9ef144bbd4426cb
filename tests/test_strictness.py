"""Edge cases of decoding, ids, times and handles on made-up values."""

from pyspark.sql import functions as F

from alertlens.functions.payload import parse_alert_json
from alertlens.functions.text import is_handle_only
from alertlens.functions.time import parse_iso_utc
from alertlens.operators.decode import DIGITS
from alertlens.operators.filters import account_key


def values(spark, texts, expression):
    frame = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    return [r.v for r in frame.select("i", expression(F.col("t")).alias("v")).orderBy("i").collect()]


def test_only_one_complete_json_object_is_an_alert(spark):
    good = '{"id":"1","text":"a\\nb"}'
    texts = [good, f" {good}\n", f"{good} junk", f"{good}{good}", f"{good},{good}", f"{good}] {{}}", f"{good},{{}}] {{}}", "{'id':'1'}", good[:-3], "[]", "1", ""]
    assert values(spark, texts, lambda t: parse_alert_json(t)["id"]) == ["1", "1"] + [None] * 10


def test_a_final_line_feed_is_not_ignored(spark):
    assert values(spark, ["123", "123\n"], lambda t: t.rlike(DIGITS)) == [True, False]
    times = values(spark, ["2026-01-13T16:47:28.000Z", "2026-01-13T16:47:28.000Z\n"], parse_iso_utc)
    assert times[0] is not None and times[1] is None


def test_many_handles_and_white_space(spark):
    texts = ["@a " * 20_000, "@a\t@b\n", "@a b", " ", "@", "@a@b", None]
    assert values(spark, texts, is_handle_only) == [True, True, False, False, False, True, False]
    assert values(spark, ["\t@Desk ", "desk\n"], account_key) == ["desk", "desk"]
