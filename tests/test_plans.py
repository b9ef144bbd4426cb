"""Physical plans of the main jobs: no Cartesian products, no Python
evaluation, filters and projections pushed into the scans, and a broadcast
gazetteer join."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from alertlens.functions.payload import parse_alert_json
from alertlens.operators.fuzzy import line_pieces
from alertlens.plans import geo, pages, text, training, wire


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_pushdown_and_broadcast(spark, data_root):
    df = geo.geocode_join(spark, f"{data_root}/sf0.001")
    df.collect()
    plan = plan_text(df)
    assert "BroadcastHashJoin" in plan
    assert "EqualTo(topic,incident_alerts)" in plan
    # the wire scan reads only the columns decoding needs
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint,timestamp:timestamp>" in plan


def test_per_group_top_k_is_limited_before_the_shuffle(spark, data_root):
    plan = plan_text(wire.latest_alerts_per_account(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan


def test_pages_and_training_rows_move_few_times(spark, data_root):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        moves = {f.__name__: plan_text(f(spark, f"{data_root}/sf0.001")).count("Exchange hashpartitioning")
                 for f in (pages.page_overlap, training.clean_training_set)}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert moves["page_overlap"] <= 6 and moves["clean_training_set"] == 1, moves


def test_each_value_is_parsed_once(spark):
    values = spark.createDataFrame([("{}",)], "value string").repartition(1)
    assert plan_text(values.select(parse_alert_json(F.col("value")).alias("alert"))).count("from_json") == 1


def test_parts_of_lines_are_not_gathered(spark):
    lines = spark.createDataFrame([("harbor street",)], "canon string").repartition(1).withColumn("place_key", F.col("canon"))
    assert "Aggregate" not in plan_text(line_pieces(lines, spark.createDataFrame([(13,)], "size int")))
