"""Alerts near a searched place, against a comparison of all pairs."""

import math
import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from alertlens.operators.nearby import reported_before
from alertlens.plans import geo

QUESTIONS = "lookup_id long, asked_at timestamp, lat double, lng double"
ALERTS = "created_at timestamp, lat double, lng double"


def metres(a, b):
    p, q, w = math.radians(a[0]), math.radians(b[0]), math.radians(b[1] - a[1])
    chord = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(w / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(chord)))


def by_pairs(questions, alerts):
    out = {}
    for i, at, *place in questions:
        near = [t for t, *p in alerts if None not in (at, t, *place) and timedelta(0) <= at - t <= timedelta(hours=24) and metres(place, p) <= 500]
        out[i] = (None if None in place else len(near), max(near, default=None))
    return out


def test_counts_equal_all_pairs(spark):
    draw, start = random.Random(3), datetime(2026, 3, 1)
    places = [(lat + draw.uniform(-0.01, 0.01), (lng + draw.uniform(-0.01, 0.01) + 180) % 360 - 180) for lat, lng in ((40.7, -74.0), (0.0, 180.0)) for _ in range(25)]
    when = lambda: start + timedelta(hours=draw.randrange(0, 120), microseconds=draw.choice([0, 0, 1]))
    alerts = [(when(), *draw.choice(places)) for _ in range(1500)] + [(None, *places[0])]
    questions = [(i, when(), *draw.choice(places)) for i in range(300)]
    questions += [(900, start, None, None), (901, None, *places[0]), (902, start + timedelta(days=90), *places[0]), (903, start, 80.0, 0.0)]
    got = reported_before(spark.createDataFrame(questions, QUESTIONS), spark.createDataFrame(alerts, ALERTS))
    assert {r.lookup_id: (r.n_alerts, r.last_at) for r in got.collect()} == by_pairs(questions, alerts)
    none = reported_before(spark.createDataFrame(questions, QUESTIONS), spark.createDataFrame([], ALERTS))
    assert {r.n_alerts for r in none.collect()} == {0, None}


def test_every_search_is_answered(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = geo.answer_place_lookups(spark, folder).collect()
    asked = {r.lookup_id: r.looked_up_at for r in spark.read.parquet(f"{folder}/place_lookups.parquet").collect()}
    located = geo.located_alerts(spark, folder).filter("matched").select(
        geo.parse_iso_utc(F.col("created_at")), "lat", "lng").collect()
    want = by_pairs([(r.lookup_id, asked[r.lookup_id], r.lat, r.lng) for r in got], [tuple(a) for a in located if a[0]])
    assert {r.lookup_id: (r.n_alerts, r.last_at) for r in got} == want and set(want) == set(asked)
    assert sum(r.n_alerts or 0 for r in got) > 0
    odd = f"{data_root}/odd"  # repeated rows and ids
    assert geo.answer_place_lookups(spark, odd).count() == spark.read.parquet(f"{odd}/place_lookups.parquet").count()
