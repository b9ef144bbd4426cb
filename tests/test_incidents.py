"""Merged incident reports against links between all pairs."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

from alertlens.operators.incidents import merge_reports
from alertlens.plans import dashboard

REPORTS = "id long, created_at timestamp, lat double, lng double, prediction string, n long"
START = datetime(2026, 3, 1, 22)


def metres(a, b):
    p, q, w = math.radians(a[0]), math.radians(b[0]), math.radians(b[1] - a[1])
    chord = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(w / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(chord)))


def merged_by_pairs(rows):
    group = {r[0]: r[0] for r in rows}

    def top(i):
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    for i, a in enumerate(rows):
        for b in rows[:i]:
            if a[4] == b[4] and None not in (*a[1:5], *b[1:5]) and abs(a[1] - b[1]) <= timedelta(hours=1) and metres(a[2:4], b[2:4]) <= 500:
                group[max(top(a[0]), top(b[0]))] = min(top(a[0]), top(b[0]))
    found = defaultdict(list)
    for r in rows:
        found[top(r[0])].append(r)
    return {(i, g[0][4], min((r[1] for r in g if r[1]), default=None), max((r[1] for r in g if r[1]), default=None), len(g)) for i, g in found.items()}


def test_incidents_equal_links_between_all_pairs(spark):
    draw, rows = random.Random(7), []
    for lat, lng, wide in ((40.7, -74.0, 1), (0.0, 180.0, 1), (-16.8, -180.0, 1), (89.999, 0.0, 90)):
        for _ in range(330):  # about a dozen blocks wide, across midnight
            east = lng + wide * draw.uniform(-0.02, 0.02)
            rows.append((len(rows), START + timedelta(seconds=draw.randrange(0, 40_000)), lat + draw.uniform(-0.02, 0.001),
                         (east + 180) % 360 - 180, draw.choice(["fires", "crime"]), 0))
    exact = START + timedelta(hours=1)
    rows += [(5000, START, 10.0, 10.0, "fires", 0), (5001, exact, 10.0, 10.0, "fires", 0), (5002, exact + timedelta(microseconds=3600000001), 10.0, 10.0, "fires", 0)]
    rows += [(6000 + i, *odd, 0) for i, odd in enumerate([(None, 10.0, 10.0, "fires"), (START, None, 10.0, "fires"), (START, 10.0, 10.0, None)])]
    got = merge_reports(spark.createDataFrame(rows, REPORTS).repartition(5)).collect()
    assert {tuple(r) for r in got} == merged_by_pairs(rows) and sum(r.n_reports for r in got) == len(rows)


def test_a_busy_place_and_no_reports(spark):
    busy = spark.range(20_000).selectExpr("id", "timestamp'2026-01-01' + make_interval(0, 0, 0, 0, 0, 0, id) as created_at",
                                          "40.0D as lat", "-70.0D as lng", "'crime' as prediction")
    assert [(r.incident_id, r.n_reports) for r in merge_reports(busy).collect()] == [(0, 20_000)]
    assert merge_reports(busy.limit(0)).count() == 0


def test_located_documents_are_all_counted(spark, data_root):
    for name in ("sf0.01", "odd"):
        got = dashboard.merge_incident_reports(spark, f"{data_root}/{name}")
        docs = dashboard._documents(spark, f"{data_root}/{name}", "lat", "lng").filter("not coalesce(lat = 0 and lng = 0, false)").count()
        assert got.groupBy().sum("n_reports").first()[0] == docs >= got.count()
