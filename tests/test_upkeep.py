"""Reports on the bus, the gazetteer and the training data, model life cycle and
continuous indexing, on rows made up here or against plain Python."""

from __future__ import annotations

import random
import tempfile
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from alertlens.operators.fuzzy import canonical_key, fuzzy_geocode
from alertlens.operators.geocode import geocode
from alertlens.plans import geo, model, training, wire


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def test_reason_counts_add_up(spark, odd):
    rows = wire.quarantine_reason_counts(spark, odd).collect()
    bad = wire.quarantine_bad_records(spark, odd).select("partition", "offset").distinct().count()
    assert sum(r.n for r in rows) == bad > 0
    seen = {(r.partition, r.offset, r.timestamp.date()) for r in
            wire.wire(spark, odd).filter("topic = 'incident_alerts'").collect()}
    totals = Counter((p, d) for p, _, d in seen)
    assert all(r.n_records == totals[r.partition, r.day] for r in rows)


def test_delivery_audit_has_each_alert_once(spark, odd):
    rows = {r.id: r for r in wire.alert_delivery_audit(spark, odd).collect()}
    want = defaultdict(list)
    for r in spark.read.parquet(f"{odd}/index_snapshot.parquet").collect():
        if r.id is not None:
            want[r.id].append(r.indexed_at)
    assert len(rows) == wire.alert_delivery_audit(spark, odd).count()
    assert all(rows[i].indexed_at == min((t for t in at if t), default=None) for i, at in want.items())
    assert {i for i, r in rows.items() if r.indexed_at} <= set(want)


def test_district_coverage_counts_all_located_alerts(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = {r.district: r for r in geo.gazetteer_district_coverage(spark, folder).collect()}
    districts = defaultdict(set)
    for r in geo.gazetteer(spark, folder).withColumn("key", geo.tx.place_key(F.col("place"))).collect():
        districts[r.key] |= {r.district} - {None}
    located = Counter(d for r in geo.geocode_join(spark, folder).filter("matched").collect()
                      for d in districts[r.place_key] or {None})
    lines = Counter(d for r in geo.unmatched_places(spark, folder).collect() for d in districts[r.place_key] or {None})
    assert {d: (r.n_located, r.n_unmatched) for d, r in rows.items()} == {d: (located[d], lines[d]) for d in rows}
    assert None in rows and set(located) | set(lines) <= set(rows)


def test_vocabulary_drift_against_python(spark, odd):
    known = {t.token for t in training.remove_stop_words(spark, odd).join(
        training.usable_rows(spark, odd).select("Columnid").distinct(), "Columnid").collect()} - {""}
    bodies = wire.timed_alerts(spark, odd).filter("text is not null").select(
        "id", F.to_date("created_at_ts").alias("day"), training.tx.body_line(F.col("text")).alias("Tweet"))
    want = defaultdict(lambda: [0, 0, 0, 0])
    for r in training.terms(bodies, "Tweet").collect():
        words = [w for w in r.filtered_words if w]
        week = want[r.day - timedelta(days=r.day.weekday())]
        for i, n in enumerate([1, len(words), sum(w not in known for w in words), not any(w in known for w in words)]):
            week[i] += n
    got = {r.week: [r.n_alerts, r.n_terms, r.n_unseen, r.n_blind] for r in training.vocabulary_drift(spark, odd).collect()}
    assert got == dict(want)


def test_names_inside_longer_lines(spark):
    # place lines and names made up for the test
    gazetteer = spark.createDataFrame(
        [("Harbor Street", 40.5, -74.0), ("Harbor", 40.6, -74.1), ("Mill Lane", 40.7, -74.2), ("Mill Lane", 41.0, -74.3),
         ("Null Island", 0.0, 0.0), ("Quarry Road", 40.8, -74.4)], "place string, lat double, lng double")
    lines = ["rt @desk: harbor street", "rt @desk: mill lane", "off null island", "mill ln", "quary road", "nowhere",
             "mill lane off quarry road"]
    alerts = spark.createDataFrame(list(enumerate(lines)), "id int, location string")
    got = {r.location: (r.resolved_key, r.method) for r in fuzzy_geocode(geocode(alerts, gazetteer), gazetteer).collect()}
    assert got == {lines[0]: ("harbor street", "partial"), lines[1]: (None, None), lines[2]: (None, None),
                   lines[3]: (None, None), lines[4]: ("quarry road", "fuzzy"), lines[5]: (None, None),
                   lines[6]: ("quarry road", "partial")}


def test_every_name_within_the_distance_is_found(spark):
    # place names and misspelt lines made up for the test
    pick = random.Random(4)
    names = {"harbor street", "old mill on the far side of the long river bend", "elm road"}
    names |= {"".join(pick.choices("abc", k=pick.randint(2, 9))) + pick.choice([" street", " road", "", " lane & bac road"])
              for _ in range(150)}
    lines = {"hrbor street", "seen off old mill on the far side of the long river bend", "lem road", "west 46 street", "maik street"}
    names |= {"west 45 street", "mair street", "main street"}
    for name in sorted(names) * 4:
        for _ in range(pick.randint(1, 6)):
            at = pick.randrange(len(name) + 1)
            name = name[:at] + pick.choice(["", "a", "b", "x"]) + name[at + pick.randint(0, 1):]
        lines.add(" ".join(name.split()))
    gazetteer = spark.createDataFrame([(n, 40.0 + i / 1000, -74.0) for i, n in enumerate(sorted(names))],
                                      "place string, lat double, lng double")
    alerts = spark.createDataFrame(list(enumerate(sorted(lines))), "id int, location string")
    got = {r.location: r for r in fuzzy_geocode(geocode(alerts, gazetteer), gazetteer).collect()}
    assert got["hrbor street"].resolved_key == "harbor street"
    assert got["seen off old mill on the far side of the long river bend"].method == "partial"
    pairs = spark.createDataFrame([(r.location,) for r in got.values() if r.method in (None, "fuzzy")], "line string") \
        .select("line", canonical_key(F.col("line")).alias("canon")).filter("canon <> ''") \
        .crossJoin(gazetteer.select("place", canonical_key(F.col("place")).alias("name")))
    pairs = pairs.filter("regexp_extract_all(canon, '[0-9]+', 0) = regexp_extract_all(name, '[0-9]+', 0)")
    best = pairs.selectExpr("line", "place", "levenshtein(canon, name) / greatest(length(canon), length(name)) as away") \
        .groupBy("line", "away").agg(F.collect_list("place").alias("places")).groupBy("line").agg(F.min(F.struct("away", "places")).alias("best")).collect()
    want = {r.line: r.best.places[0] if r.best.away <= 0.2 and len(r.best.places) == 1 else None for r in best}
    assert got["west 46 street"].resolved_key is got["maik street"].resolved_key is None
    assert {line: got[line].resolved_key for line in want} == want
    assert sum(x is not None for x in want.values()) > 100


def test_changed_labels_give_another_model(spark, data_root):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = training.labelled(spark, f"{data_root}/odd")
    rows.write.mode("overwrite").parquet(f"{folder}/labelled_alerts.parquet")
    before = model.incident_model(spark, folder).stages[-1].interceptVector
    rows.withColumn("sentiment", F.lit(3) - F.col("sentiment")).write.mode("overwrite") \
        .parquet(f"{folder}/labelled_alerts.parquet")
    assert model.incident_model(spark, folder).stages[-1].interceptVector != before
