"""Operators on small made-up rows: decoding reasons, dedupe choice,
gazetteer keys, filters, features and the classifier."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from alertlens.operators import filters
from alertlens.operators.decode import quarantine
from alertlens.operators.dedupe import dedupe_alerts
from alertlens.operators.features import document_frequency, hashed, sparse_entries
from alertlens.operators.geocode import geocode, normalise_gazetteer
from alertlens.schemas import BUS_RECORD, GAZETTEER

T0 = dt.datetime(2026, 1, 1, 10, 0)


def _record(value, partition=0, offset=0, minutes=0, topic="incident_alerts"):
    raw = value.encode("utf-8") if isinstance(value, str) else value
    return (None, raw, topic, partition, offset, T0 + dt.timedelta(minutes=minutes), 0)


def _alert(i, text="Harbor Street\nSmoke", **extra):
    # made-up alert for the test
    return json.dumps({"id": i, "created_at": "2026-01-01T10:00:00.000Z", "text": text, **extra}, sort_keys=True)


def test_quarantine_reasons(spark):
    # made-up records, deliberately broken for the test
    rows = [
        _record(None, offset=1),
        _record(b"", offset=2),
        _record("café".encode("latin-1"), offset=3),
        _record('{"id":', offset=4),
        _record('{"text": "x"}', offset=5),
        _record('{"id": "1"}', offset=6),
        _record('{"id": "A1", "text": "x"}', offset=7),
        _record('{"id": 12, "text": "x"}', offset=8),
        _record('[1, 2]', offset=9),
        _record('{"id": "99999999999999999999", "text": "x"}', offset=10),
    ]
    df = spark.createDataFrame(rows, BUS_RECORD)
    got = {r.offset: r.reason for r in quarantine(df).collect()}
    assert got == {1: "null_value", 2: "empty_value", 3: "not_utf8", 4: "not_json_object",
                   5: "missing_id", 6: "missing_text", 7: "bad_id", 9: "not_json_object", 10: "bad_id"}


def test_dedupe_keeps_earliest_and_counts_copies(spark):
    rows = [
        _record(_alert("7", author="late"), partition=1, offset=5, minutes=30),
        _record(_alert("7", author="first"), partition=2, offset=9, minutes=0),
        _record(_alert("7", author="tie"), partition=1, offset=3, minutes=0),
        _record(_alert("7", author="tie"), partition=1, offset=3, minutes=0),
        _record('{"id": 8, "text": "only"}', partition=0, offset=1),
        _record('{"id": "9"}', partition=0, offset=2),
        _record(_alert("10"), topic="ops_heartbeat"),
    ]
    out = {r.id: r for r in dedupe_alerts(spark.createDataFrame(rows, BUS_RECORD)).collect()}
    assert set(out) == {"7", "8"}
    assert out["7"].author == "tie" and out["7"].copies == 4
    assert out["8"].text == "only" and out["8"].copies == 1


def test_gazetteer_keys_unique_and_ambiguous(spark):
    gaz = spark.createDataFrame([
        ("Harbor Street", 40.1, -73.9, "street", "A"),
        ("harbor  street ", 40.1, -73.9, "alias", "A"),
        ("Twin Park", 40.2, -73.8, "landmark", "B"),
        ("TWIN PARK", 40.3, -73.7, "alias", "B"),
        ("Nowhere", None, None, "street", None),
    ], GAZETTEER)
    keys = {r.place_key: r for r in normalise_gazetteer(gaz).collect()}
    assert set(keys) == {"harbor street", "twin park"}
    assert keys["harbor street"].n_rows == 2 and not keys["harbor street"].ambiguous
    assert keys["twin park"].ambiguous and keys["twin park"].lat is None
    alerts = spark.createDataFrame([("1", "HARBOR street"), ("2", "Twin Park"), ("3", ""), ("4", "Nowhere")],
                                   "id string, location string")
    got = {r.id: (r.matched, r.lat, r.ambiguous) for r in geocode(alerts, gaz).collect()}
    assert got == {"1": (True, 40.1, False), "2": (False, None, True), "3": (False, None, False),
                   "4": (False, None, False)}


def test_gazetteer_may_come_normalised(spark):
    gaz = spark.createDataFrame([("Harbor Street", 40.1, -73.9, "street", "A"), ("Twin Park", 40.2, -73.8, "landmark", "B"),
                                 ("TWIN PARK", 40.3, -73.7, "alias", "B")], GAZETTEER)
    alerts = spark.createDataFrame([("1", "HARBOR street"), ("2", "Twin Park"), ("3", "")], "id string, location string")
    want = sorted(geocode(alerts, gaz).collect())
    assert sorted(geocode(alerts, normalise_gazetteer(gaz)).collect()) == want and len(want) == 3


def test_english_only_and_author_filter(spark):
    df = spark.createDataFrame([
        ("1", "en", "Fuego en el edificio"),
        ("2", "es", "the fire is in the building"),
        ("3", None, "the fire is in the building"),
        ("4", "und", "Fuego en el edificio"),
        ("5", None, ""),
    ], "id string, lang string, text string")
    kept = {r.id for r in filters.english_only(df).collect()}
    assert kept == {"1", "3"}
    watch = spark.createDataFrame([("@Desk ", True), ("other", False), ("other", True), ("gone", False)],
                                  "account string, active boolean")
    alerts = spark.createDataFrame([("1", "desk"), ("2", "DESK"), ("3", "gone"), ("4", None), ("5", "other")],
                                   "id string, author string")
    assert {r.id for r in filters.author_filter(alerts, watch).collect()} == {"1", "2", "5"}


def test_hashing_buckets_and_idf(spark):
    docs = spark.createDataFrame([("a", "fire fire car"), ("b", "car"), ("c", "car crime"), ("d", "")],
                                 "k string, t string")
    entries = sparse_entries(hashed(docs, "t"), "tf", ["k"], "bucket", "tf")
    got = {(r.k, r.bucket): r.tf for r in entries.collect()}
    assert got[("a", 26263)] == 2.0 and got[("a", 6042)] == 1.0
    assert got[("c", 33803)] == 1.0 and got[("d", 52572)] == 1.0
    idf = {r.bucket: r.idf for r in document_frequency(entries.filter(F.col("k") != "d"), 3).collect()}
    import math
    assert math.isclose(idf[26263], math.log(4 / 2)) and math.isclose(idf[6042], 0.0, abs_tol=1e-12)


def test_tokenizer_and_stop_words(spark):
    from alertlens.operators.features import terms
    df = spark.createDataFrame([("Car  FIRE, on I-95",), (" a",), ("The  fire fire the, not",)], "t string")
    rows = terms(df, "t").select("t", "tokens", "filtered_words").collect()
    got = {r.t: (r.tokens, r.filtered_words) for r in rows}
    assert got["Car  FIRE, on I-95"][0] == ["car", "", "fire,", "on", "i-95"]
    assert got[" a"][0] == ["", "a"]
    assert got["The  fire fire the, not"][1] == ["", "fire", "fire", "the,"]


def test_enrichment_equals_diagonal_of_pairing(spark):
    from alertlens.operators.geocode import with_default_coordinates
    from alertlens.operators.cleaning import split_alerts
    # made-up alerts and gazetteer rows
    alerts = spark.createDataFrame([("1", "Harbor Street\nSmoke"), ("2", "Fire downtown"), ("3", "Pier 9\n\nx")],
                                   "id string, text string")
    gaz = spark.createDataFrame([("harbor street", 40.1, -73.9, "street", "A"), ("Pier 9", 40.2, -73.8, "landmark", "B")],
                                GAZETTEER)
    enriched = with_default_coordinates(geocode(split_alerts(alerts), gaz)).select("id", "text", "lat", "lng", "Tweet")
    # the literal all-pairs form, kept only where an alert meets its own enrichment row
    pairs = alerts.alias("a").crossJoin(enriched.alias("e")).filter(F.col("a.id") == F.col("e.id"))
    diagonal = pairs.select("a.id", "a.text", "e.lat", "e.lng", "e.Tweet")
    assert sorted(map(tuple, enriched.collect())) == sorted(map(tuple, diagonal.collect()))
    assert enriched.count() == alerts.count()


def test_geocode_without_broadcast_gives_same_rows(spark, data_root):
    from alertlens.plans import geo
    folder = f"{data_root}/odd"
    from alertlens.operators.cleaning import split_alerts
    from alertlens.plans.wire import alerts as decoded_alerts
    split = split_alerts(decoded_alerts(spark, folder))
    gaz = geo.gazetteer(spark, folder)
    cols = ["id", "place_key", "lat", "lng", "matched", "ambiguous"]
    broadcast = sorted(map(repr, geocode(split, gaz).select(*cols).collect()))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled_df = geocode(split, gaz).select(*cols)
        shuffled = sorted(map(repr, shuffled_df.collect()))
        plan = shuffled_df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "BroadcastHashJoin" not in plan
    assert broadcast == shuffled


def test_sql_stop_words_are_sparks(spark):
    from alertlens.operators.filters import english_stop_words
    from alertlens.plans.expected_sql import ENGLISH_STOP_WORDS
    assert ENGLISH_STOP_WORDS == english_stop_words()
