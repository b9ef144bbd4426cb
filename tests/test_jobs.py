"""Jobs without expected-result SQL, checked against brute-force versions, exact
round trips, stated laws and held-out accuracy on the small tables."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from alertlens.plans import dashboard, geo, model, pages, training, wire


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.01"


def test_page_overlap_against_brute_force(spark, small):
    got = {r.poll_id: (r.n_items, r.n_new, r.possible_gap) for r in pages.page_overlap(spark, small).collect()}
    polls = [r for r in pages.pages(spark, small).collect() if r.data]
    by_query = defaultdict(list)
    for p in polls:
        by_query[p.query].append(p)
    want = {}
    for query, ps in by_query.items():
        ps.sort(key=lambda p: (p.fetched_at, p.poll_id))
        seen = set()
        for i, p in enumerate(ps):
            ids = [x.id for x in p.data]
            n_new = sum(1 for x in ids if x is None or x not in seen)
            prev = {x.id for x in ps[i - 1].data if x.id is not None} if i else None
            gap = bool(i) and len(ids) == 100 and not any(x in prev for x in ids if x is not None)
            want[p.poll_id] = (len(ids), n_new, gap)
            seen.update(x for x in ids if x is not None)
    assert got == want


def test_incident_bursts_against_brute_force(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = sorted(tuple(r) for r in dashboard.incident_bursts(spark, folder).collect())
    docs = dashboard._cells(dashboard._documents(spark, folder, "created_at", "lat", "lng", "prediction"), 16).select(
        "cell_lat", "cell_lng", "created_at", "prediction").collect()
    cells = defaultdict(list)
    for d in docs:
        cells[(d.cell_lat, d.cell_lng)].append((d.created_at, d.prediction))
    want = []
    for (cl, cg), items in cells.items():
        items.sort()
        run = [items[0]]
        for it in items[1:] + [None]:
            if it is not None and (it[0] - run[-1][0]).total_seconds() <= 1800:
                run.append(it)
                continue
            if len(run) >= 3:
                counts = Counter(p for _, p in run)
                top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
                want.append((cl, cg, run[0][0], run[-1][0], len(run), len(counts), top))
            if it is not None:
                run = [it]
    assert got == sorted(want)
    assert got, "expected some bursts at this scale"


def test_approximate_jobs_within_bounds(spark, small):
    lags = wire._lags(spark, small)
    exact = defaultdict(list)
    for r in lags.collect():
        exact[r.day].append(r.lag)
    for r in wire.approx_arrival_lag_quantiles(spark, small).collect():
        values = sorted(exact[r.day])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
    places = geo.approx_distinct_places(spark, small).collect()
    df = geo.located_alerts(spark, small)
    assert places
    for r in places:
        assert 0 < r.n_places <= 1.05 * r.n_alerts
    assert df.count() == wire.alerts(spark, small).count()


def test_tokens_and_buckets_follow_the_ml_stages(spark, small):
    toks = training.tokenize(spark, small)
    assert toks.select("Columnid", "position").distinct().count() == toks.count()
    kept = training.remove_stop_words(spark, small)
    from alertlens.operators.filters import english_stop_words
    stop = set(english_stop_words())
    assert kept.filter(F.lower("token").isin(list(stop))).count() == 0
    tf = training.hashing_tf(spark, small)
    per_doc = kept.groupBy("Columnid").count()
    summed = tf.groupBy("Columnid").agg(F.sum("tf").alias("s"))
    assert per_doc.join(summed, "Columnid").filter(F.col("count") != F.col("s")).count() == 0


def test_classifier_quality_and_reload(spark, small):
    acc = model.model_accuracy(spark, small).first()
    assert acc.accuracy >= 0.9
    hold = model.holdout_accuracy(spark, small).first()
    assert hold.accuracy >= 0.85 and hold.n_train > 0 and hold.n_test > 0
    cm = model.confusion_matrix(spark, small).collect()
    assert len(cm) == 16 and sum(r.n for r in cm if r.label == r.prediction) == hold.correct
    reload = model.model_load(spark, small)
    assert reload.filter((F.col("prediction_before") != F.col("prediction_after"))
                         | (F.abs(F.col("p_before") - F.col("p_after")) > 1e-9)).count() == 0
    scored = model.classify(spark, small)
    total = sum(F.col(c) for c in ["p_fires", "p_robbery", "p_accident", "p_crime"])
    assert scored.filter(F.abs(total - 1.0) > 1e-9).count() == 0


def test_model_save_refuses_then_versions_on_overwrite(spark, small):
    import tempfile
    from alertlens.operators import model as M
    fitted = model.incident_model(spark, small)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/model"
    first = M.save(fitted, root)
    with pytest.raises(FileExistsError):
        M.save(fitted, root)
    second = M.save(fitted, root, overwrite=True)
    assert second != first and second > first
    import os
    assert os.path.exists(first) and os.path.exists(second)
    loaded = M.load(root)
    assert loaded.stages[-1].uid == fitted.stages[-1].uid
    saved = model.model_save(spark, small).collect()
    assert len(saved) == 5


def test_payload_text_matches_python_utf8_decoding(spark, data_root):
    folder = f"{data_root}/odd"
    got = {(r.topic, r.partition, r.offset, r.value_text, r.valid_utf8)
           for r in wire.payload_to_string(spark, folder).collect()}
    raw = wire.wire(spark, folder).select("topic", "partition", "offset", "value").collect()
    want = set()
    for r in raw:
        if r.value is None:
            want.add((r.topic, r.partition, r.offset, None, True))
            continue
        b = bytes(r.value)
        try:
            b.decode("utf-8")
            ok = True
        except UnicodeDecodeError:
            ok = False
        want.add((r.topic, r.partition, r.offset, b.decode("utf-8", errors="replace"), ok))
    assert got == want


def _python_reason(value):
    import json as _json
    if value is None:
        return "null_value"
    b = bytes(value)
    if not b:
        return "empty_value"
    try:
        text = b.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8"
    try:
        obj = _json.loads(text)
    except ValueError:
        return "not_json_object"
    if not isinstance(obj, dict):
        return "not_json_object"
    if obj.get("id") is None:
        return "missing_id"
    if obj.get("text") is None:
        return "missing_text"
    digits = str(obj["id"])
    if not digits.isascii() or not digits.isdigit() or int(digits) > 2**63 - 1:
        return "bad_id"
    return None


def test_quarantine_reasons_match_python(spark, data_root):
    folder = f"{data_root}/odd"
    got = {(r.partition, r.offset, r.reason) for r in wire.quarantine_bad_records(spark, folder).collect()}
    raw = (wire.wire(spark, folder).filter("topic = 'incident_alerts'")
           .select("partition", "offset", "value").collect())
    want = {(r.partition, r.offset, _python_reason(r.value)) for r in raw}
    want = {w for w in want if w[2] is not None}
    assert got == want


def test_json_encode_and_publish_round_trip(spark, data_root):
    folder = f"{data_root}/odd"
    alerts = {r.id: r for r in wire.dedupe_alerts(spark, folder).collect()}
    fields = ["author", "created_at", "id", "lang", "text"]
    for r in wire.json_encode(spark, folder).collect():
        a = alerts[r.id]
        want = {f: getattr(a, f) for f in fields if getattr(a, f) is not None}
        assert json.loads(r.json) == want
        assert list(json.loads(r.json)) == sorted(want)
    for r in wire.wire_publish(spark, folder).collect():
        a = alerts[bytes(r.key).decode("utf-8")]
        want = {f: getattr(a, f) for f in ["created_at", "id", "text"] if getattr(a, f) is not None}
        assert json.loads(bytes(r.value).decode("utf-8")) == want and r.topic == "incident_alerts_clean"


def test_collected_pages_round_trip(spark, data_root):
    folder = f"{data_root}/odd"
    items = {(r.poll_id, r.position): r for r in pages.search_page_scan(spark, folder).collect()}
    records = pages.collect_search_pages(spark, folder).collect()
    assert len(records) == len(items)
    for r in records:
        item = items[(r.poll_id, r.position)]
        want = {f: getattr(item, f) for f in ["author", "created_at", "id", "lang", "text"]
                if getattr(item, f) is not None}
        assert json.loads(bytes(r.value).decode("utf-8")) == want
        assert (None if r.key is None else bytes(r.key).decode("utf-8")) == item.id


def test_class_metrics_agree_with_confusion_matrix(spark, small):
    cm = {(r.label, r.prediction): r.n for r in model.confusion_matrix(spark, small).collect()}
    for r in model.class_metrics(spark, small).collect():
        tp = cm[(r.label, r.label)]
        support = sum(n for (lab, _), n in cm.items() if lab == r.label)
        predicted = sum(n for (_, p), n in cm.items() if p == r.label)
        assert (r.tp, r.support) == (tp, support)
        assert math.isclose(r.precision, tp / predicted if predicted else 0.0)
        assert math.isclose(r.recall, tp / support if support else 0.0)
        p, q = r.precision, r.recall
        assert math.isclose(r.f1, 2 * p * q / (p + q) if p + q else 0.0)
