"""Choosing, calibrating and feeding the classifier."""

import tempfile

import pytest
from pyspark.sql import functions as F

from alertlens.functions.labels import typed_class_name
from alertlens.operators import model as M
from alertlens.operators.selection import calibration_error
from alertlens.plans import selection, text, training


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/model"


def test_the_chosen_penalty_is_fitted_and_saved(spark, folder):
    path = fresh()
    rows = selection.tune_classifier(spark, folder, (0.1, 0.0), model_path=path).collect()
    assert [r.reg_param for r in rows] == [0.0, 0.1] and {r.n for r in rows} == {training.clean_training_set(spark, folder).count()}
    best = max(rows, key=lambda r: (r.correct, -r.reg_param))
    assert [r.reg_param for r in rows if r.chosen] == [best.reg_param] == [M.load(path).stages[-1].getRegParam()]
    # one fold again, by a whole model fitted on the other two
    data = training.cleaned_training_rows(spark, folder).withColumn("fold", F.col("Columnid").cast("long") % 3)
    by_hand = sum(M.score(M.fit(data.filter(F.col("fold") != f), "body"), data.filter(F.col("fold") == f))
                  .filter("prediction = label").count() for f in range(3))
    assert abs(by_hand - rows[0].correct) <= 2 and rows[0].accuracy >= 0.85


def test_calibration_lowers_the_error_and_survives_saving(spark, folder):
    path = fresh()
    rows = selection.calibrate_classifier(spark, folder, path).collect()
    assert len({r.class_name for r in rows}) == 4 and sum(r.n_class for r in rows) == rows[0].n
    assert all(r.error_after <= 0.05 for r in rows)
    assert sum(r.error_after for r in rows) < sum(r.error_before for r in rows)
    bodies = spark.createDataFrame([("Smoke in a building",), ("",), ("qqq zzz",)], "body string")
    for r in M.score(M.load(path), bodies).collect():
        assert abs(sum(r.probability) - 1) < 1e-9 and r.probability[int(r.prediction)] == max(r.probability)


def test_calibration_error_by_hand(spark):
    scored = spark.createDataFrame([(0.0, [0.95, 0.05]), (1.0, [0.92, 0.08]), (1.0, [0.0, 1.0])], "label double, probability array<double>")
    got = {r.label: (r.n, r.n_class, round(r.error, 9)) for r in calibration_error(scored).collect()}
    assert got == {0: (3, 1, round(0.87 / 3, 9)), 1: (3, 2, round(0.87 / 3, 9))}


def test_wrong_labels_are_found(spark, folder):
    found = selection.find_label_errors(spark, folder).cache()
    usable = training.cleaned_training_rows(spark, folder)
    names = F.array(*[F.lit(n) for n in ("fire", "robbery", "accident", "crime")])
    typed = F.array_position(names, typed_class_name(F.col("type_incident"))) - 1
    wrong = usable.filter((typed >= 0) & (typed != F.col("sentiment")))
    assert wrong.join(found, "Columnid", "left_semi").count() >= 0.8 * wrong.count() > 0
    assert found.count() <= 0.2 * usable.count() and found.filter("p_label > 0.5 or p_label < 0").count() == 0


def test_labelled_wordings_are_not_asked_for_again(spark, folder, data_root):
    model = M.fit(training.cleaned_training_rows(spark, folder), "body")
    got = selection.next_alerts_to_label(spark, folder, model=model).collect()
    bodies = {r.id: r.body for r in text.clean_alert_text(spark, folder).collect()}
    known = {r.wording for r in training.clean_training_set(spark, folder).select(selection._wording(F.col("body")).alias("wording")).collect()}
    assert 0 < len(got) <= 200 and len({r.wording for r in got}) == len(got) and not known & {r.wording for r in got}
    assert all(bodies[r.id] == r.body for r in got)
    assert [(r.margin, r.wording) for r in got] == sorted((r.margin, r.wording) for r in got)
    assert selection.next_alerts_to_label(spark, f"{data_root}/odd").count() <= 200
