"""ALS presets on planted low-rank ratings, factor export, scoring, ranking and resume."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.operators import factorization as fz
from ratewise.operators import scoring, splits
from ratewise.plans import modelling

SMALL = fz.Preset("small", rank=4, reg=0.01, iterations=10)


@pytest.fixture(scope="module")
def planted(spark):
    """100 readers x 60 books, half the pairs kept, rating = dot of two rank-2 factor rules."""
    grid = spark.range(100).select(
        F.col("id").cast("int").alias("u"), F.explode(F.sequence(F.lit(0), F.lit(59))).alias("i")
    )
    kept = grid.where(F.abs(F.hash("u", "i")) % 2 == 0)
    rating = scoring.dot(scoring.stand_in_user_features(F.col("u")), scoring.stand_in_item_features(F.col("i")))
    rows = kept.select(
        F.col("u").cast("long").alias("user_id"),
        F.col("i").cast("string").alias("isbn"),
        F.col("u").alias("user_idx"),
        F.col("i").alias("item_idx"),
        rating.cast("float").alias("rating"),
    )
    return splits.holdout_split(rows).cache()


def test_planted_rows(planted):
    assert planted.count() == 3031


def test_factors_predictions_and_cold_rows(spark, planted):
    train = planted.where("role = 'train' AND user_idx < 90")
    test = planted.where("role = 'test'")
    model = fz.fit(train, fz.IBCF, seed=42, blocks=2)
    users = planted.select("user_id", "user_idx").distinct()
    items = planted.select("isbn", "item_idx").distinct()
    factors = fz.factor_table(model, users, items).collect()
    assert all(len(r["features"]) == 20 and all(math.isfinite(x) for x in r["features"]) for r in factors)
    known_users = {r["user_idx"] for r in train.select("user_idx").distinct().collect()}
    assert {int(r["id"]) for r in factors if r["side"] == "user"} == {
        r["user_id"] for r in train.select("user_id").distinct().collect()
    }
    pred = fz.predictions(model, test).collect()
    assert pred and all(r["user_idx"] in known_users for r in pred)
    uf = {r["id"]: np.array(r["features"]) for r in model.userFactors.collect()}
    itf = {r["id"]: np.array(r["features"]) for r in model.itemFactors.collect()}
    for r in pred[:50]:
        assert math.isclose(r["prediction"], float(uf[r["user_idx"]] @ itf[r["item_idx"]]), rel_tol=1e-4, abs_tol=1e-4)


def test_recommendations_equal_brute_force(spark, planted):
    train = planted.where("role = 'train'")
    model = fz.fit(train, SMALL, seed=42, blocks=2)
    users = planted.select("user_id", "user_idx").distinct()
    items = planted.select("isbn", "item_idx").distinct()
    recs = fz.recommendations(model, users, items, k=5).collect()
    uf = {r["id"]: np.array(r["features"]) for r in model.userFactors.collect()}
    itf = {r["id"]: np.array(r["features"]) for r in model.itemFactors.collect()}
    for u in list(uf)[:10]:
        scores = sorted(((float(uf[u] @ f), i) for i, f in itf.items()), reverse=True)
        got = sorted((r for r in recs if r["user_id"] == u), key=lambda r: r["rank"])
        assert [r["rank"] for r in got] == [1, 2, 3, 4, 5]
        for r, (s, _) in zip(got, scores[:5]):
            assert math.isclose(r["score"], s, rel_tol=1e-4, abs_tol=1e-4)


def test_saved_model_predicts_the_same(spark, planted, tmp_path):
    from pyspark.ml.recommendation import ALSModel

    train = planted.where("role = 'train'")
    test = planted.where("role = 'test'")
    model = fz.fit(train, SMALL, seed=42, blocks=2)
    path = str(tmp_path / "m")
    model.write().overwrite().save(path)
    model.write().overwrite().save(path)
    loaded = ALSModel.load(path)
    a = {(r["user_id"], r["isbn"]): r["prediction"] for r in fz.predictions(model, test).collect()}
    b = {(r["user_id"], r["isbn"]): r["prediction"] for r in fz.predictions(loaded, test).collect()}
    assert a == b


def test_cross_validation_resumes(spark, planted, tmp_path, monkeypatch):
    training = splits.assign_folds(planted.drop("role"))
    out = str(tmp_path / "cv")
    first = modelling.cross_validate(spark, training, out, presets=(SMALL,), k=3)
    calls = []
    real_fit = fz.fit
    monkeypatch.setattr(fz, "fit", lambda *a, **kw: calls.append(1) or real_fit(*a, **kw))
    again = modelling.cross_validate(spark, training, out, presets=(SMALL,), k=3)
    assert calls == []
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    rows = {r["fold"]: r for r in again.collect()}
    counts = {r["fold"]: r["count"] for r in training.groupBy("fold").count().collect()}
    assert all(rows[f]["n_test"] == counts.get(f, 0) for f in range(3))
    per_user = spark.read.parquet(f"{out}/per_user")
    assert per_user.groupBy("fold").agg(F.sum("n")).count() == 3


def test_real_model_scores_exactly_the_coverage_rows(spark):
    from ratewise.plans import preparation
    from tests.helpers import data_dir

    tables = data_dir("sf0.001")
    covered = {(r["user_id"], r["isbn"]) for r in preparation.cold_start_coverage(spark, tables).collect()}
    pred = modelling.predict_holdout_ratings(spark, tables).collect()
    for name in ("ubcf", "ibcf"):
        got = {(r["user_id"], r["isbn"]) for r in pred if r["model"] == name}
        assert got == covered
    assert all(math.isfinite(r["prediction"]) for r in pred)


def test_holdout_models_are_fitted_once(spark, monkeypatch):
    from tests.helpers import data_dir

    data = modelling.holdout_data(spark, data_dir("sf0.001"))
    tiny = [fz.Preset("tiny", rank=2, reg=0.1, iterations=2)]
    first = modelling.holdout_models(spark, data, tiny)["tiny"]
    calls = []
    real_fit = fz.fit
    monkeypatch.setattr(fz, "fit", lambda *a, **kw: calls.append(1) or real_fit(*a, **kw))
    again = modelling.holdout_models(spark, data, tiny)["tiny"]
    assert calls == []
    a = {(r["user_id"], r["isbn"]): r["prediction"] for r in fz.predictions(first, data.test).collect()}
    b = {(r["user_id"], r["isbn"]): r["prediction"] for r in fz.predictions(again, data.test).collect()}
    assert a == b
