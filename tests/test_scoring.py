"""Scoring, metrics and ranking over small fixed factor tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from ratewise.functions.columns import histogram_bin
from ratewise.operators import scoring

USERS = [(0, [1.0, 2.0]), (1, [2.0, 0.5])]
ITEMS = [("0", [2.0, 3.0]), ("1", [4.0, 0.0]), ("2", [0.0, 2.0])]
TEST = [(0, "0", 9), (0, "1", 5), (1, "1", 3), (2, "0", 7), (1, "3", 4)]


@pytest.fixture
def tables(spark):
    uf = spark.createDataFrame(USERS, "user_id long, features array<double>")
    itf = spark.createDataFrame(ITEMS, "isbn string, features array<double>")
    test = spark.createDataFrame(TEST, "user_id long, isbn string, rating int")
    return uf, itf, test


def test_predictions_drop_cold_rows(tables):
    uf, itf, test = tables
    pred = {(r["user_id"], r["isbn"]): r["prediction"] for r in scoring.predict(test, uf, itf).collect()}
    assert pred == {(0, "0"): 8.0, (0, "1"): 4.0, (1, "1"): 8.0}


def test_histogram_edges(spark):
    vals = spark.createDataFrame([(v,) for v in [0.0, 0.25, 4.99, 5.0, 5.01, float("nan")]], "rmse double")
    hist = {r["bin_start"]: r["n"] for r in scoring.rmse_histogram(vals).collect()}
    assert len(hist) == 20
    assert hist[0.0] == 1 and hist[0.25] == 1 and hist[4.75] == 2 and sum(hist.values()) == 4


def test_histogram_equals_numpy(spark):
    rng = np.random.default_rng(7)
    values = list(rng.uniform(0, 6, 500)) + [5.0, 0.0, 2.5]
    df = spark.createDataFrame([(float(v),) for v in values], "rmse double")
    got = [r["n"] for r in scoring.rmse_histogram(df).orderBy("bin_start").collect()]
    want, _ = np.histogram([v for v in values if v <= 5], bins=np.arange(0, 5.25, 0.25))
    assert got == list(want)


def test_bin_expression_nulls(spark):
    df = spark.createDataFrame([(None,), (-0.1,)], "v double")
    assert [r["b"] for r in df.select(histogram_bin(df["v"]).alias("b")).collect()] == [None, None]
