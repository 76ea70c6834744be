"""k-core support against a brute-force fixed point; approximate summaries within bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd

from ratewise.plans import exploration, preparation
from ratewise.plans.common import deduped, explicit
from tests.helpers import data_dir


def brute_kcore(df: pd.DataFrame, t: int) -> set:
    while True:
        u = df.groupby("user_id")["isbn"].transform("size")
        i = df.groupby("isbn")["user_id"].transform("size")
        keep = (u >= t) & (i >= t)
        if keep.all():
            return set(zip(df["user_id"], df["isbn"]))
        df = df[keep]


def test_kcore_equals_brute_force(spark):
    tables = data_dir("odd")
    base = deduped(spark, tables).toPandas()
    for t in (2, 5):
        got = {(r["user_id"], r["isbn"]) for r in preparation.kcore_support(spark, tables, t).collect()}
        assert got == brute_kcore(base, t)


def test_kcore_holds_exactly(spark):
    core = preparation.kcore_support(spark, data_dir("sf0.01"), 5).toPandas()
    if len(core):
        assert core.groupby("user_id").size().min() >= 5
        assert core.groupby("isbn").size().min() >= 5


def test_approx_distinct_within_five_percent(spark):
    tables = data_dir("sf0.01")
    e = explicit(spark, tables)
    true_u = e.select("user_id").distinct().count()
    true_i = e.select("isbn").distinct().count()
    r = exploration.approx_distinct_raters(spark, tables).first()
    assert abs(r["users"] - true_u) <= 0.05 * true_u
    assert abs(r["items"] - true_i) <= 0.05 * true_i


def test_activity_quantiles_rank_bounds(spark):
    tables = data_dir("sf0.01")
    counts = np.array([r["count"] for r in explicit(spark, tables).groupBy("user_id").count().collect()])
    for r in exploration.approx_activity_quantiles(spark, tables).collect():
        q, v = r["q"], r["value"]
        assert v in set(counts)
        assert (counts <= v).mean() >= q - 0.01
        assert (counts < v).mean() <= q + 0.01
    assert sorted(r["q"] for r in exploration.approx_activity_quantiles(spark, tables).collect()) == [0.5, 0.9, 0.99, 0.999]


def test_heavy_items_bounds(spark):
    tables = data_dir("sf0.01")
    e = explicit(spark, tables).toPandas()
    n = len(e)
    true = e.groupby("isbn").size()
    got = {r["isbn"]: r["n_est"] for r in exploration.approx_top_items(spark, tables).collect()}
    for isbn, c in true.items():
        if c >= 0.005 * n:
            assert isbn in got
        if c < 0.004 * n:
            assert isbn not in got
    for isbn, est in got.items():
        assert abs(est - true[isbn]) <= 0.001 * n


def test_heavy_items_bounds_on_skewed_rows(spark):
    from ratewise.operators.summaries import heavy_items

    # Made-up skewed ids: a few hot books among many rare ones, spread over partitions.
    rng = np.random.default_rng(11)
    hot = [f"hot{i}" for i in range(5)]
    ids = list(rng.choice(hot, 4000)) + [f"b{i}" for i in rng.integers(0, 30000, 60000)]
    df = spark.createDataFrame([(str(i),) for i in ids], "isbn string").repartition(6)
    n = len(ids)
    true = pd.Series(ids).value_counts()
    got = {r["isbn"]: r["n_est"] for r in heavy_items(df, share=0.005, error=0.0005).collect()}
    for isbn, c in true.items():
        if c >= 0.005 * n:
            assert isbn in got
        if c < 0.004 * n:
            assert isbn not in got
    for isbn, est in got.items():
        assert est <= true[isbn] and true[isbn] - est <= 0.0005 * n
