"""The modelling jobs on the smallest tables: which rows they return is exact, and what was learned is sane."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from ratewise.operators import factorization as fz
from ratewise.plans import modelling, preparation
from tests.helpers import data_dir

RANKS = {"ubcf": 50, "ibcf": 20}


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def split(spark, tables):
    """Hold-out rows by role: {(user_id, isbn): rating}."""
    rows = defaultdict(dict)
    for r in preparation.holdout_split(spark, tables).collect():
        rows[r["role"]][r["user_id"], r["isbn"]] = r["rating"]
    return rows


@pytest.fixture(scope="module")
def covered(spark, tables):
    return {(r["user_id"], r["isbn"]) for r in preparation.cold_start_coverage(spark, tables).collect()}


@pytest.mark.parametrize("job", [modelling.als_ubcf, modelling.als_ibcf], ids=["ubcf", "ibcf"])
def test_factors_of_every_trained_reader_and_book(spark, tables, split, job):
    rows = job(spark, tables).collect()
    train = split["train"]
    assert Counter((r["side"], r["id"]) for r in rows) == Counter({("user", str(u)) for u, _ in train} | {("item", i) for _, i in train})
    assert {len(r["features"]) for r in rows} == {RANKS[job.__name__.removeprefix("als_")]}
    factors = {(r["side"], r["id"]): np.array(r["features"]) for r in rows}
    assert all(np.isfinite(f).all() for f in factors.values())
    errors = [rating - factors["user", str(u)] @ factors["item", i] for (u, i), rating in train.items()]
    assert np.sqrt(np.mean(np.square(errors))) < np.std(list(train.values()))


def test_exported_factors_carry_real_ids(spark, tables, split):
    readers = modelling.user_factors(spark, tables).collect()
    books = modelling.item_factors(spark, tables).collect()
    assert sorted(r["user_id"] for r in readers) == sorted({u for u, _ in split["train"]})
    assert sorted(r["isbn"] for r in books) == sorted({i for _, i in split["train"]})
    assert {len(r["features"]) for r in readers} == {50} and {len(r["features"]) for r in books} == {20}


def test_a_saved_model_predicts_as_the_fitted_one(spark, tables, covered, tmp_path, monkeypatch):
    fitted = []
    fit = fz.fit
    monkeypatch.setattr(fz, "fit", lambda *a, **kw: fitted.append(a[1].name) or fit(*a, **kw))
    rows = modelling.model_roundtrip(spark, tables, str(tmp_path / "models")).collect()
    assert sorted(fitted) == sorted(RANKS)
    assert Counter((r["model"], r["user_id"], r["isbn"]) for r in rows) == Counter((m, *pair) for m in RANKS for pair in covered)
    assert all(r["prediction_saved"] == r["prediction_loaded"] for r in rows)


def test_lists_for_all_readers_equal_brute_force(spark, tables):
    got = defaultdict(dict)
    for r in modelling.recommend_all_users(spark, tables).collect():
        got[r["model"], r["user_id"]][r["rank"]] = r["isbn"], r["score"]
    for name, job in (("ubcf", modelling.als_ubcf), ("ibcf", modelling.als_ibcf)):
        sides = defaultdict(dict)
        for r in job(spark, tables).collect():
            sides[r["side"]][r["id"]] = np.array(r["features"])
        books = np.array(list(sides["item"].values()))
        assert {u for m, u in got if m == name} == {int(u) for u in sides["user"]}
        for user, factor in sides["user"].items():
            best = np.sort(books @ factor)[::-1][:10]
            found = got[name, int(user)]
            assert sorted(found) == list(range(1, len(best) + 1)) and len({i for i, _ in found.values()}) == len(best)
            assert [found[rank][1] for rank in sorted(found)] == pytest.approx(list(best), rel=1e-4, abs=1e-4)


def test_lists_for_sampled_readers(spark, tables, split):
    sampled = {r["user_id"] for r in preparation.sample_users(spark, tables).collect()} & {u for u, _ in split["train"]}
    size = min(10, len({i for _, i in split["train"]}))
    rows = modelling.recommend_top_k(spark, tables).collect()
    assert Counter((r["model"], r["user_id"], r["rank"]) for r in rows) == Counter(
        (m, u, rank) for m in RANKS for u in sampled for rank in range(1, size + 1)
    )
    assert all(r["title"] and len(r["title"]) <= 12 for r in rows)
