"""Hand-sized tables with known answers for cleaning, profiling, indexing and splits."""

from __future__ import annotations

import pytest

from ratewise.operators import indexing, splits
from ratewise.plans import preparation, profiling
from tests.fixtures import hand_tables


@pytest.fixture(scope="module")
def hand(tmp_path_factory):
    return hand_tables(str(tmp_path_factory.mktemp("hand")))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_explicit_then_dedupe(spark, hand):
    assert profiling.explicit_ratings(spark, hand).count() == 11
    deduped = preparation.dedupe_ratings(spark, hand)
    assert deduped.count() == 10
    assert deduped.where("user_id = 1 AND isbn = 'A'").first()["rating"] == 8


def test_dataset_counts(spark, hand):
    r = profiling.dataset_counts(spark, hand).first()
    assert (r["n_users"], r["n_books"], r["n_ratings"]) == (7, 4, 11)


def test_histograms(spark, hand):
    assert rows(profiling.user_activity_histogram(spark, hand), "bin", "n") == [(1, 1), (2, 2), (3, 2)]
    assert rows(profiling.item_popularity_histogram(spark, hand), "bin", "n") == [(1, 1), (2, 1), (3, 1), (5, 1)]


def test_top_items_keep_editions_apart(spark, hand):
    got = [(r["rank"], r["isbn"], r["n"]) for r in profiling.top_items(spark, hand).orderBy("rank").collect()]
    assert got == [(1, "A", 5), (2, "B", 3), (3, "C", 1)]


def test_top_users(spark, hand):
    got = [(r["user_id"], r["n"]) for r in profiling.top_users(spark, hand).orderBy("rank").collect()]
    assert got == [(1, 3), (2, 3), (9, 2), (10, 2), (12, 1)]


def test_min_support_is_one_pass(spark, hand):
    got = rows(preparation.min_support(spark, hand, 2, 2), "user_id", "isbn")
    assert got == [(1, "A"), (1, "B"), (2, "A"), (2, "B"), (2, "X"), (9, "B"), (10, "A"), (10, "X")]


def test_indices_follow_frequency_then_text(spark, hand):
    supported = preparation.min_support(spark, hand, 2, 2)
    users = rows(indexing.user_index(supported), "user_id", "user_idx")
    assert users == [(1, 1), (2, 0), (9, 3), (10, 2)]
    items = rows(indexing.item_index(supported), "isbn", "item_idx")
    assert items == [("A", 0), ("B", 1), ("X", 2)]


def test_user_ties_sort_as_decimal_text(spark):
    df = spark.createDataFrame([(9,), (10,), (2,), (2,), (100,)], "user_id long")
    got = [r["user_id"] for r in indexing.user_index(df).orderBy("user_idx").collect()]
    assert got == [2, 10, 100, 9]


def test_folds_of_hand_rows(spark, hand):
    supported = preparation.min_support(spark, hand, 2, 2)
    folded = {(r["user_id"], r["isbn"]): r["fold"] for r in splits.assign_folds(supported).collect()}
    order = [(1, "A"), (1, "B"), (2, "A"), (2, "B"), (2, "X"), (9, "B"), (10, "A"), (10, "X")]
    assert [folded[k] for k in order] == [2, 1, 2, 3, 1, 1, 1, 2]


def test_sample_users(spark, hand):
    supported = preparation.min_support(spark, hand, 2, 2)
    assert sorted(r["user_id"] for r in splits.sample_users(supported, 2).collect()) == [2, 9]


def test_labels_and_short_titles(spark, hand):
    labels = dict(rows(profiling.clean_labels(spark, hand), "isbn", "label"))
    assert labels["B"] == "Pipes¦Lines" and labels["D"] == ""
    short = dict(rows(profiling.short_titles(spark, hand), "isbn", "short_title"))
    assert short["A"] == "The Long Win" and short["D"] is None


def test_rating_matrix_keeps_zeros_and_means_duplicates(spark, hand):
    m = {(r["user_id"], r["isbn"]): r["rating"] for r in preparation.rating_matrix(spark, hand).collect()}
    assert len(m) == 12 and m[(1, "A")] == 7.0 and m[(1, "C")] == 0.0 and (11, "A") not in m


def test_rating_matrix_wide_fills_zero(spark, hand):
    wide = preparation.rating_matrix_wide(spark, hand, ["A", "X"])
    assert wide.columns == ["user_id", "A", "X"]
    got = {r["user_id"]: (r["A"], r["X"]) for r in wide.collect()}
    assert got[1] == (7.0, 0.0) and got[10] == (2.0, 6.0) and 9 not in got


def test_quarantine_reasons(spark, tmp_path):
    from tests.fixtures import write_tables

    # Made-up feed rows, each failing one validation rule.
    bad = [(None, "A", 5), (1, "  ", 5), (1, None, 5), (1, "A", 11), (1, "A", None), (2, "B", 0)]
    folder = write_tables(str(tmp_path / "t"), bad, [("A", "t")], [1])
    from ratewise.sources import read_ratings_feed, split_feed

    split = split_feed(read_ratings_feed(spark, folder))
    reasons = sorted(r["reason"] for r in split.quarantine.collect())
    assert reasons == ["bad_rating", "bad_rating", "blank_isbn", "blank_isbn", "null_user"]
    assert split.valid.count() + len(reasons) == len(bad)


def test_rating_matrix_wide_odd_names(spark, tmp_path):
    from tests.fixtures import write_tables

    # Made-up ids with a dot, a backtick and a space.
    rows = [(1, "a.b", 4), (1, "c`d", 6), (2, "e f", 8), (2, "a.b", 0)]
    folder = write_tables(str(tmp_path / "t"), rows, [("a.b", "t")], [1, 2])
    wide = preparation.rating_matrix_wide(spark, folder, ["a.b", "c`d", "e f"])
    assert wide.columns == ["user_id", "a.b", "c`d", "e f"]
    got = {r[0]: tuple(r[1:]) for r in wide.collect()}
    assert got == {1: (4.0, 6.0, 0.0), 2: (0.0, 0.0, 8.0)}
