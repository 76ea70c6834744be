"""Similar books, editions, bulk accounts, repaired ids and the backtest on small and given tables."""

from __future__ import annotations

import datetime as dt
import random

import duckdb
import numpy as np
import pandas as pd
import pytest

from ratewise.operators import accounts, editions, similarity
from ratewise.operators.components import connected_components
from ratewise.operators.stored import stored
from ratewise.plans import backtesting, curation, neighbours
from tests.helpers import assert_same, data_dir

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_similar_books_match_sql(spark, scale):
    assert_same(neighbours.similar_books(spark, data_dir(scale)), data_dir(scale), neighbours.SIMILAR_BOOKS_SQL)


def test_busy_readers_count_in_every_pair(spark, monkeypatch):
    """Two readers rated all books, others a few; blocks are small, so that busy readers are split."""
    monkeypatch.setattr(similarity, "BOOKS_PER_BLOCK", 7)
    draw = random.Random(5)
    rated = {(u, f"b{i}"): draw.randint(1, 10) for u in (1, 2) for i in range(60)}
    rated |= {(u, f"b{i}"): draw.randint(1, 10) for u in range(3, 60) for i in draw.sample(range(60), 12)}
    rows = spark.createDataFrame([(u, b, r) for (u, b), r in rated.items()], "user_id bigint, isbn string, rating int")
    got = {(r["a"], r["b"]): (r["n_common"], r["product"]) for r in similarity.common_readers(rows).collect()}
    books = sorted({b for _, b in rated})
    want = {}
    for a in books:
        for b in books:
            common = [u for u in range(1, 60) if (u, a) in rated and (u, b) in rated]
            if a < b and len(common) >= 5:
                want[a, b] = len(common), sum(rated[u, a] * rated[u, b] for u in common)
    assert want and got == want


def test_pairs_of_busy_readers_are_not_written(spark, monkeypatch):
    """Eight readers who rated all of 200 books share 19,900 pairs; only ratings and nearest books are stored."""
    written = []

    def counted(df, name):
        table = stored(df, name)
        written.append(table.count())
        return table

    monkeypatch.setattr(similarity, "stored", counted)
    rated = [(u, f"b{i:03}", 1 + (u * i) % 10) for u in range(8) for i in range(200)]
    got = similarity.similar_books(spark.createDataFrame(rated, "user_id bigint, isbn string, rating int")).collect()
    assert len(got) == 2_000 and {r["n_common"] for r in got} == {8}
    assert max(written) <= 2_000


@pytest.mark.parametrize("at_once", [1, 40, 300, 4_000_000])
def test_common_readers_do_not_depend_on_how_many_are_counted_at_once(monkeypatch, at_once):
    monkeypatch.setattr(similarity, "TRIPLES_AT_ONCE", at_once)
    draw = random.Random(3)
    rated = {(u, b): draw.randint(0, 10) for u in range(30) for b in draw.sample(range(20), draw.randint(1, 15))}
    table = pd.DataFrame([(b, u, r) for (u, b), r in rated.items()], columns=["book", "user_id", "rating"])
    left, right = table[table["book"] < 12], table[table["book"] >= 8]
    got = {(a, b): (n, p) for found in similarity._common(left, right, 5) for a, b, n, p in zip(*(x.tolist() for x in found))}
    want = {}
    for a in range(12):
        for b in range(8, 20):
            common = [u for u in range(30) if (u, a) in rated and (u, b) in rated]
            if a != b and len(common) >= 5:
                want[a, b] = len(common), sum(rated[u, a] * rated[u, b] for u in common)
    assert want and got == want


def test_similarities_round_halves_up():
    values = np.array([0.0078125, 0.1234565, 0.12345649999, 0.9999995, 1.0, 0.0])
    assert similarity._millionths(values).tolist() == [7813, 123457, 123456, 1_000_000, 1_000_000, 0]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_repaired_ids_match_sql_and_stay_repaired(spark, tmp_path, scale):
    tables = data_dir(scale)
    first = curation.repair_isbns(spark, tables, str(tmp_path / "first"))
    assert_same(first, tables, curation.REPAIR_ISBNS_SQL)
    ids = curation.repair.repaired_ids(first, curation.read_catalog(spark, tables))
    assert ids.where("isbn != typed_isbn").count() == 0


def test_planted_bulk_accounts_are_flagged_with_reasons(spark):
    draw = random.Random(1)

    def reader(user, n, per_day, values):
        return [(user, f"b{i}", draw.choice(values), START + dt.timedelta(days=i // per_day)) for i in range(n)]

    usual = [0, 0, 0, 0, 5, 6, 7, 8, 9, 10]
    rows = [row for u in range(60) for row in reader(u, draw.randint(40, 90), 1, usual)]
    rows += reader(100, 900, 60, usual) + reader(101, 400, 1, [10]) + reader(102, 2_000, 100, [0]) + reader(103, 20, 20, [10])
    table = spark.createDataFrame(rows, "user_id bigint, isbn string, rating int, rated_at timestamp")
    got = {r["user_id"]: r["reasons"] for r in accounts.flag_bulk_accounts(table).collect()}
    assert got == {100: ["fast"], 101: ["uniform"], 102: ["fast", "uniform"]}
    assert accounts.flag_bulk_accounts(table.limit(0)).count() == 0


def test_the_busy_account_is_flagged(spark):
    tables = data_dir("sf0.01")
    [(busiest,)] = duckdb.sql(f"SELECT mode(user_id) FROM '{tables}/book_ratings.parquet'").fetchall()
    assert [r["user_id"] for r in curation.flag_bulk_accounts(spark, tables).collect()] == [busiest]


def test_editions_of_one_work_are_linked(spark):
    """Made-up catalogue rows: works 1 to 4 with their editions, and books that only look alike."""
    rows = [
        ("01", "The Quiet Harbor", "Elwen Tamkasel", 1), ("02", "QUIET HARBOR ", "TAMKASEL, Elwen", 1),
        ("03", "The Quiet Harbor (Large Print)", "E. Tamkasel", 1), ("04", "The Quiet Harbour: A Novel", "elwen tamkasel", 1),
        ("05", "The Quiet Harbor", "Elwen Tamkassel", 1), ("06", "The Quiet Harbor", "Marfa Dorquin", 2),
        ("07", "Iron Lantern (Book 1)", "Elwen Tamkasel", 3), ("08", "Iron Lantern (Book 2)", "Elwen Tamkasel", 4),
        ("09", None, "Elwen Tamkasel", 5), ("10", None, "Elwen Tamkasel", 6), ("11", "The Quiet Harbor", None, 7), ("12", "", "", 8),
        ("13", "Iron Lantern (Book 1): Revised Edition", "E. Tamkasel", 3),
        ("14", "Voyage", "Rosven Isdunka", 9), ("15", "The Voyage", "Relo Isdunka", 10), ("16", "Voyage", "R. Isdunka", 11),
    ]
    books = spark.createDataFrame(rows, "isbn string, book_title string, book_author string, work int")
    got = {r["isbn"]: r["work_id"] for r in editions.link_editions(books).collect()}
    first = {}
    for isbn, *_, work in rows:
        first.setdefault(work, isbn)
    assert got == {isbn: first[work] for isbn, *_, work in rows}


def test_every_catalogued_book_has_one_work(spark):
    rows = neighbours.link_editions(spark, data_dir("odd")).collect()
    listed = duckdb.sql(f"SELECT DISTINCT isbn FROM '{data_dir('odd')}/book_catalog.parquet'").fetchall()
    assert sorted(r["isbn"] for r in rows) == sorted(i for i, in listed)
    works = {}
    for r in rows:
        works.setdefault(r["work_id"], []).append(r)
    for work, members in works.items():
        assert work == min(r["isbn"] for r in members)
        assert {(r["n_editions"], r["work_ratings"]) for r in members} == {(len(members), sum(r["n_ratings"] for r in members))}


def test_components_of_a_chain_a_star_and_a_ring(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(50, i) for i in range(51, 90)] + [(100 + i, 100 + (i + 1) % 7) for i in range(7)]
    got = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 1 if i <= 40 else 50 if i < 90 else 100 for i in [*range(1, 41), *range(50, 90), *range(100, 107)]}


def test_moment_by_which_a_share_was_loaded(spark):
    times = [START + dt.timedelta(microseconds=i * i * 999_983) for i in range(1_000)]
    rows = spark.createDataFrame([(t,) for t in times], "loaded_at timestamp")
    assert backtesting.moment_loaded(rows) == times[799]
    assert backtesting.moment_loaded(rows, 1) == times[9]
    assert backtesting.moment_loaded(rows.limit(0)) is None


def test_no_later_row_enters_training(spark):
    """Readers 1 to 6 rate books a to f before the moment; later rows are new pairs, raised ratings or late deliveries."""
    moment = START + dt.timedelta(days=10)
    before, after = START, START + dt.timedelta(days=20)
    rows = [(u, b, 5, before, before) for u in range(1, 7) for b in "abcdef" if (u, b) != (1, "a")]
    rows += [(1, "a", 9, after, after), (2, "b", 10, after, after), (7, "a", 9, after, after), (1, "z", 9, after, after), (3, "g", 8, before, after)]
    explicit = spark.createDataFrame(rows, "user_id bigint, isbn string, rating int, rated_at timestamp, loaded_at timestamp")
    train, later = backtesting.past_and_later(explicit, moment)
    assert {r["rating"] for r in train.collect()} == {5} and train.count() == 35
    assert [tuple(r) for r in later.collect()] == [(1, "a")]


BACKTEST_COUNTS_SQL = """
WITH e AS (
    SELECT user_id, isbn, book_rating AS rating, rated_at, loaded_at FROM book_ratings
    WHERE user_id IS NOT NULL AND regexp_matches(isbn, '[^ \\t\\n\\r\\f\\x0B]') AND book_rating BETWEEN 1 AND 10
),
m AS (SELECT min(loaded_at) AS t FROM (SELECT loaded_at, count(*) OVER (ORDER BY loaded_at) AS n FROM e) WHERE 100 * n >= 80 * (SELECT count(*) FROM e)),
loaded AS (SELECT DISTINCT user_id, isbn FROM e, m WHERE loaded_at <= t),
train AS (
    SELECT * FROM loaded
    WHERE user_id IN (SELECT user_id FROM loaded GROUP BY 1 HAVING count(*) >= 5) AND isbn IN (SELECT isbn FROM loaded GROUP BY 1 HAVING count(*) >= 5)
),
later AS (
    SELECT DISTINCT user_id, isbn FROM e, m
    WHERE rated_at > t AND user_id IN (SELECT user_id FROM train) AND isbn IN (SELECT isbn FROM train)
      AND (user_id, isbn) NOT IN (SELECT (user_id, isbn) FROM loaded)
),
popular AS (SELECT isbn FROM train GROUP BY isbn ORDER BY count(*) DESC, isbn LIMIT 10)
SELECT count(DISTINCT user_id) AS n_readers, count(*) AS n_targets, count(*) FILTER (WHERE isbn IN (SELECT isbn FROM popular)) AS hits FROM later
"""


def test_backtest_counts_match_sql(spark):
    tables = data_dir("sf0.01")
    rows = backtesting.backtest_recommendations(spark, tables)
    assert_same(rows.where("model = 'popular'").select("n_readers", "n_targets", "hits"), tables, BACKTEST_COUNTS_SQL)
    found = {r["model"]: r for r in rows.collect()}
    assert set(found) == {"popular", "ubcf", "ibcf"} and len({(r["n_readers"], r["n_targets"]) for r in found.values()}) == 1
    assert all(0 <= r["hits"] <= r["n_targets"] and r["recall"] == r["hits"] / r["n_targets"] for r in found.values())
