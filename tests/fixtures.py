"""Small input tables built by the tests, written as Parquet folders of tables."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)

# Hand-sized ratings (user_id, isbn, book_rating): repeated pairs, zeros, a NULL rating,
# a book missing from the catalogue (X) and a reader without ratings (13).
HAND_RATINGS = [
    (1, "A", 8), (1, "A", 6), (1, "B", 5), (1, "C", 0),
    (2, "A", 9), (2, "B", 7), (2, "X", 4),
    (9, "B", 10), (9, "C", 3),
    (10, "A", 2), (10, "X", 6),
    (11, "D", 0), (11, "A", None),
    (12, "A", 1),
]
HAND_USERS = [1, 2, 9, 10, 11, 12, 13]
# Catalogue rows (isbn, title): two books share a title, one title has a pipe, one is NULL.
HAND_ITEMS = [("A", "The Long Winter Road"), ("B", "Pipes|Lines"), ("C", "The Long Winter Road"), ("D", None)]


def ratings_table(rows: list[tuple]) -> pa.Table:
    """Feed rows (user_id, isbn, book_rating[, rated_at, loaded_at]) as an Arrow table."""
    users, isbns, ratings, rated, loaded = [], [], [], [], []
    for n, r in enumerate(rows):
        users.append(r[0])
        isbns.append(r[1])
        ratings.append(r[2])
        at = r[3] if len(r) > 3 else T0 + dt.timedelta(hours=n)
        rated.append(at)
        loaded.append(r[4] if len(r) > 4 else at + dt.timedelta(minutes=30))
    ts = pa.timestamp("us", tz="UTC")
    return pa.table(
        {
            "user_id": pa.array(users, pa.int64()),
            "isbn": pa.array(isbns, pa.string()),
            "book_rating": pa.array(ratings, pa.int32()),
            "rated_at": pa.array(rated, ts),
            "loaded_at": pa.array(loaded, ts),
        }
    )


def catalog_table(items: list[tuple]) -> pa.Table:
    n = len(items)
    return pa.table(
        {
            "isbn": pa.array([i[0] for i in items], pa.string()),
            "book_title": pa.array([i[1] for i in items], pa.string()),
            "book_author": pa.array(["Someone"] * n, pa.string()),
            "year_of_publication": pa.array([2000] * n, pa.int32()),
            "image_url_s": pa.array([None] * n, pa.string()),
            "image_url_m": pa.array([None] * n, pa.string()),
            "image_url_l": pa.array([None] * n, pa.string()),
        }
    )


def profiles_table(users: list[int]) -> pa.Table:
    n = len(users)
    return pa.table(
        {
            "user_id": pa.array(users, pa.int64()),
            "location": pa.array(["somewhere"] * n, pa.string()),
            "age": pa.array([None] * n, pa.int32()),
        }
    )


def write_tables(folder: str, ratings: list[tuple], items: list[tuple], users: list[int]) -> str:
    os.makedirs(folder, exist_ok=True)
    pq.write_table(ratings_table(ratings), os.path.join(folder, "book_ratings.parquet"))
    pq.write_table(catalog_table(items), os.path.join(folder, "book_catalog.parquet"))
    pq.write_table(profiles_table(users), os.path.join(folder, "reader_profiles.parquet"))
    return folder


def hand_tables(folder: str) -> str:
    return write_tables(folder, HAND_RATINGS, HAND_ITEMS, HAND_USERS)
