"""Item-based neighbours: the books most similar to each book by how readers rated both.

Pairs of books that share a reader grow with the square of a reader's books, so they are
never written.  Books are dealt into blocks, every two blocks meet in one task, and the task
counts the common readers of its pairs a bounded number at a time.  It returns only pairs
with enough common readers, or each book's nearest ones.  What is shuffled is the ratings,
once for each block they meet.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise import settings
from ratewise.operators import indexing
from ratewise.operators.stored import stored

MIN_COMMON = 5
# Books of one block at most, on average, and the least number of blocks, which lets small tables use several cores.
BOOKS_PER_BLOCK = 100_000
MIN_BLOCKS = 8
# (reader, book, other book) triples that a task holds at once.
TRIPLES_AT_ONCE = 4_000_000

PAIR_SCHEMA = "a int, b int, n_common long, product long"
NEAREST_SCHEMA = "book int, neighbour int, n_common long, millionths long"


def _common(left: pd.DataFrame, right: pd.DataFrame, min_common: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Pairs of a left and a right book with enough common readers: a, b, n_common, product.

    Each left book comes out in one piece.  Ratings are whole numbers from 0.
    """
    left, right = left.sort_values("book"), right.sort_values("user_id")
    books, first = np.unique(left["book"].to_numpy(), return_index=True)
    others, other = np.unique(right["book"].to_numpy(), return_inverse=True)
    x, y = left["rating"].to_numpy(np.int64), right["rating"].to_numpy(np.int64)
    row = np.repeat(np.arange(len(books)), np.diff(first, append=len(left)))
    readers = right["user_id"].to_numpy()
    start = np.searchsorted(readers, left["user_id"].to_numpy(), "left")
    met = np.searchsorted(readers, left["user_id"].to_numpy(), "right") - start
    before = np.concatenate([[0], np.cumsum(met)])
    bits = int(x.max() * y.max()).bit_length()

    def triples(low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of the left ratings ``low`` to ``high`` and of the right ratings by the same readers."""
        n = met[low:high]
        return np.repeat(np.arange(low, high), n), np.arange(n.sum()) + np.repeat(start[low:high] - before[low:high] + before[low], n)

    ends = np.append(first[1:], len(left))
    at = 0
    while at < len(books):
        low = first[at]
        until = int(np.searchsorted(before[ends], before[low] + TRIPLES_AT_ONCE, "right"))
        if until > at + 1:
            mine, theirs = triples(low, ends[until - 1])
            keys = (((row[mine] - at) * len(others) + other[theirs]) << bits) | (x[mine] * y[theirs])
            keys.sort()
            pairs = keys >> bits
            begin = np.flatnonzero(np.diff(pairs, prepend=-1))
            n = np.diff(begin, append=len(keys))
            product = np.add.reduceat(keys & ((1 << bits) - 1), begin) if len(keys) else n
            enough = n >= min_common
            a, b = np.divmod(pairs[begin[enough]], len(others))
            n, product = n[enough], product[enough]
        else:
            until = at + 1
            n, product = np.zeros(len(others), np.int64), np.zeros(len(others), np.int64)
            while low < ends[at]:
                high = max(low + 1, min(ends[at], int(np.searchsorted(before, before[low] + TRIPLES_AT_ONCE, "right")) - 1))
                mine, theirs = triples(low, high)
                n += np.bincount(other[theirs], minlength=len(others))
                product += np.bincount(other[theirs], x[mine] * y[theirs], len(others)).astype(np.int64)
                low = high
            b = np.flatnonzero(n >= min_common)
            a, n, product = np.zeros_like(b), n[b], product[b]
        a, b = books[a + at], others[b]
        apart = a != b
        yield a[apart], b[apart], n[apart], product[apart]
        at = until


def _millionths(values: np.ndarray) -> np.ndarray:
    """Values rounded to six decimals, halves up as in decimal notation, in millionths."""
    scaled = values * 1e6
    whole = np.floor(scaled + 0.5).astype(np.int64)
    half = np.abs(scaled - np.floor(scaled) - 0.5) < 1e-6
    if half.any():
        unclear, place = np.unique(values[half], return_inverse=True)
        exact = [int((Decimal(repr(float(v))) * 10**6).to_integral_value(ROUND_HALF_UP)) for v in unclear]
        whole[half] = np.array(exact, np.int64)[place]
    return whole


def _pairs(min_common: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def pairs(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = [np.zeros((4, 0), np.int64)]
        if len(left) and len(right):
            found += [np.stack(p)[:, p[0] < p[1]] for p in _common(left, right, min_common)]
        return pd.DataFrame(np.concatenate(found, axis=1).T, columns=["a", "b", "n_common", "product"])

    return pairs


def _nearest(k: int, min_common: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def squares(ratings: pd.DataFrame) -> pd.Series:
        return (ratings["rating"].astype("int64") ** 2).groupby(ratings["book"]).sum().astype("float64")

    def nearest(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = [np.zeros((4, 0), np.int64)]
        if len(left) and len(right):
            mine, theirs = squares(left), squares(right)
            for a, b, n, product in _common(left, right, min_common):
                lengths = mine.to_numpy()[mine.index.searchsorted(a)] * theirs.to_numpy()[theirs.index.searchsorted(b)]
                similarity = _millionths(product / np.sqrt(lengths))
                order = np.lexsort((b, -similarity, a))
                a = a[order]
                best = np.arange(len(a)) - np.searchsorted(a, a) < k
                order = order[best]
                found.append(np.stack([a[best], b[order], n[order], similarity[order]]))
        return pd.DataFrame(np.concatenate(found, axis=1).T, columns=["book", "neighbour", "n_common", "millionths"])

    return nearest


def _book_numbers(rows: DataFrame) -> DataFrame:
    """(isbn, book): books numbered in the order of their isbn."""
    return stored(indexing.dense_index(rows.select("isbn").distinct(), [F.col("isbn")], "book"), "book-numbers")


def _meet(rows: DataFrame, numbers: DataFrame, compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """What ``compare`` returns for the ratings of every block of books and those of every block."""
    blocks = max(MIN_BLOCKS, math.ceil(numbers.count() / BOOKS_PER_BLOCK))
    ratings = stored(rows.join(numbers, "isbn").select("book", "user_id", "rating"), "numbered-ratings")
    own, each = F.pmod("book", F.lit(blocks)), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    met = ratings.select("*", own.alias("own"), each.alias("each"))
    left = met.select((F.col("own") * blocks + F.col("each")).alias("meeting"), "book", "user_id", "rating")
    right = met.select((F.col("each") * blocks + F.col("own")).alias("meeting"), "book", "user_id", "rating")
    return left.groupBy("meeting").cogroup(right.groupBy("meeting")).applyInPandas(compare, schema)


def common_readers(rows: DataFrame, min_common: int = MIN_COMMON) -> DataFrame:
    """Pairs of books with at least ``min_common`` common readers: a < b, n_common, product.

    ``rows`` has one rating per (user_id, isbn); ``product`` sums the products of the
    common readers' ratings.
    """
    numbers = _book_numbers(rows)
    a, b = (numbers.select(F.col("book").alias(c), F.col("isbn").alias(f"isbn_{c}")) for c in "ab")
    pairs = _meet(rows, numbers, _pairs(min_common), PAIR_SCHEMA)
    return pairs.join(a, "a").join(b, "b").select(F.col("isbn_a").alias("a"), F.col("isbn_b").alias("b"), "n_common", "product")


def similar_books(rows: DataFrame, k: int = settings.TOP_K, min_common: int = MIN_COMMON) -> DataFrame:
    """(isbn, rank, neighbour, n_common, similarity): each book's ``k`` nearest by cosine.

    A missing rating counts as 0.  Similarities are rounded to six decimals before they
    are ranked, ties by neighbour; books without a neighbour have no row.
    """
    numbers = _book_numbers(rows)
    order = Window.partitionBy("book").orderBy(F.col("millionths").desc(), "neighbour")
    near = _meet(rows, numbers, _nearest(k, min_common), NEAREST_SCHEMA).withColumn("rank", F.row_number().over(order))
    near = stored(near.where(F.col("rank") <= k), "nearest-books")
    names = numbers.select(F.col("book").alias("neighbour"), F.col("isbn").alias("name"))
    return near.join(numbers, "book").join(names, "neighbour").select(
        "isbn", "rank", F.col("name").alias("neighbour"), "n_common", (F.col("millionths") / 1e6).alias("similarity")
    )
