"""Shared inputs of the jobs: explicit, deduplicated and supported ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise import settings
from ratewise.operators import cleaning
from ratewise.sources import read_ratings_feed

# The explicit rows as DuckDB SQL over the raw feed, shared by the oracle queries.
EXPLICIT_SQL = r"""
SELECT user_id, isbn, book_rating AS rating
FROM book_ratings
WHERE user_id IS NOT NULL
  AND regexp_matches(isbn, '[^ \t\n\r\f\x0B]')
  AND book_rating BETWEEN 1 AND 10
"""

# Valid feed rows (ratings 0..10) as DuckDB SQL.
VALID_SQL = r"""
SELECT user_id, isbn, book_rating AS rating, rated_at, loaded_at
FROM book_ratings
WHERE user_id IS NOT NULL
  AND regexp_matches(isbn, '[^ \t\n\r\f\x0B]')
  AND book_rating BETWEEN 0 AND 10
"""

# Deduplicated explicit rows as DuckDB SQL.
DEDUPED_SQL = f"""
SELECT user_id, isbn, max(rating) AS rating FROM ({EXPLICIT_SQL}) GROUP BY user_id, isbn
"""


def supported_sql(min_user: int = 5, min_item: int = 5) -> str:
    """Minimum support counted once on the deduplicated rows, as DuckDB SQL."""
    return f"""
    SELECT d.user_id, d.isbn, d.rating FROM ({DEDUPED_SQL}) d
    WHERE d.user_id IN (SELECT user_id FROM ({DEDUPED_SQL}) GROUP BY user_id HAVING count(*) >= {min_user})
      AND d.isbn IN (SELECT isbn FROM ({DEDUPED_SQL}) GROUP BY isbn HAVING count(*) >= {min_item})
    """


def explicit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explicit rows of the feed: user_id, isbn, rating (1..10); repeated rows kept."""
    return cleaning.explicit_from_feed(read_ratings_feed(spark, tables_dir))


def deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One explicit rating per (user_id, isbn), the largest."""
    return cleaning.dedupe_ratings(explicit(spark, tables_dir))


def deduped_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated rows checkpointed to the shared folder.

    Minimum support reads the deduplicated rows three times (the rows, reader counts
    and book counts); materialising them once means the raw feed is scanned once.
    """
    settings.ensure_checkpoint_dir(spark)
    return deduped(spark, tables_dir).checkpoint(eager=True)


def supported(
    spark: SparkSession,
    tables_dir: str,
    min_user: int = settings.MIN_USER_SUPPORT,
    min_item: int = settings.MIN_ITEM_SUPPORT,
) -> DataFrame:
    """Deduplicated rows passing one-pass minimum support (over checkpointed deduplicated rows)."""
    return cleaning.min_support(deduped_once(spark, tables_dir), min_user, min_item)


def supported_once(
    spark: SparkSession,
    tables_dir: str,
    min_user: int = settings.MIN_USER_SUPPORT,
    min_item: int = settings.MIN_ITEM_SUPPORT,
) -> DataFrame:
    """Supported rows checkpointed to the shared folder, for jobs that read them twice.

    Indexing and splitting both read the supported rows; materialising them once
    replaces a second scan, deduplication shuffle and two semi-joins with a read.
    """
    settings.ensure_checkpoint_dir(spark)
    return supported(spark, tables_dir, min_user, min_item).checkpoint(eager=True)
