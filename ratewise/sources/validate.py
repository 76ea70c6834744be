"""Validation of the ratings feed: valid rows under the library's names, the rest quarantined.

A feed row is valid when user_id is set, isbn holds a non-space character and
book_rating lies in 0..10.  Rejected rows keep all their columns and gain ``reason``,
the first rule they fail, in the order 'null_user', 'blank_isbn', 'bad_rating'.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ratewise.functions.columns import has_text

VALID_COLUMNS = ["user_id", "isbn", "rating", "rated_at", "loaded_at"]
VALID = "valid"


def quarantine_reason(user_id: Column, isbn: Column, rating: Column) -> Column:
    """First failing rule of a feed row, or NULL when the row is valid."""
    return (
        F.when(user_id.isNull(), F.lit("null_user"))
        .when(~has_text(isbn), F.lit("blank_isbn"))
        .when(rating.isNull() | (rating < 0) | (rating > 10), F.lit("bad_rating"))
    )


def _with_status(feed: DataFrame) -> DataFrame:
    reason = quarantine_reason(F.col("user_id"), F.col("isbn"), F.col("book_rating"))
    return feed.withColumn("status", F.coalesce(reason, F.lit(VALID)))


def valid_ratings(feed: DataFrame) -> DataFrame:
    """Valid feed rows, repeated rows kept, as (user_id, isbn, rating, rated_at, loaded_at)."""
    ok = (
        F.col("user_id").isNotNull()
        & has_text(F.col("isbn"))
        & F.col("book_rating").between(0, 10)
    )
    return feed.where(ok).select(
        "user_id", "isbn", F.col("book_rating").alias("rating"), "rated_at", "loaded_at"
    )


class FeedSplit(NamedTuple):
    """Valid rows, quarantined rows with their reason, and (status, n) counts."""

    valid: DataFrame
    quarantine: DataFrame
    counts: DataFrame


def split_feed(feed: DataFrame) -> FeedSplit:
    """Split the feed lazily; ``counts`` has one row per status ('valid' or a reason)."""
    tagged = _with_status(feed)
    valid = tagged.where(F.col("status") == VALID).select(
        "user_id", "isbn", F.col("book_rating").alias("rating"), "rated_at", "loaded_at"
    )
    quarantine = tagged.where(F.col("status") != VALID).withColumnRenamed("status", "reason")
    counts = tagged.groupBy("status").agg(F.count(F.lit(1)).alias("n"))
    return FeedSplit(valid, quarantine, counts)


REASONS = ("null_user", "blank_isbn", "bad_rating")


def write_split_feed(feed: DataFrame, path: str) -> FeedSplit:
    """Write the feed once, partitioned by status, and return the split read back.

    One scan of the input writes both the valid table (``status=valid``) and the
    quarantine (every other status, which is the reason); reading a status back prunes
    to its partition folders.  The counts per status are observed while writing, so
    reporting them needs no second scan.
    """
    spark = feed.sparkSession
    observation = Observation("feed_status_counts")
    statuses = (VALID, *REASONS)
    tagged = _with_status(feed).observe(
        observation, *[F.count_if(F.col("status") == s).alias(s) for s in statuses]
    )
    tagged.withColumnRenamed("book_rating", "rating").write.mode("overwrite").partitionBy("status").parquet(path)
    seen = observation.get
    counts = spark.createDataFrame([(s, int(seen[s])) for s in statuses if seen[s]], "status string, n long")
    stored = spark.read.parquet(path)
    valid = stored.where(F.col("status") == VALID).select("user_id", "isbn", "rating", "rated_at", "loaded_at")
    quarantine = stored.where(F.col("status") != VALID).withColumnsRenamed({"status": "reason", "rating": "book_rating"})
    return FeedSplit(valid, quarantine, counts)


def write_quarantine(feed: DataFrame, path: str) -> DataFrame:
    """Write only the rejected rows (with their reason) and return the valid rows, lazily.

    For jobs that go on to clean the valid rows, this avoids copying the whole feed:
    the quarantine is small, and the valid rows are read again with the validity
    filter pushed down to the scan.
    """
    split = split_feed(feed)
    split.quarantine.write.mode("overwrite").parquet(path)
    return split.valid
