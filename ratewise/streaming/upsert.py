"""A stored one-rating-per-pair table that catches up with the feed as it is delivered.

The store is one Parquet table of explicit ratings, partitioned by the UTC month in which
rows were loaded.  Rows only ever arrive with later load times, so catching up means to
write the newest stored month again, then the months after it, in order.  A pair's largest
rating is taken on reading, which makes the order and the size of deliveries irrelevant and
lets a month be merged any number of times.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise import settings
from ratewise.functions.columns import utc_day
from ratewise.operators.cleaning import dedupe_ratings, explicit_from_feed
from ratewise.plans.common import DEDUPED_SQL
from ratewise.sources import read_ratings_feed
from ratewise.sources.tables import source_identity

STORE_SCHEMA = "user_id long, isbn string, rating int, load_month int"


def _stored_rows(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(STORE_SCHEMA).parquet(store)


def current_table(spark: SparkSession, store: str) -> DataFrame:
    """The stored table, one row per (user_id, isbn) with the largest rating."""
    return dedupe_ratings(_stored_rows(spark, store))


def _by_month(feed: DataFrame) -> DataFrame:
    """Explicit feed rows with the month they were loaded in, as a number like 202405."""
    day = utc_day(F.col("loaded_at"))
    return explicit_from_feed(feed.withColumn("load_month", F.year(day) * 100 + F.month(day)), "load_month")


def upsert_months(spark: SparkSession, feed: DataFrame, store: str) -> DataFrame:
    """Merge what ``feed`` has loaded since the newest month in ``store``, and return the stored table.

    A first load is one write; if it stops half-way, it has no success marker and starts
    again.  Later months are written one by one, so that a run that stops leaves no gap and
    the next one goes on from the newest month.
    """
    if not settings.path_exists(spark, f"{store}/_SUCCESS"):
        _by_month(feed).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("load_month").parquet(store)
        return current_table(spark, store)
    newest = _stored_rows(spark, store).agg(F.max("load_month")).first()[0]
    if newest:
        feed = feed.where(F.col("loaded_at") >= F.lit(dt.datetime(newest // 100, newest % 100, 1, tzinfo=dt.timezone.utc)))
    pending = _by_month(feed)
    for row in pending.select("load_month").distinct().orderBy("load_month").collect():
        month = pending.where(F.col("load_month") == row["load_month"])
        month.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_month").parquet(store)
    return current_table(spark, store)


def upsert_deduped_ratings(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Catch the stored deduplicated table up with the feed: user_id, isbn, rating.

    The default store belongs to the feed's files; a feed that was written anew gets a new
    one.  A ``store`` given by the caller must always be used with the same, growing feed.
    """
    store = store or settings.job_path(
        spark, "deduped_store", settings.run_key(tables_dir, source_identity(spark, f"{tables_dir}/book_ratings.parquet"))
    )
    return upsert_months(spark, read_ratings_feed(spark, tables_dir), store)


UPSERT_DEDUPED_RATINGS_SQL = DEDUPED_SQL
