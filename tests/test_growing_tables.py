"""Tables that are folders of part files, that grow during a day, or that one reader dominates."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ratewise.operators import cleaning, profile
from ratewise.sources.tables import RATINGS_FEED_SCHEMA
from ratewise.streaming import jobs, upsert
from tests.helpers import assert_same, data_dir


def _at(day: int, hour: int) -> dt.datetime:
    return dt.datetime(2024, 5, day, hour, tzinfo=dt.timezone.utc)


def test_rows_delivered_later_on_a_merged_day_are_merged(spark, tmp_path):
    # Made-up ratings: the second delivery adds a pair and raises a rating on the same day.
    early = [(1, "a", 3, _at(1, 1), _at(1, 2)), (1, "b", 5, _at(2, 1), _at(2, 2))]
    late = [(1, "b", 9, _at(2, 3), _at(2, 20)), (2, "a", 4, _at(2, 3), _at(2, 21))]
    store = str(tmp_path / "store")
    upsert.upsert_months(spark, spark.createDataFrame(early, RATINGS_FEED_SCHEMA), store)
    merged = upsert.upsert_months(spark, spark.createDataFrame(early + late, RATINGS_FEED_SCHEMA), store)
    assert {tuple(r) for r in merged.collect()} == {(1, "a", 3), (1, "b", 9), (2, "a", 4)}


@pytest.mark.parametrize("job, sql", [
    (jobs.streaming_load_ratings, jobs.STREAMING_LOAD_RATINGS_SQL),
    (jobs.streaming_item_counts, jobs.STREAMING_ITEM_COUNTS_SQL),
    (jobs.streaming_user_activity_histogram, jobs.STREAMING_USER_ACTIVITY_HISTOGRAM_SQL),
    (jobs.daily_rating_counts_stream, jobs.DAILY_RATING_COUNTS_STREAM_SQL),
    (jobs.streaming_top_items, jobs.STREAMING_TOP_ITEMS_SQL),
])
def test_streams_read_a_table_of_part_files(spark, tmp_path, job, sql):
    source = data_dir("sf0.001")
    spark.read.parquet(f"{source}/book_ratings.parquet").repartition(3).write.parquet(f"{tmp_path}/book_ratings.parquet")
    spark.read.parquet(f"{source}/book_catalog.parquet").write.parquet(f"{tmp_path}/book_catalog.parquet")
    assert_same(job(spark, str(tmp_path), str(tmp_path / "out")), source, sql)


def test_a_dominant_reader_is_split_in_the_support_join(spark):
    rows = spark.range(200_000).select(
        F.when(F.col("id") % 10 < 6, 1).otherwise(F.col("id")).alias("user_id"),
        F.concat(F.lit("a book id of some length "), F.col("id").cast("string")).alias("isbn"), F.lit(5).alias("rating"),
    )
    changed = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        kept = cleaning.min_support(rows, 5, 1)
        assert kept.count() == 120_000
        kept.collect()
        assert "skew=true" in kept._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in changed:
            spark.conf.unset(key)


def test_rows_loaded_before_they_were_rated_are_counted(spark):
    rows = spark.createDataFrame([(_at(3, 0), _at(1, 0)), (_at(3, 0), _at(3, 5))], "rated_at timestamp, loaded_at timestamp")
    found = {r["delay_days"]: r["n"] for r in profile.arrival_delay_profile(rows).collect()}
    assert found == {-2: 1, -1: 0, 0: 1}
