"""Streaming jobs fed in several files equal the batch answers, also across restarts."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest

from ratewise.operators.cleaning import dedupe_ratings, explicit_from_feed
from ratewise.sources import read_ratings_feed
from ratewise.streaming import jobs, upsert
from tests.helpers import assert_same, data_dir


def _feed_parts(src: str, dst: str, parts: int) -> list[str]:
    table = pq.read_table(os.path.join(src, "book_ratings.parquet"))
    os.makedirs(dst, exist_ok=True)
    shutil.copy(os.path.join(src, "book_catalog.parquet"), os.path.join(dst, "book_catalog.parquet"))
    size = -(-table.num_rows // parts)
    files = []
    for p in range(parts):
        name = os.path.join(dst, f"book_ratings_{p:03d}.parquet.staged")
        pq.write_table(table.slice(p * size, size), name)
        files.append(name)
    return files


def _release(files):
    for f in files:
        os.rename(f, f[: -len(".staged")])


JOBS = [
    (jobs.streaming_load_ratings, jobs.STREAMING_LOAD_RATINGS_SQL),
    (jobs.streaming_item_counts, jobs.STREAMING_ITEM_COUNTS_SQL),
    (jobs.streaming_user_activity_histogram, jobs.STREAMING_USER_ACTIVITY_HISTOGRAM_SQL),
    (jobs.streaming_top_items, jobs.STREAMING_TOP_ITEMS_SQL),
    (jobs.daily_rating_counts_stream, jobs.DAILY_RATING_COUNTS_STREAM_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_stream_in_parts_with_restart(spark, tmp_path, job, sql):
    src = data_dir("odd")
    feed_dir = str(tmp_path / "feed")
    files = _feed_parts(src, feed_dir, 4)
    out = str(tmp_path / "out")
    _release(files[:2])
    job(spark, feed_dir, out_dir=out, max_files_per_trigger=1).count()
    _release(files[2:])
    result = job(spark, feed_dir, out_dir=out, max_files_per_trigger=1)
    assert_same(result, src, sql)
    again = job(spark, feed_dir, out_dir=out, max_files_per_trigger=1)
    assert_same(again, src, sql)


def test_stream_quarantine_counts(spark, tmp_path):
    src = data_dir("odd")
    feed_dir = str(tmp_path / "feed")
    _release(_feed_parts(src, feed_dir, 3))
    out = str(tmp_path / "out")
    valid = jobs.streaming_load_ratings(spark, feed_dir, out_dir=out, max_files_per_trigger=1).count()
    bad = jobs.quarantine_table(spark, out).count()
    assert valid + bad == pq.read_metadata(os.path.join(src, "book_ratings.parquet")).num_rows


def _pairs(df):
    return sorted(map(tuple, df.collect()))


def test_upsert_in_steps_equals_dedupe(spark, tmp_path):
    """The feed grows in four steps that end within a month, at its end, and with nothing new."""
    from pyspark.sql import functions as F

    feed = read_ratings_feed(spark, data_dir("odd"))
    store = str(tmp_path / "store")
    for until in ("2023-03-10", "2023-03-25", "2024-02-01", "2024-02-01", "2099-01-01"):
        loaded = feed.where(F.col("loaded_at") < F.lit(until).cast("timestamp"))
        got = upsert.upsert_months(spark, loaded, store)
        assert _pairs(got) == _pairs(dedupe_ratings(explicit_from_feed(loaded)))


def test_upsert_starts_again_after_an_unfinished_first_load(spark, tmp_path):
    feed = read_ratings_feed(spark, data_dir("sf0.001"))
    store = str(tmp_path / "store")
    upsert.upsert_months(spark, feed, store)
    # What a first load leaves that stopped half-way: some months and no success marker.
    os.rename(f"{store}/_SUCCESS", f"{store}/_stopped")
    months = sorted(d for d in os.listdir(store) if d.startswith("load_month="))
    os.rename(f"{store}/{months[3]}", str(tmp_path / "lost"))
    assert _pairs(upsert.upsert_months(spark, feed, store)) == _pairs(dedupe_ratings(explicit_from_feed(feed)))


@pytest.mark.parametrize("job,sql", [*JOBS, (upsert.upsert_deduped_ratings, upsert.UPSERT_DEDUPED_RATINGS_SQL)], ids=lambda x: getattr(x, "__name__", ""))
def test_a_table_written_anew_gives_its_own_result(spark, tmp_path, job, sql):
    source = str(tmp_path)
    for scale in ("sf0.001", "odd"):
        for name in ("book_ratings", "book_catalog"):
            table = spark.read.parquet(f"{data_dir(scale)}/{name}.parquet")
            table.limit(300).coalesce(1).write.mode("overwrite").parquet(f"{source}/{name}.parquet")
        assert_same(job(spark, source), source, sql)


@pytest.mark.parametrize("job,sql", JOBS[1:2] + JOBS[4:5], ids=["item_counts", "daily_counts"])
def test_snapshots_give_the_same_counts(spark, tmp_path, job, sql):
    src = data_dir("odd")
    feed_dir = str(tmp_path / "feed")
    _release(_feed_parts(src, feed_dir, 5))
    out = str(tmp_path / "out")
    result = job(spark, feed_dir, out_dir=out, max_files_per_trigger=1, snapshot_every=2)
    assert os.path.isdir(os.path.join(out, "base", "batch_id=3"))
    assert_same(result, src, sql)


def test_stream_quarantine_reasons_match_batch(spark, tmp_path):
    from ratewise.sources import read_ratings_feed, split_feed

    src = data_dir("odd")
    feed_dir = str(tmp_path / "feed")
    _release(_feed_parts(src, feed_dir, 3))
    out = str(tmp_path / "out")
    jobs.streaming_load_ratings(spark, feed_dir, out_dir=out, max_files_per_trigger=2).count()
    streamed = {r["reason"]: r["count"] for r in jobs.quarantine_table(spark, out).groupBy("reason").count().collect()}
    batch = split_feed(read_ratings_feed(spark, src)).quarantine
    expected = {r["reason"]: r["count"] for r in batch.groupBy("reason").count().collect()}
    assert streamed == expected
