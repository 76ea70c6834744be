"""Streaming versions of the feed jobs.

Each job reads the feed as a stream, keeps its running state in the checkpoint
folder, writes each micro-batch's output idempotently (see ``ratewise.streaming.feed``)
and, when run with ``trigger(availableNow=True)``, processes what has arrived and
stops.  Running a job again with the same checkpoint resumes after the last committed
batch, so no row is counted twice.  The returned DataFrame reads the current result.

Sources grow by new files.  One whose oldest file changed was written anew, and starts a new
state; an ``out_dir`` given by the caller must always be used with the same source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise import settings
from ratewise.functions.columns import explicit_rating, has_text, utc_day
from ratewise.plans.common import EXPLICIT_SQL, VALID_SQL
from ratewise.plans.profiling import TOP_ITEMS_SQL, USER_ACTIVITY_HISTOGRAM_SQL
from ratewise.sources import read_catalog
from ratewise.sources.tables import RATINGS_TABLE, source_identity
from ratewise.sources.validate import quarantine_reason
from ratewise.streaming.feed import batch_ids, current_by_key, ratings_stream, write_batch, write_changes


def _folder(spark: SparkSession, job: str, source_dir: str, out_dir: str | None) -> str:
    """Where a job keeps its state: a folder of its own for each source, also when one is written anew."""
    if out_dir:
        return out_dir
    identity = source_identity(spark, f"{source_dir.rstrip('/')}/{RATINGS_TABLE}*.parquet")
    return settings.job_path(spark, job, settings.run_key(source_dir, identity))


def _run(query_writer, checkpoint: str, once: bool = True):
    """Start a streaming query; with ``once`` process all available data and stop."""
    writer = query_writer.option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    q = writer.start()
    if once:
        q.awaitTermination()
    return q


def _valid(stream: DataFrame) -> DataFrame:
    ok = F.col("user_id").isNotNull() & has_text(F.col("isbn")) & F.col("book_rating").between(0, 10)
    return stream.where(ok)


def _explicit(stream: DataFrame) -> DataFrame:
    return _valid(stream).where(explicit_rating(F.col("book_rating"))).select(
        "user_id", "isbn", F.col("book_rating").alias("rating")
    )


def streaming_load_ratings(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    once: bool = True,
) -> DataFrame:
    """Validate the feed as it arrives: valid rows and the quarantine (with reason) appended.

    Each batch is written once, partitioned by status ('valid' or the reason), into its
    own batch folder; the returned DataFrame is the valid table.
    """
    out = _folder(spark, "streaming_load_ratings", tables_dir, out_dir)
    stream = ratings_stream(spark, tables_dir, max_files_per_trigger=max_files_per_trigger)
    reason = quarantine_reason(F.col("user_id"), F.col("isbn"), F.col("book_rating"))
    tagged = stream.withColumn("status", F.coalesce(reason, F.lit("valid"))).withColumnRenamed("book_rating", "rating")

    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(df, f"{out}/batches", batch_id, ["status"])

    _run(tagged.writeStream.foreachBatch(sink), f"{out}/_checkpoint", once)
    return valid_table(spark, out)


def valid_table(spark: SparkSession, out: str) -> DataFrame:
    """Valid rows appended by :func:`streaming_load_ratings` under ``out``."""
    stored = spark.read.parquet(f"{out}/batches")
    return stored.where(F.col("status") == "valid").select("user_id", "isbn", "rating", "rated_at", "loaded_at")


def quarantine_table(spark: SparkSession, out: str) -> DataFrame:
    """Rejected rows with their reason, appended by :func:`streaming_load_ratings`."""
    stored = spark.read.parquet(f"{out}/batches")
    rejected = stored.where(F.col("status") != "valid").drop("batch_id")
    return rejected.withColumnsRenamed({"status": "reason", "rating": "book_rating"})


STREAMING_LOAD_RATINGS_SQL = VALID_SQL


def streaming_item_counts(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    once: bool = True,
    snapshot_every: int = 50,
) -> DataFrame:
    """Running count of explicit ratings per isbn: isbn, n.

    A streaming aggregation keeps the counts in the state store; each batch writes the
    isbns it changed with their new totals, every ``snapshot_every`` batches a snapshot
    of all totals is written, and the current table is the newest row per isbn.
    """
    out = _folder(spark, "streaming_item_counts", tables_dir, out_dir)
    counts = _explicit(ratings_stream(spark, tables_dir, max_files_per_trigger=max_files_per_trigger))
    counts = counts.groupBy("isbn").agg(F.count(F.lit(1)).alias("n"))

    def sink(df: DataFrame, batch_id: int) -> None:
        write_changes(df, out, batch_id, ["isbn"], ["n"], snapshot_every)

    _run(counts.writeStream.outputMode("update").foreachBatch(sink), f"{out}/_checkpoint", once)
    current = current_by_key(spark, out, ["isbn"], ["n"])
    return current if current is not None else spark.createDataFrame([], "isbn string, n bigint")


STREAMING_ITEM_COUNTS_SQL = f"SELECT isbn, count(*) AS n FROM ({EXPLICIT_SQL}) GROUP BY isbn"


def streaming_user_activity_histogram(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    once: bool = True,
    snapshot_every: int = 50,
) -> DataFrame:
    """Reader activity histogram kept current as ratings arrive: bin, n.

    A streaming count per reader combines before the shuffle, so a busy reader is no
    burden to one task.  Each batch writes the readers it changed with their new totals,
    with a snapshot of all totals now and then; the histogram is counted from the newest.
    """
    out = _folder(spark, "streaming_user_activity_histogram", tables_dir, out_dir)
    rows = _explicit(ratings_stream(spark, tables_dir, max_files_per_trigger=max_files_per_trigger))
    counts = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("c"))

    def sink(df: DataFrame, batch_id: int) -> None:
        write_changes(df, out, batch_id, ["user_id"], ["c"], snapshot_every)

    _run(counts.writeStream.outputMode("update").foreachBatch(sink), f"{out}/_checkpoint", once)
    current = current_by_key(spark, out, ["user_id"], ["c"])
    if current is None:
        return spark.createDataFrame([], "bin bigint, n bigint")
    return current.groupBy(F.col("c").alias("bin")).agg(F.count(F.lit(1)).alias("n"))


STREAMING_USER_ACTIVITY_HISTOGRAM_SQL = USER_ACTIVITY_HISTOGRAM_SQL


def streaming_top_items(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    once: bool = True,
    k: int = settings.TOP_K,
) -> DataFrame:
    """The k most-rated catalogued books, recomputed after every batch: rank, isbn, book_title, n.

    The stream keeps a running count per isbn.  After each batch the changed isbns are
    joined to the catalogue's (isbn, title, copies) and merged with the previous top k:
    counts only grow, so a book that was neither in the previous top k nor changed
    cannot enter it.  Each batch writes its own top k; the result is the newest one.
    """
    out = _folder(spark, "streaming_top_items", tables_dir, out_dir)
    catalog = read_catalog(spark, tables_dir)
    # The catalogue is a fixed table: its (isbn, title, copies) are computed once per run,
    # not once per micro-batch.
    settings.ensure_checkpoint_dir(spark)
    copies = catalog.groupBy("isbn", "book_title").agg(F.count(F.lit(1)).alias("copies")).checkpoint(eager=True)
    counts = _explicit(ratings_stream(spark, tables_dir, max_files_per_trigger=max_files_per_trigger))
    counts = counts.groupBy("isbn").agg(F.count(F.lit(1)).alias("n_ratings"))
    top_dir = f"{out}/top"

    def sink(df: DataFrame, batch_id: int) -> None:
        changed = df.join(copies, "isbn").select(
            "isbn", "book_title", (F.col("n_ratings") * F.col("copies")).alias("n")
        )
        earlier = [b for b in batch_ids(spark, top_dir) if b < batch_id]
        if earlier:
            previous = spark.read.parquet(f"{top_dir}/batch_id={earlier[-1]}").select("isbn", "book_title", "n")
            changed = changed.unionByName(previous)
        merged = changed.groupBy("isbn", "book_title").agg(F.max("n").alias("n"))
        order = [F.col("n").desc(), F.col("book_title").asc_nulls_first(), F.col("isbn").asc()]
        ranked = merged.orderBy(*order).limit(k).coalesce(1)
        ranked = ranked.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
        write_batch(ranked.select("rank", "isbn", "book_title", "n"), top_dir, batch_id)

    _run(counts.writeStream.outputMode("update").foreachBatch(sink), f"{out}/_checkpoint", once)
    done = batch_ids(spark, top_dir)
    if not done:
        return spark.createDataFrame([], "rank int, isbn string, book_title string, n bigint")
    return spark.read.parquet(f"{top_dir}/batch_id={done[-1]}").select("rank", "isbn", "book_title", "n")


STREAMING_TOP_ITEMS_SQL = TOP_ITEMS_SQL


def daily_rating_counts_stream(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    once: bool = True,
    snapshot_every: int = 50,
) -> DataFrame:
    """Explicit and zero ratings per UTC day of rated_at, corrected as late rows arrive.

    No watermark: a row is never too late, and the state holds one entry per calendar
    day.  Each batch writes the days it changed; the result is the newest row per day.
    """
    out = _folder(spark, "daily_rating_counts_stream", tables_dir, out_dir)
    rows = _valid(ratings_stream(spark, tables_dir, max_files_per_trigger=max_files_per_trigger))
    daily = rows.groupBy(utc_day(F.col("rated_at")).alias("day")).agg(
        F.count_if(explicit_rating(F.col("book_rating"))).cast("bigint").alias("n_explicit"),
        F.count_if(F.col("book_rating") == 0).cast("bigint").alias("n_zero"),
    )

    def sink(df: DataFrame, batch_id: int) -> None:
        write_changes(df, out, batch_id, ["day"], ["n_explicit", "n_zero"], snapshot_every)

    _run(daily.writeStream.outputMode("update").foreachBatch(sink), f"{out}/_checkpoint", once)
    current = current_by_key(spark, out, ["day"], ["n_explicit", "n_zero"])
    return current if current is not None else spark.createDataFrame([], "day date, n_explicit bigint, n_zero bigint")


DAILY_RATING_COUNTS_STREAM_SQL = f"""
SELECT CAST(timezone('UTC', rated_at) AS DATE) AS day,
       count(*) FILTER (WHERE rating >= 1) AS n_explicit,
       count(*) FILTER (WHERE rating = 0) AS n_zero
FROM ({VALID_SQL}) GROUP BY 1
"""
