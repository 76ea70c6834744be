"""Cleaning of valid ratings: explicit rows, one rating per pair, minimum support.

The order matters and follows the modelling job: zeros are removed before
duplicates, so a pair rated 0 and 7 keeps 7 and a pair rated only 0 disappears;
minimum support counts are taken once on the deduplicated rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ratewise import settings
from ratewise.functions.columns import explicit_rating, has_text
from ratewise.operators.stored import stored


def explicit_ratings(valid: DataFrame) -> DataFrame:
    """Explicit ratings (1..10) of validated rows, repeated rows kept: user_id, isbn, rating."""
    return valid.where(explicit_rating(F.col("rating"))).select("user_id", "isbn", "rating")


def explicit_from_feed(feed: DataFrame, *others: str) -> DataFrame:
    """Explicit ratings straight from the raw feed (same rules as validation, then 1..10), with ``others`` kept."""
    ok = F.col("user_id").isNotNull() & has_text(F.col("isbn")) & explicit_rating(F.col("book_rating"))
    return feed.where(ok).select("user_id", "isbn", F.col("book_rating").alias("rating"), *others)


def dedupe_ratings(explicit: DataFrame) -> DataFrame:
    """One row per (user_id, isbn) with the largest rating.

    A plain aggregation: duplicates collapse map-side before the shuffle, and a busy
    reader spreads over many (user_id, isbn) keys, so no task holds a hot group.
    """
    return explicit.groupBy("user_id", "isbn").agg(F.max("rating").alias("rating"))


def supported_keys(rows: DataFrame, key: str, min_count: int) -> DataFrame:
    """Keys with at least ``min_count`` rows: (key, n)."""
    return (
        rows.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= F.lit(min_count))
    )


def min_support(
    deduped: DataFrame,
    min_user: int = settings.MIN_USER_SUPPORT,
    min_item: int = settings.MIN_ITEM_SUPPORT,
) -> DataFrame:
    """Rows whose reader and book both have enough rows, counted once before removal.

    Both key lists come from the same input and are written before the two left-semi
    joins, so that adaptive execution can split a reader or book that dominates a
    partition.  The input is read three times, so pass a materialised DataFrame when it
    is costly to rebuild.
    """
    users = stored(supported_keys(deduped, "user_id", min_user).select("user_id"), "supported-readers")
    items = stored(supported_keys(deduped, "isbn", min_item).select("isbn"), "supported-books")
    return deduped.join(users, "user_id", "left_semi").join(items, "isbn", "left_semi").select(
        "user_id", "isbn", "rating"
    )


def kcore_support(deduped: DataFrame, t: int = 5) -> DataFrame:
    """Repeat minimum support until every remaining reader and book has ``t`` rows.

    Each pass removes all rows whose reader or book has fewer than ``t`` remaining
    rows.  Passes are checkpointed to the shared checkpoint folder, which cuts the
    lineage and keeps finished passes when an executor is lost; the loop stops when a
    pass removes nothing.  Only row counts travel to the driver.
    """
    spark = deduped.sparkSession
    settings.ensure_checkpoint_dir(spark)

    def materialise(df: DataFrame) -> tuple[DataFrame, int]:
        # The row count is observed while the checkpoint is written: no extra job.
        seen = Observation("kcore_rows")
        stored = df.select("user_id", "isbn", "rating").observe(seen, F.count(F.lit(1)).alias("n"))
        stored = stored.checkpoint(eager=True)
        return stored, int(seen.get["n"])

    current, size = materialise(deduped)
    while size:
        current, new_size = materialise(min_support(current, t, t))
        if new_size == size:
            break
        size = new_size
    return current


def support_sweep(deduped: DataFrame, thresholds: Iterable[int] = range(1, 21)) -> DataFrame:
    """Survivors of one-pass minimum support for each threshold t, in a single pass.

    A row survives threshold t exactly when t <= m = least(reader rows, book rows); a
    reader or book survives when the largest m among its rows is at least t.  So the
    sweep needs the per-row m, its per-reader and per-book maxima, and three small
    histograms, instead of one job per threshold.
    """
    spark = deduped.sparkSession
    ts = sorted(set(int(t) for t in thresholds))
    top = ts[-1]
    user_n = stored(deduped.groupBy("user_id").agg(F.count(F.lit(1)).alias("nu")), "reader-counts")
    item_n = stored(deduped.groupBy("isbn").agg(F.count(F.lit(1)).alias("ni")), "book-counts")
    rows = (
        deduped.select("user_id", "isbn")
        .join(user_n, "user_id")
        .join(item_n, "isbn")
        .select("user_id", "isbn", F.least("nu", "ni").alias("m"))
    )

    def capped_hist(df: DataFrame, col: str, name: str) -> DataFrame:
        return (
            df.select(F.least(F.col(col), F.lit(top)).alias("m"))
            .groupBy("m")
            .agg(F.count(F.lit(1)).alias(name))
        )

    row_hist = capped_hist(rows, "m", "c_rows")
    user_hist = capped_hist(rows.groupBy("user_id").agg(F.max("m").alias("mx")), "mx", "c_users")
    item_hist = capped_hist(rows.groupBy("isbn").agg(F.max("m").alias("mx")), "mx", "c_items")
    spine = spark.createDataFrame([(t,) for t in ts], "t int")
    hist = (
        row_hist.join(user_hist, "m", "full")
        .join(item_hist, "m", "full")
        .na.fill(0, ["c_rows", "c_users", "c_items"])
    )
    # At most `top` distinct m values per side: the theta join below has a proven bound.
    joined = spine.join(F.broadcast(hist), F.col("m") >= F.col("t"), "left")
    return (
        joined.groupBy("t")
        .agg(
            F.coalesce(F.sum("c_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.coalesce(F.sum("c_users"), F.lit(0)).cast("bigint").alias("n_users"),
            F.coalesce(F.sum("c_items"), F.lit(0)).cast("bigint").alias("n_items"),
        )
        .select(F.col("t").cast("int").alias("t"), "n_rows", "n_users", "n_items")
    )


def pair_stage_counts(feed: DataFrame) -> DataFrame:
    """Feed rows per (user_id, isbn): n_raw, n_valid and n_explicit, from one scan.

    Every cleaning stage up to deduplication is a filter or a per-pair reduction, so
    its row, reader and book counts follow from this table, and the feed is read once.
    """
    valid = F.col("user_id").isNotNull() & has_text(F.col("isbn")) & F.col("book_rating").between(0, 10)
    return feed.groupBy("user_id", "isbn").agg(
        F.count(F.lit(1)).alias("n_raw"),
        F.count_if(valid).alias("n_valid"),
        F.count_if(valid & explicit_rating(F.col("book_rating"))).alias("n_explicit"),
    )


def cleaning_funnel(
    feed: DataFrame,
    min_user: int = settings.MIN_USER_SUPPORT,
    min_item: int = settings.MIN_ITEM_SUPPORT,
) -> DataFrame:
    """Rows, readers and books after each stage: raw, valid, explicit, deduplicated, supported.

    Readers and books are distinct non-null ids.  Stages 1-4 come from per-pair counts
    (one scan, checkpointed); deduplication keeps exactly the pairs with an explicit
    row, so it shares the explicit stage's readers and books.  Stage 5 applies minimum
    support to the deduplicated pairs.
    """
    spark = feed.sparkSession
    settings.ensure_checkpoint_dir(spark)
    pairs = pair_stage_counts(feed.select("user_id", "isbn", "book_rating")).checkpoint(eager=True)
    rows = pairs.agg(
        *(F.coalesce(F.sum(n), F.lit(0)).alias(r) for n, r in (("n_raw", "r1"), ("n_valid", "r2"), ("n_explicit", "r3"))),
        F.count_if(F.col("n_explicit") > 0).alias("r4"),
    )

    def distinct_per_stage(key: str, prefix: str) -> DataFrame:
        per_key = pairs.where(F.col(key).isNotNull()).groupBy(key).agg(
            F.max("n_valid").alias("v"), F.max("n_explicit").alias("e")
        )
        return per_key.agg(
            F.count(F.lit(1)).alias(f"{prefix}1"),
            F.count_if(F.col("v") > 0).alias(f"{prefix}2"),
            F.count_if(F.col("e") > 0).alias(f"{prefix}3"),
        )

    deduped = pairs.where(F.col("n_explicit") > 0).select("user_id", "isbn")
    supported = min_support(deduped.withColumn("rating", F.lit(None)), min_user, min_item)
    last = supported.agg(
        F.count(F.lit(1)).alias("r5"), F.countDistinct("user_id").alias("u5"), F.countDistinct("isbn").alias("i5")
    )
    # Four one-row aggregates joined on a constant key: a broadcast of single rows.
    one = (
        rows.withColumn("_k", F.lit(0))
        .join(F.broadcast(distinct_per_stage("user_id", "u").withColumn("_k", F.lit(0))), "_k")
        .join(F.broadcast(distinct_per_stage("isbn", "i").withColumn("_k", F.lit(0))), "_k")
        .join(F.broadcast(last.withColumn("_k", F.lit(0))), "_k")
    )
    stages = F.array(
        *[
            F.struct(
                F.lit(no).cast("int").alias("stage_no"),
                F.lit(name).alias("stage"),
                F.col(f"r{no}").cast("bigint").alias("n_rows"),
                F.col(f"u{min(no, 3) if no < 5 else 5}").cast("bigint").alias("n_users"),
                F.col(f"i{min(no, 3) if no < 5 else 5}").cast("bigint").alias("n_items"),
            )
            for no, name in [(1, "raw"), (2, "valid"), (3, "explicit"), (4, "deduplicated"), (5, "supported")]
        ]
    )
    return one.select(F.explode(stages).alias("s")).select("s.*")
