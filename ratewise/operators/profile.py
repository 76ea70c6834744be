"""Profiling of the rating data: table sizes, activity histograms and top-k lists.

Counts are taken per key first and joined afterwards, so a popular book or a busy
reader never puts all its rows into one join task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise import settings


def dataset_counts(profiles: DataFrame, catalog: DataFrame, explicit: DataFrame) -> DataFrame:
    """One row: rows of reader profiles, of the catalogue and of explicit ratings.

    These are row counts, not distinct readers or books.  The three tables are tagged
    and counted in one aggregation.
    """
    tagged = (
        profiles.select(F.lit(0).alias("t"))
        .unionByName(catalog.select(F.lit(1).alias("t")))
        .unionByName(explicit.select(F.lit(2).alias("t")))
    )
    return tagged.agg(
        F.count_if(F.col("t") == 0).cast("bigint").alias("n_users"),
        F.count_if(F.col("t") == 1).cast("bigint").alias("n_books"),
        F.count_if(F.col("t") == 2).cast("bigint").alias("n_ratings"),
    )


def activity_histogram(explicit: DataFrame, key: str) -> DataFrame:
    """How many keys have exactly c rows: (bin = c, n); empty bins are absent."""
    return histogram_of_counts(explicit.groupBy(key).agg(F.count(F.lit(1)).alias("c")))


def histogram_of_counts(per_key: DataFrame) -> DataFrame:
    """(bin, n) from per-key counts (key, c): how many keys have exactly c rows."""
    return per_key.groupBy("c").agg(F.count(F.lit(1)).alias("n")).select(F.col("c").alias("bin"), "n")


def _ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows under a total order, numbered rank 1..k.

    ``orderBy`` next to ``limit`` plans as a distributed top-k (each partition keeps k
    rows), so only k rows reach the final single-partition numbering.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_items(explicit: DataFrame, catalog: DataFrame, k: int = settings.TOP_K) -> DataFrame:
    """The k most-rated catalogued (isbn, title) groups: rank, isbn, book_title, n.

    Ratings join every catalogue row with the same isbn, so an isbn listed twice counts
    twice and one isbn under two title spellings forms two groups.  Counting ratings
    per isbn and catalogue copies per (isbn, title) before joining gives the same n
    while the join sees one row per key on each side.  Ties: title ascending with NULL
    first, then isbn.
    """
    per_isbn = explicit.groupBy("isbn").agg(F.count(F.lit(1)).alias("n_ratings"))
    return top_items_from_counts(per_isbn, catalog, k)


def top_items_from_counts(per_isbn: DataFrame, catalog: DataFrame, k: int = settings.TOP_K) -> DataFrame:
    """:func:`top_items` from per-isbn explicit counts (isbn, n_ratings)."""
    copies = catalog.groupBy("isbn", "book_title").agg(F.count(F.lit(1)).alias("copies"))
    groups = per_isbn.join(copies, "isbn").select(
        "isbn", "book_title", (F.col("n_ratings") * F.col("copies")).alias("n")
    )
    order = [F.col("n").desc(), F.col("book_title").asc_nulls_first(), F.col("isbn").asc()]
    return _ranked(groups, order, k).select("rank", "isbn", "book_title", "n")


def top_users(explicit: DataFrame, k: int = settings.TOP_K) -> DataFrame:
    """The k readers with most explicit rows, ties by user_id: rank, user_id, n."""
    return top_users_from_counts(explicit.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")), k)


def top_users_from_counts(per_user: DataFrame, k: int = settings.TOP_K) -> DataFrame:
    """:func:`top_users` from per-reader explicit counts (user_id, n)."""
    order = [F.col("n").desc(), F.col("user_id").asc()]
    return _ranked(per_user, order, k).select("rank", "user_id", "n")


def ratings_with_titles(explicit: DataFrame, catalog: DataFrame) -> DataFrame:
    """Explicit rows joined to every catalogue row of the same isbn; others drop."""
    return explicit.join(catalog.select("isbn", "book_title"), "isbn").select(
        "user_id", "isbn", "rating", "book_title"
    )


def catalog_duplicates(catalog: DataFrame) -> DataFrame:
    """Isbns listed more than once: n_rows and distinct non-null title spellings."""
    return (
        catalog.groupBy("isbn")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("book_title").alias("n_titles"),
        )
        .where(F.col("n_rows") >= 2)
    )


def title_variants(catalog: DataFrame) -> DataFrame:
    """Spellings of isbns listed with two or more distinct non-null titles: isbn, book_title, n_rows.

    One row per (isbn, title spelling) with the catalogue rows carrying it, so a report
    can show the spellings side by side and pick one.
    """
    spellings = catalog.where(F.col("book_title").isNotNull()).groupBy("isbn", "book_title").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    varied = spellings.groupBy("isbn").agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") >= 2).select("isbn")
    return spellings.join(varied, "isbn", "left_semi")


def uncatalogued_items(explicit: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rated isbns missing from the catalogue: isbn, n (rows), n_users (distinct readers).

    Rows are reduced to one per book before the anti join, so that a best-seller's
    readers never meet in one task.
    """
    per_pair = explicit.groupBy("isbn", "user_id").agg(F.count(F.lit(1)).alias("c"))
    per_book = per_pair.groupBy("isbn").agg(
        F.sum("c").cast("bigint").alias("n"), F.count(F.lit(1)).alias("n_users")
    )
    return per_book.join(catalog.select("isbn"), "isbn", "left_anti")


def orphan_ratings(explicit: DataFrame, profiles: DataFrame) -> DataFrame:
    """Readers with explicit rows but no profile: user_id, n."""
    per_user = explicit.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.join(profiles.select("user_id"), "user_id", "left_anti")


def profile_report(
    profiles: DataFrame,
    catalog: DataFrame,
    explicit: DataFrame,
    run_date: dt.date | str | None = None,
    k: int = settings.TOP_K,
) -> DataFrame:
    """The profile as report rows: section, pos, label, n, run_date.

    Sections: 'users', 'books', 'ratings' (pos 0), 'user_hist' and 'book_hist'
    (pos = activity), 'top_books' and 'top_users' (pos = rank).  The explicit rows are
    reduced once to counts per (user_id, isbn), checkpointed; every section then comes
    from per-reader or per-book sums of that table instead of another scan of the feed.
    """
    spark = explicit.sparkSession
    settings.ensure_checkpoint_dir(spark)
    day = F.current_date() if run_date is None else F.lit(str(run_date)).cast("date")
    pairs = explicit.groupBy("user_id", "isbn").agg(F.count(F.lit(1)).alias("c")).checkpoint(eager=True)
    per_user = pairs.groupBy("user_id").agg(F.sum("c").alias("c"))
    per_isbn = pairs.groupBy("isbn").agg(F.sum("c").alias("c"))

    tagged = (
        profiles.select(F.lit(0).alias("t"), F.lit(1).cast("bigint").alias("w"))
        .unionByName(catalog.select(F.lit(1).alias("t"), F.lit(1).cast("bigint").alias("w")))
        .unionByName(pairs.select(F.lit(2).alias("t"), F.col("c").cast("bigint").alias("w")))
    )
    totals = tagged.groupBy("t").agg(F.sum("w").alias("n"))
    names = F.element_at(F.array(F.lit("users"), F.lit("books"), F.lit("ratings")), F.col("t") + 1)
    spine = spark.range(3).select(F.col("id").cast("int").alias("t"))
    sizes = spine.join(totals, "t", "left").select(
        names.alias("section"),
        F.lit(0).cast("bigint").alias("pos"),
        F.lit(None).cast("string").alias("label"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )

    def hist(section: str, counts: DataFrame) -> DataFrame:
        return histogram_of_counts(counts).select(
            F.lit(section).alias("section"),
            F.col("bin").cast("bigint").alias("pos"),
            F.lit(None).cast("string").alias("label"),
            "n",
        )

    books = top_items_from_counts(per_isbn.withColumnRenamed("c", "n_ratings"), catalog, k).select(
        F.lit("top_books").alias("section"),
        F.col("rank").cast("bigint").alias("pos"),
        F.col("book_title").alias("label"),
        "n",
    )
    readers = top_users_from_counts(per_user.withColumnRenamed("c", "n"), k).select(
        F.lit("top_users").alias("section"),
        F.col("rank").cast("bigint").alias("pos"),
        F.col("user_id").cast("string").alias("label"),
        "n",
    )
    parts = [sizes, hist("user_hist", per_user), hist("book_hist", per_isbn), books, readers]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("run_date", day)


def rating_value_distribution(explicit: DataFrame) -> DataFrame:
    """(rating, n, share) for every explicit value 1..10, unused values with n = 0."""
    spark = explicit.sparkSession
    counts = explicit.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    values = spark.range(1, 11).select(F.col("id").cast("int").alias("rating"))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    total = F.sum(n).over(Window.partitionBy())
    return values.join(counts, "rating", "left").select(
        "rating", n.alias("n"), (n / F.when(total > 0, total)).alias("share")
    )


def arrival_delay_profile(valid: DataFrame) -> DataFrame:
    """(delay_days, n, share, cumulative_share): whole days from rated_at to loaded_at.

    Per-day counts combine map-side, so only one row per delay value and partition is
    shuffled; the final table has one row per day of delay, from 0, or an
    earlier load, to the largest.
    """
    delay = F.floor((F.unix_micros("loaded_at") - F.unix_micros("rated_at")) / F.lit(86_400_000_000)).cast("bigint")
    counts = valid.select(delay.alias("delay_days")).groupBy("delay_days").agg(F.count(F.lit(1)).alias("c"))
    first = F.least(F.min("delay_days"), F.lit(0).cast("bigint"))
    bounds = counts.agg(first.alias("lo"), F.greatest(F.max("delay_days"), F.lit(0).cast("bigint")).alias("hi"), F.count("c").alias("k"))
    spine = bounds.where("k > 0").select(F.explode(F.sequence("lo", "hi")).alias("delay_days"))
    n = F.coalesce(F.col("c"), F.lit(0)).cast("bigint")
    everything = Window.partitionBy()
    running = Window.orderBy("delay_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return spine.join(counts, "delay_days", "left").select(
        "delay_days",
        n.alias("n"),
        (n / F.sum(n).over(everything)).alias("share"),
        (F.sum(n).over(running) / F.sum(n).over(everything)).alias("cumulative_share"),
    )


# Age bands of reader profiles: lower bound and label; ages outside 5..99 and NULL are 'unknown'.
AGE_BANDS = [(5, "5-17"), (18, "18-24"), (25, "25-34"), (35, "35-44"), (45, "45-54"), (55, "55-64"), (65, "65-99")]


def age_band(age: Column) -> Column:
    """The band of a reader's age; NULL and implausible ages (below 5, above 99) are 'unknown'."""
    band = F.lit("unknown")
    for low, label in AGE_BANDS:
        band = F.when((age >= low) & (age <= 99), F.lit(label)).otherwise(band)
    return band


def activity_by_age(explicit: DataFrame, profiles: DataFrame) -> DataFrame:
    """(age_band, n_readers, n_ratings, mean_rating) of readers with explicit ratings.

    Ratings are first reduced to per-reader counts and sums, so the join with the
    profiles sees one row per reader; readers without a profile fall in 'unknown'.
    """
    per_user = explicit.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("c"), F.sum(F.col("rating").cast("bigint")).alias("s")
    )
    joined = per_user.join(profiles.select("user_id", "age"), "user_id", "left")
    return joined.groupBy(age_band(F.col("age")).alias("age_band")).agg(
        F.count(F.lit(1)).alias("n_readers"),
        F.sum("c").cast("bigint").alias("n_ratings"),
        (F.sum("s") / F.sum("c")).alias("mean_rating"),
    )
