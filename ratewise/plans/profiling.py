"""Profiling jobs: loading, table sizes, histograms, top lists, catalogue checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise import settings
from ratewise.functions.columns import clean_label, short_title
from ratewise.operators import profile
from ratewise.plans.common import EXPLICIT_SQL, VALID_SQL, explicit
from ratewise.sources import read_catalog, read_profiles, read_ratings_feed
from ratewise.sources.validate import write_split_feed


def normalize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ratings feed under the library's names and types, whatever names it is stored under.

    Hyphenated names of the original exports ('User-ID', 'ISBN', 'Book-Rating') are
    renamed, and columns that those exports lack, such as the timestamps, are NULL.
    """
    return read_ratings_feed(spark, tables_dir)


NORMALIZE_COLUMNS_SQL = "SELECT user_id, isbn, book_rating, rated_at, loaded_at FROM book_ratings"


def load_ratings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the feed, writing valid rows and the quarantine; return the valid rows.

    One pass writes the feed partitioned by status under ``out_dir`` (default: the
    shared folder); ``status=valid`` is the valid table and every other status is a
    quarantine reason.  The counts per status are printed as the load report.
    """
    out = out_dir or settings.job_path(spark, "load_ratings", settings.run_key(tables_dir))
    split = write_split_feed(read_ratings_feed(spark, tables_dir), out)
    report = {r["status"]: r["n"] for r in split.counts.collect()}
    valid_n = report.pop("valid", 0)
    print(f"load_ratings: {valid_n} valid rows, {sum(report.values())} quarantined {report}")
    return split.valid


LOAD_RATINGS_SQL = VALID_SQL


def load_catalog(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One catalogue row per isbn, written as a table and read back.

    book_title is the smallest non-null title of the isbn (NULL when all are NULL); the
    other columns come from that same row (the first under title, then the remaining
    columns ascending, NULL first), so each output row is one stored row.
    """
    catalog = read_catalog(spark, tables_dir)
    cols = [c for c in catalog.columns if c != "isbn"]
    best = F.min(F.struct(F.col("book_title").isNull().alias("_no_title"), *cols)).alias("r")
    one = catalog.groupBy("isbn").agg(best).select("isbn", *[F.col(f"r.{c}").alias(c) for c in cols])
    out = out_dir or settings.job_path(spark, "load_catalog", settings.run_key(tables_dir))
    one.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


LOAD_CATALOG_SQL = """
SELECT isbn, book_title, book_author, year_of_publication, image_url_s, image_url_m, image_url_l
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY isbn
    ORDER BY book_title IS NULL, book_title, book_author NULLS FIRST,
             year_of_publication NULLS FIRST, image_url_s NULLS FIRST,
             image_url_m NULLS FIRST, image_url_l NULLS FIRST) AS rn
  FROM book_catalog)
WHERE rn = 1
"""


def explicit_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explicit ratings (1..10) of valid feed rows, repeated rows kept."""
    return explicit(spark, tables_dir)


EXPLICIT_RATINGS_SQL = EXPLICIT_SQL


def dataset_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of reader profiles, catalogue and explicit ratings, in one row."""
    return profile.dataset_counts(
        read_profiles(spark, tables_dir), read_catalog(spark, tables_dir), explicit(spark, tables_dir)
    )


DATASET_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM reader_profiles) AS n_users,
       (SELECT count(*) FROM book_catalog) AS n_books,
       (SELECT count(*) FROM ({EXPLICIT_SQL})) AS n_ratings
"""


def user_activity_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many readers gave exactly N explicit ratings: (bin, n)."""
    return profile.activity_histogram(explicit(spark, tables_dir), "user_id")


USER_ACTIVITY_HISTOGRAM_SQL = f"""
SELECT c AS bin, count(*) AS n
FROM (SELECT user_id, count(*) AS c FROM ({EXPLICIT_SQL}) GROUP BY user_id)
GROUP BY c
"""


def item_popularity_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many books received exactly N explicit ratings: (bin, n); no catalogue join."""
    return profile.activity_histogram(explicit(spark, tables_dir), "isbn")


ITEM_POPULARITY_HISTOGRAM_SQL = f"""
SELECT c AS bin, count(*) AS n
FROM (SELECT isbn, count(*) AS c FROM ({EXPLICIT_SQL}) GROUP BY isbn)
GROUP BY c
"""


def top_items(spark: SparkSession, tables_dir: str, k: int = settings.TOP_K) -> DataFrame:
    """The ten most-rated catalogued books with titles: rank, isbn, book_title, n."""
    return profile.top_items(explicit(spark, tables_dir), read_catalog(spark, tables_dir), k)


TOP_ITEMS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, book_title ASC NULLS FIRST, isbn ASC) AS INTEGER) AS rank,
       isbn, book_title, n
FROM (
  SELECT e.isbn, c.book_title, count(*) AS n
  FROM ({EXPLICIT_SQL}) e JOIN book_catalog c ON e.isbn = c.isbn
  GROUP BY e.isbn, c.book_title)
ORDER BY n DESC, book_title ASC NULLS FIRST, isbn ASC
LIMIT 10
"""


def top_users(spark: SparkSession, tables_dir: str, k: int = settings.TOP_K) -> DataFrame:
    """The ten readers with the most explicit ratings: rank, user_id, n."""
    return profile.top_users(explicit(spark, tables_dir), k)


TOP_USERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, user_id ASC) AS INTEGER) AS rank, user_id, n
FROM (SELECT user_id, count(*) AS n FROM ({EXPLICIT_SQL}) GROUP BY user_id)
ORDER BY n DESC, user_id ASC
LIMIT 10
"""


def ratings_with_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explicit ratings with catalogue titles; uncatalogued books drop out."""
    return profile.ratings_with_titles(explicit(spark, tables_dir), read_catalog(spark, tables_dir))


RATINGS_WITH_TITLES_SQL = f"""
SELECT e.user_id, e.isbn, e.rating, c.book_title
FROM ({EXPLICIT_SQL}) e JOIN book_catalog c ON e.isbn = c.isbn
"""


def clean_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue titles made safe for one-line, pipe-separated cells: isbn, label."""
    catalog = read_catalog(spark, tables_dir)
    return catalog.select("isbn", clean_label(F.col("book_title")).alias("label"))


CLEAN_LABELS_SQL = """
SELECT isbn,
       replace(replace(replace(coalesce(book_title, ''), chr(13), ' '), chr(10), ' '), '|', chr(166)) AS label
FROM book_catalog
"""


def short_titles(spark: SparkSession, tables_dir: str, chars: int = settings.TITLE_CHARS) -> DataFrame:
    """Catalogue titles cut to their first twelve code points: isbn, short_title."""
    catalog = read_catalog(spark, tables_dir)
    return catalog.select("isbn", short_title(F.col("book_title"), chars).alias("short_title"))


SHORT_TITLES_SQL = """
SELECT isbn, substring(book_title, 1, 12) AS short_title FROM book_catalog
"""


def catalog_duplicate_isbns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue isbns listed more than once, with their number of title spellings."""
    return profile.catalog_duplicates(read_catalog(spark, tables_dir))


CATALOG_DUPLICATE_ISBNS_SQL = """
SELECT isbn, count(*) AS n_rows, count(DISTINCT book_title) AS n_titles
FROM book_catalog GROUP BY isbn HAVING count(*) >= 2
"""


def catalog_title_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title spellings of catalogue isbns that carry more than one: isbn, book_title, n_rows."""
    return profile.title_variants(read_catalog(spark, tables_dir))


CATALOG_TITLE_VARIANTS_SQL = """
WITH s AS (SELECT isbn, book_title, count(*) AS n_rows FROM book_catalog WHERE book_title IS NOT NULL GROUP BY isbn, book_title)
SELECT * FROM s WHERE isbn IN (SELECT isbn FROM s GROUP BY isbn HAVING count(*) >= 2)
"""


def uncatalogued_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated isbns the catalogue does not know: isbn, n, n_users."""
    return profile.uncatalogued_items(explicit(spark, tables_dir), read_catalog(spark, tables_dir))


UNCATALOGUED_ITEMS_SQL = f"""
SELECT isbn, count(*) AS n, count(DISTINCT user_id) AS n_users
FROM ({EXPLICIT_SQL}) e
WHERE NOT EXISTS (SELECT 1 FROM book_catalog c WHERE c.isbn = e.isbn)
GROUP BY isbn
"""


def orphan_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readers with explicit ratings but no reader profile: user_id, n."""
    return profile.orphan_ratings(explicit(spark, tables_dir), read_profiles(spark, tables_dir))


ORPHAN_RATINGS_SQL = f"""
SELECT user_id, count(*) AS n
FROM ({EXPLICIT_SQL}) e
WHERE NOT EXISTS (SELECT 1 FROM reader_profiles p WHERE p.user_id = e.user_id)
GROUP BY user_id
"""


def profile_report(
    spark: SparkSession,
    tables_dir: str,
    run_date: dt.date | str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """The profile report as rows (section, pos, label, n, run_date), written as a table."""
    rows = profile.profile_report(
        read_profiles(spark, tables_dir),
        read_catalog(spark, tables_dir),
        explicit(spark, tables_dir),
        run_date,
    )
    out = out_dir or settings.job_path(spark, "profile_report", settings.run_key(tables_dir))
    rows.coalesce(1).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


PROFILE_REPORT_SQL = f"""
WITH e AS ({EXPLICIT_SQL}),
sizes AS (
  SELECT 'users' AS section, 0::BIGINT AS pos, NULL::VARCHAR AS label, (SELECT count(*) FROM reader_profiles) AS n
  UNION ALL SELECT 'books', 0, NULL, (SELECT count(*) FROM book_catalog)
  UNION ALL SELECT 'ratings', 0, NULL, (SELECT count(*) FROM e)),
uh AS (SELECT 'user_hist' AS section, c::BIGINT AS pos, NULL::VARCHAR AS label, count(*) AS n
       FROM (SELECT user_id, count(*) AS c FROM e GROUP BY user_id) GROUP BY c),
bh AS (SELECT 'book_hist' AS section, c::BIGINT AS pos, NULL::VARCHAR AS label, count(*) AS n
       FROM (SELECT isbn, count(*) AS c FROM e GROUP BY isbn) GROUP BY c),
tb AS (SELECT 'top_books' AS section, rank::BIGINT AS pos, book_title AS label, n FROM ({TOP_ITEMS_SQL})),
tu AS (SELECT 'top_users' AS section, rank::BIGINT AS pos, CAST(user_id AS VARCHAR) AS label, n FROM ({TOP_USERS_SQL}))
SELECT *, current_date AS run_date FROM (
  SELECT * FROM sizes UNION ALL SELECT * FROM uh UNION ALL SELECT * FROM bh
  UNION ALL SELECT * FROM tb UNION ALL SELECT * FROM tu)
"""


def rating_value_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How explicit ratings spread over the values 1..10: rating, n, share of all explicit rows.

    Every value from 1 to 10 is present, with n = 0 when unused.
    """
    return profile.rating_value_distribution(explicit(spark, tables_dir))


RATING_VALUE_DISTRIBUTION_SQL = f"""
WITH e AS ({EXPLICIT_SQL}), v AS (SELECT CAST(range AS INTEGER) AS rating FROM range(1, 11)),
c AS (SELECT rating, count(*) AS n FROM e GROUP BY rating)
SELECT v.rating, coalesce(c.n, 0) AS n,
       coalesce(c.n, 0) / nullif((SELECT count(*) FROM e), 0)::DOUBLE AS share
FROM v LEFT JOIN c USING (rating)
"""


def arrival_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late valid rows reach the feed: delay_days, n, share, cumulative share.

    delay_days is the whole number of days from rated_at to loaded_at (floor), with
    every delay from 0 to the largest observed present.  It shows how long streaming
    state must stay open for late rows to be counted.
    """
    from ratewise.sources.validate import valid_ratings

    return profile.arrival_delay_profile(valid_ratings(read_ratings_feed(spark, tables_dir)))


ARRIVAL_DELAY_PROFILE_SQL = f"""
WITH v AS ({VALID_SQL}),
d AS (SELECT CAST(floor((epoch_us(loaded_at) - epoch_us(rated_at)) / 86400000000) AS BIGINT) AS delay_days FROM v),
c AS (SELECT delay_days, count(*) AS n FROM d GROUP BY delay_days),
r AS (SELECT range AS delay_days FROM range(0, (SELECT max(delay_days) + 1 FROM d)))
SELECT r.delay_days, coalesce(c.n, 0) AS n,
       coalesce(c.n, 0) / (SELECT count(*) FROM d)::DOUBLE AS share,
       sum(coalesce(c.n, 0)) OVER (ORDER BY r.delay_days) / (SELECT count(*) FROM d)::DOUBLE AS cumulative_share
FROM r LEFT JOIN c USING (delay_days)
"""


def export_profile(
    spark: SparkSession,
    tables_dir: str,
    run_date: dt.date | str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the profile report as pipe-separated text and read it back.

    The report rows of :func:`profile_report` are written with a header, labels cleaned
    for one-line cells (NULL as an empty cell); the returned rows are the published
    file read with the report's declared schema.
    """
    from ratewise.sources.sinks import publish, read_published_text

    rows = profile.profile_report(
        read_profiles(spark, tables_dir), read_catalog(spark, tables_dir), explicit(spark, tables_dir), run_date
    )
    out = out_dir or settings.job_path(spark, "export_profile", settings.run_key(tables_dir))
    publish(rows.coalesce(1), f"{out}/profile", fmt="text")
    schema = "section string, pos bigint, label string, n bigint, run_date date"
    back = read_published_text(spark, f"{out}/profile", schema)
    return back.select("section", "pos", F.coalesce(F.col("label"), F.lit("")).alias("label"), "n", "run_date")


EXPORT_PROFILE_SQL = f"""
SELECT section, pos,
       replace(replace(replace(coalesce(label, ''), chr(13), ' '), chr(10), ' '), '|', chr(166)) AS label,
       n, run_date
FROM ({PROFILE_REPORT_SQL})
"""


def activity_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readers, explicit ratings and mean rating per reader age band: age_band, n_readers, n_ratings, mean_rating."""
    return profile.activity_by_age(explicit(spark, tables_dir), read_profiles(spark, tables_dir))


ACTIVITY_BY_AGE_SQL = f"""
WITH e AS ({EXPLICIT_SQL}),
u AS (SELECT user_id, count(*) AS c, sum(rating) AS s FROM e GROUP BY user_id),
j AS (SELECT u.*, CASE
        WHEN p.age >= 65 AND p.age <= 99 THEN '65-99'
        WHEN p.age >= 55 AND p.age <= 99 THEN '55-64'
        WHEN p.age >= 45 AND p.age <= 99 THEN '45-54'
        WHEN p.age >= 35 AND p.age <= 99 THEN '35-44'
        WHEN p.age >= 25 AND p.age <= 99 THEN '25-34'
        WHEN p.age >= 18 AND p.age <= 99 THEN '18-24'
        WHEN p.age >= 5 AND p.age <= 99 THEN '5-17'
        ELSE 'unknown' END AS age_band
      FROM u LEFT JOIN reader_profiles p USING (user_id))
SELECT age_band, count(*) AS n_readers, CAST(sum(c) AS BIGINT) AS n_ratings, sum(s) / sum(c)::DOUBLE AS mean_rating
FROM j GROUP BY age_band
"""
