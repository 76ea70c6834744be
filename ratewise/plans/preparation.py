"""Preparation jobs: deduplication, minimum support, indices, folds and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise import settings
from ratewise.operators import cleaning, indexing, splits
from ratewise.plans.common import (
    DEDUPED_SQL,
    VALID_SQL,
    deduped,
    deduped_once,
    supported,
    supported_once,
    supported_sql,
)
from ratewise.sources import read_catalog, read_ratings_feed
from ratewise.sources.validate import valid_ratings, write_quarantine


def dedupe_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One explicit rating per (user_id, isbn), the largest."""
    return deduped(spark, tables_dir)


DEDUPE_RATINGS_SQL = DEDUPED_SQL


def active_users(spark: SparkSession, tables_dir: str, min_count: int = settings.MIN_USER_SUPPORT) -> DataFrame:
    """Readers with at least ``min_count`` deduplicated explicit ratings: user_id, n."""
    return cleaning.supported_keys(deduped(spark, tables_dir), "user_id", min_count)


ACTIVE_USERS_SQL = f"""
SELECT user_id, count(*) AS n FROM ({DEDUPED_SQL}) GROUP BY user_id HAVING count(*) >= 5
"""


def supported_items(spark: SparkSession, tables_dir: str, min_count: int = settings.MIN_ITEM_SUPPORT) -> DataFrame:
    """Books with at least ``min_count`` deduplicated explicit ratings: isbn, n."""
    return cleaning.supported_keys(deduped(spark, tables_dir), "isbn", min_count)


SUPPORTED_ITEMS_SQL = f"""
SELECT isbn, count(*) AS n FROM ({DEDUPED_SQL}) GROUP BY isbn HAVING count(*) >= 5
"""


def min_support(
    spark: SparkSession,
    tables_dir: str,
    min_user: int = settings.MIN_USER_SUPPORT,
    min_item: int = settings.MIN_ITEM_SUPPORT,
) -> DataFrame:
    """Deduplicated rows whose reader and book both pass minimum support, counted once."""
    return supported(spark, tables_dir, min_user, min_item)


MIN_SUPPORT_SQL = supported_sql(5, 5)


def kcore_support(spark: SparkSession, tables_dir: str, t: int = 5) -> DataFrame:
    """Minimum support repeated until every remaining reader and book has ``t`` rows."""
    return cleaning.kcore_support(deduped(spark, tables_dir), t)


def support_threshold_sweep(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """Rows, readers and books surviving one-pass minimum support for t = 1..top."""
    return cleaning.support_sweep(deduped_once(spark, tables_dir), range(1, top + 1))


SUPPORT_THRESHOLD_SWEEP_SQL = f"""
WITH d AS ({DEDUPED_SQL}),
u AS (SELECT user_id, count(*) AS nu FROM d GROUP BY user_id),
i AS (SELECT isbn, count(*) AS ni FROM d GROUP BY isbn),
r AS (SELECT d.user_id, d.isbn, least(nu, ni) AS m FROM d JOIN u USING (user_id) JOIN i USING (isbn)),
t AS (SELECT CAST(range AS INTEGER) AS t FROM range(1, 21))
SELECT t.t,
       (SELECT count(*) FROM r WHERE m >= t.t) AS n_rows,
       (SELECT count(DISTINCT user_id) FROM r WHERE m >= t.t) AS n_users,
       (SELECT count(DISTINCT isbn) FROM r WHERE m >= t.t) AS n_items
FROM t
"""


def cleaning_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, readers and books after each cleaning stage."""
    return cleaning.cleaning_funnel(read_ratings_feed(spark, tables_dir))


CLEANING_FUNNEL_SQL = f"""
SELECT 1::INTEGER AS stage_no, 'raw' AS stage, count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT isbn) AS n_items FROM book_ratings
UNION ALL SELECT 2, 'valid', count(*), count(DISTINCT user_id), count(DISTINCT isbn) FROM ({VALID_SQL})
UNION ALL SELECT 3, 'explicit', count(*), count(DISTINCT user_id), count(DISTINCT isbn) FROM ({VALID_SQL}) WHERE rating >= 1
UNION ALL SELECT 4, 'deduplicated', count(*), count(DISTINCT user_id), count(DISTINCT isbn) FROM ({DEDUPED_SQL})
UNION ALL SELECT 5, 'supported', count(*), count(DISTINCT user_id), count(DISTINCT isbn) FROM ({supported_sql(5, 5)})
"""


def user_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense reader index over supported rows: user_id, user_idx (most active first)."""
    return indexing.user_index(supported_once(spark, tables_dir))


USER_INDEX_SQL = f"""
SELECT user_id, CAST(row_number() OVER (ORDER BY count(*) DESC, CAST(user_id AS VARCHAR)) - 1 AS INTEGER) AS user_idx
FROM ({supported_sql(5, 5)}) GROUP BY user_id
"""


def item_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense book index over supported rows: isbn, item_idx (most rated first)."""
    return indexing.item_index(supported_once(spark, tables_dir))


ITEM_INDEX_SQL = f"""
SELECT isbn, CAST(row_number() OVER (ORDER BY count(*) DESC, isbn) - 1 AS INTEGER) AS item_idx
FROM ({supported_sql(5, 5)}) GROUP BY isbn
"""


def _indexed(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Supported rows (checkpointed), user index and item index."""
    rows = supported_once(spark, tables_dir)
    return rows, indexing.user_index(rows), indexing.item_index(rows)


def indexed_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supported rows with user_idx, item_idx and the rating as float."""
    rows, users, items = _indexed(spark, tables_dir)
    return indexing.attach_indices(rows, users, items)


INDEXED_RATINGS_SQL = f"""
SELECT s.user_id, s.isbn, u.user_idx, i.item_idx, CAST(s.rating AS FLOAT) AS rating
FROM ({supported_sql(5, 5)}) s JOIN ({USER_INDEX_SQL}) u USING (user_id) JOIN ({ITEM_INDEX_SQL}) i USING (isbn)
"""


def item_title_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indexed books present in the catalogue with their title: isbn, item_idx, book_title."""
    items = indexing.item_index(supported_once(spark, tables_dir))
    return indexing.item_title_map(items, read_catalog(spark, tables_dir))


ITEM_TITLE_MAP_SQL = f"""
SELECT i.isbn, i.item_idx, c.book_title
FROM ({ITEM_INDEX_SQL}) i JOIN (SELECT isbn, min(book_title) AS book_title FROM book_catalog GROUP BY isbn) c USING (isbn)
"""


def assign_folds(spark: SparkSession, tables_dir: str, k: int = settings.NUM_FOLDS, seed: int = settings.SEED) -> DataFrame:
    """Supported rows dealt into k folds per reader: user_id, isbn, rating, fold."""
    return splits.assign_folds(supported_once(spark, tables_dir), k, seed)


def _fold_sql(k: int = 5, seed: int = 42) -> str:
    return f"""
    SELECT user_id, isbn, rating,
           CAST(row_number() OVER (PARTITION BY user_id
                ORDER BY md5(concat('fold|{seed}|', CAST(user_id AS VARCHAR), '|', isbn)), isbn) % {k} AS INTEGER) AS fold
    FROM ({supported_sql(5, 5)})
    """


ASSIGN_FOLDS_SQL = _fold_sql()


def fold_split(spark: SparkSession, tables_dir: str, f: int = 0) -> DataFrame:
    """Train and test rows of fold ``f``: user_id, isbn, rating, role."""
    return splits.fold_split(splits.assign_folds(supported_once(spark, tables_dir)), f)


FOLD_SPLIT_SQL = f"""
SELECT user_id, isbn, rating, CASE WHEN fold = 0 THEN 'test' ELSE 'train' END AS role FROM ({ASSIGN_FOLDS_SQL})
"""


def holdout_split(spark: SparkSession, tables_dir: str, seed: int = settings.SEED) -> DataFrame:
    """Repeatable 80/20 split by row: user_id, isbn, rating, role."""
    return splits.holdout_split(supported(spark, tables_dir), seed)


def _holdout_sql(seed: int = 42) -> str:
    return f"""
    SELECT user_id, isbn, rating,
           CASE WHEN CAST(('0x' || substr(md5(concat('split|{seed}|', CAST(user_id AS VARCHAR), '|', isbn)), 1, 8)) AS BIGINT)
                     < 3435973836.8 THEN 'train' ELSE 'test' END AS role
    FROM ({supported_sql(5, 5)})
    """


HOLDOUT_SPLIT_SQL = _holdout_sql()


def sample_users(spark: SparkSession, tables_dir: str, n: int = settings.SAMPLE_USERS, seed: int = settings.SEED) -> DataFrame:
    """n supported readers chosen repeatably by a keyed digest: user_id."""
    return splits.sample_users(supported(spark, tables_dir), n, seed)


SAMPLE_USERS_SQL = f"""
SELECT user_id FROM (SELECT DISTINCT user_id FROM ({supported_sql(5, 5)}))
ORDER BY md5(concat('sample|42|', CAST(user_id AS VARCHAR))), user_id
LIMIT 500
"""


def evaluation_sets(spark: SparkSession, tables_dir: str, k: int = settings.NUM_FOLDS) -> DataFrame:
    """Train and test membership of every row in every fold: fold, role, user_id, isbn."""
    return splits.evaluation_sets(splits.assign_folds(supported_once(spark, tables_dir), k), k)


EVALUATION_SETS_SQL = f"""
SELECT CAST(f.range AS INTEGER) AS fold, CASE WHEN a.fold = f.range THEN 'test' ELSE 'train' END AS role, a.user_id, a.isbn
FROM ({ASSIGN_FOLDS_SQL}) a CROSS JOIN range(0, 5) f
"""


def fold_sizes(spark: SparkSession, tables_dir: str, k: int = settings.NUM_FOLDS) -> DataFrame:
    """Size and cold-start exposure of each fold.

    The folded rows are read three times (per-fold sizes and the reader and book
    presence tables), so they are checkpointed once.
    """
    settings.ensure_checkpoint_dir(spark)
    folded = splits.assign_folds(supported_once(spark, tables_dir), k).checkpoint(eager=True)
    return splits.fold_sizes(folded, k)


FOLD_SIZES_SQL = f"""
WITH a AS ({ASSIGN_FOLDS_SQL}), f AS (SELECT CAST(range AS INTEGER) AS fold FROM range(0, 5))
SELECT f.fold,
  (SELECT count(*) FROM a WHERE a.fold <> f.fold) AS n_train,
  (SELECT count(*) FROM a WHERE a.fold = f.fold) AS n_test,
  (SELECT count(DISTINCT user_id) FROM a WHERE a.fold = f.fold) AS n_test_users,
  (SELECT count(*) FROM a t WHERE t.fold = f.fold AND (
      NOT EXISTS (SELECT 1 FROM a r WHERE r.fold <> f.fold AND r.user_id = t.user_id)
   OR NOT EXISTS (SELECT 1 FROM a r WHERE r.fold <> f.fold AND r.isbn = t.isbn))) AS n_cold
FROM f
"""


def cold_start_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out test rows whose reader and book both occur in train rows."""
    return splits.cold_start_coverage(splits.holdout_split(supported_once(spark, tables_dir)))


COLD_START_COVERAGE_SQL = f"""
WITH s AS ({HOLDOUT_SPLIT_SQL})
SELECT user_id, isbn, rating FROM s t WHERE role = 'test'
  AND user_id IN (SELECT user_id FROM s WHERE role = 'train')
  AND isbn IN (SELECT isbn FROM s WHERE role = 'train')
"""


def global_mean_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out RMSE of predicting the mean training rating for every test row.

    One aggregation: with m the train mean and, over test rows, n, S1 = Σr and
    S2 = Σr², the error is sqrt((S2 - 2m·S1 + n·m²) / n).
    """
    split = splits.holdout_split(supported(spark, tables_dir))
    r = F.col("rating").cast("double")
    is_test = F.col("role") == "test"
    sums = split.agg(
        F.avg(F.when(~is_test, r)).alias("m"),
        F.count_if(is_test).alias("n_test"),
        F.sum(F.when(is_test, r)).alias("s1"),
        F.sum(F.when(is_test, r * r)).alias("s2"),
    )
    mse = (F.col("s2") - 2 * F.col("m") * F.col("s1") + F.col("n_test") * F.col("m") * F.col("m")) / F.col("n_test")
    return sums.select(
        F.col("n_test").cast("bigint").alias("n_test"),
        F.col("m").alias("mean_train"),
        F.when(F.col("n_test") > 0, F.sqrt(F.greatest(mse, F.lit(0.0)))).alias("rmse"),
    )


GLOBAL_MEAN_BASELINE_SQL = f"""
WITH s AS ({HOLDOUT_SPLIT_SQL}),
m AS (SELECT avg(CAST(rating AS DOUBLE)) AS m FROM s WHERE role = 'train')
SELECT (SELECT count(*) FROM s WHERE role = 'test') AS n_test, m.m AS mean_train,
       (SELECT sqrt(avg(power(CAST(rating AS DOUBLE) - m.m, 2))) FROM s WHERE role = 'test') AS rmse
FROM m
"""


def prepare_training_ratings(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    min_user: int = settings.MIN_USER_SUPPORT,
    min_item: int = settings.MIN_ITEM_SUPPORT,
    k: int = settings.NUM_FOLDS,
    seed: int = settings.SEED,
) -> DataFrame:
    """The preparation job, writing its tables; returns the training rows.

    Quarantines invalid feed rows, keeps explicit ratings, deduplicates, applies
    minimum support, indexes readers and books, deals five folds, and writes under
    ``out_dir``: ``quarantine/`` (rejected feed rows with their reason), ``training/``,
    ``user_index/``, ``item_index/`` and ``title_map/``, each overwritten.
    """
    out = out_dir or settings.job_path(spark, "prepare", settings.run_key(tables_dir, min_user, min_item, k, seed))
    valid = write_quarantine(read_ratings_feed(spark, tables_dir), f"{out}/quarantine")
    settings.ensure_checkpoint_dir(spark)
    # Minimum support reads the deduplicated rows three times: materialise them once.
    deduped_rows = cleaning.dedupe_ratings(cleaning.explicit_ratings(valid)).checkpoint(eager=True)
    rows = cleaning.min_support(deduped_rows, min_user, min_item).checkpoint(eager=True)
    users = indexing.user_index(rows)
    items = indexing.item_index(rows)
    users.write.mode("overwrite").parquet(f"{out}/user_index")
    items.write.mode("overwrite").parquet(f"{out}/item_index")
    users = spark.read.parquet(f"{out}/user_index")
    items = spark.read.parquet(f"{out}/item_index")
    indexing.item_title_map(items, read_catalog(spark, tables_dir)).write.mode("overwrite").parquet(f"{out}/title_map")
    training = splits.assign_folds(indexing.attach_indices(rows, users, items), k, seed)
    training.write.mode("overwrite").parquet(f"{out}/training")
    return spark.read.parquet(f"{out}/training").select(
        "user_id", "isbn", "user_idx", "item_idx", "rating", "fold"
    )


PREPARE_TRAINING_RATINGS_SQL = f"""
SELECT i.user_id, i.isbn, i.user_idx, i.item_idx, i.rating, f.fold
FROM ({INDEXED_RATINGS_SQL}) i JOIN ({ASSIGN_FOLDS_SQL}) f USING (user_id, isbn)
"""


def index_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write both id dictionaries, overwriting, and read them back: kind, id, idx."""
    rows, users, items = _indexed(spark, tables_dir)
    out = out_dir or settings.job_path(spark, "index_roundtrip", settings.run_key(tables_dir))
    users.write.mode("overwrite").parquet(f"{out}/user_index")
    items.write.mode("overwrite").parquet(f"{out}/item_index")
    back_users = spark.read.parquet(f"{out}/user_index")
    back_items = spark.read.parquet(f"{out}/item_index")
    return back_users.select(
        F.lit("user").alias("kind"), F.col("user_id").cast("string").alias("id"), F.col("user_idx").alias("idx")
    ).unionByName(
        back_items.select(F.lit("item").alias("kind"), F.col("isbn").alias("id"), F.col("item_idx").alias("idx"))
    )


INDEX_ROUNDTRIP_SQL = f"""
SELECT 'user' AS kind, CAST(user_id AS VARCHAR) AS id, user_idx AS idx FROM ({USER_INDEX_SQL})
UNION ALL SELECT 'item', isbn, item_idx FROM ({ITEM_INDEX_SQL})
"""


def rating_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse reader-by-book matrix of all valid ratings, zeros included: mean per pair."""
    valid = valid_ratings(read_ratings_feed(spark, tables_dir))
    return valid.groupBy("user_id", "isbn").agg(F.avg(F.col("rating").cast("double")).alias("rating"))


RATING_MATRIX_SQL = f"""
SELECT user_id, isbn, avg(CAST(rating AS DOUBLE)) AS rating FROM ({VALID_SQL}) GROUP BY user_id, isbn
"""


def rating_matrix_wide(spark: SparkSession, tables_dir: str, isbns: list[str] | None = None) -> DataFrame:
    """Dense reader-by-book matrix over a list of isbns, missing cells 0.0.

    The list defaults to the ten isbns with the most valid rows (ties by isbn); it is a
    top-10, so it is the only thing brought to the driver, and it fixes the pivot's
    columns without a scan for distinct values.
    """
    valid = valid_ratings(read_ratings_feed(spark, tables_dir))
    if isbns is None:
        top = (
            valid.groupBy("isbn").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("isbn")).limit(settings.TOP_K)
        )
        isbns = [r["isbn"] for r in top.collect()]
    wanted = valid.where(F.col("isbn").isin(isbns))
    wide = wanted.groupBy("user_id").pivot("isbn", isbns).agg(F.avg(F.col("rating").cast("double")))

    def cell(isbn: str):
        # Isbns are free text: quote the column name so dots and backticks stay literal.
        quoted = "`" + isbn.replace("`", "``") + "`"
        return F.coalesce(F.col(quoted), F.lit(0.0)).alias(isbn)

    return wide.select("user_id", *[cell(i) for i in isbns])
