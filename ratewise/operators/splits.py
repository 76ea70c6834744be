"""Repeatable folds, hold-out splits and user samples.

Randomness comes from a keyed MD5 of each row's own ids (``purpose|seed|ids``), never
from ``rand``, so every split is the same for any partitioning, input order or retry
of a lost task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise import settings
from ratewise.functions.columns import digest_prefix_value, keyed_digest
from ratewise.operators.stored import stored


def assign_folds(
    rows: DataFrame,
    k: int = settings.NUM_FOLDS,
    seed: int = settings.SEED,
    num_partitions: int | None = None,
) -> DataFrame:
    """Deal each reader's rows into k folds: rows + ``fold``.

    Within a reader, rows are ordered by h = md5('fold|seed|user_id|isbn'), then isbn;
    the j-th row (from 1) gets fold j mod k, so folds run 1, 2, .., k-1, 0, 1, ...

    Rows are sorted over range partitions, so a reader with a large share of all rows spans
    several of them instead of one task.  A row's number is its distance from the reader's
    first row in its partition plus the reader's rows in earlier partitions; that table
    has one row per reader and partition the reader is in.
    """
    n = num_partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.spark_partition_id()
    order = ["user_id", "_h", "isbn"]
    placed = rows.withColumn("_h", keyed_digest("fold", seed, F.col("user_id"), F.col("isbn"))).repartitionByRange(n, *order)
    placed = placed.sortWithinPartitions(*order).select(
        *rows.columns, part.alias("_part"), (F.monotonically_increasing_id() - F.shiftleft(part.cast("bigint"), 33)).alias("_pos")
    )
    placed = stored(placed, "rows-in-fold-order")
    offsets = stored(fold_offsets(placed), "fold-offsets")
    fold = ((F.col("_pos") + F.col("_shift")) % F.lit(k)).cast("int")
    return placed.join(offsets, ["user_id", "_part"]).select(*rows.columns, fold.alias("fold"))


def fold_offsets(placed: DataFrame) -> DataFrame:
    """(user_id, _part, _shift): what turns a row's position in its partition into its number within the reader."""
    runs = placed.groupBy("user_id", "_part").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("user_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return runs.select("user_id", "_part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))


def fold_split(folded: DataFrame, f: int) -> DataFrame:
    """Rows of fold ``f`` as role 'test', all others as 'train'."""
    role = F.when(F.col("fold") == F.lit(f), F.lit("test")).otherwise(F.lit("train"))
    return folded.withColumn("role", role).drop("fold")


def holdout_split(
    rows: DataFrame,
    seed: int = settings.SEED,
    train_share: float = settings.TRAIN_SHARE,
) -> DataFrame:
    """Rows + ``role``: 'train' when the first 8 hex digits of md5('split|seed|user|isbn'),
    read as an unsigned 32-bit value, lie below ``train_share``·2^32, else 'test'."""
    v = digest_prefix_value(keyed_digest("split", seed, F.col("user_id"), F.col("isbn")))
    role = F.when(v < F.lit(train_share * 2.0**32), F.lit("train")).otherwise(F.lit("test"))
    return rows.withColumn("role", role)


def sample_users(
    rows: DataFrame, n: int = settings.SAMPLE_USERS, seed: int = settings.SEED
) -> DataFrame:
    """n distinct readers ordered by md5('sample|seed|user_id'), ties by user_id.

    ``orderBy`` beside ``limit`` is a distributed top-n: each partition keeps n rows.
    """
    users = rows.select("user_id").distinct()
    order = keyed_digest("sample", seed, F.col("user_id"))
    return users.orderBy(order, F.col("user_id")).limit(n)


def evaluation_sets(folded: DataFrame, k: int = settings.NUM_FOLDS) -> DataFrame:
    """(fold, role, user_id, isbn) for every fold f and row: 'test' when the row's fold is f."""
    exploded = folded.select("user_id", "isbn", "fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("f"))
    role = F.when(F.col("fold") == F.col("f"), F.lit("test")).otherwise(F.lit("train"))
    return exploded.select(F.col("f").cast("int").alias("fold"), role.alias("role"), "user_id", "isbn")


def single_fold_keys(folded: DataFrame, key: str) -> DataFrame:
    """(key, _<key>_alone): whether all of the key's rows lie in one fold.

    A key is missing from the training rows of fold f exactly when every one of its
    rows is in fold f, so one min/max aggregation per key decides it for every fold.
    """
    spans = folded.groupBy(key).agg(F.min("fold").alias("_lo"), F.max("fold").alias("_hi"))
    return spans.select(key, (F.col("_lo") == F.col("_hi")).alias(f"_{key}_alone"))


def scoreable_in_fold(folded: DataFrame) -> DataFrame:
    """Rows + ``scoreable``: its reader and book both have rows in other folds, i.e. a model
    trained without the row's fold knows both."""
    users = stored(single_fold_keys(folded, "user_id"), "reader-folds")
    items = stored(single_fold_keys(folded, "isbn"), "book-folds")
    joined = folded.join(users, "user_id").join(items, "isbn")
    return joined.withColumn("scoreable", ~F.col("_user_id_alone") & ~F.col("_isbn_alone")).drop(
        "_user_id_alone", "_isbn_alone"
    )


def fold_sizes(folded: DataFrame, k: int = settings.NUM_FOLDS) -> DataFrame:
    """Per fold: n_train, n_test, n_test_users and n_cold (test rows a model cannot score)."""
    spark = folded.sparkSession
    per_fold = (
        scoreable_in_fold(folded)
        .groupBy("fold")
        .agg(
            F.count(F.lit(1)).alias("n_test"),
            F.countDistinct("user_id").alias("n_test_users"),
            F.count_if(~F.col("scoreable")).alias("n_cold"),
        )
    )
    spine = spark.range(k).select(F.col("id").cast("int").alias("fold"))
    # Every row lies in exactly one fold, so all rows = the sum of n_test over the k folds.
    n_test = F.coalesce(F.col("n_test"), F.lit(0))
    n_all = F.sum(n_test).over(Window.partitionBy())
    return spine.join(per_fold, "fold", "left").select(
        "fold",
        (n_all - n_test).cast("bigint").alias("n_train"),
        n_test.cast("bigint").alias("n_test"),
        F.coalesce(F.col("n_test_users"), F.lit(0)).cast("bigint").alias("n_test_users"),
        F.coalesce(F.col("n_cold"), F.lit(0)).cast("bigint").alias("n_cold"),
    )


def cold_start_coverage(split: DataFrame) -> DataFrame:
    """Test rows whose reader and book both occur in train rows: user_id, isbn, rating."""
    train = split.where(F.col("role") == "train")
    test = split.where(F.col("role") == "test")
    return (
        test.join(stored(train.select("user_id").distinct(), "trained-readers"), "user_id", "left_semi")
        .join(stored(train.select("isbn").distinct(), "trained-books"), "isbn", "left_semi")
        .select("user_id", "isbn", "rating")
    )
