"""Dense 0-based indices of readers and books, as matrix factorisation needs them.

The index orders keys by their number of rows, most frequent first, with ties broken
by the key as text; it is computed without sending all keys to one task or to the
driver: keys are range-partitioned on the sort order, numbered inside each partition,
and shifted by the sizes of the partitions before them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise import settings


def dense_index(
    keys: DataFrame,
    order: list[Column],
    index_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number the rows of ``keys`` 0, 1, 2, ... in the total order ``order``.

    ``order`` must be a total order over the rows (ties broken by a unique key).  The
    range-partitioned, sorted rows are checkpointed to the shared checkpoint folder so
    that the per-partition sizes and the in-partition positions come from the same
    materialised copy, whatever happens to executors afterwards.  The table of
    partition offsets has one row per partition, which bounds what is broadcast.
    """
    spark = keys.sparkSession
    settings.ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pid = F.spark_partition_id()
    placed = (
        keys.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", pid)
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33))
        .checkpoint(eager=True)
    )
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (
        placed.join(F.broadcast(offsets), "_part")
        .withColumn(index_col, (F.col("_offset") + F.col("_pos")).cast("int"))
        .drop("_part", "_pos", "_offset")
    )


def user_index(rows: DataFrame) -> DataFrame:
    """(user_id, user_idx): most rows first, ties by user_id as decimal text (10 < 100 < 9)."""
    counts = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    order = [F.col("_n").desc(), F.col("user_id").cast("string").asc()]
    return dense_index(counts, order, "user_idx").select("user_id", "user_idx")


def item_index(rows: DataFrame) -> DataFrame:
    """(isbn, item_idx): most rows first, ties by isbn in binary (code-point) order."""
    counts = rows.groupBy("isbn").agg(F.count(F.lit(1)).alias("_n"))
    order = [F.col("_n").desc(), F.col("isbn").asc()]
    return dense_index(counts, order, "item_idx").select("isbn", "item_idx")


def attach_indices(rows: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Rows with user_idx and item_idx attached and the rating as float.

    A row whose reader or book has no index fails the job instead of vanishing: the
    joins are outer on the row side and a missing index raises an error.
    """
    joined = rows.join(users, "user_id", "left").join(items, "isbn", "left")
    missing_user = F.raise_error(F.concat(F.lit("no user index for user_id "), F.col("user_id").cast("string")))
    missing_item = F.raise_error(F.concat(F.lit("no item index for isbn "), F.col("isbn")))
    rest = [c for c in rows.columns if c not in ("user_id", "isbn", "rating")]
    return joined.select(
        "user_id",
        "isbn",
        F.when(F.col("user_idx").isNull(), missing_user).otherwise(F.col("user_idx")).cast("int").alias("user_idx"),
        F.when(F.col("item_idx").isNull(), missing_item).otherwise(F.col("item_idx")).cast("int").alias("item_idx"),
        F.col("rating").cast("float").alias("rating"),
        *rest,
    )


def catalog_titles(catalog: DataFrame) -> DataFrame:
    """(isbn, book_title): the smallest non-null title per catalogued isbn, NULL if none."""
    return catalog.groupBy("isbn").agg(F.min("book_title").alias("book_title"))


def item_title_map(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """(isbn, item_idx, book_title) for indexed isbns present in the catalogue."""
    return items.join(catalog_titles(catalog), "isbn").select("isbn", "item_idx", "book_title")
