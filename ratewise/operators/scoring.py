"""Scoring with factor tables and error metrics.

A factor table is ``(key, features array<float|double>)``.  A prediction is the dot
product of a reader's and a book's factors, computed with higher-order array
functions inside the JVM; rows whose reader or book has no factors are dropped, as a
model trained without them would drop them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise import settings
from ratewise.functions.columns import histogram_bin
from ratewise.operators.stored import stored


def dot(a: Column, b: Column) -> Column:
    """Dot product of two numeric arrays of equal length, in double."""
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def stand_in_user_features(user_id: Column) -> Column:
    """Fixed reader factors [1 + (u mod 5)·0.25, (u mod 3)·0.5] used to test scoring."""
    return F.array(
        F.lit(1.0) + (user_id % 5).cast("double") * 0.25,
        (user_id % 3).cast("double") * 0.5,
    )


def stand_in_item_features(item_idx: Column) -> Column:
    """Fixed book factors [1 + (i mod 7)·0.5, i mod 2] of item index i, used to test scoring."""
    return F.array(
        F.lit(1.0) + (item_idx % 7).cast("double") * 0.5,
        (item_idx % 2).cast("double"),
    )


def stand_in_factors(train: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stand-in factor tables for the readers and books occurring in ``train``."""
    users = train.select("user_id").distinct().select(
        "user_id", stand_in_user_features(F.col("user_id")).alias("features")
    )
    books = (
        train.select("isbn").distinct().join(items, "isbn")
        .select("isbn", stand_in_item_features(F.col("item_idx")).alias("features"))
    )
    return stored(users, "reader-factors"), stored(books, "book-factors")


def predict(
    rows: DataFrame,
    user_factors: DataFrame,
    item_factors: DataFrame,
    user_key: str = "user_id",
    item_key: str = "isbn",
) -> DataFrame:
    """Rows with ``prediction`` (double); rows without reader or book factors drop."""
    uf = user_factors.select(user_key, F.col("features").alias("_uf"))
    itf = item_factors.select(item_key, F.col("features").alias("_if"))
    return (
        rows.join(uf, user_key).join(itf, item_key)
        .withColumn("prediction", dot(F.col("_uf"), F.col("_if")))
        .drop("_uf", "_if")
    )


def squared_error(rating: str = "rating", prediction: str = "prediction") -> Column:
    return F.pow(F.col(rating).cast("double") - F.col(prediction).cast("double"), 2)


def rmse(pred: DataFrame) -> DataFrame:
    """One row: n and the root mean squared error (NULL when n = 0)."""
    return pred.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(squared_error())).alias("rmse"),
    )


def grouped_rmse(pred: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: n and RMSE.  Sums combine map-side, so a busy reader is no hot task."""
    return pred.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(squared_error())).alias("rmse"),
    )


def rmse_histogram(
    values: DataFrame,
    col: str = "rmse",
    group_cols: list[str] | None = None,
    bins: int = settings.HIST_BINS,
    width: float = settings.HIST_WIDTH,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Histogram of ``col`` over [0, bins·width] with every bin present: (groups..., bin_start, n).

    Bins are half-open except the last, which also holds the upper edge; NULL, NaN and
    values outside are not counted.  Groups are the rows of ``groups`` when given,
    else the distinct values of ``group_cols`` in ``values``.
    """
    spark = values.sparkSession
    group_cols = group_cols or []
    binned = values.select(*group_cols, histogram_bin(F.col(col), bins, width).alias("bin")).where(
        F.col("bin").isNotNull()
    )
    counts = binned.groupBy(*group_cols, "bin").agg(F.count(F.lit(1)).alias("n"))
    all_bins = F.explode(F.sequence(F.lit(0), F.lit(bins - 1)).cast("array<bigint>")).alias("bin")
    if group_cols:
        known = groups if groups is not None else values.select(*group_cols).distinct()
        spine = known.select(*group_cols, all_bins)
    else:
        spine = spark.range(bins).select(F.col("id").alias("bin"))
    out = spine.join(counts, [*group_cols, "bin"], "left")
    return out.select(
        *group_cols,
        (F.col("bin").cast("double") * F.lit(width)).alias("bin_start"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def fold_metrics(scored: DataFrame, k: int = settings.NUM_FOLDS) -> DataFrame:
    """(fold, n, rmse) of scored rows for folds 0..k-1, empty folds included."""
    spark = scored.sparkSession
    per_fold = grouped_rmse(scored, ["fold"])
    spine = spark.range(k).select(F.col("id").cast("int").alias("fold"))
    return spine.join(per_fold, "fold", "left").select(
        "fold", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "rmse"
    )
