"""Approximate summaries of rating activity for very large feeds.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-Khanna
summaries; heavy books come from a frequent-items sketch.  All are built-in aggregates
that merge map-side, so only fixed-size summaries are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct_raters(explicit: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: estimated distinct readers and books (relative standard deviation ``rsd``)."""
    return explicit.agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users"),
        F.approx_count_distinct("isbn", rsd).cast("double").alias("items"),
    )


def approx_activity_quantiles(
    explicit: DataFrame, quantiles=QUANTILES, accuracy: int = 10_000
) -> DataFrame:
    """(q, value): approximate quantiles of explicit rows per reader, rank error 1/accuracy."""
    per_user = explicit.groupBy("user_id").agg(F.count(F.lit(1)).alias("c"))
    qs = [float(q) for q in quantiles]
    values = per_user.agg(F.percentile_approx("c", qs, accuracy).alias("v"))
    return values.select(
        F.posexplode("v").alias("i", "value")
    ).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("value").cast("bigint").alias("value"),
    )


def heavy_items(explicit: DataFrame, share: float = 0.005, error: float = 0.0005) -> DataFrame:
    """(isbn, n_est): books holding at least ``share`` of all explicit rows.

    One built-in sketch tracks up to 50/error candidate books, whatever the number of
    books, and merges map-side.  Estimates below ``share - error`` of all rows are left out.
    """
    most = math.ceil(1 / max(share - error, 1e-4)) + 1
    tracked = max(math.ceil(50 / error), most)
    found = explicit.where(F.col("isbn").isNotNull()).agg(
        F.expr(f"approx_top_k(isbn, {most}, {tracked})").alias("_top"), F.count(F.lit(1)).alias("_total")
    )
    return (
        found.select("_total", F.explode("_top").alias("t"))
        .where(F.col("t.count") >= F.col("_total") * F.lit(share - error))
        .select(F.col("t.item").alias("isbn"), F.col("t.count").cast("bigint").alias("n_est"))
    )
