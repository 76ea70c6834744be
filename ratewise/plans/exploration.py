"""Approximate summaries of the explicit ratings, cheap at any scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.operators import summaries
from ratewise.plans.common import explicit


def approx_distinct_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct readers and books with explicit ratings: users, items."""
    return summaries.approx_distinct_raters(explicit(spark, tables_dir))


def approx_activity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles 0.5, 0.9, 0.99 and 0.999 of explicit ratings per reader: q, value."""
    return summaries.approx_activity_quantiles(explicit(spark, tables_dir))


def approx_top_items(spark: SparkSession, tables_dir: str, share: float = 0.005) -> DataFrame:
    """Books carrying at least 0.5% of all explicit ratings: isbn, n_est."""
    return summaries.heavy_items(explicit(spark, tables_dir), share)
