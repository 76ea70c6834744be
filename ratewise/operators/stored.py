"""Intermediate tables written as Parquet under the shared root and read back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ratewise import settings


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for a new folder under the shared root, never used before."""
    return settings.job_path(spark, "stored", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared root and read it back.

    Later jobs start from the written rows: a lost executor costs a read instead of the
    work before it.  A join with them also exchanges both sides, so adaptive execution
    can split a busy key; it cannot when one side comes straight out of an aggregation
    on the join key.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
