"""Reading inputs, keeping intermediate tables, and selecting rows by id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratewise.operators.stored import new_folder, stored

__all__ = ["new_folder", "read", "sent_if_small", "stored", "widened"]

# Ids that a task may be sent as a whole: about 30 MB.
MAX_SENT_IDS = 1_000_000


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def widened(df: DataFrame, columns: str) -> StructType:
    """The schema of ``df`` followed by further columns, given as DDL."""
    return StructType([*df.schema.fields, *StructType.fromDDL(columns).fields])


def sent_if_small(ids: DataFrame) -> DataFrame:
    """A table of ids, marked for broadcast when it has at most ``MAX_SENT_IDS`` rows.

    A join that selects texts by id then leaves the texts where they are; with more ids
    it shuffles them.
    """
    return F.broadcast(ids) if ids.count() <= MAX_SENT_IDS else ids
