"""Publishing result tables: Parquet, or one-line pipe-separated text for reports.

Text output is for people and for tools that read delimited files: every string
column is passed through :func:`ratewise.functions.columns.clean_label`, so no cell
holds a line break or the delimiter, and a NULL string is written as an empty cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ratewise.functions.columns import clean_label

DELIMITER = "|"


def report_cells(df: DataFrame) -> DataFrame:
    """Every string column cleaned for a one-line, pipe-separated cell."""
    return df.select(
        *[
            clean_label(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def publish(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path`` as 'parquet' or as pipe-separated 'text' with a header, overwriting."""
    if fmt == "parquet":
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
    elif fmt == "text":
        writer = report_cells(df).write.mode("overwrite").option("header", True).option("sep", DELIMITER)
        writer = writer.option("emptyValue", "").option("nullValue", "")
        # Spark's CSV writer trims white space by default; titles must keep theirs.
        writer = writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.csv(path)
    else:
        raise ValueError(f"unknown format {fmt!r}: use 'parquet' or 'text'")


def read_published_text(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a pipe-separated table written by :func:`publish` back with a declared schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", DELIMITER)
        .option("nullValue", None)
        .option("emptyValue", "")
        .csv(path)
    )
