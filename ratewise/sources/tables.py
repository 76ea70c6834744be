"""Declared schemas and readers for the ratings feed, the catalogue and reader profiles.

Every reader returns the declared columns and types.  Tables may be stored under the
hyphenated names of the original exports, with other types or without some columns.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RATINGS_FEED_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("isbn", StringType()),
        StructField("book_rating", IntegerType()),
        StructField("rated_at", TimestampType()),
        StructField("loaded_at", TimestampType()),
    ]
)

CATALOG_SCHEMA = StructType(
    [
        StructField("isbn", StringType()),
        StructField("book_title", StringType()),
        StructField("book_author", StringType()),
        StructField("year_of_publication", IntegerType()),
        StructField("image_url_s", StringType()),
        StructField("image_url_m", StringType()),
        StructField("image_url_l", StringType()),
    ]
)

PROFILES_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("location", StringType()),
        StructField("age", IntegerType()),
    ]
)

RATINGS_TABLE = "book_ratings"
CATALOG_TABLE = "book_catalog"
PROFILES_TABLE = "reader_profiles"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_ratings_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw ratings feed: user_id, isbn, book_rating, rated_at, loaded_at."""
    return read_declared(spark, table_path(tables_dir, RATINGS_TABLE), RATINGS_FEED_SCHEMA)


def read_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The book catalogue as stored, repeated isbns included."""
    return read_declared(spark, table_path(tables_dir, CATALOG_TABLE), CATALOG_SCHEMA)


def read_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reader profiles, one row per user_id."""
    return read_declared(spark, table_path(tables_dir, PROFILES_TABLE), PROFILES_SCHEMA)


# Column names of the original book-rating exports and the library's names for them.
ORIGINAL_COLUMN_NAMES = {
    "User-ID": "user_id",
    "ISBN": "isbn",
    "Book-Rating": "book_rating",
    "Book-Title": "book_title",
    "Book-Author": "book_author",
    "Year-Of-Publication": "year_of_publication",
    "Image-URL-S": "image_url_s",
    "Image-URL-M": "image_url_m",
    "Image-URL-L": "image_url_l",
}


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename the original export's hyphenated columns to the library's names.

    Columns that are not in :data:`ORIGINAL_COLUMN_NAMES` keep their names, so the
    function also accepts tables that already use the library's names.
    """
    present = {old: new for old, new in ORIGINAL_COLUMN_NAMES.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def declared(stored: DataFrame, schema: StructType) -> DataFrame:
    """The columns of ``schema`` from a table as stored, whatever their stored names and types.

    A value that its declared type cannot hold becomes NULL, and so does an absent column.
    """
    renamed = normalize_columns(stored)
    types = {f.name.lower(): f.dataType for f in renamed.schema.fields}

    def column(field: StructField):
        kind = types.get(field.name.lower())
        value = F.lit(None).cast(field.dataType) if kind is None else F.col(field.name)
        return (value if kind in (None, field.dataType) else value.try_cast(field.dataType)).alias(field.name)

    return renamed.select(*(column(f) for f in schema.fields))


def read_declared(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path`` with the columns and types of ``schema``."""
    return declared(spark.read.parquet(path), schema)


def source_identity(spark: SparkSession, path: str) -> str:
    """What tells a table that grew from one that was written anew: its oldest file, or '' without files.

    Growing tables only add files, so their oldest file stays.  The files' contents are not read.
    """
    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        oldest = files.agg(F.min(F.struct("modificationTime", "path", "length")).cast("string")).first()[0]
    except AnalysisException:
        return ""
    return oldest or ""
