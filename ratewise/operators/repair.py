"""Book ids spelled unlike the catalogue's, brought to the catalogue's spelling."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.operators.stored import stored


def spelling(isbn: Column) -> Column:
    """An id without spaces and hyphens, a-z as A-Z; NULL when nothing is left."""
    bare = F.translate(isbn, string.ascii_lowercase + " -", string.ascii_uppercase)
    return F.when(bare != "", bare)


def repaired_ids(typed: DataFrame, catalog: DataFrame) -> DataFrame:
    """(typed_isbn, isbn, status) for each distinct id of ``typed`` (isbn).

    'exact' ids stand in the catalogue; 'repaired' ones match catalogue ids in spelling
    only and get the smallest of them; 'unknown' ones stay as they are.
    """
    listed = stored(catalog.select("isbn").distinct(), "catalogued-ids")
    known = listed.select(F.col("isbn").alias("typed_isbn"), F.lit(True).alias("exact"))
    ids = stored(typed.select(F.col("isbn").alias("typed_isbn")).distinct().join(known, "typed_isbn", "left"), "typed-ids")
    respelled = listed.select(spelling(F.col("isbn")).alias("key"), "isbn").groupBy("key").agg(F.min("isbn").alias("isbn"))
    unlisted = ids.where("exact IS NULL").withColumn("key", spelling(F.col("typed_isbn"))).join(respelled, "key", "left")
    return ids.where("exact").select("typed_isbn", F.col("typed_isbn").alias("isbn"), F.lit("exact").alias("status")).unionByName(
        unlisted.select(
            "typed_isbn", F.coalesce("isbn", "typed_isbn").alias("isbn"),
            F.when(F.col("isbn").isNull(), "unknown").otherwise("repaired").alias("status"),
        )
    )


def repair_isbns(valid: DataFrame, catalog: DataFrame) -> DataFrame:
    """Valid ratings with typed_isbn, the catalogue's isbn and status; every row is kept once.

    Spellings are compared once per distinct id, not per rating, and the few answers are
    written before the join, so that a best-selling book is split over tasks.
    """
    answers = stored(repaired_ids(valid, catalog), "repaired-ids")
    return valid.withColumnRenamed("isbn", "typed_isbn").join(answers, "typed_isbn").select(
        "user_id", "typed_isbn", "isbn", "status", "rating", "rated_at", "loaded_at"
    )
