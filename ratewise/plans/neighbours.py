"""Jobs on how books relate: similar ones by ratings, and editions of one work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import editions, similarity
from ratewise.operators.stored import stored
from ratewise.plans.common import explicit, supported, supported_sql
from ratewise.plans.profiling import load_catalog


def similar_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each book the ten most similar ones by cosine of their ratings: isbn, rank, neighbour, n_common, similarity."""
    return similarity.similar_books(stored(supported(spark, tables_dir), "supported-ratings"))


SIMILAR_BOOKS_SQL = f"""
WITH s AS ({supported_sql()}),
lengths AS (SELECT isbn, CAST(sum(rating * rating) AS DOUBLE) AS length FROM s GROUP BY isbn),
pairs AS (
    SELECT x.isbn, y.isbn AS neighbour, count(*) AS n_common, CAST(sum(x.rating * y.rating) AS DOUBLE) AS product
    FROM s x JOIN s y ON x.user_id = y.user_id AND x.isbn <> y.isbn
    GROUP BY 1, 2 HAVING count(*) >= 5
),
scored AS (
    SELECT p.isbn, neighbour, n_common, round(product / sqrt(a.length * b.length), 6) AS similarity
    FROM pairs p JOIN lengths a ON a.isbn = p.isbn JOIN lengths b ON b.isbn = p.neighbour
)
SELECT isbn, CAST(row_number() OVER (PARTITION BY isbn ORDER BY similarity DESC, neighbour) AS INTEGER) AS rank,
       neighbour, n_common, similarity
FROM scored QUALIFY rank <= 10
"""


def link_editions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue isbns grouped into works: isbn, work_id, n_editions, n_ratings, work_ratings.

    ``work_id`` is the work's smallest isbn.  n_ratings counts the isbn's explicit ratings,
    work_ratings those of all its editions together.
    """
    works = stored(editions.link_editions(load_catalog(spark, tables_dir)), "works")
    ratings = stored(explicit(spark, tables_dir).groupBy("isbn").agg(F.count(F.lit(1)).alias("n_ratings")), "ratings-by-book")
    rated = stored(works.join(ratings, "isbn", "left").na.fill(0, ["n_ratings"]), "rated-editions")
    totals = rated.groupBy("work_id").agg(F.count(F.lit(1)).alias("n_editions"), F.sum("n_ratings").alias("work_ratings"))
    return rated.join(totals, "work_id").select("isbn", "work_id", "n_editions", "n_ratings", "work_ratings")
