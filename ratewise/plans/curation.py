"""Jobs that mend or mark ratings before they are profiled and trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise import settings
from ratewise.operators import accounts, repair
from ratewise.plans.common import VALID_SQL
from ratewise.sources import read_catalog, read_ratings_feed, valid_ratings


def repair_isbns(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid ratings under the catalogue's book ids, written as a table: typed_isbn, isbn and status beside the rating."""
    out = out_dir or settings.job_path(spark, "repair_isbns", settings.run_key(tables_dir))
    repaired = repair.repair_isbns(valid_ratings(read_ratings_feed(spark, tables_dir)), read_catalog(spark, tables_dir))
    repaired.write.mode("overwrite").parquet(out)
    return spark.read.schema(repaired.schema).parquet(out)


REPAIR_ISBNS_SQL = f"""
WITH keys AS (
    SELECT isbn, translate(replace(replace(isbn, ' ', ''), '-', ''), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS key
    FROM (SELECT isbn FROM book_catalog UNION SELECT isbn FROM ({VALID_SQL}))
),
respelled AS (
    SELECT key, min(isbn) AS isbn FROM keys WHERE key <> '' AND isbn IN (SELECT isbn FROM book_catalog) GROUP BY key
)
SELECT user_id, v.isbn AS typed_isbn,
       CASE WHEN v.isbn IN (SELECT isbn FROM book_catalog) THEN v.isbn ELSE coalesce(r.isbn, v.isbn) END AS isbn,
       CASE WHEN v.isbn IN (SELECT isbn FROM book_catalog) THEN 'exact' WHEN r.isbn IS NOT NULL THEN 'repaired' ELSE 'unknown' END AS status,
       rating, rated_at, loaded_at
FROM ({VALID_SQL}) v JOIN keys k ON k.isbn = v.isbn LEFT JOIN respelled r ON r.key = k.key
"""


def flag_bulk_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that rate in bulk instead of reading, with what sets them apart: user_id, measures, reasons."""
    return accounts.flag_bulk_accounts(valid_ratings(read_ratings_feed(spark, tables_dir)))
