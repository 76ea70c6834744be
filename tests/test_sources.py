"""Column normalisation of original exports and publishing of result tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from ratewise.plans import profiling
from ratewise.sources import RATINGS_FEED_SCHEMA, normalize_columns
from ratewise.sources.sinks import publish, read_published_text
from ratewise.sources.tables import ORIGINAL_COLUMN_NAMES, declared
from tests.helpers import canonical, data_dir, spark_rows


def test_normalize_original_names(spark):
    df = spark.createDataFrame([(1, "0001", 5)], "`User-ID` long, ISBN string, `Book-Rating` int")
    assert normalize_columns(df).columns == ["user_id", "isbn", "book_rating"]
    same = spark.createDataFrame([(1, "x")], "user_id long, isbn string")
    assert normalize_columns(same).columns == ["user_id", "isbn"]


def test_jobs_read_tables_under_their_original_names(spark, tmp_path):
    """Ratings and the catalogue as first exported: hyphenated names, wider types, no timestamps."""
    tables = data_dir("sf0.001")
    old = {new: name for name, new in ORIGINAL_COLUMN_NAMES.items()}
    feed = spark.read.parquet(f"{tables}/book_ratings.parquet").drop("rated_at", "loaded_at")
    feed = feed.withColumn("book_rating", F.col("book_rating").cast("bigint"))
    catalog = spark.read.parquet(f"{tables}/book_catalog.parquet")
    for name, df in (("book_ratings", feed), ("book_catalog", catalog)):
        df.withColumnsRenamed({c: old[c] for c in df.columns}).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (profiling.explicit_ratings, profiling.top_items, profiling.load_catalog):
        got, want = job(spark, str(tmp_path)), job(spark, tables)
        assert got.schema == want.schema and canonical(spark_rows(got)) == canonical(spark_rows(want))
    rows = profiling.normalize_columns(spark, str(tmp_path))
    assert rows.schema == RATINGS_FEED_SCHEMA
    assert rows.where("rated_at IS NOT NULL OR loaded_at IS NOT NULL").isEmpty() and rows.count() == feed.count()


def test_values_that_do_not_fit_become_null(spark):
    stored = spark.createDataFrame([("7", "x", "ten"), ("u", "y", "10")], "`User-ID` string, ISBN string, `Book-Rating` string")
    rows = declared(stored, RATINGS_FEED_SCHEMA).select("user_id", "isbn", "book_rating").collect()
    assert [tuple(r) for r in rows] == [(7, "x", None), (None, "y", 10)]


def test_publish_text_round_trip(spark, tmp_path):
    # Made-up titles with line breaks, pipes, tabs, quotes and non-ASCII text.
    rows = [("a|b", 1), ("line\nbreak\r", 2), (None, 3), ('tab\tand "quote"', 4), ("Ève ЖЖ 漢字", 5)]
    df = spark.createDataFrame(rows, "label string, n int")
    path = str(tmp_path / "out")
    publish(df, path, fmt="text")
    back = {r["n"]: r["label"] for r in read_published_text(spark, path, "label string, n int").collect()}
    assert back[1] == "a¦b" and back[2] == "line break " and back[3] in ("", None)
    assert back[4] == 'tab\tand "quote"' and back[5] == "Ève ЖЖ 漢字"
    for text in open_text_files(path):
        assert "\r" not in text
        assert all(line.count("|") == 1 for line in text.splitlines() if line)


def open_text_files(path):
    import glob

    for name in glob.glob(f"{path}/part-*"):
        with open(name, encoding="utf-8") as fh:
            yield fh.read()


def test_publish_parquet(spark, tmp_path):
    df = spark.createDataFrame([(1, "m")], "n int, model string")
    publish(df, str(tmp_path / "p"), partition_by=["model"])
    assert spark.read.parquet(str(tmp_path / "p")).count() == 1


def test_command_line_runner(spark, tmp_path):
    from ratewise.__main__ import main
    from tests.helpers import data_dir

    out = str(tmp_path / "top")
    main(["plans.profiling:top_users", data_dir("sf0.001"), out])
    got = spark.read.parquet(out).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1)) and 0 < len(got) <= 10
