"""Properties that must hold for any data: partition independence, parity with MLlib."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratewise.operators import cleaning, indexing, splits
from ratewise.plans.common import supported
from tests.helpers import data_dir


@pytest.fixture(scope="module")
def rows(spark):
    return supported(spark, data_dir("odd")).cache()


def as_set(df, cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def test_folds_ignore_partitioning(rows):
    cols = ["user_id", "isbn", "fold"]
    a = as_set(splits.assign_folds(rows), cols)
    b = as_set(splits.assign_folds(rows.repartition(13, "isbn").orderBy(F.rand(5))), cols)
    assert a == b


def test_fold_sizes_differ_by_at_most_one(rows):
    folded = splits.assign_folds(rows)
    sizes = folded.groupBy("user_id", "fold").count().groupBy("user_id").agg(
        F.max("count").alias("hi"), F.min("count").alias("lo"), F.count("fold").alias("nf"), F.sum("count").alias("n")
    )
    bad = sizes.where(((F.col("nf") == 5) & (F.col("hi") - F.col("lo") > 1)) | ((F.col("nf") < 5) & (F.col("hi") > 1)))
    assert bad.count() == 0


def test_numbering_over_partitions_equals_plain_window(rows):
    from pyspark.sql import Window

    from ratewise.functions.columns import keyed_digest

    h = keyed_digest("fold", 42, F.col("user_id"), F.col("isbn"))
    plain = rows.withColumn(
        "fold", (F.row_number().over(Window.partitionBy("user_id").orderBy(h, "isbn")) % 5).cast("int")
    )
    cols = ["user_id", "isbn", "fold"]
    assert as_set(plain, cols) == as_set(splits.assign_folds(rows, num_partitions=1), cols)
    assert as_set(plain, cols) == as_set(splits.assign_folds(rows, num_partitions=50), cols)


def test_holdout_ignores_partitioning_and_is_disjoint(rows):
    cols = ["user_id", "isbn", "role"]
    a = as_set(splits.holdout_split(rows), cols)
    b = as_set(splits.holdout_split(rows.repartition(7)), cols)
    assert a == b
    keys = [(u, i) for u, i, _ in a]
    assert len(keys) == len(set(keys)) == rows.count()


def test_evaluation_sets_cover_each_fold(rows):
    sets = splits.evaluation_sets(splits.assign_folds(rows))
    n = rows.count()
    per_fold = sets.groupBy("fold").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("role") == "test").alias("t"))
    got = per_fold.collect()
    assert len(got) == 5 and all(r["n"] == n for r in got)
    assert sum(r["t"] for r in got) == n


def test_index_equals_string_indexer_order(spark, rows):
    from pyspark.ml.feature import StringIndexer

    items = rows.select("isbn")
    model = StringIndexer(inputCol="isbn", outputCol="idx", stringOrderType="frequencyDesc").fit(items)
    want = {label: i for i, label in enumerate(model.labels)}
    got = {r["isbn"]: r["item_idx"] for r in indexing.item_index(rows).collect()}
    assert got == want


def test_dense_index_has_no_gaps(rows):
    idx = indexing.user_index(rows)
    vals = sorted(r["user_idx"] for r in idx.collect())
    assert vals == list(range(len(vals)))


def test_dense_index_many_partitions(spark):
    keys = spark.range(5000).select(F.col("id").alias("k"), (F.col("id") % 17).alias("c"))
    out = indexing.dense_index(keys, [F.col("c").desc(), F.col("k")], "i", num_partitions=11)
    got = [r["k"] for r in out.orderBy("i").collect()]
    want = sorted(range(5000), key=lambda k: (-(k % 17), k))
    assert got == want


def test_missing_index_fails(spark):
    rows = spark.createDataFrame([(1, "A", 5)], "user_id long, isbn string, rating int")
    users = spark.createDataFrame([(2, 0)], "user_id long, user_idx int")
    items = spark.createDataFrame([("A", 0)], "isbn string, item_idx int")
    with pytest.raises(Exception):
        indexing.attach_indices(rows, users, items).collect()


def test_sample_is_repeatable(rows):
    a = [r["user_id"] for r in splits.sample_users(rows, 50).collect()]
    b = [r["user_id"] for r in splits.sample_users(rows.repartition(9), 50).collect()]
    assert sorted(a) == sorted(b) and len(a) == 50


def test_support_sweep_matches_one_pass_support(spark, rows):
    deduped = cleaning.dedupe_ratings(
        cleaning.explicit_from_feed(spark.read.parquet(data_dir("odd") + "/book_ratings.parquet"))
    )
    sweep = {r["t"]: (r["n_rows"], r["n_users"], r["n_items"]) for r in cleaning.support_sweep(deduped, [1, 3, 7]).collect()}
    for t in (1, 3, 7):
        s = cleaning.min_support(deduped, t, t)
        assert sweep[t] == (s.count(), s.select("user_id").distinct().count(), s.select("isbn").distinct().count())


def test_preparation_quarantines_rejected_rows(spark, tmp_path):
    from ratewise.plans.preparation import prepare_training_ratings
    from ratewise.sources import read_ratings_feed, split_feed

    out = str(tmp_path / "prep")
    training = prepare_training_ratings(spark, data_dir("odd"), out_dir=out)
    feed = read_ratings_feed(spark, data_dir("odd"))
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.count() == split_feed(feed).quarantine.count()
    assert quarantine.count() + split_feed(feed).valid.count() == feed.count()
    assert set(training.columns) == {"user_id", "isbn", "user_idx", "item_idx", "rating", "fold"}
    for name in ("user_index", "item_index", "title_map", "training"):
        assert spark.read.parquet(f"{out}/{name}").count() > 0


def test_runtime_setting_wins(spark):
    from ratewise import settings

    spark.conf.set(settings.ALS_BLOCKS_CONF, "3")
    try:
        assert settings.als_blocks(spark) == 3
    finally:
        spark.conf.unset(settings.ALS_BLOCKS_CONF)
    assert settings.als_blocks(spark) == settings.ALS_BLOCKS


def test_explicit_rows_push_filters_and_prune_columns(spark):
    from ratewise.plans.common import explicit

    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = explicit(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(book_rating,1)" in plan and "LessThanOrEqual(book_rating,10)" in plan
    read = plan[plan.index("ReadSchema"):]
    assert "rated_at" not in read.split("\n")[0] and "loaded_at" not in read.split("\n")[0]


def test_fold_offsets_are_far_fewer_than_rows(spark):
    """One busy reader with half of all rows spans partitions; every reader has about one offset."""
    rows = spark.range(20_000).selectExpr("IF(id % 2 = 0, 0, id % 100) AS user_id", "CAST(id AS string) AS isbn", "5 AS rating")
    placed = rows.repartitionByRange(16, "user_id", "isbn").sortWithinPartitions("user_id", "isbn").select(
        "user_id", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_pos")
    ).checkpoint()
    offsets = splits.fold_offsets(placed)
    assert placed.where("user_id = 0").select("_part").distinct().count() > 4
    assert offsets.count() <= 51 + 16
