"""Modelling jobs: fit the ALS presets, evaluate, cross-validate, recommend and export.

All fits train on indexed rows of the preparation job.  The hold-out models train on
the 'train' rows of the keyed 80/20 split.  Cross-validation writes every (model,
fold) result as soon as it is finished under a folder named after the input data and
parameters, and skips finished folds when it runs again, so a stopped run resumes.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise import settings
from ratewise.operators import factorization as fz
from ratewise.operators import indexing, ranking, scoring, splits
from ratewise.plans.common import supported, supported_once
from ratewise.plans.preparation import prepare_training_ratings
from ratewise.sources import read_catalog, read_ratings_feed
from ratewise.sources.validate import valid_ratings


class HoldoutData(NamedTuple):
    train: DataFrame
    test: DataFrame
    users: DataFrame
    items: DataFrame
    digest: str = ""


def _data_key(rows: DataFrame) -> str:
    """Digest of the supported rows' content, naming folders of results derived from them."""
    row = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64("user_id", "isbn", "rating")).cast("string").alias("h"),
    ).first()
    return settings.run_key(row["n"], row["h"])


def holdout_data(spark: SparkSession, tables_dir: str, seed: int = settings.SEED) -> HoldoutData:
    """Indexed supported rows split 80/20, with both id dictionaries.

    The supported rows and the split are checkpointed; the dictionaries are joins of
    their own checkpointed numbering with a per-partition offset table.
    """
    rows = supported_once(spark, tables_dir)
    users = indexing.user_index(rows)
    items = indexing.item_index(rows)
    split = splits.holdout_split(indexing.attach_indices(rows, users, items), seed).checkpoint(eager=True)
    return HoldoutData(
        split.where(F.col("role") == "train").drop("role"),
        split.where(F.col("role") == "test").drop("role"),
        users,
        items,
        settings.run_key(_data_key(rows), seed),
    )


def fit_presets(data: HoldoutData, presets=fz.PRESETS, seed: int = settings.SEED) -> dict[str, ALSModel]:
    """Fit each preset on the hold-out train rows, as concurrent Spark jobs."""
    from concurrent.futures import ThreadPoolExecutor

    spark = data.train.sparkSession
    workers = settings.int_conf(spark, settings.CV_PARALLELISM_CONF, settings.CV_PARALLELISM)
    if workers <= 1:
        return {p.name: fz.fit(data.train, p, seed) for p in presets}
    with ThreadPoolExecutor(max_workers=min(workers, len(presets))) as pool:
        futures = {p.name: pool.submit(fz.fit, data.train, p, seed) for p in presets}
        return {name: fut.result() for name, fut in futures.items()}


def holdout_models(
    spark: SparkSession, data: HoldoutData, presets=fz.PRESETS, seed: int = settings.SEED
) -> dict[str, ALSModel]:
    """The presets fitted on the hold-out train rows, fitted once per input and kept.

    Models are saved under a folder named by a digest of the supported rows, the
    preset, the seed and the block count; a later job on the same input loads them
    instead of fitting again.  A marker written after the save marks a complete model.
    """
    blocks = settings.als_blocks(spark)
    models: dict[str, ALSModel] = {}
    todo = []
    for p in presets:
        path = settings.job_path(
            spark, "holdout_models", settings.run_key(data.digest, p.name, p.rank, p.reg, p.iterations, seed, blocks)
        )
        if data.digest and settings.path_exists(spark, f"{path}/_READY"):
            models[p.name] = ALSModel.load(path)
        else:
            todo.append((p, path))
    fitted = fit_presets(data, [p for p, _ in todo], seed) if todo else {}
    for p, path in todo:
        model = fitted[p.name]
        if data.digest:
            model.write().overwrite().save(path)
            jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_READY")
            jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(jpath, True).close()
        models[p.name] = model
    return models


def als_ubcf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Factors of the 'ubcf' preset (rank 50, λ 0.01) fitted on hold-out train rows."""
    data = holdout_data(spark, tables_dir)
    return fz.factor_table(holdout_models(spark, data, [fz.UBCF])["ubcf"], data.users, data.items)


def als_ibcf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Factors of the 'ibcf' preset (rank 20, λ 0.1) fitted on hold-out train rows."""
    data = holdout_data(spark, tables_dir)
    return fz.factor_table(holdout_models(spark, data, [fz.IBCF])["ibcf"], data.users, data.items)


def _scored(model: ALSModel, name: str, test: DataFrame) -> DataFrame:
    return fz.predictions(model, test).select(
        F.lit(name).alias("model"), "user_id", "isbn", F.col("rating").cast("float").alias("rating"), "prediction"
    )


def predict_holdout_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both presets' predictions for hold-out rows they can score: model, user_id, isbn, rating, prediction."""
    data = holdout_data(spark, tables_dir)
    models = holdout_models(spark, data)
    out = None
    for name, model in models.items():
        part = _scored(model, name, data.test)
        out = part if out is None else out.unionByName(part)
    return out


def _split_sizes(data: HoldoutData) -> tuple[int, int]:
    """Rows in the train and test sets."""
    return data.train.count(), data.test.count()


def _evaluate(model: ALSModel, name: str, data: HoldoutData, sizes: tuple[int, int]) -> DataFrame:
    """One row: model, n_train, n_test, n_scored and hold-out RMSE over scored rows."""
    scored = fz.predictions(model, data.test)
    err = scored.agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.sqrt(F.avg(scoring.squared_error())).alias("rmse"),
    )
    n_train, n_test = sizes
    return err.select(
        F.lit(name).alias("model"),
        F.lit(n_train).cast("bigint").alias("n_train"),
        F.lit(n_test).cast("bigint").alias("n_test"),
        "n_scored",
        "rmse",
    )


def holdout_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit both presets on 80% of the rows and report their error on the other 20%."""
    data = holdout_data(spark, tables_dir)
    models = holdout_models(spark, data)
    sizes = _split_sizes(data)
    parts = [_evaluate(m, name, data, sizes) for name, m in models.items()]
    return parts[0].unionByName(parts[1])


def _fold_result(
    spark: SparkSession,
    training: DataFrame,
    out: str,
    p: fz.Preset,
    f: int,
    seed: int,
    blocks: int | None,
    n_test: int,
) -> None:
    """Fit preset ``p`` without fold ``f``, score fold ``f`` and write its per-reader and fold results."""
    done = f"{out}/metrics/model={p.name}/fold={f}"
    train = training.where(F.col("fold") != f)
    test = training.where(F.col("fold") == f)
    model = fz.fit(train, p, seed, blocks)
    scored = fz.predictions(model, test)
    per_user = scored.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(scoring.squared_error()).alias("sse")
    ).withColumn("rmse", F.sqrt(F.col("sse") / F.col("n")))
    user_path = f"{out}/per_user/model={p.name}/fold={f}"
    per_user.write.mode("overwrite").parquet(user_path)
    stored = spark.read.parquet(user_path)
    metrics = stored.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_scored"),
        F.sum("sse").alias("sse"),
    ).select(
        F.lit(n_test).cast("bigint").alias("n_test"),
        "n_scored",
        F.when(F.col("n_scored") > 0, F.sqrt(F.col("sse") / F.col("n_scored"))).alias("rmse"),
    )
    metrics.coalesce(1).write.mode("overwrite").parquet(done)


def cross_validate(
    spark: SparkSession,
    training: DataFrame,
    out: str,
    presets=fz.PRESETS,
    k: int = settings.NUM_FOLDS,
    seed: int = settings.SEED,
    blocks: int | None = None,
    parallelism: int | None = None,
) -> DataFrame:
    """k-fold cross-validation of each preset; returns (model, fold, n_test, n_scored, rmse).

    For each model and fold f: fit on rows with fold != f, score rows with fold f that
    the model can score, and write the per-reader (n, sse, rmse) table to
    ``out/per_user/model=<m>/fold=<f>`` and the fold's metrics to
    ``out/metrics/model=<m>/fold=<f>``.  The metrics folder is written last, so its
    presence marks a finished fold, which a later run skips.  Up to ``parallelism``
    fits (default: the session's ``ratewise.cv.parallelism``, else 2) run at once as
    concurrent Spark jobs.  No model is selected.
    """
    from concurrent.futures import ThreadPoolExecutor

    todo = [
        (p, f)
        for p in presets
        for f in range(k)
        if not settings.path_exists(spark, f"{out}/metrics/model={p.name}/fold={f}/_SUCCESS")
    ]
    workers = parallelism or settings.int_conf(spark, settings.CV_PARALLELISM_CONF, settings.CV_PARALLELISM)
    sizes = {}
    if todo:
        # At most k rows: the test size of every fold from one aggregation.
        sizes = {r["fold"]: r["n"] for r in training.groupBy("fold").agg(F.count(F.lit(1)).alias("n")).collect()}
    if workers <= 1 or len(todo) <= 1:
        for p, f in todo:
            _fold_result(spark, training, out, p, f, seed, blocks, sizes.get(f, 0))
    else:
        with ThreadPoolExecutor(max_workers=workers) as pool:
            futures = [
                pool.submit(_fold_result, spark, training, out, p, f, seed, blocks, sizes.get(f, 0))
                for p, f in todo
            ]
            for fut in futures:
                fut.result()
    names = [p.name for p in presets]
    return (
        spark.read.parquet(f"{out}/metrics")
        .where(F.col("model").isin(names) & (F.col("fold") < k))
        .select("model", F.col("fold").cast("int").alias("fold"), "n_test", "n_scored", "rmse")
    )


def _cv_folder(
    spark: SparkSession, tables_dir: str, k: int, seed: int, presets=fz.PRESETS
) -> tuple[str, DataFrame]:
    """Resumable folder of the cross-validation of these tables, and the fold-tagged rows."""
    rows = supported(spark, tables_dir)
    fits = [(p.name, p.rank, p.reg, p.iterations) for p in presets]
    key = settings.run_key(_data_key(rows), k, seed, fits, settings.als_blocks(spark))
    out = settings.job_path(spark, "cross_validation", key)
    training_path = f"{out}/prepared/training"
    if not settings.path_exists(spark, f"{training_path}/_SUCCESS"):
        prepare_training_ratings(spark, tables_dir, out_dir=f"{out}/prepared", k=k, seed=seed)
    return out, spark.read.parquet(training_path)


def cross_validate_presets(
    spark: SparkSession, tables_dir: str, k: int = settings.NUM_FOLDS, seed: int = settings.SEED
) -> DataFrame:
    """Five-fold cross-validation of both presets: model, fold, n_test, n_scored, rmse."""
    out, training = _cv_folder(spark, tables_dir, k, seed)
    return cross_validate(spark, training, f"{out}/cv", k=k, seed=seed)


def cv_per_user_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-(model, fold, reader) error behind the histogram: model, fold, user_id, n, rmse."""
    out, training = _cv_folder(spark, tables_dir, settings.NUM_FOLDS, settings.SEED)
    cross_validate(spark, training, f"{out}/cv")
    return spark.read.parquet(f"{out}/cv/per_user").select(
        "model", F.col("fold").cast("int").alias("fold"), "user_id", "n", "rmse"
    )


def _preset_names(spark: SparkSession, presets=fz.PRESETS) -> DataFrame:
    return spark.createDataFrame([(p.name,) for p in presets], "model string")


def cv_rmse_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of pooled per-reader CV errors per preset: model, bin_start, n."""
    per_user = cv_per_user_rmse(spark, tables_dir)
    return scoring.rmse_histogram(per_user, group_cols=["model"], groups=_preset_names(spark))


def _sampled_train_users(data: HoldoutData, n: int, seed: int) -> DataFrame:
    """Sampled readers (from all supported rows) that occur in train rows, as user_idx."""
    sampled = splits.sample_users(data.users.select("user_id"), n, seed)
    return data.train.select("user_id", "user_idx").distinct().join(sampled, "user_id", "left_semi")


def recommend_top_k(
    spark: SparkSession, tables_dir: str, n: int = settings.SAMPLE_USERS, k: int = settings.TOP_K
) -> DataFrame:
    """Top-k titled books for sampled readers from both presets: model, user_id, rank, isbn, score, title."""
    data = holdout_data(spark, tables_dir)
    subset = _sampled_train_users(data, n, settings.SEED).select("user_idx")
    catalog = read_catalog(spark, tables_dir)
    out = None
    for name, model in holdout_models(spark, data).items():
        recs = fz.recommendations(model, data.users, data.items, k, subset=subset)
        part = ranking.titled(recs, catalog).select(
            F.lit(name).alias("model"), "user_id", "rank", "isbn", "score", "title"
        )
        out = part if out is None else out.unionByName(part)
    return out


def model_report(
    spark: SparkSession, tables_dir: str, run_date: dt.date | None = None, out_dir: str | None = None
) -> DataFrame:
    """The model report as one dated table: section, model, subject, pos, label, value, run_date.

    Sections are 'rmse' (hold-out error), 'histogram' (readers per bin of their
    cross-validation error) and 'recommendations' (titled books of sampled readers).  Errors
    and recommendations come from the same fit, which :func:`holdout_models` keeps.
    """
    everyone = F.lit("all").alias("subject")
    error = holdout_evaluation(spark, tables_dir).select(
        F.lit("rmse").alias("section"), "model", everyone, F.lit(0).alias("pos"), F.lit(None).cast("string").alias("label"), F.col("rmse").alias("value")
    )
    histogram = cv_rmse_histogram(spark, tables_dir).select(
        F.lit("histogram"), "model", everyone, F.round(F.col("bin_start") / settings.HIST_WIDTH).cast("int"),
        F.format_string("%.2f", "bin_start"), F.col("n").cast("double"),
    )
    lists = recommend_top_k(spark, tables_dir).select(
        F.lit("recommendations"), "model", F.col("user_id").cast("string"), "rank", "title", F.col("score").cast("double")
    )
    stamp = F.current_date() if run_date is None else F.lit(run_date)
    report = error.union(histogram).union(lists).withColumn("run_date", stamp)
    out = out_dir or settings.job_path(spark, "model_report", settings.run_key(tables_dir))
    report.write.mode("overwrite").parquet(out)
    return spark.read.schema(report.schema).parquet(out)


def recommend_all_users(spark: SparkSession, tables_dir: str, k: int = settings.TOP_K) -> DataFrame:
    """Top-k books for every reader each preset knows: model, user_id, rank, isbn, score."""
    data = holdout_data(spark, tables_dir)
    out = None
    for name, model in holdout_models(spark, data).items():
        readers, books = fz.user_factor_table(model, data.users), fz.item_factor_table(model, data.items)
        part = ranking.top_k_by_factors(readers.select("user_id", "features"), books.select("isbn", "features"), k).select(
            F.lit(name).alias("model"), "user_id", "rank", "isbn", F.col("score").cast("float").alias("score")
        )
        out = part if out is None else out.unionByName(part)
    return out


def user_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reader factors of the fitted 'ubcf' preset: user_id, user_idx, features."""
    data = holdout_data(spark, tables_dir)
    return fz.user_factor_table(holdout_models(spark, data, [fz.UBCF])["ubcf"], data.users)


def item_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Book factors of the fitted 'ibcf' preset: isbn, item_idx, features."""
    data = holdout_data(spark, tables_dir)
    return fz.item_factor_table(holdout_models(spark, data, [fz.IBCF])["ibcf"], data.items)


def model_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save both presets (overwriting), load them and compare predictions on scoreable test rows.

    The presets are fitted here, not taken from an earlier job, whose models were loaded
    from disk themselves.
    """
    data = holdout_data(spark, tables_dir)
    out = out_dir or settings.job_path(spark, "models", settings.run_key(tables_dir))
    parts = []
    for name, model in fit_presets(data).items():
        path = f"{out}/{name}"
        model.write().overwrite().save(path)
        loaded = ALSModel.load(path)
        saved_pred = fz.predictions(model, data.test).withColumnRenamed("prediction", "prediction_saved")
        both = fz.predictions(loaded, saved_pred).withColumnRenamed("prediction", "prediction_loaded")
        parts.append(
            both.select(F.lit(name).alias("model"), "user_id", "isbn", "prediction_saved", "prediction_loaded")
        )
    return parts[0].unionByName(parts[1])


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class RunResult(NamedTuple):
    evaluation: DataFrame
    manifest: DataFrame


def modelling_run(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    k: int = settings.NUM_FOLDS,
    seed: int = settings.SEED,
    n_users: int = settings.SAMPLE_USERS,
    top_k: int = settings.TOP_K,
    presets=fz.PRESETS,
) -> RunResult:
    """The modelling job end to end, writing every artefact under ``out_dir``.

    Prepares and indexes the ratings, cross-validates both presets (resumable), fits
    both on the hold-out train rows, saves models and id dictionaries, evaluates on the
    hold-out rows, writes titled top-k recommendations (long and wide) for the sampled
    readers, per-reader CV errors and their histogram, factors, per-fold train/test
    membership and the sparse rating matrix.  Returns the hold-out evaluation and a
    manifest of (artifact, path, rows).
    """
    cv_out, training = _cv_folder(spark, tables_dir, k, seed, presets)
    out = out_dir or settings.job_path(spark, "modelling_run", settings.run_key(cv_out))
    paths: dict[str, str] = {}

    def save(name: str, df: DataFrame, partition: list[str] | None = None) -> None:
        path = f"{out}/{name}"
        writer = df.write.mode("overwrite")
        if partition:
            writer = writer.partitionBy(*partition)
        writer.parquet(path)
        paths[name] = path

    prepared = f"{cv_out}/prepared"
    users = spark.read.parquet(f"{prepared}/user_index")
    items = spark.read.parquet(f"{prepared}/item_index")
    save("user_index", users)
    save("item_index", items)
    # Titles may change while the ratings stay, so they come from the current catalogue.
    catalog = read_catalog(spark, tables_dir)
    save("title_map", indexing.item_title_map(items, catalog))

    folds = cross_validate(spark, training, f"{cv_out}/cv", presets=presets, k=k, seed=seed)
    per_user = spark.read.parquet(f"{cv_out}/cv/per_user").select(
        "model", F.col("fold").cast("int").alias("fold"), "user_id", "n", "rmse"
    )
    save("cv_per_user_rmse", per_user, ["model"])
    save("cv_fold_rmse", folds, ["model"])
    save(
        "cv_rmse_histogram",
        scoring.rmse_histogram(per_user, group_cols=["model"], groups=_preset_names(spark, presets)).withColumn(
            "run_date", F.current_date()
        ),
    )
    save("evaluation_sets", splits.evaluation_sets(training, k), ["fold"])

    split = splits.holdout_split(training.drop("fold"), seed)
    save("holdout_split", split)
    split = spark.read.parquet(paths["holdout_split"])
    data = HoldoutData(
        split.where(F.col("role") == "train").drop("role"),
        split.where(F.col("role") == "test").drop("role"),
        users,
        items,
    )
    subset = _sampled_train_users(data, n_users, seed).select("user_idx")
    evaluations, recs, ufs, ifs = [], [], [], []
    models = fit_presets(data, presets, seed)
    sizes = _split_sizes(data)
    for p in presets:
        model = models[p.name]
        model.write().overwrite().save(f"{out}/models/{p.name}")
        paths[f"model_{p.name}"] = f"{out}/models/{p.name}"
        evaluations.append(_evaluate(model, p.name, data, sizes))
        titled = ranking.titled(fz.recommendations(model, users, items, top_k, subset=subset), catalog)
        recs.append(titled.select(F.lit(p.name).alias("model"), "user_id", "rank", "isbn", "score", "title"))
        ufs.append(fz.user_factor_table(model, users).withColumn("model", F.lit(p.name)))
        ifs.append(fz.item_factor_table(model, items).withColumn("model", F.lit(p.name)))
    save("final_rmse", _union(evaluations).withColumn("run_date", F.current_date()))
    save("recommendations", _union(recs).withColumn("run_date", F.current_date()), ["model"])
    stored_recs = spark.read.parquet(paths["recommendations"])
    save("recommendations_wide", ranking.wide_report(stored_recs, top_k, ["model", "user_id"]), ["model"])
    save("user_factors", _union(ufs), ["model"])
    save("item_factors", _union(ifs), ["model"])
    valid = valid_ratings(read_ratings_feed(spark, tables_dir))
    save("rating_matrix", valid.groupBy("user_id", "isbn").agg(F.avg(F.col("rating").cast("double")).alias("rating")))

    manifest_rows = []
    for name, path in paths.items():
        rows = None if name.startswith("model_") else spark.read.parquet(path).count()
        manifest_rows.append((name, path, rows))
    manifest = spark.createDataFrame(manifest_rows, "artifact string, path string, n_rows bigint")
    return RunResult(spark.read.parquet(paths["final_rmse"]), manifest)


def export_artifacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save every artefact of a modelling run; returns the manifest (artifact, path, n_rows)."""
    return modelling_run(spark, tables_dir).manifest


def train_and_recommend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The modelling job end to end; returns model, n_train, n_test, n_scored, rmse."""
    return modelling_run(spark, tables_dir).evaluation.select("model", "n_train", "n_test", "n_scored", "rmse")
