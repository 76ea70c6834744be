"""Explicit-feedback matrix factorisation (MLlib ALS) with the two project presets.

'ubcf' and 'ibcf' are both alternating least squares, differing only in rank and
regularisation; no neighbourhood or item similarity is computed.  The seed and both
block counts are fixed, so a fit is repeatable.  MLlib solves ALS-WR: the penalty on
each factor is λ times its number of ratings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise import settings


@dataclass(frozen=True)
class Preset:
    """One ALS configuration: rank, regularisation λ and number of iterations."""

    name: str
    rank: int
    reg: float
    iterations: int


# The two presets of the modelling job.
UBCF = Preset("ubcf", rank=50, reg=0.01, iterations=15)
IBCF = Preset("ibcf", rank=20, reg=0.1, iterations=15)
PRESETS = (UBCF, IBCF)


def estimator(preset: Preset, seed: int = settings.SEED, blocks: int = 10) -> ALS:
    """ALS on (user_idx, item_idx, rating); cold rows are dropped at prediction time."""
    return ALS(
        rank=preset.rank,
        maxIter=preset.iterations,
        regParam=preset.reg,
        alpha=1.0,
        implicitPrefs=False,
        nonnegative=False,
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        checkpointInterval=10,
        seed=seed,
        userCol="user_idx",
        itemCol="item_idx",
        ratingCol="rating",
        coldStartStrategy="drop",
    )


def fit(train: DataFrame, preset: Preset, seed: int = settings.SEED, blocks: int | None = None) -> ALSModel:
    """Fit a preset on indexed rows (user_idx int, item_idx int, rating float).

    ``blocks`` defaults to the session's ``ratewise.als.blocks`` (10 when unset); the
    same data, seed and block count give the same model.
    """
    spark = train.sparkSession
    settings.ensure_checkpoint_dir(spark)
    n_blocks = blocks or settings.als_blocks(spark)
    return estimator(preset, seed, n_blocks).fit(train.select("user_idx", "item_idx", "rating"))


def predictions(model: ALSModel, rows: DataFrame) -> DataFrame:
    """Rows + ``prediction`` (float); rows whose reader or book the model lacks drop."""
    return model.transform(rows)


def factor_table(model: ALSModel, users: DataFrame, items: DataFrame) -> DataFrame:
    """(side, id, features): reader factors keyed by user_id text, book factors by isbn."""
    uf = model.userFactors.join(users, model.userFactors["id"] == users["user_idx"]).select(
        F.lit("user").alias("side"), F.col("user_id").cast("string").alias("id"), "features"
    )
    itf = model.itemFactors.join(items, model.itemFactors["id"] == items["item_idx"]).select(
        F.lit("item").alias("side"), F.col("isbn").alias("id"), "features"
    )
    return uf.unionByName(itf)


def user_factor_table(model: ALSModel, users: DataFrame) -> DataFrame:
    """(user_id, user_idx, features) for every reader the model knows."""
    return model.userFactors.join(users, model.userFactors["id"] == users["user_idx"]).select(
        "user_id", "user_idx", "features"
    )


def item_factor_table(model: ALSModel, items: DataFrame) -> DataFrame:
    """(isbn, item_idx, features) for every book the model knows."""
    return model.itemFactors.join(items, model.itemFactors["id"] == items["item_idx"]).select(
        "isbn", "item_idx", "features"
    )


def recommendations(
    model: ALSModel,
    users: DataFrame,
    items: DataFrame,
    k: int = settings.TOP_K,
    subset: DataFrame | None = None,
) -> DataFrame:
    """(user_id, rank, isbn, score): the model's top-k books per reader.

    Uses MLlib's blocked recommender, which multiplies factor blocks and keeps a
    bounded top-k per block.  ``subset`` (a DataFrame with user_idx) limits the readers;
    otherwise every reader the model knows is ranked.  Already-rated books are kept.
    """
    recs = model.recommendForAllUsers(k) if subset is None else model.recommendForUserSubset(subset, k)
    flat = recs.select("user_idx", F.posexplode("recommendations").alias("pos", "rec")).select(
        "user_idx",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("rec.item_idx").alias("item_idx"),
        F.col("rec.rating").alias("score"),
    )
    return (
        flat.join(users, "user_idx")
        .join(items, "item_idx")
        .select("user_id", "rank", "isbn", "score")
    )
