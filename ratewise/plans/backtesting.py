"""Backtest of the presets: lists made at a past moment, judged by what readers rated afterwards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise import settings
from ratewise.functions.columns import explicit_rating
from ratewise.operators import cleaning, indexing
from ratewise.operators import factorization as fz
from ratewise.operators.stored import stored
from ratewise.plans.modelling import HoldoutData, fit_presets
from ratewise.sources import read_ratings_feed, valid_ratings

LOADED_PERCENT = 80
# Bits by which each pass narrows the search for a moment.
_STEP_BITS = 12


def moment_loaded(rows: DataFrame, percent: int = LOADED_PERCENT) -> dt.datetime | None:
    """The smallest ``loaded_at`` by which ``percent`` of the rows had been loaded; None without rows.

    Each pass counts rows per interval and goes on in the interval where the share is
    reached, so that at most some thousand counts reach the driver, whatever the input.
    """
    micros = F.unix_micros("loaded_at")
    total, low, before = None, None, 0
    for bits in (40, 28, 16, 4, 0):
        width = 1 << bits
        part = rows if low is None else rows.where(F.col("loaded_at").between(F.timestamp_micros(F.lit(low)), F.timestamp_micros(F.lit(high))))
        counts = part.groupBy(F.floor(micros / width).cast("bigint").alias("at")).agg(F.count(F.lit(1)).alias("n")).orderBy("at").collect()
        total = sum(r["n"] for r in counts) if total is None else total
        for row in counts:
            if 100 * (before + row["n"]) >= percent * total:
                low, high = row["at"] * width, (row["at"] + 1) * width - 1
                break
            before += row["n"]
    return None if low is None else dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=low)


def past_and_later(explicit: DataFrame, moment: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Training rows as of ``moment``, and the pairs that readers rated for the first time after it.

    Training rows are supported rows of what was loaded by then.  Later pairs (user_id,
    isbn) were made after the moment, by readers and on books of the training rows, and
    had no row loaded by then.
    """
    loaded = stored(cleaning.dedupe_ratings(explicit.where(F.col("loaded_at") <= F.lit(moment))), "ratings-loaded")
    train = stored(cleaning.min_support(loaded), "past-ratings")
    later = explicit.where(F.col("rated_at") > F.lit(moment)).select("user_id", "isbn").distinct()
    readers, books = (stored(train.select(c).distinct(), f"past-{c}") for c in ("user_id", "isbn"))
    later = later.join(readers, "user_id", "left_semi").join(books, "isbn", "left_semi").join(loaded, ["user_id", "isbn"], "left_anti")
    return train, stored(later, "later-pairs")


def _hits(later: DataFrame, lists: DataFrame, model: str, keys: list[str]) -> DataFrame:
    """One row: how many later pairs stood in the model's lists."""
    found = later.join(lists.select(*keys, F.lit(1).alias("hit")), keys, "left")
    return found.agg(
        F.countDistinct("user_id").alias("n_readers"), F.count(F.lit(1)).alias("n_targets"), F.count("hit").alias("hits")
    ).select(F.lit(model).alias("model"), "*", F.when(F.col("n_targets") > 0, F.col("hits") / F.col("n_targets")).alias("recall"))


def backtest(explicit: DataFrame, moment: dt.datetime | None = None, k: int = settings.TOP_K, presets=fz.PRESETS) -> DataFrame:
    """(model, n_readers, n_targets, hits, recall) of each preset and of the most-rated books.

    ``explicit`` has user_id, isbn, rating, rated_at and loaded_at; ``moment`` is by default
    the one by which 80% of its rows had been loaded.  Only readers with later pairs get
    lists, since no other list can be judged.
    """
    moment = moment or moment_loaded(explicit) or dt.datetime.fromtimestamp(0, dt.timezone.utc)
    train, later = past_and_later(explicit, moment)
    popular = train.groupBy("isbn").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), "isbn").limit(k)
    results = _hits(later, popular, "popular", ["isbn"])
    models = {}
    if not later.isEmpty():
        users, items = stored(indexing.user_index(train), "past-readers"), stored(indexing.item_index(train), "past-books")
        indexed = stored(indexing.attach_indices(train, users, items), "indexed-past-ratings")
        models = fit_presets(HoldoutData(indexed, indexed.limit(0), users, items), presets)
        judged = users.join(later, "user_id", "left_semi").select("user_idx")
    for preset in presets:
        lists = later.limit(0)
        if models:
            lists = fz.recommendations(models[preset.name], users, items, k, subset=judged)
        results = results.unionByName(_hits(later, lists, preset.name, ["user_id", "isbn"]))
    return results


def backtest_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many books that readers rated after a past moment stood in the top-10 lists made then, per model."""
    return backtest(valid_ratings(read_ratings_feed(spark, tables_dir)).where(explicit_rating(F.col("rating"))))
