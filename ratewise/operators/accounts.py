"""Accounts that rate in bulk: far faster than readers do, or with hardly any variety.

Both measures are compared with the median of all accounts that rate enough to be judged,
in units of the median distance from it, which a few extreme accounts cannot shift.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions.columns import utc_day
from ratewise.operators.stored import stored

MIN_RATINGS = 30
# How far from the median an account may lie, in robust standard deviations.
MAX_DEVIATIONS = 5.0
# Smallest standard deviations of the logarithms of pace and variety, for tables whose
# accounts are nearly all alike.
LEAST_PACE, LEAST_VARIETY = 0.25, 0.1


def account_profiles(valid: DataFrame) -> DataFrame:
    """(user_id, n_ratings, active_days, per_day, variety) of each account.

    ``variety`` is the number of equally frequent rating values that would be as varied as
    the account's own (the exponential of their entropy); zeros are a value too.  Rows are
    summed per account, day and value first, so a busy account burdens no task.
    """
    daily = stored(
        valid.groupBy("user_id", utc_day(F.col("rated_at")).alias("day"), "rating").agg(F.count(F.lit(1)).alias("n")), "ratings-by-day"
    )
    days = daily.select("user_id", "day").distinct().groupBy("user_id").agg(F.count("day").alias("active_days"))
    values = daily.groupBy("user_id", "rating").agg(F.sum("n").alias("n"))
    total = F.sum("n")
    entropy = F.log(total) - F.sum(F.col("n") * F.log("n")) / total
    return values.groupBy("user_id").agg(total.alias("n_ratings"), F.exp(entropy).alias("variety")).join(days, "user_id").select(
        "user_id", "n_ratings", "active_days", (F.col("n_ratings") / F.greatest("active_days", F.lit(1))).alias("per_day"), "variety"
    )


def _deviations(accounts: DataFrame, value: Column, least: float) -> Column:
    """How many robust standard deviations ``value`` lies above the median of ``accounts``.

    An account with few ratings may differ by chance, so its own sampling error counts too.
    """
    middle = accounts.agg(F.median(value).alias("m")).first()["m"]
    if middle is None:
        return F.lit(0.0)
    spread = accounts.agg(F.median(F.abs(value - F.lit(middle))).alias("s")).first()["s"]
    # 1.4826 median distances are one standard deviation of a normal distribution.
    deviation = max(1.4826 * spread, least)
    return (value - F.lit(middle)) / F.sqrt(F.lit(deviation * deviation) + 1 / F.col("n_ratings"))


def flag_bulk_accounts(valid: DataFrame, min_ratings: int = MIN_RATINGS, max_deviations: float = MAX_DEVIATIONS) -> DataFrame:
    """Flagged accounts with their measures and ``reasons``: 'fast', 'uniform' or both.

    'fast' accounts give far more ratings on a day they are active than others do;
    'uniform' ones use far fewer rating values.  Accounts with under ``min_ratings`` rows
    are neither judged nor part of the comparison.
    """
    judged = stored(account_profiles(valid).where(F.col("n_ratings") >= min_ratings), "account-profiles")
    pace = _deviations(judged, F.log("per_day"), LEAST_PACE)
    variety = _deviations(judged, F.log("variety"), LEAST_VARIETY)
    reasons = F.array_compact(F.array(F.when(pace > max_deviations, F.lit("fast")), F.when(variety < -max_deviations, F.lit("uniform"))))
    return judged.withColumn("reasons", reasons).where(F.size("reasons") > 0)
