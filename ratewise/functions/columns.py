"""Column expressions: validity rules, report labels, keyed digests and bins.

All are built-in Spark SQL expressions, so they run inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character that is not white space; white space is space, tab, LF, CR, FF and VT.
NON_SPACE_PATTERN = r"[^ \t\n\r\f\x0B]"


def has_text(c: Column) -> Column:
    """True when ``c`` is not null and holds at least one non-space character."""
    return c.isNotNull() & c.rlike(NON_SPACE_PATTERN)


def explicit_rating(c: Column) -> Column:
    """True for an explicit rating, 1 to 10; 0 means the reader interacted without rating."""
    return c.between(1, 10)


def clean_label(title: Column) -> Column:
    """Title safe for a one-line, pipe-separated cell.

    NULL becomes '', each CR and LF becomes one space and '|' becomes '¦' (U+00A6);
    every other character, length and case are kept.
    """
    return F.translate(F.coalesce(title, F.lit("")), "\r\n|", "  ¦")


def short_title(title: Column, chars: int = 12) -> Column:
    """First ``chars`` code points of a title, no ellipsis or trimming; NULL stays NULL."""
    return F.substring(title, 1, chars)


def keyed_digest(purpose: str, seed: int, *keys: Column) -> Column:
    """Lower-case hex MD5 of ``purpose|seed|key1|key2...``, keys written as text.

    The digest depends only on the row's own values, so splits, folds and samples built
    on it are the same for any partitioning or input order.
    """
    parts = [F.lit(purpose), F.lit(str(seed))] + [k.cast("string") for k in keys]
    return F.md5(F.concat_ws("|", *parts))


def digest_prefix_value(digest: Column) -> Column:
    """The first eight hex digits of a digest as an unsigned 32-bit value (bigint)."""
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def histogram_bin(value: Column, bins: int = 20, width: float = 0.25) -> Column:
    """Bin of ``value`` over [0, bins·width]: half-open bins, the last one closed.

    NULL, NaN, negative values and values above the upper edge get NULL.
    """
    upper = bins * width
    inside = value.isNotNull() & ~F.isnan(value) & (value >= 0) & (value <= upper)
    return F.when(inside, F.least(F.floor(value / F.lit(width)), F.lit(bins - 1)))
