"""Column expressions used across the operators."""

from ratewise.functions.columns import (
    clean_label,
    digest_prefix_value,
    has_text,
    histogram_bin,
    keyed_digest,
    short_title,
    utc_day,
)

__all__ = [
    "clean_label",
    "digest_prefix_value",
    "has_text",
    "histogram_bin",
    "keyed_digest",
    "short_title",
    "utc_day",
]
