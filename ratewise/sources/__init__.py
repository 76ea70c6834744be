"""Readers of the three input tables and validation of the ratings feed."""

from ratewise.sources.tables import (
    CATALOG_SCHEMA,
    PROFILES_SCHEMA,
    RATINGS_FEED_SCHEMA,
    normalize_columns,
    read_catalog,
    read_profiles,
    read_ratings_feed,
    table_path,
)
from ratewise.sources.validate import FeedSplit, quarantine_reason, split_feed, valid_ratings

__all__ = [
    "CATALOG_SCHEMA",
    "PROFILES_SCHEMA",
    "RATINGS_FEED_SCHEMA",
    "FeedSplit",
    "normalize_columns",
    "quarantine_reason",
    "read_catalog",
    "read_profiles",
    "read_ratings_feed",
    "split_feed",
    "table_path",
    "valid_ratings",
]
