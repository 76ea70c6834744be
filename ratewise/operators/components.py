"""Connected components of a table of links, by joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id that each linked id reaches; ``links`` has a and b.

    Each pass gives every id the smallest label among its own, its neighbours' and that of
    the id its label names, until no label changes; following labels as well as links makes
    the passes grow with the logarithm of a chain's length, not with the length.  Labels are
    written after each pass and before the joins, so that an id with very many links is
    split over tasks.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.min(F.least("a", "b")).alias("component")), "labels")
    while True:
        near = both.join(labels.toDF("b", "label"), "b").groupBy(F.col("a").alias("id")).agg(F.min("label").alias("near"))
        named = labels.toDF("component", "further")
        passed = stored(
            labels.join(stored(near, "near-labels"), "id").join(named, "component")
            .select("id", F.least("component", "near", "further").alias("component"), (F.least("near", "further") < F.col("component")).alias("changed")),
            "labels",
        )
        labels = passed.select("id", "component")
        if passed.where("changed").isEmpty():
            return labels
