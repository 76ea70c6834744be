"""How quality filters overlap: what each removes alone, after others, and on average over all orders.

Word counts come from a sparse document-term matrix, the other conditions from the texts.
Each document then counts once under the set of filters it fails, its part and its labels;
every figure of the report is a sum over those few counts, so the report's cost does not
depend on the number of documents.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import tables
from ratewise.llm.term_matrix import row_totals, term_matrix

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
NO_SYMBOL = r"\A[^#$%&*|]*+\z"


def failures(docs: DataFrame) -> DataFrame:
    """The documents without their text, with one boolean for each filter that a text may fail.

    A: under 50 words.  B: under 65% of the words are distinct.  C: over 5% of the
    characters are A to Z.  D: holds a symbol.  E: has the same text as a document with a
    smaller id.  A null text counts as an empty one.  Rows that repeat an id are judged
    each; a null id is never the smaller one, nor a later copy.  ``docs`` has doc_id, text
    and any other columns, of which those named A to E, n_words or n_distinct are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    others = [c for c in docs.columns if c not in ("text", "n_words", "n_distinct", "_digest", *"ABCDE")]
    flagged = docs.select(
        *others, "text", (100 * capitals > MAX_CAPITALS_PERCENT * F.length(text)).alias("C"), (~text.rlike(NO_SYMBOL)).alias("D"),
        F.unhex(F.sha2(text, 256)).alias("_digest"),
    )
    counted = tables.stored(row_totals(term_matrix(flagged)), "filter-measures")
    first = tables.stored(counted.groupBy("_digest").agg(F.min("doc_id").alias("_first")), "first-copies")
    return counted.join(first, "_digest").select(
        *others, "n_words", "n_distinct",
        (F.col("n_words") < MIN_WORDS).alias("A"),
        (100 * F.col("n_distinct") < MIN_DISTINCT_PERCENT * F.col("n_words")).alias("B"),
        "C", "D", F.coalesce(F.col("doc_id") > F.col("_first"), F.lit(False)).alias("E"),
    )


def interactions(failed: DataFrame, filters: list[str], part: Column, good: Column, toxic: Column) -> DataFrame:
    """The report for every part, order of the filters and step in it.

    ``failed`` has a boolean column per filter; null counts as passed.  For the filter of
    a step: kept (after it), removed, redundant (fails it, removed earlier), unique_fails
    (fails no other), good_lost and toxic_lost (removed ones that are so labelled) and
    shapley (what it removes, summed over all orders).  No rows give no parts.
    """
    fails = sum((F.when(F.col(f), 1 << i).otherwise(0) for i, f in enumerate(filters)), F.lit(0))
    counts = failed.groupBy(part.alias("part"), fails.alias("fails")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(good).alias("good"), F.count_if(toxic).alias("toxic")
    )
    orders: dict[tuple[int, int], list[str]] = {}
    for order in permutations(range(len(filters))):
        for step, own in enumerate(order):
            earlier = sum(1 << i for i in order[:step])
            orders.setdefault((earlier, own), []).append("".join(filters[i] for i in order))
    places = F.array(*(
        F.struct(F.lit(earlier).alias("earlier"), F.lit(1 << own).alias("own"), F.lit(earlier.bit_count() + 1).alias("step"))
        for earlier, own in orders
    ))
    placed = counts.select("part", "fails", "n", "good", "toxic", F.explode(places).alias("place")).select("*", "place.*")
    passed_earlier = F.col("fails").bitwiseAND(F.col("earlier")) == 0
    fails_own = F.col("fails").bitwiseAND(F.col("own")) != 0

    def total(column: str, where: Column) -> Column:
        return F.sum(F.when(where, F.col(column)).otherwise(0)).alias(column)

    steps = placed.groupBy("part", "earlier", "own", "step").agg(
        total("n", passed_earlier & ~fails_own).alias("kept"),
        total("n", passed_earlier & fails_own).alias("removed"),
        total("n", ~passed_earlier & fails_own).alias("redundant"),
        total("n", F.col("fails") == F.col("own")).alias("unique_fails"),
        total("good", passed_earlier & fails_own).alias("good_lost"),
        total("toxic", passed_earlier & fails_own).alias("toxic_lost"),
    )
    # Orders in which a filter comes right after the same earlier ones, whatever their order.
    times = F.element_at(F.array(*(F.lit(factorial(i) * factorial(len(filters) - 1 - i)) for i in range(len(filters)))), F.col("step"))
    shapley = steps.groupBy("part", "own").agg(F.sum(F.col("removed") * times).alias("shapley"))
    named = failed.sparkSession.createDataFrame(
        [(earlier, 1 << own, order) for (earlier, own), found in orders.items() for order in found],
        "earlier int, own int, filter_order string",
    )
    return steps.join(shapley, ["part", "own"]).join(F.broadcast(named), ["earlier", "own"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def audit(docs: DataFrame, labels: DataFrame, part_column: str = "source") -> DataFrame:
    """The report over ``docs`` by ``part_column``, null as an empty string.

    ``labels`` has doc_id, quality and toxic (0 or 1); an id labelled twice takes the
    larger values, and documents without a label count as neither good nor toxic.
    """
    marks = tables.stored(
        labels.groupBy(F.col("doc_id").alias("_labelled")).agg(F.max("quality").alias("_quality"), F.max("toxic").alias("_toxic")), "audit-labels"
    )
    failed = failures(docs.select("doc_id", "text", F.col(part_column).alias("_part")))
    joined = failed.join(marks, F.col("doc_id") == F.col("_labelled"), "left")
    return interactions(joined, list("ABCDE"), F.coalesce(F.col("_part").cast("string"), F.lit("")), F.col("_quality") == 1, F.col("_toxic") == 1)


def audit_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How five filters interact on all documents, by source."""
    return audit(tables.read(spark, tables_dir, "documents"), tables.read(spark, tables_dir, "labels"))
