"""Finds benchmark passages in documents with a positional inverted index.

The index holds postings (term, document, position) of the documents' words.  Every
benchmark window is looked up by its rarest terms: their posting lists, each shifted back
by the term's place in the window, meet where the window may start.  Starts on which the
rare terms agree are compared word by word, which gives exact phrase matches; rare terms
that meet within a few words of their places give proximity matches.

Everything runs on DataFrame functions.  Postings are stored for rare terms only, so the
index stays far smaller than the documents, however frequent other words are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import tables

WINDOW_WORDS = 10
# Terms of a window whose posting lists are intersected.
RARE_TERMS = 2
# Words by which rare terms may be out of place in a proximity match.
SLACK = 3
# Share of a window's words that a proximity match holds, each within the slack of its place.
NEAR_SHARE = 0.7

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_list(text: Column) -> Column:
    """Words of a text: runs of a-z, 0-9 and characters beyond ASCII, after turning A-Z into a-z."""
    return F.filter(F.split(F.translate(text, _UPPER, _LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")


def item_windows(items: DataFrame) -> DataFrame:
    """Distinct windows of ``items`` (item_id, text): window, words, items (the sorted ids that hold it).

    A window is ten consecutive words; an item with fewer words is one window, one
    without words none.
    """
    listed = items.select("item_id", word_list(F.col("text")).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - (WINDOW_WORDS - 1), F.lit(1)))
    return (
        listed.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("w", i, WINDOW_WORDS))).alias("words"))
        .groupBy("words").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
        .select(F.xxhash64("words").alias("window"), "words", "items")
    )


def rare_places(windows: DataFrame, words: DataFrame) -> DataFrame:
    """Where each window has its rarest terms in the corpus: window, n, items, rank, term, place.

    ``words`` (term) holds every word of the corpus; those of the benchmark are counted.
    A term that no document holds is the rarest and rules its windows out.
    """
    placed = windows.select("window", "items", F.size("words").alias("n"), F.posexplode("words").alias("place", "term"))
    vocabulary = tables.stored(placed.select("term").distinct(), "benchmark-terms")
    frequency = tables.stored(
        words.join(vocabulary, "term").groupBy("term").agg(F.count(F.lit(1)).alias("_df")), "term-counts"
    )
    ranked = placed.join(frequency, "term", "left").groupBy("window", "n").agg(
        F.first("items").alias("items"),
        F.sort_array(F.collect_list(F.struct(F.coalesce("_df", F.lit(0)), "place", "term"))).alias("t"),
    )
    # A window of one word has the same term twice.
    rarest = F.array(*(F.get("t", F.least(F.lit(i), F.col("n") - 1)) for i in range(RARE_TERMS)))
    return ranked.select("window", "n", "items", F.posexplode(rarest).alias("rank", "r")).select(
        "window", "n", "items", "rank", "r.term", "r.place"
    )


def passage_matches(docs: DataFrame, items: DataFrame, slack: int = 0) -> DataFrame:
    """``docs`` (any columns and a text) with n_words and the benchmark passages found in them.

    ``items`` has item_id and text.  ``phrases`` lists exact windows as (start, n, items),
    starting from word 1; ``near`` lists windows that differ, but have their rarest terms
    and ``NEAR_SHARE`` of all their words within ``slack`` words of their places, and is
    empty when slack is 0.  A null
    or empty text has no words and no matches.  Columns of those names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("n_words", "phrases", "near")]
    keyed = docs.select(F.xxhash64(*(F.col(c) for c in kept if c != "text"), "text").alias("_key"), *kept)
    windows = tables.stored(item_windows(items), "benchmark-windows")
    rare = tables.stored(rare_places(windows, docs.select(F.explode(word_list(F.col("text"))).alias("term"))), "rare-places")
    terms = tables.stored(rare.select("term").distinct(), "rare-terms")
    words = keyed.select("_key", F.posexplode(word_list(F.col("text"))).alias("_at", "term"))
    postings = tables.stored(words.join(terms, "term").select("term", "_key", "_at"), "postings")

    starts = postings.join(rare, "term").select(
        "_key", "window", "n", "items", "rank", (F.col("_at") - F.col("place") + 1).alias("start")
    ).where("start >= 1" if not slack else "true")
    step = slack + 1
    first = starts.where("rank = 0").select("_key", "window", "n", "items", "start", F.floor(F.col("start") / step).alias("_cell"))
    if slack:
        first = first.withColumn("_cell", F.explode(F.array(F.col("_cell") - 1, F.col("_cell"), F.col("_cell") + 1)))
    met = first
    for rank in range(1, RARE_TERMS):
        other = starts.where(F.col("rank") == rank).select(
            "_key", "window", F.floor(F.col("start") / step).alias("_cell"), F.col("start").alias("_other")
        )
        met = met.join(other, ["_key", "window", "_cell"]).where(F.abs(F.col("start") - F.col("_other")) <= slack).drop("_other")
    met = met.join(windows.select("window", "words"), "window")
    found = met.groupBy("_key").agg(F.collect_set(F.struct("start", "n", "words", "items")).alias("_met"))

    joined = keyed.join(found, "_key", "left").withColumn("_words", word_list(F.col("text")))
    same = lambda m: (m.start >= 1) & (F.slice("_words", F.greatest(m.start, F.lit(1)), m.n) == m.words)

    def close(m: Column) -> Column:
        """Whether enough words of a window lie near their places, counted from its start."""
        first = lambda i: F.greatest(m.start + i - slack, F.lit(1))
        around = lambda i: F.slice("_words", first(i), F.greatest(m.start + i + slack + 1 - first(i), F.lit(0)))
        placed = F.filter(F.sequence(F.lit(0), m.n - 1), lambda i: F.array_contains(around(i), F.get(m.words, i)))
        return F.size(placed) >= NEAR_SHARE * m.n

    plain = lambda m: F.struct(m.start.alias("start"), m.n.alias("n"), m["items"].alias("items"))
    met = F.coalesce("_met", F.array().cast(found.schema["_met"].dataType))
    near = F.filter(met, lambda m: ~same(m) & close(m)) if slack else F.slice(met, 1, 0)
    return joined.select(
        *kept,
        F.when(F.col("text").isNull(), 0).otherwise(F.size("_words")).cast("bigint").alias("n_words"),
        F.transform(F.filter(met, same), plain).alias("phrases"),
        F.transform(near, plain).alias("near"),
    )


def hit_words(phrases: Column) -> Column:
    """Number of words that lie inside any of the found phrases."""
    covered = F.transform(phrases, lambda p: F.sequence(p.start, p.start + p.n - 1))
    return F.size(F.array_distinct(F.flatten(covered))).cast("bigint")


def check_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in all documents.

    Returns doc_id, n_words, n_hit (words inside a found window), n_items, items_sha256
    (of the found item ids, sorted as strings and joined by commas), contaminated and
    near.  Only ``near`` tells of proximity matches; the others stand for exact phrases.
    """
    docs = tables.read(spark, tables_dir, "documents").select("doc_id", "text")
    found = passage_matches(docs, tables.read(spark, tables_dir, "benchmark"), slack=SLACK)
    ids = F.array_sort(F.array_distinct(F.transform(F.flatten("phrases.items"), lambda i: i.cast("string"))))
    return found.select(
        "doc_id", "n_words", hit_words(F.col("phrases")).alias("n_hit"), ids.alias("item_ids"), F.array_sort("near").alias("near")
    ).select(
        "doc_id", "n_words", "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "near",
    )
