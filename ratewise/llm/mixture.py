"""Mixes sources to target weights by fitting each source's word budget with whole documents.

Documents are counted by exact length per source.  Each source first takes all its
documents as often as its target allows, then the same share of every range of lengths.
The last few documents are chosen by a bounded knapsack over the lengths that remain.  Seeded
choice then picks as many documents of each length as were counted.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.llm import tables

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
SEED = 42
# Words of budget that the knapsack fits exactly; what exceeds it is filled longest first.
KNAPSACK_WORDS = 1 << 16
# Documents of average length that are left to the knapsack, so that it can fit the budget.
KNAPSACK_DOCS = 4
# Documents that one choice bucket holds on average.
BUCKET_ROWS = 1_000


def word_count(text: Column) -> Column:
    """Words in a text: runs of other characters than space and tab to carriage return; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def target_sizes(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Words that each source should give: all words shared by weight, none above ``MAX_REPEATS`` times its own.

    Weights follow the sources' order by code point, null last.  What a full source
    cannot take is shared again among the others.
    """
    order = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: WEIGHTS[i % len(WEIGHTS)] for i, s in enumerate(order)}
    total, full = float(sum(sizes.values())), {}
    while True:
        rest = [s for s in order if s not in full]
        unit = (total - sum(full.values())) / max(sum(weight[s] for s in rest), 1)
        above = [s for s in rest if weight[s] * unit > MAX_REPEATS * sizes[s]]
        if not above:
            return {s: full.get(s, weight[s] * unit) for s in order}
        full |= {s: float(MAX_REPEATS * sizes[s]) for s in above}


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int, offset: float = 0.5) -> np.ndarray:
    """How many documents of each length to take so that their words come closest to ``budget`` from below.

    ``lengths`` ascend.  Every range of lengths gives an equal share: what a length's
    share leaves of a whole document is carried to the next length, starting from
    ``offset`` (0 to 1).  Words for one or two times ``KNAPSACK_DOCS`` documents are left to
    an exact bounded knapsack.
    """
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    taken, left = np.zeros(len(counts), dtype=np.int64), budget
    reserve = KNAPSACK_DOCS * total // int(counts.sum())
    order = np.argsort(-lengths, kind="stable")
    while left > 2 * reserve:
        free = np.where((lengths > 0) & (lengths <= left), counts - taken, 0)
        share = min((left - reserve) / max(int((lengths * free).sum()), 1), 1.0)
        whole = np.floor(np.cumsum(free * share) + offset).astype(np.int64)
        more = np.minimum(np.diff(whole, prepend=0), free)
        # Single texts far longer than the others may exceed the budget.
        over = int((lengths * more).sum()) - left
        for i in order:
            if over <= 0:
                break
            fewer = min(int(more[i]), -(-over // max(int(lengths[i]), 1)))
            more[i] -= fewer
            over -= fewer * int(lengths[i])
        if not more.any():
            break
        taken += more
        left -= int((lengths * more).sum())
    for i in order:
        if left <= KNAPSACK_WORDS:
            break
        more = min(int(counts[i] - taken[i]), (left - KNAPSACK_WORDS) // max(int(lengths[i]), 1))
        taken[i] += more
        left -= more * int(lengths[i])
    room = min(left, KNAPSACK_WORDS)
    # Bit w of a step's number tells whether lengths so far can add up to w words.
    mask, reachable, steps = (1 << (room + 1)) - 1, 1, []
    for i in order:
        length, more = int(lengths[i]), int(counts[i] - taken[i])
        more = min(more, room // length) if length else 0
        part = 1
        while more > 0:
            use = min(part, more)
            steps.append((i, use, reachable))
            reachable |= (reachable << (use * length)) & mask
            more, part = more - use, part * 2
        if reachable >> room & 1:
            break
    best = reachable.bit_length() - 1
    for i, use, before in reversed(steps):
        if not before >> best & 1:
            best -= use * int(lengths[i])
            taken[i] += use
    return taken


def mix(docs: DataFrame, seed: int = SEED, id_column: str = "doc_id") -> DataFrame:
    """``docs`` (any columns, a source and a text) with size, source_size, target and copies.

    ``copies`` tells how often the mix holds the document, 0 to ``MAX_REPEATS``.  A null
    source is a source of its own, and a null text has no words.  Rows without words are
    never taken.  The choice depends on the seed, the id and the text alone, so reruns
    agree; rows that repeat an id and a text may change places.  Columns of those names
    are replaced.
    """
    added = ("size", "source_size", "target", "copies")
    rows = docs.select(*(c for c in docs.columns if c not in added)).withColumn("size", word_count(F.col("text")))
    draw = F.xxhash64(F.lit(seed), F.col(id_column), F.col("size"))
    chosen = _copies(tables.stored(rows.select(F.col(id_column).alias("_id"), "source", "size", draw.alias("_draw")), "sizes"), seed)
    if id_column != "_id":
        chosen = chosen.withColumnRenamed("_id", id_column)
    # One decision per id, source and size, taken by every row that has them.
    once = chosen.dropDuplicates([id_column, "source", "size"])
    keys = [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in (id_column, "source", "size")]
    return rows.alias("l").join(once.alias("r"), keys[0] & keys[1] & keys[2]).select(
        "l.*", "r.source_size", "r.target", "r.copies"
    )


def _copies(sized: DataFrame, seed: int) -> DataFrame:
    """Decides ``copies`` for rows of _id, source, size and _draw."""
    spark = sized.sparkSession
    lengths = tables.stored(sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "length-counts")
    per_source = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("words")).collect()
    sizes = {r["source"]: int(r["words"]) for r in per_source}
    targets = spark.createDataFrame(
        [(s, sizes[s], t) for s, t in target_sizes(sizes).items()], "source string, source_size bigint, target double"
    )

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size", ignore_index=True)
        size, target = int(rows["source_size"][0]), float(rows["target"][0])
        rounds = min(int(target // size), MAX_REPEATS) if size else 0
        budget = min(round(target - rounds * size), size) if rounds < MAX_REPEATS else 0
        offset = np.random.default_rng([seed % 2**64, zlib.crc32(str(rows["source"][0]).encode())]).random()
        extra = fit_budget(rows["size"].to_numpy(), rows["n"].to_numpy(), budget, offset)
        return rows.assign(rounds=rounds, extra=np.where(rows["size"] > 0, extra, 0))

    same_source = F.col("l.source").eqNullSafe(F.col("t.source"))
    plan = tables.stored(
        lengths.alias("l").join(targets.alias("t"), same_source).select("l.*", "source_size", "target")
        .groupBy("source").applyInPandas(
            fit, tables.widened(lengths, "source_size bigint, target double, rounds int, extra bigint")
        ),
        "length-plan",
    )
    # Large groups of one length are cut into buckets by their draw; only one bucket needs ranks.
    buckets = F.ceil(F.col("n") / BUCKET_ROWS)
    same_length = F.col("s.source").eqNullSafe(F.col("p.source")) & (F.col("s.size") == F.col("p.size"))
    rows = sized.alias("s").join(plan.alias("p"), same_length).select(
        "s.*", "source_size", "target", "rounds", "extra", F.pmod("_draw", buckets).alias("_bucket")
    )
    group = ["source", "size"]
    filled = tables.stored(rows.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_rows")), "draw-buckets")
    before = F.sum("_rows").over(Window.partitionBy(*group).orderBy("_bucket")) - F.col("_rows")
    starts = filled.select(*group, "_bucket", before.alias("_before"))
    same_bucket = F.col("r.source").eqNullSafe(F.col("b.source")) & (F.col("r.size") == F.col("b.size")) & (
        F.col("r._bucket") == F.col("b._bucket")
    )
    placed = rows.alias("r").join(starts.alias("b"), same_bucket).select("r.*", "_before")
    rank = F.row_number().over(Window.partitionBy(*group, "_bucket").orderBy("_draw", "_id"))
    more = (F.col("_before") + rank <= F.col("extra")).cast("int")
    return placed.withColumn("copies", F.when(F.col("size") > 0, F.col("rounds") + more).otherwise(0)).select(
        "_id", "source", "size", "source_size", "target", "copies"
    )


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents: doc_id, size, source_size, target, taken (words, repeats counted)."""
    docs = tables.read(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mix(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )
