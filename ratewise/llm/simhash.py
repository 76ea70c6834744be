"""Near-duplicate documents by 64-bit SimHash fingerprints that differ in at most three bits.

1. Each text becomes one fingerprint: a bit is 1 when it is set in over half of the hashes
   of the text's three-word shingles.  Equal fingerprints collapse into one.
2. A fingerprint is split into six blocks.  Three differing bits touch three blocks at
   most, so close fingerprints agree in three others: one join key for each choice of three
   blocks (about 32 bits) brings every close pair together at least once.
3. Fingerprints with equal keys are compared bit by bit.  Each comparison returns only the
   links that hold its groups together, never all pairs, and links are joined into
   components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import tables
from ratewise.llm.components import components

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_DIFFERING_BITS = 3
BLOCKS = 6
# Fingerprints of one key that are compared in one piece; more are compared piece by piece.
PIECE_ROWS = 4_096
# Shingles that are hashed at a time, which bounds memory on very long texts.
_AT_ONCE = 1 << 16


def fingerprint(text: str | None) -> int:
    """The SimHash of a text, A-Z as a-z; zero without words."""
    words = (text or "").encode().lower().split()
    last = max(len(words) - SHINGLE_WORDS + 1, min(len(words), 1))
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, last, _AT_ONCE):
        shifted = (words[at + i:at + i + _AT_ONCE] for i in range(SHINGLE_WORDS))
        shingles = map(b" ".join, zip(*shifted)) if len(words) >= SHINGLE_WORDS else [b" ".join(words)]
        hashes = b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED)))
        counts += np.unpackbits(np.frombuffer(hashes, dtype=np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > last).tobytes(), "big")


def fingerprints(docs: DataFrame) -> DataFrame:
    """The fingerprint of each row of ``docs`` (id, text) as a signed 64-bit number: id, fingerprint."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py()) for text in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    return docs.select("id", "text").mapInArrow(run, tables.widened(docs.select("id"), "fingerprint bigint"))


def block_masks(blocks: int = BLOCKS, differing: int = MAX_DIFFERING_BITS) -> list[int]:
    """Bit masks of all choices of blocks that stay equal when ``differing`` blocks may change."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    single = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(single, blocks - differing)]


def joining_links(ids: np.ndarray, prints: np.ndarray) -> list[tuple[int, int]]:
    """Links between close fingerprints that connect all that are connected, one fewer than each group has members."""
    links, reached = [], []
    while len(ids) or reached:
        if not reached:
            reached, ids, prints = [(ids[0], prints[0])], ids[1:], prints[1:]
        one, bits = reached.pop()
        close = np.bitwise_count(prints ^ bits) <= MAX_DIFFERING_BITS
        if close.any():
            links += [(int(one), int(other)) for other in ids[close]]
            reached += zip(ids[close], prints[close])
            ids, prints = ids[~close], prints[~close]
    return links


def close_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all close rows of ``prints`` (id, fingerprint), each fingerprint given once.

    Keys that only one fingerprint has are dropped first.  A key with very many is dealt
    into pieces, and every two pieces meet in a task of their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for some in batch.column("members"):
                ids, bits = (c.to_numpy() for c in some.values.flatten())
                links += joining_links(ids, bits.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in np.array(links, np.int64).reshape(-1, 2).T], ["a", "b"])

    keys = [
        F.struct(F.lit(i).alias("blocks"), F.col("fingerprint").bitwiseAND(F.lit(np.uint64(mask).astype(np.int64).item())).alias("bits"))
        for i, mask in enumerate(block_masks())
    ]
    keyed = prints.select("id", "fingerprint", F.explode(F.array(*keys)).alias("key")).select("id", "fingerprint", "key.*")
    shared = tables.stored(keyed.groupBy("blocks", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shared-blocks")
    pieces = F.ceil(F.col("n") / PIECE_ROWS).cast("int")
    dealt = (
        keyed.join(tables.sent_if_small(shared), ["blocks", "bits"])
        .withColumn("pieces", pieces)
        .withColumn("piece", F.pmod(F.xxhash64("id"), F.col("pieces")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
        .groupBy("blocks", "bits", F.least("piece", "other").alias("low"), F.greatest("piece", "other").alias("high"))
        .agg(F.collect_list(F.struct("id", "fingerprint")).alias("members"))
    )
    return dealt.select("members").mapInArrow(run, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's fingerprint and group: id, fingerprint (16 hex digits), component_id.

    ``component_id`` is the smallest id that links between close fingerprints reach.  Null,
    empty and blank texts have the fingerprint zero, which links like any other.  Rows that
    repeat an id appear again, each with its own text's fingerprint.  A null id gives no
    links and has a null component.  Ids must be integers; other columns are ignored.
    """
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    signed = tables.stored(fingerprints(rows), "fingerprints")
    prints = tables.stored(
        signed.where("id IS NOT NULL").groupBy("fingerprint").agg(F.min("id").alias("id")).select("id", "fingerprint"),
        "distinct-fingerprints",
    )
    groups = components(tables.stored(close_links(prints), "close-fingerprints"))
    named = tables.stored(
        prints.join(groups, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id")),
        "fingerprint-groups",
    )
    return signed.join(named, "fingerprint", "left").select(
        F.col("id").alias(id_column),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints and groups of all documents: doc_id, fingerprint, component_id."""
    return near_duplicates(tables.read(spark, tables_dir, "documents"))
