"""Near-duplicate documents by b-bit MinHash signatures over five-word shingles.

1. Each text becomes its set of shingle hashes and, from it, the minima under 128 hash
   functions.  Only the lowest two bits of each minimum are kept, packed in 32 bytes;
   32 hashes of four whole minima each serve as band keys.
2. Texts with equal shingle sets collapse into one representative.
3. Representatives that share a band key are candidates.  Equal bits of their packed
   signatures, corrected for bits that agree by chance, estimate their similarity; pairs
   far below the threshold are dropped.
4. Remaining pairs are confirmed on their full shingle sets, and confirmed links are
   joined into components.

Two texts of similarity 0.75 share no band with a probability of 5 in a million.  Bands
are read in sorted order.  In a band of up to five texts all pairs are compared; in a
larger one each text first meets its neighbours and the first text of its task, which
joins most large groups by a number of pairs in proportion to their size.  Texts of crowded
bands that are then still in several groups are brought together with their shingle sets
and compared in place.  That returns only links which join groups, so the rows that leave
it grow with the number of texts, not with the number of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import tables, texts
from ratewise.operators.components import connected_components as components

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75
BANDS, ROWS = 32, 4
KEPT_BITS = 2
# Estimates have a standard deviation of about 0.05; four of them lie between.
MIN_ESTIMATE = 0.55
# Texts before it in its band that a text is compared with, besides the first.
NEIGHBOURS = 4
# Shingles of crowded texts that are compared in one piece; more are compared piece by piece.
PIECE_SHINGLES = 1 << 20

_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ADDED = _random.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64)
_COLUMNS = 512


def shingle_sets(column: pa.Array, n: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct hashes of the n-word shingles of each text; a shorter text is one shingle."""
    found = texts.words(column)
    hashes, first = found.hashes(), found.first
    joined = texts.sequence_hashes(hashes, n)
    sets = []
    for a, b in zip(first, first[1:]):
        if b - a >= n:
            sets.append(np.unique(joined[a:b - n + 1]))
        else:
            sets.append(texts.sequence_hashes(hashes[a:b], b - a) if b > a else joined[:0])
    return sets


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of a non-empty set under each hash function."""
    lowest = np.full(len(_FACTORS), 2**64 - 1, dtype=np.uint64)
    for at in range(0, len(shingles), _COLUMNS):
        values = _FACTORS[:, None] * shingles[at:at + _COLUMNS]
        values += _ADDED[:, None]
        np.minimum(lowest, values.min(axis=1), out=lowest)
    return texts.mix(lowest)


def packed_bits(lowest: np.ndarray) -> bytes:
    """The lowest ``KEPT_BITS`` bits of each minimum, packed: all first bits, then all second bits."""
    return b"".join(np.packbits((lowest >> np.uint64(bit)) & np.uint64(1) == 1).tobytes() for bit in range(KEPT_BITS))


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of packed signatures (rows of 64-bit words): share of equal minima, less chance hits."""
    half = a.shape[-1] // KEPT_BITS
    differs = a[..., :half] ^ b[..., :half]
    for bit in range(1, KEPT_BITS):
        part = slice(bit * half, (bit + 1) * half)
        differs |= a[..., part] ^ b[..., part]
    equal = 1 - np.bitwise_count(differs).sum(axis=-1) / len(_FACTORS)
    chance = 2.0**-KEPT_BITS
    return (equal - chance) / (1 - chance)


def signatures(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (id, text): id, n_shingles, set_key, signature, bands.

    ``set_key`` is equal for equal shingle sets.  A text without words has no shingles,
    and null in the other columns.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.slices(batch):
                rows = []
                for shingles in shingle_sets(part.column("text")):
                    if not len(shingles):
                        rows.append((0, None, None, None))
                        continue
                    lowest = minima(shingles)
                    key = np.array([shingles.sum(), np.bitwise_xor.reduce(texts.mix(shingles))]).tobytes()
                    groups = lowest.reshape(BANDS, ROWS)
                    bands = texts.mix((groups * texts.powers(3, ROWS)).sum(axis=1) + np.arange(BANDS, dtype=np.uint64))
                    rows.append((len(shingles), key, packed_bits(lowest), bands.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), *(pa.array(c, t) for c, t in zip(zip(*rows), types))],
                    ["id", "n_shingles", "set_key", "signature", "bands"],
                )

    types = [pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64())]
    schema = tables.widened(
        docs.select("id"), "n_shingles bigint, set_key binary, signature binary, bands array<bigint>"
    )
    return docs.select("id", "text").mapInArrow(run, schema)


def candidate_pairs(sets: DataFrame) -> DataFrame:
    """Pairs of rows (id, signature, bands) that share a band and look similar: a > b, estimate, crowded.

    ``crowded`` pairs share only bands in which not all pairs are compared.  Rows are sorted by band and a second hash over range partitions, so that a band with
    very many rows spreads over several tasks.
    """
    width = len(_FACTORS) * KEPT_BITS // 64

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band, ids, bits = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, width), np.uint64)
        place, head_id, head_bits = np.zeros(0, np.int64), ids, bits
        for batch in batches:
            done = len(band)
            band = np.append(band, batch.column("band").to_numpy())
            ids = np.append(ids, batch.column("id").to_numpy())
            packed = texts.binary_rows(batch.column("signature"), width)
            bits = np.concatenate([bits, packed])
            # Place of each row in its band, counted within this task, and the band's first row.
            opens = np.append(True, band[1:] != band[:-1])
            head = np.maximum.accumulate(np.where(opens, np.arange(len(band)), 0))
            grown = np.arange(len(band)) - head
            first_id, first_bits = ids[head], bits[head]
            if done:
                carried = head == 0
                grown[carried] += place[0]
                first_id[carried], first_bits[carried] = head_id[0], head_bits[0]
            place, head_id, head_bits = grown, first_id, first_bits
            new = np.arange(done, len(band))
            found = [(ids[new], head_id[new], bits[new], head_bits[new], place[new] > NEIGHBOURS)]
            for back in range(1, NEIGHBOURS + 1):
                near = new[(place[new] >= back) & (new >= back) & ((back == 1) | (place[new] <= NEIGHBOURS))]
                found.append((ids[near], ids[near - back], bits[near], bits[near - back], place[near] > NEIGHBOURS))
            a, b, x, y, crowded = (np.concatenate(c) for c in zip(*found))
            estimate = estimated_similarity(x, y)
            good = (estimate >= MIN_ESTIMATE) & (a != b)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.maximum(a, b)[good]), pa.array(np.minimum(a, b)[good]), pa.array(estimate[good]), pa.array(crowded[good])],
                ["a", "b", "estimate", "crowded"],
            )
            keep = slice(-NEIGHBOURS, None)
            band, ids, bits, place, head_id, head_bits = (v[keep] for v in (band, ids, bits, place, head_id, head_bits))

    banded = sets.select("id", "signature", F.explode("bands").alias("band"))
    order = F.xxhash64("id", "band")
    ranged = banded.repartitionByRange("band", order).sortWithinPartitions("band", order)
    pairs = ranged.select("band", "id", "signature").mapInArrow(run, "a bigint, b bigint, estimate double, crowded boolean")
    return pairs.groupBy("a", "b").agg(F.max("estimate").alias("estimate"), F.min("crowded").alias("crowded"))


def joining_links(ids: np.ndarray, groups: np.ndarray, bits: np.ndarray, shingles: np.ndarray, first: np.ndarray) -> list[tuple[int, int]]:
    """Confirmed links that join all ``groups`` of texts which near copies connect, and no more.

    Text i has packed signature ``bits[i]`` and the shingles ``first[i]`` to ``first[i + 1]``.
    Each text meets the texts that nothing connects to it yet, small groups first, so the
    largest group never meets itself.
    """
    sizes = np.diff(first)
    _, shingles = np.unique(shingles, return_inverse=True)
    of_text = np.zeros(len(shingles) + 1, dtype=bool)
    order = np.argsort(groups, kind="stable")
    opens = np.flatnonzero(np.append(True, groups[order][1:] != groups[order][:-1]))
    members = np.split(order, opens[1:])
    group_of = np.empty(len(ids), dtype=np.int64)
    group_of[order] = np.repeat(np.arange(len(members)), np.diff(np.append(opens, len(ids))))
    left, links = np.ones(len(ids), dtype=bool), []
    for group in sorted(members, key=len):
        reached = list(group) if left[group[0]] else []
        left[reached] = False
        while reached:
            one = reached.pop()
            others = np.flatnonzero(left)
            least, most = np.minimum(sizes[others], sizes[one]), np.maximum(sizes[others], sizes[one])
            others = others[100 * least >= THRESHOLD_PERCENT * most]
            others = others[estimated_similarity(bits[others], bits[one]) >= MIN_ESTIMATE]
            if not len(others):
                continue
            own = shingles[first[one]:first[one + 1]]
            of_text[own] = True
            ends = np.cumsum(sizes[others])
            theirs = np.arange(ends[-1]) + np.repeat(first[others] - ends + sizes[others], sizes[others])
            shared = np.add.reduceat(of_text[shingles[theirs]], ends - sizes[others], dtype=np.int64)
            of_text[own] = False
            for other in others[100 * shared >= THRESHOLD_PERCENT * (sizes[others] + sizes[one] - shared)]:
                if left[other]:
                    links.append((int(ids[one]), int(ids[other])))
                    joined = members[group_of[other]]
                    left[joined] = False
                    reached.extend(joined)
    return links


def with_shingles(docs: DataFrame) -> DataFrame:
    """The shingle hashes of each row of ``docs`` (id, text): id, shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.slices(batch):
                found = pa.array([s.view(np.int64) for s in shingle_sets(part.column("text"))], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part.column("id"), found], ["id", "shingles"])

    return docs.select("id", "text").mapInArrow(run, "id bigint, shingles array<bigint>")


def crowded_links(sets: DataFrame, groups: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) that join different ``groups`` of texts which share crowded bands.

    ``sets`` has id, n_shingles, signature and bands, ``groups`` (id, component) is what
    links found so far connect, and ``docs`` has id and text.  Bands whose texts are all in
    one group need no more comparing.  Texts that the others connect form a crowd; a crowd
    with very many shingles is dealt into pieces, and every two pieces meet in a task.
    """
    width = len(_FACTORS) * KEPT_BITS // 64

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for crowd in batch.column("members"):
                ids, component, signature, shingles = crowd.values.flatten()
                first = np.append(0, np.cumsum(shingles.value_lengths().to_numpy()))
                links += joining_links(
                    ids.to_numpy(), component.to_numpy(), texts.binary_rows(signature, width), shingles.flatten().to_numpy(), first
                )
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in np.array(links, np.int64).reshape(-1, 2).T], ["a", "b"])

    known = sets.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    grouped = tables.stored(known.select("id", "component", "n_shingles", "signature", "bands"), "grouped-sets")
    banded = grouped.select("id", "component", F.explode("bands").alias("band"))
    crowded = banded.groupBy("band").agg(
        F.count(F.lit(1)).alias("n"), F.min("component").alias("low"), F.max("component").alias("high"), F.min("id").alias("hub")
    )
    crowded = tables.stored(crowded.where((F.col("n") > NEIGHBOURS + 1) & (F.col("low") != F.col("high"))).select("band", "hub"), "crowded-bands")
    # Bands that share a text belong to one crowd.  Only their hubs are linked, not all their texts.
    hubs = banded.join(tables.sent_if_small(crowded), "band").groupBy("id").agg(F.collect_set("hub").alias("hubs"))
    hubs = tables.stored(hubs.select("id", F.array_min("hubs").alias("hub"), "hubs"), "crowd-hubs")
    ties = hubs.select(F.col("hub").alias("b"), F.explode("hubs").alias("a")).where("a != b").distinct()
    joined = tables.stored(components(ties).toDF("hub", "crowd"), "joined-hubs")
    crowds = tables.stored(hubs.join(joined, "hub", "left").select("id", F.coalesce("crowd", "hub").alias("crowd")), "crowds")
    members = grouped.drop("bands").join(crowds, "id")
    sizes = tables.stored(members.groupBy("crowd").agg(F.ceil(F.sum("n_shingles") / PIECE_SHINGLES).cast("int").alias("pieces")), "crowd-sizes")
    filled = with_shingles(docs.join(tables.sent_if_small(crowds.select("id")), "id", "left_semi").dropDuplicates(["id"]))
    dealt = (
        members.join(tables.stored(filled, "crowd-shingles"), "id").join(sizes, "crowd")
        .withColumn("piece", F.pmod(F.xxhash64("id"), F.col("pieces")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
        .groupBy("crowd", F.least("piece", "other").alias("low"), F.greatest("piece", "other").alias("high"))
        .agg(F.collect_list(F.struct("id", "component", "signature", "shingles")).alias("members"))
    )
    return dealt.select("members").mapInArrow(run, "a bigint, b bigint")


def confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the threshold; ``docs`` has id and text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.slices(batch, "text_a"):
                linked = []
                for x, y in zip(shingle_sets(part.column("text_a")), shingle_sets(part.column("text_b"))):
                    shared = len(np.intersect1d(x, y, assume_unique=True))
                    linked.append(100 * shared >= THRESHOLD_PERCENT * (len(x) + len(y) - shared))
                yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    a, b = (docs.select(F.col("id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    return pairs.select("a", "b").join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInArrow(
        run, "a bigint, b bigint"
    )


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's group of near duplicates: id, n_shingles, component_id, kept.

    Two documents are linked when their shingle sets' intersection is at least 75% of
    their union; ``component_id`` is the smallest id that links reach, and ``kept`` marks
    the document that has it.  A null, empty or blank text has no shingles and no links.
    Rows that repeat an id appear again with the same verdict.  A null id is kept, has a
    null component and gives no links.  Ids must be integers; other columns are ignored.
    """
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    signed = tables.stored(signatures(rows), "signatures")
    named = signed.where("id IS NOT NULL AND set_key IS NOT NULL")
    sets = tables.stored(
        named.groupBy("set_key").agg(F.min(F.struct("id", "n_shingles", "signature", "bands")).alias("s")).select("set_key", "s.*"),
        "shingle-sets",
    )
    groups = _linked_groups(tables.stored(candidate_pairs(sets), "candidates"), sets, rows)
    joined = sets.select("set_key", "id").join(groups, "id", "left").select(
        "set_key", F.coalesce("component", "id").alias("_component")
    )
    return signed.select("id", "n_shingles", "set_key").join(joined, "set_key", "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("_component", "id")).alias("component_id"),
        (F.col("id").isNull() | (F.col("id") == F.coalesce("_component", "id"))).alias("kept"),
    )


def _compared_texts(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows (id, text) that any of the pairs names, written once."""
    involved = tables.stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "compared-ids")
    return tables.stored(
        rows.join(tables.sent_if_small(involved), "id", "left_semi").dropDuplicates(["id"]), "compared-texts"
    )


def _joined_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (id, component) after further links (a, b): only the links between groups are followed."""
    of = {c: groups.select(F.col("id").alias(c), F.col("component").alias(f"_{c}")) for c in "ab"}
    between = links.join(of["a"], "a", "left").join(of["b"], "b", "left").select(
        F.coalesce("_a", "a").alias("a"), F.coalesce("_b", "b").alias("b")
    )
    joined = components(between)
    moved = groups.join(joined.toDF("component", "_to"), "component", "left").select("id", F.coalesce("_to", "component").alias("component"))
    return tables.stored(moved.union(joined.join(groups, "id", "left_anti")), "groups")


def _linked_groups(pairs: DataFrame, sets: DataFrame, rows: DataFrame) -> DataFrame:
    """Components of the confirmed pairs, testing no pair whose ends are already connected.

    In the first pass each document tests the smallest id it may be a copy of; in the
    second, each group that came of it does so again.  The third tests all pairs left but
    the crowded ones: crowded bands are then searched for links between the groups that remain.
    """
    compared = _compared_texts(pairs, rows)
    tested = groups = None
    for last in (False, False, True):
        if groups is None:
            left = pairs.withColumns({"group_a": F.col("a"), "group_b": F.col("b")})
        else:
            of = {c: groups.select(F.col("id").alias(c), F.col("component").alias(f"_{c}")) for c in "ab"}
            left = (
                (pairs.where("NOT crowded") if last else pairs).join(tested, ["a", "b"], "left_anti")
                .join(of["a"], "a", "left").join(of["b"], "b", "left")
                .select("a", "b", "estimate", F.coalesce("_a", "a").alias("group_a"), F.coalesce("_b", "b").alias("group_b"))
                .where("group_a != group_b")
            )
        if not last:
            best = F.min_by(F.struct("a", "b"), F.struct(F.least("group_a", "group_b"), -F.col("estimate"), "a", "b"))
            left = left.groupBy(F.greatest("group_a", "group_b")).agg(best.alias("p")).select("p.*")
        left = tables.stored(left.select("a", "b"), "tested-pairs")
        tested = left if tested is None else tested.union(left)
        found = tables.stored(confirmed(left, compared), "confirmed-pairs")
        if groups is None:
            groups = components(found)
        elif not found.isEmpty():
            groups = _joined_groups(groups, found)
    found = tables.stored(crowded_links(sets, groups, rows), "crowded-links")
    return groups if found.isEmpty() else _joined_groups(groups, found)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: doc_id, n_shingles, component_id, kept."""
    return near_duplicates(tables.read(spark, tables_dir, "documents"))
