"""Scores texts with a context-tree weighting model over bytes.

Every byte is coded as eight binary choices.  For each choice and each depth from 0 to
``depth`` preceding bytes, a Krichevsky-Trofimov estimator holds how often the choice
was 0 or 1 after that context in the training texts.  Context-tree weighting mixes the
estimators of all depths: a node's weight is the posterior probability that no longer
context is needed there.

The tree has one node for each context and choice of the corpus.  Only counts of byte
sequences are stored.  All nodes below two preceding bytes form a subtree, which a task
builds from its counts; the nodes above, at most 65,535, are sent to every task.  Texts are
scored in chunks: the distinct byte sequences and words of a chunk travel in lists, one for
each subtree, and come back with their scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import tables, texts

DEPTH = 4

# Kinds of counted keys, and the key of the token that ends every text.
BYTES, WORD = 0, 1
END_OF_TEXT = 0

_DOC_BITS = np.uint64(16)
_FLUSH_KEYS = 2_000_000
# Text of a chunk: the more, the more often a byte sequence is looked up only once.
_CHUNK_BYTES = 32 << 20
_SLICE_BYTES = 2 << 20
# Nodes with one preceding byte: that byte and the decided bits of the next.
_TOP = 1 << 16
_WORD_PARTS = 1 << 10


def byte_sequences(column: pa.Array, depth: int) -> np.ndarray:
    """Each byte of each text with the ``depth`` bytes before it, sorted, as sequence << 16 | text.

    A-Z count as a-z.  A text starts after zero bytes and ends with one, which is coded
    like any other byte.  At most 65,535 texts fit in one call.
    """
    before, after, nothing = (pa.scalar(x, pa.large_string()) for x in ("\0" * depth, "\0", ""))
    padded = pc.binary_join_element_wise(before, pc.fill_null(column.cast(pa.large_string()), ""), after, nothing)
    data, offsets = texts.text_bytes(padded)
    data = texts.lower(data)
    keys = np.zeros(max(0, len(data) - depth), dtype=np.uint64)
    for i in range(depth + 1):
        keys <<= np.uint64(8)
        keys |= data[i:i + len(keys)]
    keys <<= _DOC_BITS
    keys |= np.repeat(np.arange(len(column), dtype=np.uint64), np.diff(offsets))[:len(keys)]
    # A sequence that runs into the next text gets the largest key and is cut off after sorting.
    crossing = (offsets[1:-1, None] - np.arange(1, depth + 1)).ravel()
    keys[crossing] = np.uint64(2**64 - 1)
    keys.sort()
    return keys[:len(keys) - len(crossing)]


def _runs(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of a sorted array and how often each occurs."""
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, int)
    return ordered[starts], np.diff(np.append(starts, len(ordered)))


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(at, weights=np.concatenate([n for _, n in parts]), minlength=len(keys)).astype(np.int64)


def count_sequences(docs: DataFrame, depth: int) -> DataFrame:
    """Occurrences of byte sequences and words in ``docs.text``: kind, key, n.

    Each task sums what it has seen and hands on partial counts whenever a million
    distinct keys have gathered.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {BYTES: [], WORD: []}

        def release(kind: int) -> pa.RecordBatch:
            keys, n = held[kind].pop()
            kinds = np.full(len(keys), kind, dtype=np.int8)
            return pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(keys.view(np.int64)), pa.array(n)], ["kind", "key", "n"])

        for batch in batches:
            for part in texts.slices(batch):
                found = texts.words(part.column("text")).hashes()
                ends = (np.array([END_OF_TEXT], dtype=np.uint64), np.array([len(part)]))
                held[BYTES].append(_runs(byte_sequences(part.column("text"), depth) >> _DOC_BITS))
                held[WORD] += [_runs(np.sort(found)), ends]
                for kind, parts in held.items():
                    if sum(len(k) for k, _ in parts) > _FLUSH_KEYS:
                        held[kind] = [_summed(parts)]
                        if len(held[kind][0][0]) > _FLUSH_KEYS // 2:
                            yield release(kind)
        for kind, parts in held.items():
            if parts:
                held[kind] = [_summed(parts)]
                yield release(kind)

    partial = docs.select("text").mapInArrow(count, "kind tinyint, key bigint, n bigint")
    return partial.groupBy("kind", "key").agg(F.sum("n").alias("n"))


def _part(kind: int, key: np.ndarray | Column) -> np.ndarray | Column:
    """Where a key is looked up: a byte sequence in the subtree of the two bytes before its last."""
    if isinstance(key, Column):
        return (F.shiftright(key, 8).bitwiseAND(_TOP - 1) if kind == BYTES else key.bitwiseAND(_WORD_PARTS - 1)).cast("int")
    return ((key >> np.uint64(8)) & np.uint64(_TOP - 1) if kind == BYTES else key & np.uint64(_WORD_PARTS - 1)).astype(np.int32)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for positive values (Stirling's series from 8 up)."""
    shift = x.copy()
    for i in range(1, 8):
        shift *= x + i
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y * y * y) - np.log(shift)


def _alone(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Evidence of a node's own estimator."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - math.log(math.pi)


def _mixed(zeros: np.ndarray, ones: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Evidence of nodes whose children have the evidence ``below``, and the weight of their own estimators."""
    alone = _alone(zeros, ones)
    evidence = np.logaddexp(below, alone) - math.log(2)
    return evidence, np.exp(alone - math.log(2) - evidence)


def _choices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eight nodes of each sequence (its context, then a 1 and the decided bits) and what is chosen there."""
    last, bit = (keys & 0xFF)[:, None], np.arange(8)
    return ((keys >> 8 << 8)[:, None] | last >> (8 - bit) | 1 << bit).ravel(), (last >> (7 - bit) & 1).ravel()


def _subtree(keys: np.ndarray, n: np.ndarray, depth: int) -> tuple[list[tuple[np.ndarray, ...]], np.ndarray]:
    """Nodes of a subtree by depth from 2 on, as (node, zeros, ones, weight), and the evidence of the first."""
    node, one = _choices(keys)
    n = np.repeat(n, 8)
    node, at = np.unique(node, return_inverse=True)
    summed = lambda values: np.bincount(at, weights=values, minlength=len(node))
    zeros, ones = summed(n * (1 - one)), summed(n * one)
    evidence = _alone(zeros, ones)
    levels = [(node, zeros, ones, np.ones(len(node)))]
    for d in range(depth - 1, 1, -1):
        node, at = np.unique(node & ((1 << 8 * (d + 1)) - 1), return_inverse=True)
        zeros, ones = summed(zeros), summed(ones)
        evidence, weight = _mixed(zeros, ones, summed(evidence))
        levels.insert(0, (node, zeros, ones, weight))
    return levels, evidence


def _top(counts: DataFrame, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each node with one preceding byte: the settled part of the mixture, the share open below, and P(1) if it stops there."""

    def run(part: pa.Table) -> pa.Table:
        levels, evidence = _subtree(part.column("key").to_numpy(), part.column("n").to_numpy(), depth)
        node, at = np.unique(levels[0][0] & (_TOP - 1), return_inverse=True)
        sums = [np.bincount(at, weights=v, minlength=len(node)) for v in (levels[0][1], levels[0][2], evidence)]
        return pa.table([node, *sums], ["node", "zeros", "ones", "below"])

    subtrees = counts.where(F.col("kind") == BYTES).groupBy(_part(BYTES, F.col("key")).alias("part"))
    nodes = subtrees.applyInArrow(run, "node bigint, zeros double, ones double, below double").groupBy("node").agg(
        *(F.sum(c).alias(c) for c in ("zeros", "ones", "below"))
    ).toArrow()
    zeros, ones, below = np.zeros((3, _TOP))
    for dense, name in ((zeros, "zeros"), (ones, "ones"), (below, "below")):
        dense[nodes.column("node").to_numpy()] = nodes.column(name).to_numpy()
    evidence, weight = _mixed(zeros, ones, below)
    # Nodes of no preceding byte, then their children; a node that training never reached takes its parent's P(1).
    over = lambda values: values.reshape(-1, 256).sum(axis=0)
    settled, left, stop = np.zeros(256), np.ones(256), np.full(256, 0.5)
    root = over(zeros), over(ones), _mixed(over(zeros), over(ones), over(evidence))[1]
    for a, b, own in (root, (zeros, ones, weight)):
        settled, left, stop = (np.resize(v, len(a)) for v in (settled, left, stop))
        here = (b + 0.5) / (a + b + 1)
        stop = np.where(a + b > 0, settled + left * here, stop)
        settled, left = settled + left * own * here, left * (1 - own)
    return settled, left, stop


def _sequence_logs(keys: np.ndarray, trained: np.ndarray, n: np.ndarray, top: tuple[np.ndarray, ...], depth: int) -> np.ndarray:
    """log10 P(last byte | the bytes before it) of ``keys`` of one subtree with the counts ``n`` of ``trained``."""
    node, one = _choices(keys)
    settled, left, stop = top
    p, above = stop[node & (_TOP - 1)], np.arange(_TOP)
    for d, (known, zeros, ones, weight) in enumerate(_subtree(trained, n, depth)[0] if len(trained) else [], 2):
        parent = np.searchsorted(above, known & ((1 << 8 * d) - 1))
        here = (ones + 0.5) / (zeros + ones + 1)
        settled, left = settled[parent], left[parent]
        stop = settled + left * here
        settled, left, above = settled + left * weight * here, left * (1 - weight), known
        wanted = node & ((1 << 8 * (d + 1)) - 1)
        at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
        p = np.where(known[at] == wanted, stop[at], p)
    return np.log10(np.where(one == 1, p, 1 - p)).reshape(-1, 8).sum(axis=1)


def _looked_up(counts: DataFrame, asked: DataFrame, depth: int) -> DataFrame:
    """``asked`` (_for, kind, part, keys) with the ``found`` value of each key: a sequence's log10 probability, a word's count."""
    top = _top(counts, depth)

    def run(seen: pa.Table, lists: pa.Table) -> pa.Table:
        if not len(lists):
            return pa.table([[]] * 4, schema)
        listed = lists.column("keys").combine_chunks()
        keys, at = np.unique(listed.flatten().to_numpy(), return_inverse=True)
        trained, n = seen.column("key").to_numpy(), seen.column("n").to_numpy()
        if lists.column("kind")[0].as_py() == BYTES:
            values = _sequence_logs(keys, trained, n, top, depth)
        else:
            values = np.zeros(len(keys))
            known = np.isin(trained, keys)
            values[np.searchsorted(keys, trained[known])] = n[known]
        ends = np.append(0, np.cumsum(listed.value_lengths().to_numpy())).astype(np.int32)
        found = pa.ListArray.from_arrays(pa.array(ends), pa.array(values[at]))
        return pa.table([lists.column("_for"), lists.column("kind"), listed, found], schema)

    schema = pa.schema([("_for", pa.int64()), ("kind", pa.int8()), ("keys", pa.list_(pa.int64())), ("found", pa.list_(pa.float64()))])
    part = F.when(F.col("kind") == BYTES, _part(BYTES, F.col("key"))).otherwise(_part(WORD, F.col("key")))
    seen = counts.select("kind", part.alias("part"), "key", "n")
    return seen.groupBy("kind", "part").cogroup(asked.groupBy("kind", "part")).applyInArrow(
        run, "_for bigint, kind tinyint, keys array<bigint>, found array<double>"
    )


def sequence_scores(counts: DataFrame, wanted: DataFrame, depth: int = DEPTH) -> DataFrame:
    """log10 P(last byte | the bytes before it) of each distinct ``wanted.key``: key, value.

    Keys are packed sequences of depth + 1 bytes, with a depth of at least 2; ``counts``
    comes from :func:`count_sequences`.  Where training never saw a context, the mixture
    stops at the next shorter one.
    """
    asked = wanted.select("key").distinct().groupBy(_part(BYTES, F.col("key")).alias("part")).agg(F.collect_list("key").alias("keys"))
    asked = asked.select(F.lit(0).cast("bigint").alias("_for"), F.lit(BYTES).cast("tinyint").alias("kind"), "part", "keys")
    return _looked_up(counts, asked, depth).select(F.explode(F.arrays_zip("keys", "found")).alias("s")).select(
        F.col("s.keys").alias("key"), F.col("s.found").alias("value")
    )


def _word_runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each text's followed by its end, and the text of each."""
    found = texts.words(column)
    rows = np.arange(len(column))
    return (
        np.concatenate([found.hashes(), np.full(len(column), END_OF_TEXT, dtype=np.uint64)]),
        np.concatenate([np.repeat(rows, np.diff(found.first)), rows]),
    )


def _lists(kind: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted ``keys`` by part: the kind and part of each list, its length, and all keys."""
    part = _part(kind, keys)
    order = np.argsort(part, kind="stable")
    parts, sizes = _runs(part[order])
    return np.full(len(parts), kind, dtype=np.int8), parts, sizes, keys[order].view(np.int64)


def _in_chunks(docs: DataFrame, depth: int) -> DataFrame:
    """``docs`` with the _chunk of each row; some rows list what their chunk must look up in _asked."""

    names = [*docs.columns, "_chunk", "_asked"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, size = TaskContext.get().partitionId() << 32, 0
        listed = [np.zeros(0, dtype=np.uint64)] * 2
        for batch in batches:
            for part in texts.slices(batch, max_bytes=_SLICE_BYTES):
                column = part.column("text")
                if size >= _CHUNK_BYTES:
                    chunk, size, listed = chunk + 1, 0, [listed[0][:0]] * 2
                size += pc.sum(pc.binary_length(column)).as_py() or 0
                keys = _runs(byte_sequences(column, depth) >> _DOC_BITS)[0], np.unique(_word_runs(column)[0])
                new = [np.setdiff1d(k, known, assume_unique=True) for k, known in zip(keys, listed)]
                listed = [np.sort(np.concatenate(both), kind="stable") for both in zip(listed, new)]
                kinds, parts, sizes, values = (np.concatenate(c) for c in zip(*(_lists(kind, k) for kind, k in enumerate(new))))
                ends = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
                lists = pa.StructArray.from_arrays(
                    [pa.array(kinds), pa.array(parts), pa.ListArray.from_arrays(ends, pa.array(values))], ["kind", "part", "keys"]
                )
                asked = pa.ListArray.from_arrays(pa.array([0] + [len(lists)] * len(part), pa.int32()), lists)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(np.full(len(part), chunk)), asked], names)

    return docs.mapInArrow(
        run, tables.widened(docs, "_chunk bigint, _asked array<struct<kind: tinyint, part: int, keys: array<bigint>>>")
    )


_SCORES = {
    "log10_probability": "double", "code_bits_per_byte": "double",
    "n_tokens": "bigint", "n_known": "bigint", "train_tokens": "bigint", "base_score": "double",
}


def score(docs: DataFrame, counts: DataFrame, depth: int = DEPTH) -> DataFrame:
    """``docs`` with their scores by the tree and by single words.

    Adds log10_probability (of the text and its end) and code_bits_per_byte by the tree.
    The baseline of single words with add-one smoothing adds n_tokens, n_known (tokens
    that training texts hold), train_tokens and base_score, the log10 probability of the
    text's tokens.  ``counts`` comes from :func:`count_sequences` with the same depth.
    A null text counts as empty.  Columns of those names are replaced.  Needs a ``text``
    column; all other columns pass through unchanged.
    """
    kept = [c for c in docs.columns if c not in _SCORES]
    docs = docs.select(*kept)
    known = counts.where(F.col("kind") == WORD)
    total = known.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).first()
    tokens, slots = int(total["n"] or 0), int(total["n"] or 0) + int(total["v"]) + 1

    chunks = tables.stored(_in_chunks(docs, depth), "text-chunks")
    asked = chunks.select(F.col("_chunk").alias("_for"), F.explode("_asked").alias("a")).select("_for", "a.*")

    def run(rows: pa.Table, lists: pa.Table) -> pa.Table:
        kinds, found = lists.column("kind").to_numpy(), {}
        for kind in (BYTES, WORD):
            own = lists.filter(pa.array(kinds == kind))
            keys, values = (own.column(c).combine_chunks().flatten().to_numpy() for c in ("keys", "found"))
            order = np.argsort(keys.view(np.uint64))
            found[kind] = keys.view(np.uint64)[order], values[order]
        looked_up = lambda kind, keys: found[kind][1][np.searchsorted(found[kind][0], keys)]
        scored = []
        for batch in rows.combine_chunks().to_batches():
            for part in texts.slices(batch, max_bytes=_SLICE_BYTES):
                column = part.column("text")
                sequences = byte_sequences(column, depth)
                distinct, n = _runs(sequences >> _DOC_BITS)
                summed = lambda rows, each: np.bincount(rows, weights=each, minlength=len(part))
                logs = summed((sequences & np.uint64(0xFFFF)).astype(np.int64), np.repeat(looked_up(BYTES, distinct), n))
                sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False) + 1
                words, at = _word_runs(column)
                count = looked_up(WORD, words)
                scores = [
                    logs, -logs * math.log2(10) / sizes,
                    np.bincount(at, minlength=len(part)), summed(at, count > 0).astype(np.int64),
                    np.full(len(part), tokens), summed(at, np.log10(count + 1) - math.log10(slots)),
                ]
                scored.append(pa.table([*(part.column(c) for c in kept), *map(pa.array, scores)], [*kept, *_SCORES]))
        return pa.concat_tables(scored)

    schema = tables.widened(docs, ", ".join(f"{name} {kind}" for name, kind in _SCORES.items()))
    wanted = _looked_up(counts, asked, depth)
    return chunks.drop("_asked").groupBy("_chunk").cogroup(wanted.groupBy("_for")).applyInArrow(run, schema)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores all documents by a model of those outside the held-out seventh.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (single-word
    baseline), score (log10 probability by the context tree) and code_bits_per_byte.
    """
    docs = tables.read(spark, tables_dir, "documents").select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % 7 == 2).alias("held_out"), "text"
    )
    counts = tables.stored(count_sequences(docs.where(~F.col("held_out")), DEPTH), "sequence-counts")
    return score(docs, counts).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score",
        F.col("log10_probability").alias("score"), "code_bits_per_byte",
    )
