"""Quality verdicts by host: documents fail rules, hosts fail when their share of failures is too high.

A host's failure rate is shrunk towards the rate of all hosts by a beta prior whose
strength is estimated from how much hosts differ, so that a host with three documents is
not judged by three documents alone.  Documents of a rejected host are rejected too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import tables, texts

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3
# A host is rejected when more than this share of its documents is expected to fail.
MAX_HOST_FAILURES = 0.5

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
_MEASURES = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


def _covered(words: np.ndarray, n: int) -> int:
    """Words inside n-word windows that occur at least twice."""
    windows = texts.sequence_hashes(words, n)
    if len(windows) < 2:
        return 0
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    repeated = np.flatnonzero(times[which] > 1)
    np.add.at(change, repeated, 1)
    np.add.at(change, repeated + n, -1)
    return int((np.cumsum(change[:-1]) > 0).sum())


def _measures(column: pa.Array) -> dict[str, np.ndarray]:
    found = texts.words(column, lowered=False)
    data, offsets, first = found.data, found.offsets, found.first
    hashes = found.hashes()

    def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[bounds])

    letters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    starts, ends = texts.spans(data != ord("\n"), offsets)
    with_word = np.searchsorted(found.starts, ends) > np.searchsorted(found.starts, starts)
    starts, ends = starts[with_word], ends[with_word]
    lines, line_first = texts.span_hashes(data, starts, ends), np.searchsorted(starts, offsets)
    return {
        "n_words": np.diff(first),
        "word_chars": per_text(letters[found.ends] - letters[found.starts], first),
        "n_symbols": per_text(_SYMBOL[data], offsets),
        "n_dup_lines": np.array([b - a - len(np.unique(lines[a:b])) for a, b in zip(line_first, line_first[1:])]),
        "n_repeat_words": np.array([_covered(hashes[a:b], REPEAT_WINDOW) for a, b in zip(first, first[1:])]),
    }


def measure(docs: DataFrame) -> DataFrame:
    """Adds rule measures of ``docs.text`` and drops the text.

    n_words, word_chars (letters and signs inside words), n_symbols, n_dup_lines (lines
    with a word that repeat an earlier line) and n_repeat_words (words in three-word
    windows that occur twice or more).  A null text has no words.
    """
    names = [c.split()[0] for c in _MEASURES.split(", ")]
    others = [c for c in docs.columns if c != "text" and c not in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.slices(batch):
                values = _measures(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in others), *(pa.array(values[c], pa.int64()) for c in names)],
                    [*others, *names],
                )

    return docs.select(*others, "text").mapInArrow(run, tables.widened(docs.select(*others), _MEASURES))


def host_verdicts(judged: DataFrame, max_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """Per host of ``judged`` (host, base_failed): n_docs, n_failed, failure_rate (shrunk), host_kept.

    The beta prior has the mean and spread of the hosts' own rates, by the method of
    moments; where hosts do not differ more than chance explains, only the overall rate
    counts.  A null host is a host of its own.
    """
    hosts = tables.stored(
        judged.groupBy("host").agg(F.count(F.lit(1)).alias("n_docs"), F.count_if("base_failed").alias("n_failed")),
        "host-failures",
    )
    all_hosts = hosts.agg(
        F.sum("n_docs").alias("n"), F.sum("n_failed").alias("failed"), F.count(F.lit(1)).alias("hosts"),
        F.sum(F.col("n_docs") * F.col("n_docs")).alias("squares"),
        F.sum(F.col("n_failed") * F.col("n_failed") / F.col("n_docs")).alias("between"),
    ).first()
    n = float(all_hosts["n"] or 0)
    mean = float(all_hosts["failed"] or 0) / n if n else 0.0
    chance = mean * (1 - mean)
    # Variance of hosts' true rates: what their spread exceeds sampling noise by.
    spread = float(all_hosts["between"] or 0) - n * mean * mean - (all_hosts["hosts"] - 1) * chance
    effective = n - float(all_hosts["squares"] or 0) / n if n else 0.0
    variance = spread / effective if effective > 0 else 0.0
    strength = min(max(chance / variance - 1, 1.0), 1e9) if variance > 0 else 1e9
    rate = (F.col("n_failed") + F.lit(mean * strength)) / (F.col("n_docs") + F.lit(strength))
    return hosts.withColumn("failure_rate", rate).withColumn("host_kept", F.col("failure_rate") <= max_failures)


def judge(docs: DataFrame, host_column: str = "host") -> DataFrame:
    """Rules and host verdicts for ``docs`` (any columns, a text and a host).

    Returns all columns but the text, with the rule measures, base_failed (under 50
    words, or over half of the words in repeated windows), failure_rate of the host and
    kept.  A document is kept when it passes the rules and its host is kept.  Measures
    are taken once and written; hosts are summed before the shuffle, and a host with a
    large share of all documents is split in the join.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    measured = tables.stored(measure(docs).withColumn("base_failed", failed), "rule-measures")
    verdicts = tables.stored(
        host_verdicts(measured.select(F.col(host_column).alias("host"), "base_failed")), "host-verdicts"
    ).select(F.col("host").alias("_host"), "failure_rate", "host_kept")
    return (
        measured.join(verdicts, F.col(host_column).eqNullSafe(F.col("_host")))
        .withColumn("kept", ~F.col("base_failed") & F.col("host_kept"))
        .drop("_host", "host_kept")
    )


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule measures and verdicts of all documents, with their source as host."""
    docs = tables.read(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return judge(docs, "source").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "source", "failure_rate",
    )
