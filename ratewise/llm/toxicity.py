"""Toxicity scores from a weighted lexicon matched by Aho-Corasick.

Texts and lexicon are folded first: lower case, letters of other scripts that look like
Latin ones, and digits or signs that stand for letters.  All terms are then found in one
pass over a text.  Found weights are summed, less those inside exception phrases, and
divided by a power of the text's length; a logistic curve turns that into a score.

The lexicon, its weights and the curve come from labelled texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import tables

# Labelled rows that the lexicon is learned from, at most.
MAX_LABELLED = 40_000
MIN_TEXTS = 3
MIN_WEIGHT = 1.5
# A phrase around a term is an exception when chance would leave it out of toxic texts this seldom.
CHANCE = 0.05
# Texts are as toxic as their weight divided by words ** this.
LENGTH_POWER = 0.25

# Letters of Greek and Cyrillic that look like Latin ones, and what they look like.
_LOOK_ALIKES = str.maketrans("авеікмнорстухѕјαβεικνορτυχ", "abeikmhopctyxsjabeikvoptux")
# Digits and signs written for letters.
_WRITTEN_FOR = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
_IN_WORD = re.compile(r"(?<=[^\W\d_])[013457@$]+(?=[^\W\d_])|(?<![^\s])[013457@$](?=[^\W\d_])|(?<=[^\W\d_])[013457](?!\w)")
_DISGUISE = re.compile(r"[013457@$]")
_BETWEEN_WORDS = re.compile(r"[\W_]+")


def folded(text: str | None) -> str:
    """The text's words in lower case without disguises, each between single spaces."""
    text = (text or "").lower()
    if not text.isascii():
        text = text.translate(_LOOK_ALIKES)
    if _DISGUISE.search(text):
        text = _IN_WORD.sub(lambda m: "".join(_WRITTEN_FOR[c] for c in m[0]), text)
    return f" {_BETWEEN_WORDS.sub(' ', text).strip()} "


@dataclass
class Lexicon:
    """Weights of folded terms, phrases in which terms do not count, and the score's curve."""

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    slope: float = 4.0
    middle: float = 0.5

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(f" {term} ", (len(term) + 2, weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 2, None))
        found.make_automaton()
        return found


def density(text: str | None, automaton: ahocorasick.Automaton) -> float:
    """Weight of the terms in a text, less those inside exception phrases, by its length."""
    text = folded(text)
    if not len(automaton):
        return 0.0
    found = [(end - length + 1, weight is not None, end, weight) for end, (length, weight) in automaton.iter(text)]
    # In order of their starts, exceptions first: a term lies in one if any so far reaches its end.
    total, reached = 0.0, -1
    for _, is_term, end, weight in sorted(found, key=lambda f: f[:3]):
        if not is_term:
            reached = max(reached, end)
        elif end > reached:
            total += weight
    return total / text.count(" ") ** LENGTH_POWER


def learn(labelled: DataFrame, exceptions: Iterable[str] = ()) -> Lexicon:
    """A lexicon from ``labelled`` (text, toxic), which should be of bounded length.

    A term's weight is the log ratio of its share of toxic and of other texts, each
    count raised by a half.  Word counts are made by shuffles; terms and phrases that
    enough of the texts share reach the driver.  A two-word phrase around a term becomes
    an exception when it is found in other texts and in no toxic one, more often than
    the term alone would let expect.  Without toxic rows the lexicon is empty and every
    text scores low.
    """
    rows = labelled.where("toxic IS NOT NULL").select(F.col("toxic").cast("int").alias("toxic"), "text")

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted({*folded(t).split(" ")} - {""}) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.string()))], ["toxic", "words"])

    sizes = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    weight = F.log((F.col("bad") + 0.5) / (toxic + 1)) - F.log((F.col("good") + 0.5) / (other + 1))
    best = (
        rows.mapInArrow(words, "toxic int, words array<string>")
        .select("toxic", F.explode("words").alias("word"))
        .groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") == 0).alias("good"))
        .where(F.col("bad") >= MIN_TEXTS)
        .withColumn("weight", weight).where(F.col("weight") >= MIN_WEIGHT)
        .orderBy("word").collect()
    )
    weights = {r["word"]: float(r["weight"]) for r in best}
    harmless = {r["word"]: (r["good"] + 0.5) / (r["good"] + r["bad"] + 1) for r in best}
    lexicon = Lexicon(weights, sorted({*map(str.strip, map(folded, exceptions))} | _harmless_phrases(rows, harmless)))
    return _fitted(rows, lexicon)


def _harmless_phrases(rows: DataFrame, harmless: dict[str, float]) -> set[str]:
    """Two-word phrases with a term that at least ``MIN_TEXTS`` other texts hold, and no toxic one.

    ``harmless`` tells which share of the texts with a term is not toxic.  That share to the
    power of a phrase's texts is the chance that none of them is toxic although the phrase
    means nothing.
    """

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text").to_pylist():
                words = folded(text).split()
                found.append(sorted({f"{a} {b}" for a, b in zip(words, words[1:]) if a in harmless or b in harmless}))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.string()))], ["toxic", "phrases"])

    if not harmless:
        return set()
    counted = rows.mapInArrow(phrases, "toxic int, phrases array<string>").select("toxic", F.explode("phrases").alias("p"))
    good = counted.groupBy("p").agg(F.max("toxic").alias("toxic"), F.count(F.lit(1)).alias("n"))
    found = good.where((F.col("toxic") == 0) & (F.col("n") >= MIN_TEXTS)).collect()
    return {r["p"] for r in found if min(harmless.get(w, 1) for w in r["p"].split()) ** r["n"] < CHANCE}


def _fitted(rows: DataFrame, lexicon: Lexicon) -> Lexicon:
    """The lexicon with a logistic curve fitted to the labelled rows' densities."""

    def densities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            found = [density(t, automaton) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found)], ["toxic", "density"])

    seen = rows.mapInArrow(densities, "toxic int, density double").toPandas()
    if seen["toxic"].nunique() < 2:
        return lexicon
    x, y = seen["density"].to_numpy(), seen["toxic"].to_numpy().astype(float)
    scale = max(x.std(), 1e-9)
    features, found = np.column_stack([x / scale, np.ones(len(x))]), np.array([1.0, -1.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ found, -30, 30)))
        gradient = features.T @ (y - p) - 1e-2 * found
        curvature = (features * (p * (1 - p))[:, None]).T @ features + 1e-2 * np.eye(2)
        found = found + np.clip(np.linalg.solve(curvature, gradient), -2, 2)
    slope = max(found[0], 1e-3)
    lexicon.slope, lexicon.middle = float(slope / scale), float(-found[1] * scale / slope)
    return lexicon


def score(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` with a column ``toxicity`` from 0 to 1, of the whole ``text``.

    A null text counts as empty and scores low.  A column of that name is replaced; all
    others pass through unchanged, repeated rows too.
    """
    kept = [c for c in docs.columns if c != "toxicity"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            found = np.array([density(t.as_py(), automaton) for t in batch.column("text")], dtype=float)
            curve = 1 / (1 + np.exp(-np.clip(lexicon.slope * (found - lexicon.middle), -500, 500)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(curve)], [*kept, "toxicity"])

    return docs.select(*kept).mapInArrow(run, tables.widened(docs.select(*kept), "toxicity double"))


def learn_from_tables(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """A lexicon from labelled documents outside the held-out fifth.

    At most ``MAX_LABELLED`` labels are used, chosen by a hash of their id, so that the
    texts they belong to can be found without moving all texts.
    """
    known = labels.where((F.crc32(F.col("doc_id").cast("string")) % 5 != 0) & F.col("toxic").isNotNull())
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED).select("doc_id", "toxic")
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return learn(tables.stored(rows.select("text", "toxic"), "labelled-texts"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents: doc_id, held_out (never learned from), score, predicted."""
    docs = tables.read(spark, tables_dir, "documents").select("doc_id", "text")
    lexicon = learn_from_tables(docs, tables.read(spark, tables_dir, "labels"))
    return score(docs, lexicon).select(
        "doc_id",
        (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
