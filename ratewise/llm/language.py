"""Language identification with averaged subword embeddings and a linear softmax.

A text is the average of the embeddings of its two- to four-byte subwords, which share
hashed rows of one table.  Embeddings and the softmax are trained together by stochastic
gradient descent on a bounded sample of labelled texts.  A temperature fitted on texts
set aside calibrates the scores.

A softmax is sure of itself even on languages it never saw, so rejection looks at how
familiar a text is: its subwords' average log share of the training texts that hold them,
each in the language where that is highest, so that texts in two known languages pass.
The level below which a text is rejected lies halfway between texts set aside as they are
and the same texts without what was learned of their own language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import tables, texts

UNKNOWN = "und"
# Labelled texts to learn from: about so many of each language, and so many in all at most.
PER_LANGUAGE = 1_000
MAX_LABELLED = 8_000
SUBWORDS = (2, 3, 4)
BUCKET_BITS = 16
DIMENSIONS = 8
# Distinct subwords of a labelled text that are learned from; longer texts give a random choice of theirs.
MAX_SUBWORDS = 4_096
EPOCHS = 6
RATE = 0.5
# Share of texts in known languages that rejection may lose, and share of others that it aims to find.
LOST_SHARE = 0.002
FOUND_SHARE = 0.99
# Subwords of usual familiarity that every text is given, since short texts vary by chance.
USUAL_SUBWORDS = 100

_LETTERS = np.where(np.arange(256) < 128, 0x20, np.arange(256)).astype(np.uint8)
_LETTERS[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTERS[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


@dataclass
class LanguageModel:
    """For each bucket its score (embedding times softmax weights) in each language, then its familiarity."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    usual: float = 0.0
    reject_below: float = -np.inf

    def familiarity(self, average: np.ndarray, subwords: np.ndarray) -> np.ndarray:
        """Average familiarity of texts of so many subwords, with the usual ones added."""
        return (average * subwords + self.usual * USUAL_SUBWORDS) / (subwords + USUAL_SUBWORDS)


# Language, buckets, their shares, and the number of subwords of a labelled text.
LabelledText = tuple[str, np.ndarray, np.ndarray, int]


def _subwords(column: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Buckets of all subwords by length, and where each text starts; texts are padded with two spaces."""
    pad, nothing = pa.scalar("  ", pa.large_string()), pa.scalar("", pa.large_string())
    padded = pc.binary_join_element_wise(pad, pc.fill_null(column.cast(pa.large_string()), ""), pad, nothing)
    data, offsets = texts.text_bytes(padded)
    data = _LETTERS[data].astype(np.uint32)
    buckets = []
    for n in SUBWORDS:
        keys = np.full(len(data) - n + 1, n, dtype=np.uint32)
        for i in range(n):
            keys *= np.uint32(0x01000193)
            keys ^= data[i:i + len(keys)]
        buckets.append((keys * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS))
    return buckets, offsets


def training_rows(labelled: DataFrame) -> list[LabelledText]:
    """Language, buckets, their shares and number of subwords of each labelled text (text, lang).

    Only these reach the driver, at most ``MAX_SUBWORDS`` of a text: 32 KB, however long it is.
    """

    def chosen(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(keys) <= MAX_SUBWORDS:
            return keys, counts
        some = np.sort(np.random.default_rng(len(keys)).choice(len(keys), MAX_SUBWORDS, replace=False))
        return keys[some], counts[some]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.slices(batch):
                buckets, offsets = _subwords(part.column("text"))
                each = [
                    chosen(*np.unique(np.concatenate([k[a:b - n + 1] for k, n in zip(buckets, SUBWORDS)]), return_counts=True))
                    for a, b in zip(offsets, offsets[1:])
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("lang"),
                        pa.array([k.astype(np.int32) for k, _ in each], pa.list_(pa.int32())),
                        pa.array([(n / n.sum()).astype(np.float32) for _, n in each], pa.list_(pa.float32())),
                        pa.array([int(n.sum()) for _, n in each], pa.int64()),
                    ],
                    ["lang", "buckets", "shares", "subwords"],
                )

    found = labelled.select("lang", "text").mapInArrow(run, "lang string, buckets array<int>, shares array<float>, subwords bigint")
    rows = found.toArrow()
    lists = [rows.column(c).combine_chunks() for c in ("buckets", "shares")]
    return [
        (lang.as_py(), lists[0][i].values.to_numpy(), lists[1][i].values.to_numpy(), n.as_py())
        for i, (lang, n) in enumerate(zip(rows.column("lang"), rows.column("subwords")))
    ]


def train(rows: list[LabelledText], seed: int = 0) -> LanguageModel:
    """Fit the model on rows of :func:`training_rows`; every fifth is set aside for calibration."""
    rows = sorted(rows, key=lambda r: (r[0], len(r[1]), r[1].tobytes()))
    languages = sorted({r[0] for r in rows})
    size = 1 << BUCKET_BITS
    if not languages:
        return LanguageModel([], np.zeros((size, 0), np.float32), np.zeros(0))
    random = np.random.default_rng(seed)
    order = random.permutation(len(rows))
    aside, learned = order[::5], np.setdiff1d(order, order[::5])
    embedding = random.normal(0, 0.1, (size, DIMENSIONS))
    softmax, bias = np.zeros((DIMENSIONS, len(languages))), np.zeros(len(languages))
    softmax += random.normal(0, 0.1, softmax.shape)
    place = {x: i for i, x in enumerate(languages)}
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for i in random.permutation(learned):
            lang, buckets, shares, _ = rows[i]
            hidden = shares @ embedding[buckets]
            p = np.exp((z := hidden @ softmax + bias) - z.max())
            p /= p.sum()
            p[place[lang]] -= 1
            step = rate * (softmax @ p)
            softmax -= rate * np.outer(hidden, p)
            bias -= 0.1 * rate * p
            # Shares are small, so rows of the table take a step scaled up by their number.
            embedding[buckets] -= np.outer(shares * min(len(buckets), 100), step)
    held = _log_shares([rows[i] for i in learned], languages)
    scores = np.hstack([embedding @ softmax, held.max(axis=1, keepdims=True)]).astype(np.float32)
    return _calibrated(LanguageModel(languages, scores, bias), held, [rows[i] for i in aside])


def _log_shares(rows: list[LabelledText], languages: list[str]) -> np.ndarray:
    """Log share of each language's texts that hold each bucket, counts raised by a half."""
    held, known = np.zeros((1 << BUCKET_BITS, len(languages))), np.zeros(len(languages))
    for lang, buckets, _, _ in rows:
        held[buckets, languages.index(lang)] += 1
        known[languages.index(lang)] += 1
    return np.log((held + 0.5) / (known + 1))


def _calibrated(model: LanguageModel, held: np.ndarray, rows: list[LabelledText]) -> LanguageModel:
    averages = np.array([shares @ model.scores[buckets] for _, buckets, shares, _ in rows])
    logits = averages[:, :-1] + model.bias
    truth = np.array([model.languages.index(lang) for lang, *_ in rows])

    def probabilities(temperature: float) -> np.ndarray:
        p = np.exp((logits - logits.max(axis=1, keepdims=True)) / temperature)
        return p / p.sum(axis=1, keepdims=True)

    each = np.arange(len(truth))
    model.temperature = min(
        np.geomspace(0.1, 10, 41), key=lambda t: -np.log(np.maximum(probabilities(t)[each, truth], 1e-12)).sum()
    )
    subwords = np.array([n for *_, n in rows])
    model.usual = float(averages[:, -1].mean())
    level = np.quantile(model.familiarity(averages[:, -1], subwords), LOST_SHARE)
    if len(model.languages) > 1:
        # Without its own language's column, a text stands for one in a language not learned.
        others = [np.delete(held, i, axis=1).max(axis=1) for i in range(len(model.languages))]
        foreign = np.array([shares @ others[i][buckets] for i, (_, buckets, shares, _) in zip(truth, rows)])
        level = min(level, (level + np.quantile(model.familiarity(foreign, subwords), FOUND_SHARE)) / 2)
    model.reject_below = float(level)
    return model


def fit(docs: DataFrame, id_column: str = "doc_id") -> LanguageModel:
    """Learn from ``docs`` (id, text, lang) with a known language.

    Rows are chosen by a hash of their id, about ``PER_LANGUAGE`` of each language and at
    most ``MAX_LABELLED`` in all; texts are read for those rows only.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select(id_column, "lang")
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "lang").limit(MAX_LABELLED)
    draw = F.pmod(F.xxhash64(id_column), F.lit(1_000_000)) / 1_000_000
    chosen = (
        known.join(F.broadcast(sizes), "lang").where(draw * F.col("n") < PER_LANGUAGE)
        .orderBy(F.xxhash64(id_column), id_column).limit(MAX_LABELLED).select(id_column).distinct()
    )
    labelled = docs.where(F.col("lang").isNotNull()).join(F.broadcast(chosen), id_column)
    return train(training_rows(labelled))


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred, lang_score (0 to 1) and lang_rejected, from the whole ``text`` alone.

    A text is rejected when it is less familiar than texts in the learned languages are;
    lang_pred still names the nearest one.  A null text and one without a letter get
    ``und``, score 0 and are rejected, as does every text when the model knows no
    language.  Columns of those names are replaced, all others pass through unchanged,
    repeated rows too.
    """
    names = ("lang_pred", "lang_score", "lang_rejected")
    kept = [c for c in docs.columns if c not in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.slices(batch):
                column = part.column("text")
                best, score, familiar = _best(column, model)
                letters = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
                letters = letters & bool(model.languages)
                languages = np.array([*model.languages, UNKNOWN], dtype=object)
                yield pa.RecordBatch.from_arrays(
                    [
                        *part.columns,
                        pa.array(languages[np.where(letters, best, len(model.languages))], pa.string()),
                        pa.array(np.where(letters, score, 0.0)),
                        pa.array(~letters | (familiar < model.reject_below)),
                    ],
                    [*kept, *names],
                )

    schema = tables.widened(docs.select(*kept), "lang_pred string, lang_score double, lang_rejected boolean")
    return docs.select(*kept).mapInArrow(run, schema)


def _best(column: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place of each text's likeliest language, its probability, and the text's familiarity."""
    if not model.languages:
        return np.zeros(len(column), int), np.zeros(len(column)), np.zeros(len(column))
    buckets, offsets = _subwords(column)
    total = np.zeros((len(column), model.scores.shape[1]))
    for keys, n in zip(buckets, SUBWORDS):
        # Sums from each text's first to its last subword; every other one lies between texts.
        bounds = np.column_stack([offsets[:-1], offsets[1:] - n + 1]).ravel()[:-1]
        total += np.add.reduceat(model.scores[keys], bounds, axis=0)[::2]
    sizes = sum(np.diff(offsets) - n + 1 for n in SUBWORDS)
    averages = total / sizes[:, None]
    logits = (averages[:, :-1] + model.bias) / model.temperature
    p = np.exp(logits - logits.max(axis=1, keepdims=True))
    return p.argmax(axis=1), p.max(axis=1) / p.sum(axis=1), model.familiarity(averages[:, -1], sizes)


def predict_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of all documents: doc_id, held_out (never learned from), lang_pred, score, rejected."""
    docs = tables.read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit(docs.where(~held_out))
    return predict(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
        F.col("lang_rejected").alias("rejected"),
    )
