"""Turns raw documents into a training mix: five stages, each over all that the one before kept.

1. toxicity: toxic documents go.
2. language: documents without a recognisable language go.
3. near_duplicates: one document of each group of near copies stays.
4. decontamination: documents that hold a benchmark passage go.
5. mixture: sources are mixed to their target weights; the result tells how often to
   take each document.

A stage reads its documents from Parquet and its result is written before the next one
starts, so that a failed run can go on from the last stage that ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import decontamination, language, mixture, near_duplicates, tables, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below one half by a lexicon learned from the labelled ones."""
    lexicon = toxicity.learn_from_tables(docs, tables.read(spark, tables_dir, "labels"))
    return toxicity.score(docs, lexicon).where("toxicity < 0.5").select(*docs.columns)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language the model recognises."""
    model = language.fit(docs)
    return language.predict(docs, model).where("NOT lang_rejected").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    copies = tables.stored(near_duplicates.near_duplicates(docs).where("NOT kept").select("doc_id"), "copies")
    return docs.join(tables.sent_if_small(copies), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without an exact passage of the benchmark; ``near`` lists passages they hold in altered form."""
    items = tables.read(spark, tables_dir, "benchmark")
    found = decontamination.passage_matches(docs, items, slack=decontamination.SLACK)
    return found.where(F.size("phrases") == 0).drop("n_words", "phrases")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of the mix, with how often to take each of them."""
    return mixture.mix(docs).where("copies > 0")


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = tables.read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
