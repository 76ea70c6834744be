"""A sparse matrix of documents and words, in shards of compressed rows.

Each shard holds the rows of a few megabytes of text and numbers its own words.  A word's
id for the whole corpus is its 64-bit hash, so shards agree on their columns without a
join; :func:`dictionary` lists the words.  Counts within a shard rest on the words
themselves, never on their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from ratewise.llm import texts

SHARD_BYTES = 4 << 20


def _list_of_all(values: pa.Array) -> pa.Array:
    """One list that holds all values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def local_rows(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Compressed rows of some texts: their words, row starts, word numbers and counts.

    Words are runs without space and the control characters tab to carriage return, and
    case counts.  A null text has an empty row.
    """
    split = pc.ascii_split_whitespace(pc.fill_null(column.cast(pa.large_string()), ""))
    words, row = split.flatten(), pc.list_parent_indices(split).to_numpy()
    filled = pc.greater(pc.binary_length(words), 0)
    coded = words.filter(filled).dictionary_encode()
    row, width = row[filled.to_numpy(zero_copy_only=False)], max(len(coded.dictionary), 1)
    cells, counts = np.unique(row * width + coded.indices.to_numpy(), return_counts=True)
    starts = np.searchsorted(cells, np.arange(len(column) + 1) * width)
    return coded.dictionary.cast(pa.string()), starts, cells % width, counts


def term_matrix(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The matrix of ``docs``, one row per shard.

    docs are the other columns of the shard's documents, words its distinct words and
    word_ids their ids.  Row i has the entries from row_starts[i] to row_starts[i + 1] of
    numbers (positions in words) and counts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.slices(batch, max_bytes=SHARD_BYTES):
                words, *rows = local_rows(part.column("text"))
                data, offsets = texts.text_bytes(words)
                ids = texts.span_hashes(data, offsets[:-1], offsets[1:])
                columns = [part.column("doc"), words, pa.array(ids.view(np.int64)), *(pa.array(r, pa.int32()) for r in rows)]
                yield pa.RecordBatch.from_arrays([_list_of_all(c) for c in columns], schema.names)

    given = docs.select(F.struct(*(c for c in docs.columns if c != text_column)).alias("doc"), F.col(text_column).alias("text"))
    entries = "words array<string>, word_ids array<bigint>, row_starts array<int>, numbers array<int>, counts array<int>"
    schema = StructType([StructField("docs", ArrayType(given.schema["doc"].dataType)), *StructType.fromDDL(entries).fields])
    return given.mapInArrow(run, schema)


def dictionary(matrix: DataFrame) -> DataFrame:
    """The distinct words of all shards with their ids: word, word_id."""
    return matrix.select(F.explode(F.arrays_zip("words", "word_ids")).alias("w")).select(
        F.col("w.words").alias("word"), F.col("w.word_ids").alias("word_id")
    ).distinct()


def row_totals(matrix: DataFrame) -> DataFrame:
    """Per document of a matrix: its columns, n_words (row sum) and n_distinct (entries of the row)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs, starts, counts in zip(*(batch.column(c) for c in ("docs", "row_starts", "counts"))):
                starts, before = starts.values.to_numpy(), np.append(0, np.cumsum(counts.values.to_numpy(), dtype=np.int64))
                yield pa.RecordBatch.from_arrays(
                    [docs.values, pa.array(np.diff(before[starts])), pa.array(np.diff(starts).astype(np.int64))],
                    ["doc", "n_words", "n_distinct"],
                )

    doc = StructField("doc", matrix.schema["docs"].dataType.elementType)
    schema = StructType([doc, *StructType.fromDDL("n_words bigint, n_distinct bigint").fields])
    return matrix.select("docs", "row_starts", "counts").mapInArrow(run, schema).select("doc.*", "n_words", "n_distinct")
