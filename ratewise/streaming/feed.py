"""The ratings feed as a stream, and helpers for idempotent per-batch output.

Every job writes each micro-batch's output into its own ``batch_id=<n>`` folder with
overwrite.  A batch that is replayed after a failure (its commit was not recorded in
the checkpoint) therefore replaces its own partial output instead of adding rows
twice; readers combine the batch folders.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.sources.tables import RATINGS_FEED_SCHEMA, RATINGS_TABLE, declared

# Files of one micro-batch, so that a long backlog is worked off in bounded steps.
MAX_FILES = 1_000


def ratings_stream(
    spark: SparkSession,
    source_dir: str,
    file_pattern: str = f"{RATINGS_TABLE}*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Tables of ``source_dir`` matching ``file_pattern`` as a stream with the feed schema.

    A table may be one file or a folder of part files.  Files are taken in arrival order;
    ``max_files_per_trigger`` (default :data:`MAX_FILES`) bounds a micro-batch.
    """
    path = f"{source_dir.rstrip('/')}/{file_pattern}"
    try:
        stored = spark.read.parquet(path).schema
    except AnalysisException:  # no file has arrived yet
        stored = RATINGS_FEED_SCHEMA
    reader = spark.readStream.schema(stored).option("maxFilesPerTrigger", max_files_per_trigger or MAX_FILES)
    return declared(reader.parquet(path), RATINGS_FEED_SCHEMA)


def batch_path(out: str, batch_id: int) -> str:
    return f"{out}/batch_id={batch_id}"


def write_batch(df: DataFrame, out: str, batch_id: int, partition: list[str] | None = None) -> None:
    """Write one micro-batch's rows to ``out/batch_id=<n>``, replacing an earlier attempt."""
    writer = df.write.mode("overwrite")
    if partition:
        writer = writer.partitionBy(*partition)
    writer.parquet(batch_path(out, batch_id))


def batch_ids(spark: SparkSession, out: str) -> list[int]:
    """Batch ids with an output folder under ``out`` (a listing, no data is read)."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(out)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_id="):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def latest_per_key(changes: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The newest row per key of a change log with a ``batch_id`` column."""
    newest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    return changes.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def _committed(spark: SparkSession, folder: str) -> bool:
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return bool(path.getFileSystem(sc._jsc.hadoopConfiguration()).exists(path))


def current_by_key(
    spark: SparkSession, out: str, keys: list[str], values: list[str], upto: int | None = None
) -> DataFrame | None:
    """Newest row per key of a change log with snapshots, or None when nothing is written.

    Reads the newest complete snapshot under ``out/base`` and the change batches after it
    (up to batch ``upto`` when given).  Values must only grow, as running counts do.
    """
    bases = [
        b for b in batch_ids(spark, f"{out}/base")
        if (upto is None or b < upto) and _committed(spark, f"{out}/base/batch_id={b}")
    ]
    start = bases[-1] if bases else -1
    changes = [c for c in batch_ids(spark, f"{out}/changes") if c > start and (upto is None or c <= upto)]
    parts = []
    if bases:
        parts.append(spark.read.parquet(f"{out}/base/batch_id={start}").select(*keys, *values, "batch_id"))
    if changes:
        paths = [f"{out}/changes/batch_id={c}" for c in changes]
        parts.append(spark.read.option("basePath", f"{out}/changes").parquet(*paths).select(*keys, *values, "batch_id"))
    if not parts:
        return None
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return latest_per_key(rows, keys, values)


def write_changes(
    df: DataFrame, out: str, batch_id: int, keys: list[str], values: list[str], snapshot_every: int = 50
) -> None:
    """Write a batch's changed keys, and every ``snapshot_every`` batches a snapshot.

    The snapshot holds the newest row of every key so far, so later reads combine it
    with the batches after it instead of the whole log.
    """
    spark = df.sparkSession
    write_batch(df, f"{out}/changes", batch_id)
    if snapshot_every and (batch_id + 1) % snapshot_every == 0:
        snap = current_by_key(spark, out, keys, values, upto=batch_id)
        snap.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{out}/base/batch_id={batch_id}"
        )
