"""Where jobs keep the tables they write, and the library's default parameters."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Defaults of the modelling job: minimum support per reader and per book, number of
# folds, seed of every keyed digest, share of rows used for training, sampled readers,
# recommendations per reader, title length in reports and RMSE histogram layout.
MIN_USER_SUPPORT = 5
MIN_ITEM_SUPPORT = 5
NUM_FOLDS = 5
SEED = 42
TRAIN_SHARE = 0.8
SAMPLE_USERS = 500
TOP_K = 10
TITLE_CHARS = 12
HIST_BINS = 20
HIST_WIDTH = 0.25

# Raised whenever stored results or streaming state change their meaning or layout.
RESULT_VERSION = 2

# Session settings read by the library, with their defaults: ALS reader and book block
# counts (fixed per deployment so that fits repeat; raise with the data size), and how
# many cross-validation fits run at once.
ALS_BLOCKS_CONF = "ratewise.als.blocks"
ALS_BLOCKS = 10
CV_PARALLELISM_CONF = "ratewise.cv.parallelism"
CV_PARALLELISM = 2


def _conf(spark: SparkSession, key: str) -> str | None:
    """A setting from the session (set at run time or at start-up), else None."""
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or spark.sparkContext.getConf().get(key, None) or None


def shared_root(spark: SparkSession) -> str:
    """Folder shared by all executors where jobs write tables and checkpoints.

    It is the session's ``spark.checkpoint.dir``.  When that is unset and Spark runs
    in local mode, a fresh folder under the system temp directory is taken and set as
    the checkpoint directory; on a cluster an unset directory is an error, because a
    machine-local folder would not be visible to other executors.
    """
    root = _conf(spark, "spark.checkpoint.dir")
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="ratewise-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a directory (see :func:`shared_root`)."""
    if spark.sparkContext.getCheckpointDir():
        return
    root = _conf(spark, "spark.checkpoint.dir") or shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)


def job_path(spark: SparkSession, *parts: str) -> str:
    """Path of a job's output under the shared root: ``<root>/ratewise/<parts...>``."""
    return "/".join([shared_root(spark), "ratewise", *parts])


def run_key(*values: object) -> str:
    """Short stable digest naming a job's output folder after its inputs, parameters and
    :data:`RESULT_VERSION`, so that no job goes on from what an older version computed."""
    text = "|".join(str(v) for v in (RESULT_VERSION, *values))
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it."""
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return bool(jpath.getFileSystem(sc._jsc.hadoopConfiguration()).exists(jpath))


def int_conf(spark: SparkSession, key: str, default: int) -> int:
    """An integer session setting of the library, or ``default`` when unset."""
    value = _conf(spark, key)
    return int(value) if value else default


def als_blocks(spark: SparkSession) -> int:
    """ALS block count for readers and for books (``ratewise.als.blocks``, default 10)."""
    return int_conf(spark, ALS_BLOCKS_CONF, ALS_BLOCKS)
