"""Session-level helpers: the shared work folder and table access."""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
# Layout version of the job state kept under the work folder; a new layout gets a new
# folder instead of misreading state written by an older release.
STATE_LAYOUT = "state-v3"


# Session setting that remembers the folder chosen for a local session without a checkpoint dir.
_LOCAL_ROOT_KEY = "spark.feedmart.localWorkDir"


def work_root(spark: SparkSession) -> str:
    """Shared folder for job state, staging output and lineage cuts.

    The folder is the cluster's ``spark.checkpoint.dir``. Only a local-mode session without
    that setting gets a fresh folder of its own, so that tests and laptops work unconfigured;
    on a cluster the setting is required, because a machine-local folder would not survive
    the loss of an executor.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if root:
        return root.rstrip("/")
    own = spark.conf.get(_LOCAL_ROOT_KEY, None)
    if own:
        return own
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a shared folder (HDFS, S3, ...): feedmart keeps "
            "job state and lineage cuts there."
        )
    own = tempfile.mkdtemp(prefix="feedmart-")
    spark.conf.set(_LOCAL_ROOT_KEY, own)
    spark.sparkContext.setCheckpointDir(own + "/rdd-checkpoints")
    return own


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write below :func:`work_root`."""
    root = work_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root + "/rdd-checkpoints")
    return root


def job_folder(spark: SparkSession, job: str, tables_dir: str) -> str:
    """A folder for one job over one set of input tables, stable across runs.

    Resumable jobs keep their progress here, so a rerun over the same tables continues
    where the previous run stopped instead of mixing state from other inputs.
    """
    digest = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{work_root(spark)}/feedmart/{STATE_LAYOUT}/{job}/{digest}"


# Spark's limit on the columns of a row that it filters while they are still in column form.
_WIDTH_KEY = "spark.sql.codegen.maxFields"


@contextmanager
def wide_filters(spark: SparkSession, width: int = 2000) -> Iterator[None]:
    """Within the block, rows of up to ``width`` columns are filtered before they are built.

    Otherwise Spark builds every row of a table with over 100 columns in use and only then
    drops those of other deliveries, which costs as much as reading the whole feed.
    """
    before = spark.conf.get(_WIDTH_KEY)
    spark.conf.set(_WIDTH_KEY, max(width, int(before)))
    try:
        yield
    finally:
        spark.conf.set(_WIDTH_KEY, before)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the feed's folder, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
