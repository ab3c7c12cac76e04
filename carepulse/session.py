"""Session helpers: shared working folders and size-checked broadcasts."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest model side, in bytes, that is ever shipped to every task whole.
BROADCAST_BYTE_LIMIT = 256 * 1024 * 1024


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Outputs that must survive executor loss (published days, page stores,
    streaming checkpoints) live below it.  Without the setting, a folder given
    to ``SparkContext.setCheckpointDir`` serves; on a local master with neither,
    a private temporary folder is made, as tests need.  On a cluster one of the
    two is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="carepulse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def existing(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` gives, or None if its path does not exist yet.  Other errors are raised."""
    try:
        return read()
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared root."""
    return f"{work_root(spark)}/carepulse/{job}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str, source: str, out: str | None = None) -> str:
    """Where ``job`` publishes: ``out``, else a folder below the shared root that is the
    same in every run over the tables in ``source``, so that a rerun replaces its output."""
    shared = work_root(spark)  # jobs also cut lineage there
    return out or f"{shared}/carepulse/{job}/{hashlib.sha256(source.encode()).hexdigest()[:16]}"


# Session setting that overrides the bound above.
BROADCAST_SETTING = "carepulse.broadcast.maxBytes"


def bounded_broadcast(df: DataFrame, row_bytes: int = 128, max_bytes: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when ``rows * row_bytes`` stays within ``max_bytes``
    (default: the session's ``carepulse.broadcast.maxBytes``, else 256 MB).

    ``row_bytes`` is the caller's width estimate of one row.  The count stops
    at the bound (``limit``), so checking a large table costs little.  Larger
    sides are returned unchanged and the optimizer plans a shuffle join (with
    AQE skew handling) instead.
    """
    if max_bytes is None:
        max_bytes = int(df.sparkSession.conf.get(BROADCAST_SETTING, str(BROADCAST_BYTE_LIMIT)))
    limit = max(0, max_bytes // max(1, row_bytes))
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def spread(df: DataFrame, key: str | None = None) -> DataFrame:
    """Spread rows over the cluster's cores when they come from fewer files than that.

    Text work is CPU-bound per row, and a small or unsplittable file arrives
    in one or two partitions.  Tables of many files are left as they are, so no
    shuffle is added at scale.  Only the plan's file list is read; nothing runs.
    With ``key`` the rows are hash-partitioned on it, so a later group by that key
    needs no further shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if not 0 < len(df.inputFiles()) < target:
        return df
    return df.repartition(target, key) if key else df.repartition(target)
