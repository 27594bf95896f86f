"""Session-level helpers: where intermediate tables go, and how lineage is cut.

Multi-pass operators (the traversal, the prefix search, the loaders) cut
lineage with a reliable checkpoint in the shared folder that the cluster
names in ``spark.checkpoint.dir``.  A lost executor then costs a re-read of
that folder instead of a recomputation from the raw input.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tables with at most this many rows may be broadcast to every task.
BROADCAST_ROWS = 100_000


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    It comes from the SparkContext or from ``spark.checkpoint.dir``.  Only a
    session in local mode, where every task runs on one machine, gets a fresh
    temporary folder when none is set; on a cluster a missing setting is an
    error, because a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="rarefield-checkpoints-")
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def stable(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's tables, under the checkpoint folder."""
    base = checkpoint_dir(spark)
    return os.path.join(base, "rarefield-work", f"{name}-{uuid.uuid4().hex[:12]}")


def broadcast_if_small(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Mark a table for broadcast only when its row count is known to be small.

    ``rows`` is the count when the caller already has it; otherwise the table
    is counted.  A larger table is left to a shuffle join.
    """
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= BROADCAST_ROWS else df
