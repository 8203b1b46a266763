"""Session-level settings shared by the jobs.

Jobs that write tables need a folder every executor can reach.  They take it
from the session's ``spark.checkpoint.dir`` (the cluster's shared checkpoint
folder), never from a machine-local temporary directory.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# A side of a join is broadcast only after counting it below this many rows.
BROADCAST_ROW_LIMIT = 2_000_000

# Distinct values gathered to the driver to build an IN-list filter; larger
# sets fall back to a join.
IN_LIST_LIMIT = 10_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder named by the session."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:
            folder = None
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return folder.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/stowage/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def passing_work_dir(spark: SparkSession, name: str) -> Iterator[str]:
    """A fresh folder for one block of work; it stays only if the block fails."""
    path = new_work_dir(spark, name)
    yield path
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
