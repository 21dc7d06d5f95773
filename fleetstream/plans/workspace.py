"""Where jobs keep what they write: landed tables, checkpoints, published messages.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``, read from the
session, so that every executor sees the same files and a lost executor loses nothing. Each run
gets a folder of its own, and nothing is ever removed by the library.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from fleetstream.sources.feeds import join_path


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster the folder must be named (``spark.checkpoint.dir``); without it this raises.
    A local session (``local[...]`` master, one machine) without one gets a new temporary folder.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir() or context.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root
    if context.master.startswith("local"):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="fleetstream-"))
        return context.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set: name a shared folder (HDFS, object store) that "
        "every executor can reach, e.g. --conf spark.checkpoint.dir=hdfs:///fleetstream")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return join_path(shared_root(spark), "fleetstream", f"{job}-{uuid.uuid4().hex[:12]}")
