"""Intermediate tables that several steps of one operation read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetstream.plans.workspace import new_run_folder, shared_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the cluster's shared folder, and read from there.

    Later steps then neither compute it again nor depend on the executors that did.
    """
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once, its lineage cut by a reliable checkpoint in the shared folder."""
    shared_root(df.sparkSession)
    return df.checkpoint()
