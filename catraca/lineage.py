"""Cutting lineage: materialise a DataFrame that several later steps read.

A DataFrame referenced by several joins is otherwise recomputed for every reference. Writing it as
Parquet to the shared folder named by ``spark.checkpoint.dir`` survives the loss of executors, lets
later steps read only the columns they need, and gives Spark its real size, so small tables are
broadcast. The folders stay until whoever owns the checkpoint folder clears it, as Spark's own
checkpoints do.
"""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Where none is named, a session on one machine gets a temporary folder; on a cluster the job stops,
    since executors and driver share no local folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="catraca-")
        spark.conf.set("spark.checkpoint.dir", base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base


def scratch_path(spark: SparkSession) -> str:
    """A new path under the checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet to the checkpoint folder and read back."""
    path = scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
