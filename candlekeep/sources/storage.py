"""Where jobs keep state: a folder under the session's checkpoint directory.

Stateful jobs (the stream's state, a load's stage tables) cut lineage with
written tables in the shared folder the cluster names in
``spark.checkpoint.dir``. A folder is only chosen here when the session names
none, which is the case for local runs such as tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, setting a local one if unset."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="candlekeep-checkpoints-")
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a Parquet table under the session's
    checkpoint directory and read it back, for plans that use it from several
    branches. The lineage is cut: a lost executor re-reads the table instead
    of recomputing it, and later branches prune its columns."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/candlekeep/materialized/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def new_state_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a stateful job."""
    return f"{checkpoint_root(spark)}/candlekeep/{job}/{uuid.uuid4().hex}"
