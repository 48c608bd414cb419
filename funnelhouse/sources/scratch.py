"""Checkpoint and stage intermediate results on storage shared by all executors.

Everything is written under the cluster's ``spark.checkpoint.dir``, so it survives executor loss.
This module never cleans up; set a retention policy on that directory.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.sources.files import join_path

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it on the SparkContext if needed.

    If none is configured, local sessions fall back to a temporary directory and others raise.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="funnelhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path for one run's output."""
    return join_path(get_checkpoint_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame that several steps read, truncating its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, prefix: str) -> DataFrame:
    """Write the DataFrame to a new Parquet staging table and read it back.

    Unlike :func:`materialize`, the result is compressed, has size statistics and supports pruning.
    """
    staging_dir = new_scratch_dir(df.sparkSession, prefix)
    df.write.parquet(staging_dir, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(staging_dir)
