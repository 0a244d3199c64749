"""Persist intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from gramsieve.sources.hadoop import HadoopPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_staging_dir(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = context.getCheckpointDir() or ""
    # The session config may specify a different directory from the one the SparkContext was started with.
    if configured_dir and not current_dir.startswith(
        HadoopPath(spark, configured_dir).qualified().rstrip("/") + "/"
    ):
        context.setCheckpointDir(configured_dir)
    elif not current_dir:
        context.setCheckpointDir(_create_local_temp_dir(context.master))
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a new, unique path in the staging directory."""
    return f"{get_staging_dir(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint and return it with its lineage truncated."""
    get_staging_dir(df.sparkSession)
    return df.checkpoint()


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Like :func:`materialize`, but writes Parquet so that later plans get size statistics and column pruning."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _create_local_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return f"file:{tempfile.mkdtemp(prefix='gramsieve-')}"
