"""Working directories under the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from reqwatch.session import is_local
from reqwatch.sources.files import HadoopFileSystem

_RUN_ID = f"run-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path accessible to all executors. It is deleted on application exit."""
    run_dir = f"{_get_shared_root(spark).rstrip('/')}/reqwatch/{_RUN_ID}"
    fs = HadoopFileSystem(spark, run_dir)
    fs.make_folder(run_dir)
    fs.remove_on_exit(run_dir)
    return f"{run_dir}/{prefix}-{uuid.uuid4().hex}"


def get_persistent_dir(spark: SparkSession, prefix: str, key: str) -> str:
    """Return the shared working directory path for ``key``. It is stable across runs and never deleted."""
    return f"{_get_shared_root(spark).rstrip('/')}/reqwatch/{prefix}-{uuid.uuid5(uuid.NAMESPACE_URL, key).hex}"


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reqwatch-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame, prefix: str, **options: str) -> DataFrame:
    """Write ``df`` to a temporary Parquet table and read it back. The table is deleted on application exit.

    Unlike a cache, the table survives executor loss and gives the planner accurate size statistics.
    ``options`` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_dir(spark, prefix)
    df.write.options(**options).parquet(scratch_dir)
    return spark.read.schema(df.schema).parquet(scratch_dir)
