"""Checkpoint the output of each pipeline stage so that an interrupted run can resume."""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqwatch.llm.plans import read_table
from reqwatch.sources.files import HadoopFileSystem

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_resumably(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> DataFrame:
    """Apply ``stages`` to the ``documents`` table in ``data_dir``, checkpointing each to ``output_dir/<name>``.

    Each checkpoint is committed with a single rename once fully written, and stages that already have one are skipped.
    Raises ``FileExistsError`` if ``output_dir`` contains unrelated data, was written from different input files or
    stages, or has a checkpoint whose predecessor is missing. Stages are identified by name only, so use a new
    directory after changing their parameters.
    """
    fs, output_dir = HadoopFileSystem(spark, output_dir), output_dir.rstrip("/")
    docs = read_table(spark, data_dir, "documents")
    stage_names = [name for name, _ in stages]
    _claim_output(fs, output_dir, _input_fingerprint(docs, stage_names))
    completed_stages = [
        name for name in stage_names if fs.exists(f"{output_dir}/{name}")
    ]
    if completed_stages != stage_names[: len(completed_stages)]:
        raise FileExistsError(
            f"{output_dir} holds {completed_stages[-1]}, but not all the stages before it"
        )

    for name, stage in stages:
        log.info(
            "%s: %s",
            name,
            "already finished" if name in completed_stages else "running",
        )
        if name not in completed_stages:
            _publish(stage(spark, docs, data_dir), fs, output_dir, name)
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def _input_fingerprint(docs: DataFrame, stage_names: Sequence[str]) -> str:
    """Hash the stage names and each input file's name, size and modification time. No data columns are read."""
    file_metadata = docs.select(
        "_metadata.file_name", "_metadata.file_size", "_metadata.file_modification_time"
    )
    (checksum,) = file_metadata.distinct().select(F.bit_xor(F.xxhash64("*"))).first()
    return hashlib.sha256(" ".join([str(checksum), *stage_names]).encode()).hexdigest()[
        :16
    ]


def _claim_output(fs: HadoopFileSystem, output_dir: str, fingerprint: str) -> None:
    marker_path = f"{output_dir}/origin-{fingerprint}"
    if fs.names(output_dir) and not fs.exists(marker_path):
        raise FileExistsError(
            f"{output_dir} holds something other than these stages' results for these documents"
        )
    fs.make_folder(marker_path)


def _publish(
    df: DataFrame, fs: HadoopFileSystem, output_dir: str, stage_name: str
) -> None:
    staging_dir = f"{output_dir}/_{stage_name}-{uuid.uuid4().hex}"
    fs.make_folder(staging_dir)
    fs.remove_on_exit(staging_dir)
    df.write.parquet(staging_dir, mode="append")
    fs.move(staging_dir, f"{output_dir}/{stage_name}")
