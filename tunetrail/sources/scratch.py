"""Scratch storage for intermediate results, kept in the shared checkpoint folder to survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tunetrail.sources import folders

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    configured_folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder
    if context.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_folder = tempfile.mkdtemp(prefix="tunetrail-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    context.setCheckpointDir(temp_folder)
    return context.getCheckpointDir()


def _create_folder(spark: SparkSession, parent: str, purpose: str) -> str:
    path = f"{parent}/{purpose}-{uuid.uuid4().hex}"
    file_system, hadoop_path = folders.locate(spark, path)
    file_system.mkdirs(hadoop_path)
    return path


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a shared folder that is deleted when the application exits."""
    path = _create_folder(spark, get_shared_folder(spark), purpose)
    file_system, hadoop_path = folders.locate(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return path


@contextmanager
def working_folder(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> Iterator[str]:
    """Yield a temporary folder, by default under the shared folder, and delete it when the block exits."""
    path = _create_folder(spark, parent or get_shared_folder(spark), purpose)
    try:
        yield path
    finally:
        file_system, hadoop_path = folders.locate(spark, path)
        file_system.delete(hadoop_path, True)


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet, by default in a new scratch folder, and read it back.

    Besides truncating the lineage, this enables column pruning downstream and gives the optimizer
    accurate size statistics, which Spark uses to decide whether to broadcast one side of a join.
    """
    spark = df.sparkSession
    path = f"{folder or create_scratch_folder(spark, 'rows')}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, metrics: Sequence[Column], folder: str
) -> tuple[DataFrame, dict[str, int]]:
    """Like :func:`materialize`, but also return the named aggregate ``metrics`` observed during the write."""
    observation = Observation()
    materialized = materialize(df.observe(observation, *metrics), folder)
    return materialized, observation.get
