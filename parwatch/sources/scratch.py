"""Scratch storage in the cluster's shared checkpoint directory.

Intermediate results are written as Parquet to truncate lineage and survive executor loss. Each one gets
a new, uniquely named directory, and only those directories are ever deleted.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from parwatch.schemas import PARQUET_OPTIONS
from parwatch.sources import files


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory that is deleted when the application exits."""
    path = generate_unique_path(spark, label)
    fs, hadoop_path = files.get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back. The files are deleted when the application exits."""
    return _store(rows, create_scratch_dir(rows.sparkSession, label), rows.sparkSession)


@contextmanager
def staged(
    rows: DataFrame, label: str, spark: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Materialize a DataFrame, read it back in the ``spark`` session and delete the files when the context exits."""
    spark = spark or rows.sparkSession
    path = generate_unique_path(spark, label)
    try:
        yield _store(rows, path, spark)
    finally:
        fs, hadoop_path = files.get_filesystem_and_path(spark, path)
        fs.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _store(rows: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    rows.write.options(**PARQUET_OPTIONS).mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def generate_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory. It is not cleaned up automatically."""
    return (
        f"{get_checkpoint_root(spark).rstrip('/')}/parwatch-{label}-{uuid.uuid4().hex}"
    )


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to the temp directory in local mode only."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach"
    )
