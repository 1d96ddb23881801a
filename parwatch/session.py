"""SparkSession builders with configuration tuned for these jobs. The settings do not affect results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Adaptive query execution (AQE) handles skewed join keys and sizes output files.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# RocksDB keeps streaming state off-heap, so the state can exceed executor memory.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Parallelize small inputs across all cores. Checksum files are disabled because Hadoop spawns a process for
# most local file operations.
LOCAL_SETTINGS = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def get_cluster_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session on the master passed to ``spark-submit``."""
    conf = SETTINGS | CLUSTER_SETTINGS | (settings or {})
    return SparkSession.builder.appName("parwatch").config(map=conf).getOrCreate()


def get_local_session(
    cores: int, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session in local mode."""
    conf = (
        SETTINGS
        | LOCAL_SETTINGS
        | {"spark.sql.shuffle.partitions": str(cores)}
        | (settings or {})
    )
    return (
        SparkSession.builder.appName("parwatch")
        .master(f"local[{cores}]")
        .config(map=conf)
        .getOrCreate()
    )


@contextmanager
def overridden(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
