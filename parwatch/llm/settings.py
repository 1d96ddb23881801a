"""Spark session settings tuned for rows that contain whole documents. They do not affect results."""

from pyspark.sql import SparkSession

# Spark's default batch sizes assume short rows. With documents, each copy of a batch takes tens of megabytes, and every
# vectored read thread holds an off-heap buffer the size of a column chunk.
LONG_TEXT_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20),
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "parquet.hadoop.vectored.io.enabled": "false",
}


def apply_long_text_settings(spark: SparkSession) -> None:
    """Apply ``LONG_TEXT_SETTINGS`` without overriding values already set on the session."""
    for key, value in LONG_TEXT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
