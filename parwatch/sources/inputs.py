"""Batch and streaming readers for input tables and landing files, with explicit schemas."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from parwatch import schemas
from parwatch.config import BATCH_BYTES_SETTING
from parwatch.sources import files, landing, scratch

# By default, a file stream ignores files over a week older than the latest one, which could skip a copied backlog.
_MAX_FILE_AGE = "36500d"
_LATER_SPLIT_ID_OFFSET = 2**62
_MIN_SPLIT_BYTES = 4 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table stored at ``<data_dir>/<name>.parquet``."""
    path = get_table_path(data_dir, name)
    schema = schemas.INPUT_TABLE_SCHEMAS[name]
    df = read_files(spark, path, schema)
    # Raw lines compress well and are expensive to parse, so repartition tables that have few input splits.
    parallelism = spark.sparkContext.defaultParallelism
    needs_repartition = (
        schema == schemas.LINES_SCHEMA
        and files.size(spark, path) < parallelism * _MIN_SPLIT_BYTES
    )
    return df.repartition(parallelism, "line_id") if needs_repartition else df


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables and return them in the order requested."""
    return [read_table(spark, data_dir, name) for name in names]


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_files(
    spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Read Parquet, ORC, JSON Lines or CSV with a header, failing on any record that violates the schema.

    For raw poller output, use ``sources.landing``, which flags malformed lines instead of failing.
    """
    return _configure_strict_reader(spark.read, schema, file_format).load(path)


def stream_files(
    spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Stream files recursively from a directory, parsing them as in ``read_files``."""
    return _configure_strict_reader(
        _create_stream_reader(spark), schema, file_format
    ).load(path)


def stream_responses(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Stream oracle responses. Malformed JSON lines are dropped, since a failure would recur on every restart."""
    if file_format == "json":
        return landing.select_valid_responses(
            landing.parse_response_lines(stream_lines(spark, path))
        )
    return stream_files(spark, path, schemas.RESPONSES_SCHEMA, file_format)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files recursively and add a unique ``line_id``. Within a file, the first line has the lowest ID."""
    text_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    line_id = F.monotonically_increasing_id() + F.expr(
        f"if(_metadata.file_block_start > 0, {_LATER_SPLIT_ID_OFFSET}, 0)"
    )
    return scratch.materialize(
        text_df.select(line_id.alias("line_id"), *_line_columns()), "lines"
    )


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream text lines recursively from a directory, along with their source file names."""
    return (
        _create_stream_reader(spark)
        .text(path, lineSep="\n", recursiveFileLookup=True)
        .select(*_line_columns())
    )


def _create_stream_reader(spark: SparkSession) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, None)
    return reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader


def _configure_strict_reader(
    reader: DataFrameReader | DataStreamReader, schema: str, file_format: str
):
    csv_options = (
        {"header": True, "multiLine": True, "escape": '"', "enforceSchema": False}
        if file_format == "csv"
        else {}
    )
    return (
        reader.format(file_format)
        .schema(schema)
        .options(mode="FAILFAST", recursiveFileLookup=True, **csv_options)
    )


def _line_columns() -> tuple:
    return F.col("_metadata.file_path").alias("file_name"), F.col("value").alias(
        "raw_line"
    )
