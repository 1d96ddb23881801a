"""Write and read CSV snapshot exports, and parse legacy exports line by line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parwatch import schemas
from parwatch.config import MAX_TOKEN_LENGTH
from parwatch.functions.columns import with_pushdown_barrier
from parwatch.operators.skew import join_null_safe
from parwatch.sources.ordered import sort_globally

EXPORT_NAME = "oracle_prices.csv"

# RFC 4180, preserving leading and trailing whitespace in fields.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Matches a quoted or unquoted field and its trailing comma. Each match must start where the previous one ended.
_FIELD_PATTERN = r'\G(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+),'
_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def export_csv(snapshot_df: DataFrame, out_dir: str) -> str:
    """Overwrite the CSV export with a snapshot, globally sorted by symbol and timestamp, and return its path.

    The export is written to its own subdirectory, so other files in ``out_dir`` are unaffected.
    """
    path = f"{out_dir.rstrip('/')}/{EXPORT_NAME}"
    sorted_df = sort_globally(
        snapshot_df.select(*schemas.SNAPSHOT_COLUMNS), ["token_symbol", "timestamp"]
    )
    sorted_df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    return path


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot written by ``export_csv``."""
    df = (
        spark.read.schema(schemas.SNAPSHOT_SCHEMA)
        .options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(path)
    )
    # Symbols are never null, but the CSV reader parses empty strings as null.
    return df.fillna("", "token_symbol")


def parse_export_lines(lines_df: DataFrame) -> DataFrame:
    """Parse export data lines using each file's header, which is the line with the lowest ``line_id``.

    Adds the raw table's four reading columns and ``is_good`` to each non-empty data line. A valid line has
    the header's field count, a 64-bit timestamp, a symbol of valid length and a finite, positive price.
    """
    trimmed_df = lines_df.withColumn("_text", F.regexp_replace("raw_line", r"\r\z", ""))
    headers_df = trimmed_df.groupBy("file_name").agg(
        F.min("line_id").alias("_header_id"),
        _split_csv_line(F.lower(F.min_by("_text", "line_id"))).alias("_names"),
    )
    data_df = join_null_safe(trimmed_df, headers_df, ["file_name"], "left").filter(
        "line_id IS DISTINCT FROM _header_id AND _text <> ''"
    )
    timestamp, symbol, price, deviation = map(
        _get_field_by_name, schemas.SNAPSHOT_COLUMNS
    )
    typed_df = with_pushdown_barrier(
        with_pushdown_barrier(
            data_df, _split_csv_line(F.col("_text")).alias("_fields")
        ),
        F.when(timestamp.rlike(_INTEGER_PATTERN), timestamp.try_cast("bigint")).alias(
            "timestamp"
        ),
        symbol.alias("token"),
        _parse_finite_number(price).alias("price"),
        _parse_finite_number(deviation).alias("deviation_from_1"),
    )
    is_valid = (
        (F.size("_fields") == F.size("_names"))
        & F.col("timestamp").isNotNull()
        & F.length("token").between(1, MAX_TOKEN_LENGTH)
        & (F.col("price") > 0)
    )
    return typed_df.select(
        *lines_df.columns,
        *schemas.READING_COLUMNS,
        F.nvl(is_valid, F.lit(False)).alias("is_good"),
    )


def _split_csv_line(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed."""
    terminated_line = F.concat(line, F.lit(","))
    raw_fields = F.regexp_extract_all(terminated_line, F.lit(_FIELD_PATTERN), 0)

    def parse_field(field: Column) -> Column:
        unquoted = F.replace(
            F.substring(field, 2, F.length(field) - 3), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unquoted).otherwise(
            F.substring(field, 1, F.length(field) - 1)
        )

    return F.when(~line.contains('"'), F.split(line, ",")).when(
        F.array_join(raw_fields, "") == terminated_line,
        F.transform(raw_fields, parse_field),
    )


def _get_field_by_name(name: str) -> Column:
    return F.get("_fields", F.array_position("_names", name).cast("int") - 1)


def _parse_finite_number(text: Column) -> Column:
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)
