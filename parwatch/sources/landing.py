"""Parse oracle responses from JSON Lines landing files, assigning a status to every line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parwatch import schemas
from parwatch.functions.columns import with_pushdown_barrier

_BLANK_LINE_PATTERN = r"\A[ \t\r]*+\z"
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:[.,]\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)\z"
)
_SECONDS_POSITION = len("2024-03-01T13:05") + 1

# Parse fields as VARIANT first, because a typed JSON reader would coerce 8 to "8" and vice versa.
_VARIANT_FIELDS = ", ".join(f"{name}: VARIANT" for name in schemas.RESPONSE_COLUMNS)
_ENVELOPE_SCHEMA = f"line STRUCT<{_VARIANT_FIELDS}>, seal BIGINT"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_response_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each ``raw_line``, adding a ``status`` and, for ``ok`` lines, the five typed response fields.

    Other lines are ``blank``, ``corrupt`` (not exactly one complete JSON object) or ``invalid`` (a field
    type mismatch, a missing address, or no ISO 8601 timestamp with a time zone).
    """
    # The JSON parser stops after the first value, so append a checksum as a sentinel to detect trailing content.
    checksum = F.xxhash64("raw_line")
    envelope = F.concat(
        F.lit('{"line":'),
        "raw_line",
        F.lit(',"seal":'),
        checksum.cast("string"),
        F.lit("}"),
    )
    typed_df = with_pushdown_barrier(
        with_pushdown_barrier(
            lines_df,
            F.from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS).alias(
                "_json"
            ),
        ),
        _parse_iso_timestamp(
            _extract_typed_field("polled_at", "STRING", "string")
        ).alias("polled_at"),
        _extract_typed_field("feed_address", "STRING", "string").alias("feed_address"),
        _extract_typed_field("decimals", "BIGINT", "int").alias("decimals"),
        _extract_typed_field("result", "STRING", "string").alias("result"),
        _extract_typed_field("error", "STRING", "string").alias("error"),
    )
    has_required_fields = (
        F.col("polled_at").isNotNull() & F.col("feed_address").isNotNull()
    )
    status = (
        F.when(F.col("raw_line").rlike(_BLANK_LINE_PATTERN), "blank")
        .when(
            F.col("_json.line").isNull() | ~F.col("_json.seal").eqNullSafe(checksum),
            "corrupt",
        )
        .when(
            has_required_fields
            & _has_valid_type("decimals")
            & _has_valid_type("result")
            & _has_valid_type("error"),
            "ok",
        )
        .otherwise("invalid")
    )
    return with_pushdown_barrier(typed_df, status.alias("status")).select(
        *lines_df.columns,
        "status",
        *(
            F.when(F.col("status") == "ok", F.col(name)).alias(name)
            for name in schemas.RESPONSE_COLUMNS
        ),
    )


def select_valid_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the typed response columns of successfully parsed lines."""
    return parsed_df.filter(F.col("status") == "ok").select(*schemas.RESPONSE_COLUMNS)


def unreadable_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the file name, raw text and status of corrupt and invalid lines."""
    return parsed_df.filter(F.col("status").isin("corrupt", "invalid")).select(
        "file_name", "raw_line", "status"
    )


def _extract_typed_field(name: str, json_type: str, sql_type: str) -> Column:
    value = F.col(f"_json.line.{name}")
    return F.when(
        F.schema_of_variant(value) == json_type, F.try_variant_get(value, "$", sql_type)
    )


def _has_valid_type(name: str) -> Column:
    value = F.col(f"_json.line.{name}")
    return F.col(name).isNotNull() | value.isNull() | F.is_variant_null(value)


def _parse_iso_timestamp(text: Column) -> Column:
    has_seconds = F.substring(text, _SECONDS_POSITION, 1) == ":"
    normalized = F.when(has_seconds, F.replace(text, F.lit(","), F.lit("."))).otherwise(
        F.overlay(text, F.lit(":00"), _SECONDS_POSITION, 0)
    )
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), normalized.try_cast("timestamp"))
