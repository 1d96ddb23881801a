"""Column expressions for text, and helpers that prevent name collisions between input and intermediate columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII whitespace: the space character and the control characters from tab to carriage return.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_URL_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def text_or_empty(text: Column | str) -> Column:
    """Cast to string and replace null with an empty string."""
    return F.coalesce(as_column(text).cast("string"), F.lit(""))


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of whitespace with a single space."""
    return F.regexp_replace(text_or_empty(text), f"{WHITESPACE_PATTERN}+", " ")


def word_count(text: Column | str) -> Column:
    """Count whitespace-delimited words."""
    return F.regexp_count(text_or_empty(text), F.lit(WORD_PATTERN)).cast("long")


def extract_host(url: Column | str) -> Column:
    """Return a URL's lowercase host without user info or port, or null if absent. The rest may be malformed."""
    return F.nullif(
        F.lower(F.regexp_extract(text_or_empty(url), _URL_HOST_PATTERN, 1)), F.lit("")
    )


def pack_rows(df: DataFrame, **working_columns: Column | str) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add the working columns, avoiding name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(as_column(value).alias(name) for name, value in working_columns.items()),
    )


def unpack_rows(df: DataFrame, *result_columns: str) -> DataFrame:
    """Reverse ``pack_rows`` and append ``result_columns``, replacing any input columns with the same names."""
    replaced = {name.lower() for name in result_columns}
    passthrough_columns = [
        name for name in df.schema["row"].dataType.names if name.lower() not in replaced
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_columns),
        *result_columns,
    )
