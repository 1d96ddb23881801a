"""Row-level filter predicates."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from parwatch.config import MAX_TOKEN_LENGTH


def null_safe_isin(column: str, values: Collection) -> Column:
    """Check whether a column is in ``values``, which may include None. Unlike ``isin``, never returns null."""
    is_match = F.col(column).isNotNull() & F.col(column).isin(
        [value for value in values if value is not None]
    )
    return is_match | F.col(column).isNull() if None in values else is_match


def is_complete_reading() -> Column:
    """Check whether a price row has a non-null token, timestamp and price."""
    return F.expr("token IS NOT NULL AND timestamp IS NOT NULL AND price IS NOT NULL")


def is_symbol_too_long(symbol_column: str = "token_symbol") -> Column:
    """Check whether a symbol exceeds the raw table's length limit."""
    return F.length(symbol_column) > MAX_TOKEN_LENGTH
