"""Display formatting for numbers and statuses in reports."""

from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from parwatch.config import PEG_STATUSES, STATUS_COLOURS, ZSCORE_STATUSES


def format_fixed_point(
    number: Column, decimals: int, prefix: str = "", suffix: str = ""
) -> Column:
    """Format a double with a fixed number of decimal places, preserving nulls.

    JVM formatters round a double's shortest decimal representation rather than its exact value, which
    can change the last digit. The pandas UDF used instead only runs on display rows, at most one per token.
    """

    @F.pandas_udf("string")
    def format_udf(numbers: pd.Series) -> pd.Series:
        return numbers.map(
            lambda value: (
                None if pd.isna(value) else f"{prefix}{value:.{decimals}f}{suffix}"
            )
        )

    return format_udf(number)


def price_text(price: Column) -> Column:
    """Format a price, e.g. ``$0.999870``."""
    return format_fixed_point(price, 6, prefix="$")


def percent_text(percent: Column) -> Column:
    """Format a percentage, e.g. ``-0.0130%``."""
    return format_fixed_point(percent, 4, suffix="%")


def status_label(status: Column) -> Column:
    """Return the capitalized status, or ``Unknown`` if it is null or unrecognized."""
    labels = {name: name.capitalize() for name in PEG_STATUSES + ZSCORE_STATUSES}
    return lookup(status, labels, default="Unknown")


def status_class(status: Column) -> Column:
    """Return the CSS class for a peg or z-score status, or an empty string for any other value."""
    return lookup(
        status,
        {name: f"status-{name}" for name in PEG_STATUSES + ZSCORE_STATUSES},
        default="",
    )


def status_colour(status: Column) -> Column:
    """Return the chart colour for a z-score status."""
    return lookup(status, STATUS_COLOURS)


def lookup(
    key: Column, mapping: Mapping[str, str], default: str | None = None
) -> Column:
    """Look up a key in a small literal map, falling back to ``default``."""
    map_column = F.create_map(
        *(F.lit(text) for pair in mapping.items() for text in pair)
    )
    return F.coalesce(F.try_element_at(map_column, key), F.lit(default))
