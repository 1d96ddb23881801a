"""Helpers for adding columns to a DataFrame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_sql_columns(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add columns from a mapping of names to SQL expressions."""
    return df.selectExpr(
        "*", *(f"{expression} AS {name}" for name, expression in columns.items())
    )


def with_pushdown_barrier(df: DataFrame, *columns: Column) -> DataFrame:
    """Add expensive named columns and block predicate pushdown of downstream filters on them.

    Spark pushes a filter below a projection by inlining the column's expression at every reference. It
    cannot do this through a generator, so each column is evaluated exactly once.
    """
    return df.select("*", F.inline(F.array(F.struct(*columns))))
