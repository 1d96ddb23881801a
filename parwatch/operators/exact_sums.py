"""Means and variances computed from exact integer sums.

``price - 1`` is always an integer multiple of 2^-53. In that fixed-point unit, deviations and their squares are wide
integers, whose digits Spark can sum, merge and subtract in any order without rounding error. Equal values therefore
have a spread (sum of squared deviations) of exactly 0, and a change of 1e-8 is not lost next to a price of 100.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parwatch.functions import wide
from parwatch.functions.columns import with_pushdown_barrier, with_sql_columns

_UNIT_BITS = 53
_UNIT = f"{2.0**-_UNIT_BITS}D"
_VALUE_DIGIT_COLUMNS = wide.names("_value", 2)
_SQUARE_DIGIT_COLUMNS = wide.names("_square", 4)
_HALF_BITS = wide.DIGIT_BITS // 2
_HALF_MASK = 2**_HALF_BITS - 1

# Exclusive upper bounds for a value to fit in two digits and for a count to fit in one.
VALUE_LIMIT = 2 ** (len(_VALUE_DIGIT_COLUMNS) * wide.DIGIT_BITS - _UNIT_BITS)
COUNT_LIMIT = 2**wide.DIGIT_BITS


def with_digits(df: DataFrame, value_expr: str) -> DataFrame:
    """Add the wide-integer digit columns of a value and its square. Nulls are treated as 0."""
    with_value_digits = with_sql_columns(
        df, wide.digits_to_columns("_value", _split_into_digits(value_expr))
    )
    return with_sql_columns(
        with_value_digits,
        wide.digits_to_columns(
            "_square", wide.propagate_carries(wide.squared(_VALUE_DIGIT_COLUMNS))
        ),
    )


def sum_aggregate_exprs(prefix: str, large: bool = False) -> dict[str, str]:
    """Build the count and digit-sum aggregates, named with ``prefix``, for price rows from ``with_digits``.

    The group must have fewer than ``COUNT_LIMIT`` values. With ``large``, each digit is summed in two halves, which
    raises the limit to over a hundred trillion.
    """
    count_exprs = {f"{prefix}_rows": "count(*)", f"{prefix}_count": "count(price)"}
    templates = (
        {"_low": f"{{}} & {_HALF_MASK}", "_high": f"shiftright({{}}, {_HALF_BITS})"}
        if large
        else {"": "{}"}
    )
    digit_suffix_pairs = itertools.product(
        _VALUE_DIGIT_COLUMNS + _SQUARE_DIGIT_COLUMNS, templates
    )
    return count_exprs | {
        f"{prefix}{digit}{suffix}": f"sum({templates[suffix].format(digit)})"
        for digit, suffix in digit_suffix_pairs
    }


def row_term_exprs() -> dict[str, str]:
    """Return one ``with_digits`` row's contribution to each of ``sum_aggregate_exprs`` (no prefix, not ``large``)."""
    return {"_rows": "1L", "_count": "bigint(price IS NOT NULL)"} | {
        digit: digit for digit in _VALUE_DIGIT_COLUMNS + _SQUARE_DIGIT_COLUMNS
    }


def with_statistics(
    sums: DataFrame, prefix: str, value_expr: str, large: bool = False
) -> DataFrame:
    """Add a group's ``mean`` and ``spread``, and a value's ``offset`` from that mean, from its ``sum_aggregate_exprs``.

    For a group of n values, each statistic multiplied by n is an integer, so only the final division rounds and
    the result is bit-identical with or without ``large``.
    """
    return with_offset(with_moments(sums, prefix, large), prefix, value_expr, large)


def with_moments(sums: DataFrame, prefix: str, large: bool = False) -> DataFrame:
    """Add the group's mean and spread. This first stage of ``with_statistics`` is independent of the compared value."""
    value_sums, square_sums = (
        [f"{prefix}{digit}" for digit in digits]
        for digits in (_VALUE_DIGIT_COLUMNS, _SQUARE_DIGIT_COLUMNS)
    )
    if large:
        combined = [
            wide.digits_to_columns(f"{sum_cols[0]}_whole", _combine_half_sums(sum_cols))
            for sum_cols in (value_sums, square_sums)
        ]
        sums, value_sums, square_sums = with_sql_columns(
            sums, combined[0] | combined[1]
        ), *map(list, combined)
    total = wide.propagate_carries(value_sums)
    scaled_spread = _subtract_digits(
        wide.multiply(
            _count_digits(prefix, large), wide.propagate_carries(square_sums)
        ),
        wide.squared(total),
    )
    moment_exprs = {
        f"_{prefix}_mean": _divide_by_count(value_sums, prefix),
        f"_{prefix}_spread": f"{_divide_by_count(scaled_spread, prefix)} * {_UNIT}",
    }
    return with_sql_columns(sums, moment_exprs)


def with_offset(
    moments: DataFrame, prefix: str, value_expr: str, large: bool = False
) -> DataFrame:
    """Add a value's offset from the mean to the output of ``with_moments``, completing ``with_statistics``."""
    value_sums = (
        wide.names(
            f"{prefix}{_VALUE_DIGIT_COLUMNS[0]}_whole", len(_VALUE_DIGIT_COLUMNS) + 1
        )
        if large
        else [prefix + digit for digit in _VALUE_DIGIT_COLUMNS]
    )
    scaled_offset = _subtract_digits(
        wide.multiply(_count_digits(prefix, large), _split_into_digits(value_expr)),
        value_sums,
    )
    # Keep the arithmetic in projections, which compute each carry once. Inside ``with_pushdown_barrier`` it would be
    # inlined at every reference, generating a method too large for the JVM to compile.
    return with_pushdown_barrier(
        with_sql_columns(
            moments, {f"_{prefix}_offset": _divide_by_count(scaled_offset, prefix)}
        ),
        F.expr(f"_{prefix}_mean AS {prefix}_mean"),
        F.expr(f"nvl2({value_expr}, _{prefix}_offset, NULL) AS {prefix}_offset"),
        F.expr(f"_{prefix}_spread AS {prefix}_spread"),
    )


def _count_digits(prefix: str, large: bool) -> list[str]:
    return wide.propagate_carries([f"{prefix}_count"]) if large else [f"{prefix}_count"]


def _divide_by_count(digits: list[str], prefix: str) -> str:
    return f"try_divide({wide.as_double(digits)}, {prefix}_count) * {_UNIT}"


def _combine_half_sums(digits: list[str]) -> list[str]:
    """Combine low and high half-digit sums into full-digit sums. The result has one extra digit."""
    partial_sums = [
        f"{digit}_low + shiftleft({digit}_high & {_HALF_MASK}, {_HALF_BITS})"
        for digit in digits
    ]
    carries = [f"shiftright({digit}_high, {_HALF_BITS})" for digit in digits]
    return [
        f"{partial_sum} + {carry}"
        for partial_sum, carry in zip(
            [*partial_sums, "0"], ["0", *carries], strict=True
        )
    ]


def _subtract_digits(left: list[str], right: list[str]) -> list[str]:
    return [
        f"{left_digit} - {right_digit}"
        for left_digit, right_digit in zip(left, right, strict=True)
    ]


def _split_into_digits(value_expr: str) -> list[str]:
    return wide.propagate_carries(
        [f"bigint(coalesce({value_expr}, 0D) * {2**_UNIT_BITS}D)"]
    )
