"""Running means and variances that remain numerically stable with extreme prices.

A single price of 100 among changes of 1e-8 destroys the precision of a naive sum of squares, so the spread is
accumulated from non-negative increments instead (Chan, Golub and LeVeque, "Updating Formulae and a Pairwise
Algorithm for Computing Sample Variances", 1979).

The moments of a set of values are stored in four columns with a shared prefix, such as ``x``. ``x_weight`` is the
set's size. ``x_anchor`` is one of its values and ``x_shift`` is the mean's offset from it, so equal values cancel
exactly. ``x_spread`` is the sum of squared deviations from the mean (M2). An empty set has weight 0 and a null
shift and spread.
"""

from pyspark.sql import DataFrame

from parwatch.functions.columns import with_sql_columns


def running_moments(
    rows: DataFrame,
    name: str,
    window_spec: str,
    value_expr: str,
    weight: str,
    shift: str = "0D",
    spread: str = "0D",
) -> DataFrame:
    """Add the moment columns prefixed with ``name``, and the plain sum ``<name>_total``, over a running window.

    Each row is a weighted ``value_expr``, or a pre-aggregated set anchored at it, and must already have
    ``<name>_anchor``. Rows with a null value are ignored; the others must not tie in the window ordering.
    """
    offset = f"(({value_expr} - {name}_anchor) + {shift})"
    # Sum the preceding rows separately: subtracting a heavily weighted current row causes catastrophic cancellation.
    preceding_window = f"{window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    running_sums = with_sql_columns(
        rows,
        {
            f"{name}_weight": f"sum(nvl2({value_expr}, {weight}, 0)) OVER ({window_spec})",
            f"{name}_total": f"sum({weight} * ({value_expr} + {shift})) OVER ({window_spec})",
            f"{name}_offsets": f"sum({weight} * {offset}) OVER ({window_spec})",
            f"{name}_earlier_weight": f"sum(nvl2({value_expr}, {weight}, 0)) OVER ({preceding_window})",
            f"{name}_earlier_offsets": f"sum({weight} * {offset}) OVER ({preceding_window})",
        },
    )
    mean_offset = f"try_divide({name}_offsets, {name}_weight)"
    delta = f"{offset} - nvl(try_divide({name}_earlier_offsets, {name}_earlier_weight), {offset})"
    spread_increment = f"pow({delta}, 2) * nvl({name}_earlier_weight, 0) * try_divide({weight}, {name}_weight)"
    return with_sql_columns(
        running_sums,
        {
            f"{name}_shift": mean_offset,
            f"{name}_spread": f"sum({spread} + {spread_increment}) OVER ({window_spec})",
        },
    )


def merged_moments(left: str, right: str) -> dict[str, str]:
    """Build SQL expressions for the merged weight, anchor, shift and spread of two sets, given their column prefixes."""
    delta = f"(({right}anchor - {left}anchor) + ({right}shift - {left}shift))"
    right_fraction = f"try_divide({right}weight, {left}weight + {right}weight)"
    merged_spread = f"{left}spread + {right}spread + pow({delta}, 2) * {left}weight * {right_fraction}"
    return {
        "weight": f"{left}weight + {right}weight",
        "anchor": f"if({left}weight > 0, {left}anchor, {right}anchor)",
        "shift": f"coalesce({left}shift + {delta} * {right_fraction}, {left}shift, {right}shift)",
        "spread": f"coalesce({merged_spread}, {left}spread, {right}spread)",
    }


def merge_moments(rows: DataFrame, name: str, left: str, right: str) -> DataFrame:
    """Merge the ``left`` and ``right`` moments into columns prefixed with ``name``."""
    return with_sql_columns(
        rows,
        {
            f"{name}_{field}": sql
            for field, sql in merged_moments(f"{left}_", f"{right}_").items()
        },
    )
