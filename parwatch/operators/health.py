"""Peg health: each reading's deviation from the peg and its status band."""

from pyspark.sql import DataFrame

from parwatch.functions.bands import DOLLAR_BANDS, PegBands


def health_columns(bands: PegBands = DOLLAR_BANDS) -> list[str]:
    """Return the peg health select expressions, shared by the catalog view and the DataFrame API."""
    return [
        "timestamp",
        "token",
        "price",
        f"{bands.deviation_sql} AS deviation_from_peg",
        f"abs({bands.deviation_sql}) AS abs_deviation_from_peg",
        f"{bands.relative_deviation_sql} * 100 AS deviation_from_peg_pct",
        f"{bands.status_sql()} AS peg_status",
        "loaded_at",
    ]


def peg_health(prices: DataFrame, bands: PegBands = DOLLAR_BANDS) -> DataFrame:
    """Return one health row per batch or streaming price row. The stored deviation is not trusted and is recomputed."""
    return prices.selectExpr(*health_columns(bands))
