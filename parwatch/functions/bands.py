"""Peg deviation, and status classification for deviations and z-scores."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from parwatch.config import (
    HEALTHY_BAND,
    OUTLIER_ZSCORE,
    PEG,
    UNUSUAL_ZSCORE,
    WARNING_BAND,
)

# Prices are discrete, so z-scores often fall exactly on a threshold. Comparing them as if rounded to
# nine decimal places prevents floating-point error from pushing them over it.
ROUNDING_MARGIN = 0.5e-9


@dataclass(frozen=True)
class PegBands:
    """A peg and its status bands, as SQL expressions over a ``price`` column.

    Catalog views require SQL text, so the rules are defined once in SQL and reused by DataFrames.
    They use unrounded double arithmetic, so 1.001 is healthy while 0.999 is a warning.
    """

    peg: float = PEG
    healthy: float = HEALTHY_BAND
    warning: float = WARNING_BAND

    @property
    def deviation_sql(self) -> str:
        return f"(price - {float(self.peg)}D)"

    @property
    def relative_deviation_sql(self) -> str:
        return f"({self.deviation_sql} / {float(self.peg)}D)"

    def status_sql(self, relative_deviation: str | None = None) -> str:
        """Return SQL that classifies a relative deviation (default: that of ``price``). A null price is critical."""
        abs_deviation = f"abs({relative_deviation or self.relative_deviation_sql})"
        return (
            f"CASE WHEN {abs_deviation} <= {float(self.healthy)}D THEN 'healthy' "
            f"WHEN {abs_deviation} <= {float(self.warning)}D THEN 'warning' ELSE 'critical' END"
        )


DOLLAR_BANDS = PegBands()
DEVIATION_SQL = DOLLAR_BANDS.deviation_sql


def deviation() -> Column:
    """Return the signed deviation of ``price`` from one dollar."""
    return F.expr(DEVIATION_SQL)


def peg_status(deviation_column: str | None = None) -> Column:
    """Classify ``price``, or the given deviation column, as ``healthy``, ``warning`` or ``critical``."""
    return F.expr(DOLLAR_BANDS.status_sql(deviation_column))


def zscore_exceeds(zscore: Column, threshold: Column | float) -> Column:
    """Check whether the absolute z-score, rounded to nine decimal places, exceeds the threshold."""
    return F.abs(zscore) >= threshold + ROUNDING_MARGIN


def zscore_status(
    zscore: Column, unusual: float = UNUSUAL_ZSCORE, outlier: float = OUTLIER_ZSCORE
) -> Column:
    """Classify a z-score as ``outlier``, ``unusual`` or ``normal``. A null score is normal."""
    return (
        F.when(zscore_exceeds(zscore, outlier), "outlier")
        .when(zscore_exceeds(zscore, unusual), "unusual")
        .otherwise("normal")
    )
