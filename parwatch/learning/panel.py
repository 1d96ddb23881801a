"""A materialized table of per-token hourly series that tasks process as small dense matrices."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parwatch.operators.series import close_series
from parwatch.sources import scratch

MIN_PROFILE_CLOSES = 48

# Target number of cells per block matrix. A longer history means fewer tokens per block.
BLOCK_CELLS = 2**19


@dataclass(frozen=True)
class Block:
    """A batch of panel rows. ``matrix`` has a row per token and a column per hour, with 0 where not ``observed``."""

    rows: pa.Table
    matrix: np.ndarray
    observed: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, hours: np.ndarray) -> "Block":
        """Build a dense block aligned to ``hours``, which must include every hour in ``rows``."""
        lengths = pc.list_value_length(rows["hours"]).to_numpy()
        indices = np.repeat(np.arange(len(rows)), lengths), hours.searchsorted(
            pc.list_flatten(rows["hours"]).to_numpy()
        )
        matrix = np.zeros((len(rows), len(hours)))
        observed = np.zeros(matrix.shape, dtype=bool)
        matrix[indices] = pc.list_flatten(rows["values"]).to_numpy()
        observed[indices] = True
        return cls(rows, matrix, observed)

    def column(self, name: str) -> np.ndarray:
        """Return a column as a NumPy array with one value per token."""
        return self.rows[name].to_numpy()


@dataclass(frozen=True)
class Panel:
    """A table of ``token``, ``hours`` and ``values``, with its distinct hours and token count.

    Only the distinct hours are collected to the driver, and their number is bounded by the date range.
    """

    table: DataFrame
    hours: np.ndarray
    tokens: int

    @classmethod
    def of(cls, token_series: DataFrame) -> "Panel":
        """Build a panel, materializing the series so that later passes do not recompute them from the prices."""
        table = scratch.materialize(
            token_series.select("token", "hours", "values"), "panel"
        )
        exploded = table.select(F.posexplode("hours").alias("index", "hour"))
        hours, num_tokens = exploded.agg(
            F.collect_set("hour"), F.count_if(F.col("index") == 0)
        ).first()
        return cls(table, np.array(sorted(hours), dtype=np.int64), num_tokens)

    @property
    def block_tokens(self) -> int:
        """The maximum number of tokens per block."""
        return max(1, BLOCK_CELLS // max(1, len(self.hours)))

    def map_blocks(self, func: Callable[[Block], Mapping], schema: str) -> DataFrame:
        """Apply ``func`` to each block. It must return a mapping of column names to values."""
        hours = self.hours
        return map_row_batches(
            self.table,
            lambda rows: func(Block.of(rows, hours)),
            schema,
            self.block_tokens,
        )

    def sum_blocks(self, func: Callable[[Block], np.ndarray]) -> np.ndarray:
        """Sum the fixed-size arrays from ``func`` over all blocks into a flat array, pre-aggregating per partition."""
        hours, batch_size = self.hours, self.block_tokens

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partial_sum = np.ravel(
                sum(
                    (
                        func(Block.of(rows, hours))
                        for rows in _runs(batches, batch_size)
                    ),
                    0.0,
                )
            )
            yield pa.record_batch(
                {"cell": np.arange(len(partial_sum)), "part": partial_sum}
            )

        partial_sums = self.table.mapInArrow(sum_partition, "cell BIGINT, part DOUBLE")
        return (
            partial_sums.groupBy("cell")
            .agg(F.sum("part").alias("total"))
            .toArrow()
            .sort_by("cell")["total"]
            .to_numpy()
        )

    def sample(self, count: int) -> Block:
        """Return a deterministic pseudo-random sample of at most ``count`` tokens."""
        return Block.of(
            self.table.orderBy(F.xxhash64("token")).limit(count).toArrow(), self.hours
        )


def build_profiles(prices: DataFrame) -> Panel:
    """Build each token's profile: its hourly closes, mean-centred and L2-normalized.

    The dot product of two profiles is their cosine similarity. Tokens with too few or constant closes are excluded.
    """
    has_profile = (F.size("values") >= MIN_PROFILE_CLOSES) & (
        F.array_min("values") < F.array_max("values")
    )
    normalized = F.expr("transform(values, value -> (value - mean) / sqrt(spread))")
    return Panel.of(
        close_series(prices).where(has_profile).withColumn("values", normalized)
    )


def map_row_batches(
    df: DataFrame, func: Callable[[pa.Table], Mapping], schema: str, batch_size: int
) -> DataFrame:
    """Apply ``func``, which returns columns by name, to each partition in batches of ``batch_size`` consecutive rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _runs(batches, batch_size):
            yield from pa.table(dict(func(rows)), schema=arrow_schema).to_batches()

    return df.mapInArrow(map_partition, schema)


def _runs(batches: Iterator[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        batch_table = pa.Table.from_batches([batch])
        buffer = (
            batch_table if buffer is None else pa.concat_tables([buffer, batch_table])
        )
        while len(buffer) >= batch_size:
            yield buffer.slice(0, batch_size)
            buffer = buffer.slice(batch_size)
    if buffer is not None and len(buffer):
        yield buffer
