"""Builders for small test inputs. All addresses and responses are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parwatch import schemas
from parwatch.config import HOUR

# 2024-03-01 00:00:00 UTC.
T0 = 1_709_251_200

# Rows for ``prices`` with a null token, timestamp or price.
INCOMPLETE_READINGS = [(None, T0, 1.5), ("UNTIMED", None, 0.5), ("UNPRICED", T0, None)]


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), StructType.fromDDL(schema)
    )


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as tuples, sorted with nulls first."""
    collected = [
        tuple(row) for row in (rows.select(*columns) if columns else rows).collect()
    ]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def to_utc_datetime(epoch_seconds: float) -> datetime:
    return datetime(1970, 1, 1) + timedelta(seconds=epoch_seconds)


def make_price_row(token, timestamp, price, delay=5) -> tuple:
    """Build a raw-table row with a load time ``delay`` seconds after its timestamp."""
    loaded_at = to_utc_datetime((T0 if timestamp is None else timestamp) + delay)
    return timestamp, token, price, None if price is None else price - 1, loaded_at


def prices(spark: SparkSession, rows) -> DataFrame:
    """Build a prices DataFrame from ``(token, timestamp, price)`` or ``(token, timestamp, price, delay)`` rows."""
    return table(spark, schemas.PRICES_SCHEMA, [make_price_row(*row) for row in rows])


def make_hourly_readings(token: str, deviations, start: int = T0) -> list[tuple]:
    """Build one reading per hour for ``prices``, skipping hours whose deviation is None."""
    hours = enumerate(deviations)
    return [
        (token, start + hour * HOUR + 7, 1 + float(value))
        for hour, value in hours
        if value is not None
    ]


def make_address(number: int) -> str:
    return f"0xAbCd{number:036x}"


def encode_round_data(
    answer: int, round_id: int = 1, started_at: int = T0, updated_at: int = T0
) -> str:
    return "0x" + "".join(
        f"{word % 2**256:064x}"
        for word in (round_id, answer, started_at, updated_at, round_id)
    )


def make_response_row(
    epoch_seconds: float, feed_address: str, result: str | None, decimals=8, error=None
) -> tuple:
    return (
        to_utc_datetime(epoch_seconds).replace(tzinfo=UTC),
        feed_address,
        decimals,
        result,
        error,
    )


def responses(spark: SparkSession, rows) -> DataFrame:
    """Build a responses DataFrame from tuples of ``make_response_row`` arguments."""
    return table(
        spark, schemas.RESPONSES_SCHEMA, [make_response_row(*row) for row in rows]
    )


def make_response_line(epoch_seconds: float = T0, **overrides) -> str:
    defaults = {
        "polled_at": f"{to_utc_datetime(epoch_seconds).isoformat()}Z",
        "feed_address": make_address(1),
        "decimals": 8,
    }
    return json.dumps(defaults | {"result": encode_round_data(10**8)} | overrides)


def registry(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Build the feeds and watchlist tables. Feeds 1, 2 and 4 are watchlisted, 3 is not, and 4's symbol is too long."""
    symbols = ("USDC", "USDT", "DAI", "USDC.bridged")
    feeds = table(
        spark,
        schemas.FEEDS_SCHEMA,
        [
            (symbol, make_address(number))
            for number, symbol in enumerate(symbols, start=1)
        ],
    )
    return feeds, table(
        spark,
        schemas.WATCHLIST_SCHEMA,
        [("USDC",), ("USDC",), ("USDT",), ("USDC.bridged",), ("NOFEED",)],
    )


def batches(spark: SparkSession, rows) -> DataFrame:
    """Build a snapshot batches DataFrame from ``(batch_id, timestamp, symbol, price)`` rows."""
    return table(
        spark,
        schemas.SNAPSHOT_BATCHES_SCHEMA,
        [(*row, row[-1] - 1, None) for row in rows],
    )


def list_data_files(location: str) -> set[Path]:
    """Recursively list the data files under a local directory."""
    return set(Path(urlparse(location).path).rglob("part-*"))


class Crash(Exception):
    """A failure injected by a test."""


def crash_after(monkeypatch, target, name: str, times: int = 1) -> None:
    """Patch a function to raise after each of its next ``times`` calls completes, simulating a crash between steps."""
    original = getattr(target, name)
    remaining_failures = iter(range(times))

    def call_then_crash(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(remaining_failures, None) is not None:
            raise Crash(name)
        return result

    monkeypatch.setattr(target, name, call_then_crash)
