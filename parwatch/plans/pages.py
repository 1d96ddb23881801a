"""Build the datasets for the deviation and z-score report pages.

Each page shows a slice of the latest rows. The slice is materialized once, so the page's datasets stay
consistent during concurrent loads, and its size bounds every window and join in this module.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parwatch.config import ALL_TOKENS, HEALTH_QUERY_LIMIT, ZSCORE_QUERY_LIMIT
from parwatch.operators import reports
from parwatch.operators.health import peg_health
from parwatch.sources import scratch
from parwatch.sources.tables import PartitionedTable
from parwatch.sources.warehouse import Warehouse

Page = dict[str, DataFrame]

_LOOKBACK_GROWTH_FACTOR = 4
_HEALTH_COLUMNS = (
    "timestamp",
    "token",
    "price",
    "deviation_from_peg",
    "deviation_from_peg_pct",
    "peg_status",
)
_ZSCORE_COLUMNS = (
    "timestamp",
    "token",
    "price",
    "deviation_from_peg",
    "rolling_mean_24h",
    "rolling_stddev_24h",
    "zscore",
    "zscore_status",
)


def deviation_page(
    health: DataFrame,
    token: str = ALL_TOKENS,
    pick: str = "newest",
    size: int = HEALTH_QUERY_LIMIT,
) -> Page:
    """Build the deviation page for one or all tokens. The ``rows`` dataset holds the slice, oldest first.

    ``pick`` selects whether the updates table uses the newest or oldest rows of the slice.
    """
    recent_rows = reports.recent_slice(health.select(*_HEALTH_COLUMNS), size, token)
    rows = scratch.materialize(
        reports.take(recent_rows, size, "oldest").select(
            "position", *recent_rows.columns
        ),
        "page",
    )
    page = {
        "series": reports.token_series(rows, ["price", "deviation_from_peg"]),
        "updates": reports.with_headings(
            reports.price_updates(rows, pick), reports.PRICE_TABLE_HEADINGS
        ),
    }
    is_latest = F.col("token").isNotNull() & (
        F.col("position") == F.max("position").over(Window.partitionBy("token"))
    )
    if not reports.selects_all(token):
        return page | {
            "rows": rows.withColumn("is_current", is_latest),
            "current": reports.current_health(rows),
        }

    market = reports.cross_token_mean(rows)
    with_market = rows.withColumn("is_latest", is_latest).join(
        market, "datetime", "left"
    )
    return page | {
        "rows": with_market.select(*rows.columns, "is_latest", "mean_price"),
        "current": reports.current_health(rows),
        "cards": reports.token_cards(rows),
        "legend": reports.token_time_ranges(rows).orderBy("first_timestamp", "token"),
        "market": market,
    }


def zscore_page(
    scores: DataFrame,
    token: str = ALL_TOKENS,
    pick: str = "newest",
    size: int = ZSCORE_QUERY_LIMIT,
) -> Page:
    """Build the z-score page for one or all tokens from either variant. ``rows`` holds the slice, newest first.

    ``pick`` selects whether a single token's headline uses the newest or oldest row of the slice.
    """
    recent_rows = reports.recent_slice(scores.select(*_ZSCORE_COLUMNS), size, token)
    rows = scratch.materialize(
        reports.take(recent_rows, size).select("position", *recent_rows.columns), "page"
    )
    page = {
        "series": reports.token_series(rows, ["zscore"]),
        "histogram": reports.zscore_histogram(rows),
        "status_counts": reports.status_counts(rows),
        "updates": reports.with_headings(
            reports.zscore_updates(rows), reports.ZSCORE_TABLE_HEADINGS
        ),
    }
    if not reports.selects_all(token):
        position = F.col("position")
        last_position = F.max("position").over(Window.partitionBy("token"))
        headline_label = F.when(position == 1, "newest").when(
            position == last_position, "oldest"
        )
        return page | {
            "rows": rows.withColumn("headline", headline_label),
            "headline": reports.zscore_headline(rows, pick),
        }

    has_heatmap_keys = F.col("token").isNotNull() & F.col("timestamp").isNotNull()
    window_columns = {
        "cell_zscore": F.when(
            has_heatmap_keys,
            F.avg("zscore").over(Window.partitionBy("token", "timestamp")),
        ),
        "status_rows": F.count("*").over(Window.partitionBy("zscore_status")),
    }
    return page | {
        "rows": rows.withColumns(window_columns),
        "heatmap": reports.zscore_heatmap(rows),
    }


def warehouse_pages(
    warehouse: Warehouse, token: str = ALL_TOKENS, pick: str = "newest"
) -> dict[str, Page]:
    """Build both pages, keyed by name, reading only enough recent partitions to fill their slices."""
    health = peg_health(
        read_latest_partitions(warehouse.ensure_raw_table(), token, HEALTH_QUERY_LIMIT)
    )
    scores = read_latest_partitions(warehouse.zscores, token, ZSCORE_QUERY_LIMIT)
    return {
        "deviation": deviation_page(health, token, pick),
        "zscore": zscore_page(scores, token, pick),
    }


def read_latest_partitions(
    table: PartitionedTable, token: str, min_rows: int
) -> DataFrame:
    """Read enough daily partitions to cover the latest ``min_rows`` rows for ``token``, plus the null partition."""
    all_rows = table.read()
    days = sorted(map(date.fromisoformat, table.partitions() - {None}), reverse=True)
    num_partitions = 1
    while num_partitions < len(days):
        if (
            reports.select_token(table.read(days[:num_partitions]), token)
            .limit(min_rows)
            .count()
            == min_rows
        ):
            return table.read([*days[:num_partitions], None])
        num_partitions *= _LOOKBACK_GROWTH_FACTOR
    return all_rows


def get_page_session(page: Page) -> SparkSession:
    """Return the SparkSession that a page's datasets belong to."""
    return next(iter(page.values())).sparkSession


def publish_page(page: Page, out_dir: str) -> Page:
    """Write each dataset of a page to ``<out_dir>/<name>.parquet`` and return DataFrames backed by those files.

    Each publish needs its own directory, so a dashboard never reads a mix of two versions.
    """
    spark = get_page_session(page)

    @inheritable_thread_target(spark)
    def publish_dataset(name: str) -> DataFrame:
        path = f"{out_dir.rstrip('/')}/{name}.parquet"
        page[name].write.parquet(path)
        return spark.read.schema(page[name].schema).parquet(path)

    # Each dataset is tiny, so run the write jobs concurrently.
    with ThreadPoolExecutor(len(page)) as pool:
        return dict(zip(page, pool.map(publish_dataset, page), strict=True))
