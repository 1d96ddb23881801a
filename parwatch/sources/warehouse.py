"""Warehouse objects: the raw price table, the health view, the z-score table and the side tables for loads."""

import atexit
import re
import uuid
from collections.abc import Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parwatch import schemas
from parwatch.config import MAX_TOKEN_LENGTH
from parwatch.functions.clock import utc_date
from parwatch.operators.health import health_columns
from parwatch.sources import files, scratch
from parwatch.sources.notes import VersionedStateFile
from parwatch.sources.tables import PartitionedTable, WriteResult, quote_sql_string

# The five price columns, followed by metadata: the ID of the load that wrote the row, and the number of
# source rows it represents after compaction or merging.
_RAW_COLUMNS_DDL = f"""
    timestamp BIGINT,
    token VARCHAR({MAX_TOKEN_LENGTH}),
    price DOUBLE,
    deviation_from_1 DOUBLE,
    loaded_at TIMESTAMP_NTZ DEFAULT convert_timezone('UTC', localtimestamp()),
    load_id STRING,
    copies BIGINT DEFAULT 1
"""

_SERIES_SORT_COLUMNS = ("token", "timestamp")

# Maps each z-score partition date to the versions of the raw partitions it was computed from.
PartitionFingerprints = Mapping[date | None, list[int]]


@dataclass(frozen=True)
class Load:
    """A single load attempt. A retry must handle any data that previous attempts wrote under the same ID."""

    id: str
    is_retry: bool = False


def generate_load_id() -> str:
    """Generate a unique ID for a load that has no explicit one."""
    return f"load-{uuid.uuid4().hex}"


def with_event_date(df: DataFrame) -> DataFrame:
    """Add ``event_date``, the UTC date of ``timestamp``, which partitions the price and z-score tables."""
    return df.withColumn("event_date", utc_date(F.col("timestamp")))


def collect_event_dates(df: DataFrame) -> frozenset[date | None]:
    """Collect the distinct UTC event dates. Dates have low cardinality, so they fit on the driver."""
    return frozenset(
        row.event_date
        for row in with_event_date(df).select("event_date").distinct().collect()
    )


def with_load_metadata(
    prices_df: DataFrame, load_id: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Add the raw table's metadata columns. ``loaded_at`` defaults to the existing column, then to now (UTC)."""
    metadata_columns = {"load_id": F.lit(load_id), "copies": F.lit(1).cast("bigint")}
    if loaded_at or "loaded_at" not in prices_df.columns:
        load_time = loaded_at or datetime.now(UTC)
        load_time_utc = (
            load_time.astimezone(UTC).replace(tzinfo=None)
            if load_time.tzinfo
            else load_time
        )
        metadata_columns["loaded_at"] = F.lit(load_time_utc.isoformat()).cast(
            "timestamp_ntz"
        )
    return with_event_date(prices_df.withColumns(metadata_columns))


class Warehouse:
    """A catalog database, created if missing at ``location`` or in the default warehouse directory."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(
                f"A database name holds only letters, digits and underscores, unlike {database!r}"
            )
        location_clause = (
            f"LOCATION {quote_sql_string(files.qualify_path(spark, location))}"
            if location
            else ""
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} {location_clause}")
        self.spark = spark
        self.database = database
        self.location = spark.catalog.getDatabase(database).locationUri
        self.raw = self.table(
            "raw_prices", "event_date", "DATE", sort_by=_SERIES_SORT_COLUMNS
        )
        self.health_view = f"{database}.peg_health"
        self._scored = VersionedStateFile(spark, f"{self.location}/peg_zscores/scored")

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch storage that is deleted when the application exits."""
        warehouse = cls(
            spark,
            f"parwatch_{uuid.uuid4().hex}",
            scratch.create_scratch_dir(spark, "warehouse"),
        )
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(_drop_scratch_database, spark, warehouse.database)
        return warehouse

    def ensure_raw_table(self) -> PartitionedTable:
        """Create the raw table if it does not exist, and complete any interrupted rewrite."""
        self.raw.create(_RAW_COLUMNS_DDL)
        self.raw.recover()
        return self.raw

    def ensure_archive(self) -> PartitionedTable:
        """Get or create the archive table for rows moved out of the raw table."""
        archive = self.table("archived_prices", "event_date", "DATE")
        archive.create(_RAW_COLUMNS_DDL)
        return archive

    def mount_raw_table(self, path: str) -> None:
        """Register external Parquet prices as the raw table, so models can be built without copying the data."""
        if not files.exists(self.spark, path):
            raise FileNotFoundError(f"There are no prices at {path}")
        quoted_path = quote_sql_string(files.qualify_path(self.spark, path))
        self.spark.sql(
            f"CREATE TABLE {self.raw.name} ({schemas.PRICES_SCHEMA}) USING parquet LOCATION {quoted_path}"
        )

    def begin_load(self, load_id: str | None = None) -> Load:
        """Start a load attempt. Only loads with an explicit ID can be retried, so only they write a marker file."""
        if load_id is None:
            return Load(generate_load_id())
        if not re.fullmatch(r"\w[\w.-]*", load_id, re.ASCII):
            raise ValueError(
                f"A load id holds only letters, digits, underscores, dots and dashes, unlike {load_id!r}"
            )
        return Load(
            load_id,
            is_retry=not files.touch(
                self.spark, f"{self.location}/load_attempts/{load_id}"
            ),
        )

    def append_prices(
        self,
        prices_df: DataFrame,
        load_id: str | None = None,
        loaded_at: datetime | None = None,
    ) -> WriteResult:
        """Append prices without deduplicating. A token that is too long fails the whole write."""
        return self.ensure_raw_table().append(
            with_load_metadata(prices_df, load_id or generate_load_id(), loaded_at)
        )

    def prices(self) -> DataFrame:
        """Return the five price columns of the raw table."""
        return self.ensure_raw_table().read().select(*schemas.PRICE_COLUMNS)

    def loaded_by(self, load_id: str, dates: Collection[date | None]) -> DataFrame:
        """Return the raw rows written by a load, scanning only the given date partitions."""
        return self.raw.read(dates).filter(F.col("load_id") == load_id)

    def publish_health_view(self) -> None:
        """Create or replace the health view. The view reflects later appends to the raw table."""
        columns = ", ".join(health_columns())
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.health_view} AS SELECT {columns} FROM {self.raw.name}"
        )

    def health(self) -> DataFrame:
        """Read the health view, recreating it if needed. Without a metastore, it is lost between applications."""
        if not self.spark.catalog.tableExists(self.health_view):
            self.ensure_raw_table()
            self.publish_health_view()
        return self.spark.table(self.health_view)

    @property
    def zscores(self) -> PartitionedTable:
        """The z-score table. Each variant has its own directory, and the table points to the current one."""
        return self._zscores_of(self.stored_variant())

    def scores(self) -> DataFrame:
        """Read the most recently built variant of the z-score table."""
        return self.zscores.read().drop("event_date")

    def stored_variant(self) -> str | None:
        """Return the z-score table's current variant, or None if it has not been built."""
        return (self._scored.read() or {}).get("variant")

    def score_stamps(self) -> PartitionFingerprints:
        """Return the source fingerprint recorded for each z-score partition."""
        entries = (self._scored.read() or {}).get("days", [])
        return {
            day and date.fromisoformat(day): fingerprint for day, fingerprint in entries
        }

    def replace_scores(
        self,
        variant: str,
        scores_df: DataFrame,
        fingerprints: PartitionFingerprints,
        dates: Collection[date | None] | None = None,
        retained_df: DataFrame | None = None,
        arranged: bool = False,
    ) -> None:
        """Overwrite all or selected z-score partitions via ``PartitionedTable.replace`` and save their fingerprints.

        Fingerprints are cleared during the overwrite, so an interruption leaves those partitions marked stale.
        A different variant is written to its own directory and becomes current only once it is complete.
        """
        table = self._zscores_of(variant)
        current_variant = self.stored_variant()
        stored_fingerprints = self.score_stamps()
        retained_fingerprints = {
            day: fp
            for day, fp in stored_fingerprints.items()
            if dates is not None and day not in dates
        }
        if current_variant == variant:
            self._note_scores(
                variant,
                {day: [] for day in (*stored_fingerprints, *fingerprints)}
                | retained_fingerprints,
            )
            table.replace(scores_df, dates, retained_df, arranged)
        elif current_variant is None:
            self._forget(table)
            table.replace(scores_df, arranged=arranged)
        elif dates is None:
            staging_table = replace(table, name=f"{table.name}_{variant}")
            staging_table.replace(scores_df, arranged=arranged)
            self._forget(staging_table, table)
        else:
            raise ValueError(
                f"The z-score table does not hold the {variant} variant; rebuild it instead"
            )
        self._note_scores(variant, retained_fingerprints | fingerprints)
        table.create(schemas.ZSCORE_SCHEMAS[variant])

    def record(self, table_name: str, df: DataFrame, load: Load | None = None) -> int:
        """Write a load's rows to a side table (e.g. quarantine) and return the row count. A retry replaces them."""
        load = load or self.begin_load()
        replace_where = F.col("load_id") == load.id if load.is_retry else None
        return self.side_table(table_name).put(
            df.withColumn("load_id", F.lit(load.id)),
            datetime.now(UTC).date(),
            replace_where,
        )

    def record_all(self, tables: Mapping[str, DataFrame], load: Load) -> dict[str, int]:
        """Call ``record`` for multiple side tables concurrently and return the row count for each."""

        @inheritable_thread_target(self.spark)
        def write_table(table_name: str) -> int:
            return self.record(table_name, tables[table_name], load)

        with ThreadPoolExecutor(len(tables)) as pool:
            return dict(zip(tables, pool.map(write_table, tables), strict=True))

    def recorded(self, table_name: str) -> DataFrame:
        """Read a side table, including the ``load_id`` that wrote each row."""
        return self.side_table(table_name).read().drop("filed_on")

    def side_table(self, name: str) -> PartitionedTable:
        """Return a side table for ``record``. It has one partition per day, regardless of the number of loads."""
        return self.table(name, "filed_on", "DATE")

    def table(
        self,
        name: str,
        partition_by: str,
        partition_type: str,
        sort_by: tuple[str, ...] = (),
    ) -> PartitionedTable:
        """Return a table in this database, stored in the ``name`` subdirectory. ``partition_type`` is a SQL type."""
        qualified_name = f"{self.database}.{name}"
        table_dir = f"{self.location}/{name}"
        return PartitionedTable(
            self.spark, qualified_name, table_dir, partition_by, partition_type, sort_by
        )

    def _zscores_of(self, variant: str | None) -> PartitionedTable:
        table = self.table(
            "peg_zscores", "event_date", "DATE", sort_by=_SERIES_SORT_COLUMNS
        )
        return replace(table, location=f"{table.location}/{variant or 'unbuilt'}")

    def _note_scores(self, variant: str, fingerprints: PartitionFingerprints) -> None:
        entries = [
            (day and day.isoformat(), fingerprint)
            for day, fingerprint in fingerprints.items()
        ]
        self._scored.write({"variant": variant, "days": entries})

    def _forget(self, *tables: PartitionedTable) -> None:
        """Drop tables from the catalog. They are external, so their data files are preserved."""
        for table in tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {table.name}")


def _drop_scratch_database(spark: SparkSession, database: str) -> None:
    """Drop a scratch database so it does not remain in the metastore after its files are deleted."""
    if SparkSession.getActiveSession():
        spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
