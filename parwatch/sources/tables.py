"""Partitioned Parquet tables in the session catalog."""

import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from parwatch.functions.predicates import null_safe_isin
from parwatch.schemas import PARQUET_OPTIONS
from parwatch.session import overridden
from parwatch.sources import files

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_WRITE_OPTIONS = {"partitionOverwriteMode": "dynamic"} | PARQUET_OPTIONS

# After a rebalance, each task writes few partitions. Keeping a writer open for each avoids a sort by partition.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def quote_sql_string(text: str) -> str:
    """Quote text as a SQL string literal, for DDL clauses that do not support parameters."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _get_columns_ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in rows.dtypes)


def _stringify_partitions(partitions: Collection) -> set[str | None]:
    return {None if value is None else str(value) for value in partitions}


@dataclass(frozen=True)
class WriteResult:
    """Metrics for one write: the row count, the file count (``chunks``) and the partitions written."""

    rows: int
    chunks: int
    partitions: frozenset


@dataclass(frozen=True)
class PartitionedTable:
    """An external Parquet table with one partition column. Assumes a single writer.

    Multi-partition writes are rebalanced by that column: a small partition becomes one file, and a large
    one is split across tasks according to its size. Fully overwritten partitions are sorted by
    ``sort_by`` to enable data skipping for filters on those columns.
    """

    spark: SparkSession
    name: str
    location: str
    partition_by: str
    partition_type: str
    sort_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        """Return whether the table exists. Re-register it from its files if needed, e.g. without a metastore."""
        if self.spark.catalog.tableExists(self.name):
            return True
        partition_dirs = [
            path
            for path in files.children(self.spark, self.location)
            if f"/{self.partition_by}=" in path
        ]
        if partition_dirs:
            self.create(_get_columns_ddl(self.spark.read.parquet(partition_dirs[0])))
        return bool(partition_dirs)

    def create(self, columns_ddl: str) -> None:
        """Create the table, if missing, from the DDL of its non-partition columns. Existing files are preserved."""
        if self.spark.catalog.tableExists(self.name):
            return
        location_existed = files.exists(self.spark, self.location)
        files.make_dirs(self.spark, self.location)
        options = ", ".join(
            f"{quote_sql_string(key)} {quote_sql_string(value)}"
            for key, value in _WRITE_OPTIONS.items()
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns_ddl}, {self.partition_by} {self.partition_type}) "
            f"USING parquet OPTIONS ({options}) PARTITIONED BY ({self.partition_by}) "
            f"LOCATION {quote_sql_string(self.location)}"
        )
        if location_existed:
            self.rediscover()

    def rediscover(self, partitions: Collection | None = None) -> None:
        """Sync the catalog with files written directly to storage, for all partitions or the given ones."""
        if partitions is None:
            self.spark.catalog.recoverPartitions(self.name)
        elif partitions:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(map(self._clause, partitions))}"
            )
            self.spark.catalog.refreshTable(self.name)

    def partitions(self) -> set[str | None]:
        """Return the table's partition values as strings, with None for the null partition."""
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        values = (
            row.partition.removeprefix(f"{self.partition_by}=")
            for row in partition_rows
        )
        return {None if value == _NULL_PARTITION else value for value in values}

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        if not self.exists():
            raise LookupError(f"The table {self.name} has not been built yet")
        df = self.spark.table(self.name)
        return (
            df
            if partitions is None
            else df.filter(null_safe_isin(self.partition_by, partitions))
        )

    def append(self, rows: DataFrame) -> WriteResult:
        """Append rows without modifying existing data."""
        with overridden(rows.sparkSession, _CONCURRENT_WRITER_SETTINGS):
            return self._insert(self._rebalanced(rows), overwrite=False)

    def put(
        self,
        rows: DataFrame,
        partition: date | int,
        replace_where: Column | None = None,
    ) -> int:
        """Append rows to one partition without a shuffle and return the row count.

        For idempotent retries, ``replace_where`` matches any rows from a previous attempt, which are then replaced.
        """
        self.create(_get_columns_ddl(rows))
        previous_partition = None
        if replace_where is not None:
            self.rediscover()
            self.recover()
            previous_partition = (
                self.read().filter(replace_where).select(self.partition_by).first()
            )
        if previous_partition is None:
            return self._insert(
                rows.withColumn(self.partition_by, F.lit(partition)), overwrite=False
            ).rows
        retained_df = self.read(previous_partition).filter(~replace_where)
        retained_count = retained_df.count()
        result = self.rewrite(
            retained_df.unionByName(
                rows.withColumn(self.partition_by, F.lit(previous_partition[0]))
            )
        )
        self.clear({*previous_partition} - result.partitions)
        return result.rows - retained_count

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection | None = None,
        kept: DataFrame | None = None,
        arranged: bool = False,
    ) -> WriteResult:
        """Overwrite the given partitions, or the whole table, with ``rows`` plus any existing rows in ``kept``.

        ``kept`` is not shuffled. Set ``arranged`` to skip the shuffle and sort when the input is already sorted
        and has few table partitions per task. Readers see the old files until the write commits.
        """
        self.create(_get_columns_ddl(rows.drop(self.partition_by)))
        target_partitions = (
            self.partitions()
            if partitions is None
            else self.partitions() & _stringify_partitions(partitions)
        )
        new_df = rows if arranged else self._rebalanced(rows)
        output_df = new_df if kept is None else new_df.unionByName(kept)
        with overridden(
            rows.sparkSession, _CONCURRENT_WRITER_SETTINGS if arranged else {}
        ):
            result = self._insert(
                output_df, overwrite=True, sort_by=() if arranged else self.sort_by
            )
        # Dynamic partition overwrite skips partitions with no new rows, so truncate those explicitly.
        self.clear(target_partitions - _stringify_partitions(result.partitions))
        return result

    def clear(self, partitions: Collection) -> None:
        """Truncate the given partitions by overwriting them with an empty DataFrame."""
        for partition in _stringify_partitions(partitions):
            partition_dir = (
                f"{self.location}/{self.partition_by}={partition or _NULL_PARTITION}"
            )
            self.read().drop(self.partition_by).limit(0).write.mode(
                "overwrite"
            ).parquet(partition_dir)
            self.spark.catalog.refreshTable(self.name)

    def rewrite(
        self, rows: DataFrame, verify: Callable[[DataFrame], None] | None = None
    ) -> WriteResult:
        """Overwrite partitions with rows derived from the table itself, without data loss if interrupted.

        The new rows are written to a staging directory and passed to ``verify``, which can raise to abort
        the rewrite. Once they are verified, ``recover`` can complete the rewrite from the staged copy.
        """
        staging_dir = f"{self._rewrites}/{uuid.uuid4().hex}"
        sorted_df = self._rebalanced(rows).sortWithinPartitions(
            self.partition_by, *self.sort_by
        )
        sorted_df.write.options(**PARQUET_OPTIONS).partitionBy(
            self.partition_by
        ).parquet(staging_dir)
        if verify:
            verify(self._read_stage(staging_dir))
        files.touch(self.spark, f"{staging_dir}/_VERIFIED")
        result = self._apply(staging_dir)
        fs, hadoop_path = files.get_filesystem_and_path(self.spark, staging_dir)
        fs.delete(hadoop_path, True)
        return result

    def recover(self) -> None:
        """Complete any verified rewrite that was interrupted before it replaced every partition."""
        for staging_dir in files.children(self.spark, self._rewrites):
            if files.exists(
                self.spark, f"{staging_dir}/_VERIFIED"
            ) and not files.exists(self.spark, f"{staging_dir}.applied"):
                self._apply(staging_dir)

    @property
    def _rewrites(self) -> str:
        return f"{self.location}_rewrites"

    def _clause(self, partition) -> str:
        return f"PARTITION ({self.partition_by} = {'NULL' if partition is None else quote_sql_string(str(partition))})"

    def _read_stage(self, staging_dir: str) -> DataFrame:
        return self.spark.read.schema(_get_columns_ddl(self.read())).parquet(
            staging_dir
        )

    def _apply(self, staging_dir: str) -> WriteResult:
        result = self._insert(self._read_stage(staging_dir), overwrite=True)
        files.touch(self.spark, f"{staging_dir}.applied")
        return result

    def _rebalanced(self, rows: DataFrame) -> DataFrame:
        return rows.hint("rebalance", self.partition_by)

    def _insert(
        self, rows: DataFrame, overwrite: bool, sort_by: tuple[str, ...] = ()
    ) -> WriteResult:
        # Collect metrics in the write stage, where retried tasks are not double-counted.
        observation = Observation()
        file_key = F.struct("_task", F.col(self.partition_by).alias("partition"))
        observed_df = rows.withColumn("_task", F.spark_partition_id()).observe(
            observation,
            F.count(F.lit(1)).alias("rows"),
            F.collect_set(file_key).alias("chunks"),
        )
        output_df = observed_df.select(self.spark.table(self.name).columns)
        if sort_by:
            output_df = output_df.sortWithinPartitions(self.partition_by, *sort_by)
        output_df.write.insertInto(self.name, overwrite=overwrite)
        self.spark.catalog.refreshTable(self.name)
        metrics = observation.get
        return WriteResult(
            metrics["rows"],
            len(metrics["chunks"]),
            frozenset(c.partition for c in metrics["chunks"]),
        )
