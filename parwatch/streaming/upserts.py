"""A keyed Parquet table that supports micro-batch upserts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parwatch.sources import files

_BATCH_MARKER_PREFIX = "/_BATCH_"


@dataclass(frozen=True)
class UpsertTable:
    """A table with one row per key, double-buffered across two directories.

    Each batch reads the previous batch's directory, overwrites the other one and commits it with a batch ID
    marker file. A complete version stays readable if a write is interrupted, and retries are idempotent.
    """

    spark: SparkSession
    location: str
    schema: str
    key: str

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Read the latest committed version, or the latest one before ``before_batch`` if given."""
        version_dir = self._newest_folder(before_batch)
        return self.spark.read.schema(self.schema).parquet(
            *([version_dir] if version_dir else [])
        )

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Insert rows with new keys and replace rows with existing keys."""
        existing_df = self.read(before_batch=batch_id)
        row_struct = F.struct(*existing_df.columns)
        new_df = updates_df.select(self.key, row_struct.alias("new"))
        old_df = existing_df.select(self.key, row_struct.alias("old"))
        merged_df = new_df.join(old_df, self.key, "full").select(
            F.coalesce("new", "old").alias("row")
        )
        self.replace(merged_df.select("row.*"), batch_id)

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Overwrite the table with ``rows``, which may be derived from the version committed before this batch."""
        dir_a, dir_b = self._folders
        target_dir = dir_b if self._newest_folder(batch_id) == dir_a else dir_a
        rows.write.mode("overwrite").parquet(target_dir)
        files.touch(self.spark, f"{target_dir}{_BATCH_MARKER_PREFIX}{batch_id}")

    @property
    def _folders(self) -> tuple[str, str]:
        return f"{self.location}/a", f"{self.location}/b"

    def _newest_folder(self, before_batch: int | None) -> str | None:
        dirs_by_batch = {
            int(path.rpartition(_BATCH_MARKER_PREFIX)[2]): version_dir
            for version_dir in self._folders
            for path in files.children(self.spark, version_dir)
            if _BATCH_MARKER_PREFIX in path
        }
        eligible_ids = [
            batch_id
            for batch_id in dirs_by_batch
            if before_batch is None or batch_id < before_batch
        ]
        return dirs_by_batch[max(eligible_ids)] if eligible_ids else None
