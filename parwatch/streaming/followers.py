"""Streaming jobs that accept out-of-order input and never drop late data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from parwatch import schemas
from parwatch.functions.bands import deviation, peg_status
from parwatch.functions.responses import ResultWord
from parwatch.operators import accounts
from parwatch.operators.health import peg_health
from parwatch.operators.ingest import oracle_updates
from parwatch.plans import freshness, models
from parwatch.sources import files, inputs
from parwatch.sources.warehouse import Warehouse
from parwatch.streaming.job import AppendOnlyJob, StreamJob
from parwatch.streaming.upserts import UpsertTable


class PriceStreamJob(StreamJob):
    """Base class for jobs that stream prices from the ``source`` directory, which defaults to the raw table."""

    def __init__(self, warehouse: Warehouse, source: str | None = None):
        super().__init__(warehouse)
        self.source = source or warehouse.ensure_raw_table().location

    def prices(self) -> DataFrame:
        return inputs.stream_files(self.spark, self.source, schemas.PRICES_SCHEMA)


class HealthFollower(PriceStreamJob, AppendOnlyJob):
    """Append a peg health row for each price as it arrives."""

    name = "streamed_health"

    def rows(self) -> DataFrame:
        return peg_health(self.prices())


class LatestStatus(PriceStreamJob):
    """Upsert the latest price and status for each token. Late rows are counted but never overwrite newer ones."""

    name = "latest_status"
    schema = "token STRING, timestamp BIGINT, price DOUBLE, deviation_from_peg DOUBLE, peg_status STRING, rows_seen BIGINT"

    def writers(self) -> dict[str, DataStreamWriter]:
        latest_df = (
            self.prices()
            .dropna(subset=["token", "timestamp"])
            .groupBy("token")
            .agg(
                F.max(F.struct("timestamp", "price")).alias("newest"),
                F.count("*").alias("rows_seen"),
            )
            .select("token", "newest.*", "rows_seen")
            .withColumns(
                {"deviation_from_peg": deviation(), "peg_status": peg_status()}
            )
        )
        return {
            "results": latest_df.writeStream.outputMode("update").foreachBatch(
                self._table().upsert
            )
        }

    def results(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> UpsertTable:
        return UpsertTable(self.spark, self.output, self.schema, "token")


class ZscoreRefresher(PriceStreamJob):
    """Incrementally recompute the z-scores affected by each micro-batch, so the table matches a full rebuild."""

    name = "zscore_refresher"
    keeps_state = False

    def __init__(self, warehouse: Warehouse, variant: str = "population"):
        super().__init__(warehouse)
        self.variant = variant

    def writers(self) -> dict[str, DataStreamWriter]:
        models.ensure_zscore_table(self.warehouse, self.variant)
        stream_df = self.prices().select("token", "timestamp", freshness.source_file())
        return {"results": stream_df.writeStream.foreachBatch(self._refresh)}

    def results(self) -> DataFrame:
        return self.warehouse.scores()

    def _refresh(self, batch_df: DataFrame, _batch_id: int) -> None:
        models.follow_arrivals(self.warehouse, batch_df, self.variant)


class ResponseStreamJob(StreamJob):
    """Base class for jobs that stream oracle responses from the ``source`` directory."""

    def __init__(self, warehouse: Warehouse, source: str, file_format: str = "parquet"):
        super().__init__(warehouse)
        self.source = source
        self.file_format = file_format

    def responses(self) -> DataFrame:
        return inputs.stream_responses(self.spark, self.source, self.file_format)


class NewRoundsJob(ResponseStreamJob):
    """Deduplicate polls into a change feed that emits each oracle update once, in the first batch that contains it.

    Duplicates can arrive arbitrarily late, so state is never evicted. The job uses an aggregation instead of
    ``dropDuplicates``, which would shuffle all polls of a high-volume feed to one task.
    """

    name = "new_rounds"

    def writers(self) -> dict[str, DataStreamWriter]:
        decoded_df = oracle_updates(
            self.responses(),
            ResultWord.ROUND_ID,
            ResultWord.ANSWER,
            ResultWord.UPDATED_AT,
        )
        updates_df = decoded_df.select(
            "feed_address", "round_id", "answer", "updated_at", "decimals", "price"
        )
        self.warehouse.side_table(self.name).create(
            f"{updates_df.schema.toNullable().toDDL()}, load_id STRING"
        )
        # In a streaming query, current_timestamp() is the micro-batch timestamp, which is stable across retries.
        grouped = updates_df.withColumn("batch_time", F.current_timestamp()).groupBy(
            *updates_df.columns
        )
        flagged_df = grouped.agg(
            (F.min("batch_time") == F.max("batch_time")).alias("is_new")
        )
        return {
            "results": flagged_df.writeStream.outputMode("update").foreachBatch(
                self._append
            )
        }

    def results(self) -> DataFrame:
        return self.warehouse.recorded(self.name).drop("load_id")

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        self.warehouse.record(
            self.name,
            batch_df.filter("is_new").drop("is_new"),
            self._begin_batch(batch_id),
        )


class FeedWarningsJob(ResponseStreamJob):
    """Maintain a table of active warnings for requested symbols that have no feed, were never polled or are failing."""

    name = "feed_warnings"

    def __init__(
        self,
        warehouse: Warehouse,
        source: str,
        feeds: DataFrame,
        wanted: DataFrame,
        file_format: str = "parquet",
    ):
        super().__init__(warehouse, source, file_format)
        self.registry = feeds, wanted
        self._calls = UpsertTable(
            self.spark,
            f"{self.checkpoint}/open_calls",
            accounts.OPEN_CALLS_SCHEMA,
            "feed_address",
        )
        self._warnings = UpsertTable(
            self.spark, self.output, accounts.WARNINGS_SCHEMA, "token_symbol"
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"results": self.responses().writeStream.foreachBatch(self._update)}

    def results(self) -> DataFrame:
        if files.exists(self.spark, self.output):
            return self._warnings.read()
        return accounts.feed_warnings(self._calls.read(), *self.registry)

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_calls_df = self._calls.read(before_batch=batch_id)
        self._calls.replace(
            accounts.update_open_calls(previous_calls_df, batch_df, *self.registry),
            batch_id,
        )
        self._warnings.replace(
            accounts.feed_warnings(self._calls.read(), *self.registry), batch_id
        )
