"""Streaming jobs that load oracle responses into the raw table with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from parwatch.operators.ingest import classify_responses
from parwatch.plans import freshness, loads, models
from parwatch.plans.loads import LoadReport
from parwatch.sources import inputs, landing, scratch
from parwatch.sources.warehouse import Load, Warehouse
from parwatch.streaming.job import StreamJob
from parwatch.streaming.upserts import UpsertTable


class ResponseLoader(StreamJob):
    """Append prices from incoming response files, and record rejected responses and a per-symbol load summary.

    Each micro-batch has its own load ID, so a retried batch can skip data it has already written.
    A batch with no valid responses reports ``empty`` and the stream continues. JSON is parsed line by line, and
    malformed lines are quarantined.
    """

    name = "response_loader"
    file_format = "parquet"

    def __init__(
        self,
        warehouse: Warehouse,
        source: str,
        feeds: DataFrame,
        wanted: DataFrame,
        file_format: str | None = None,
        on_report: Callable[[LoadReport], object] = LoadReport.logged,
    ):
        super().__init__(warehouse)
        self.source, self.file_format = source, file_format or self.file_format
        self.feeds = feeds
        self.wanted = wanted
        self.on_report = on_report
        self._found_input = False

    def writers(self) -> dict[str, DataStreamWriter]:
        self.warehouse.ensure_raw_table()
        if self.file_format == "json":
            stream_df = landing.parse_response_lines(
                inputs.stream_lines(self.spark, self.source)
            )
        else:
            stream_df = inputs.stream_responses(
                self.spark, self.source, self.file_format
            )
        return {"load": stream_df.writeStream.foreachBatch(self._on_batch)}

    def results(self) -> DataFrame:
        return self.warehouse.prices()

    def catch_up(self) -> None:
        """Load all available input, then stop. Report ``empty`` if there is no new input."""
        self._found_input = False
        super().catch_up()
        if not self._found_input:
            self.on_report(LoadReport(self.warehouse.begin_load()))

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._found_input = True
        store_batch = (
            self._store_lines if self.file_format == "json" else self._store_responses
        )
        self.on_report(
            self._follow_up(
                store_batch(batch_df, self._begin_batch(batch_id)), batch_id
            )
        )

    def _store_lines(self, parsed_df: DataFrame, load: Load) -> LoadReport:
        with scratch.cached(parsed_df):
            malformed = self.warehouse.record(
                loads.UNREADABLE_LINES, landing.unreadable_lines(parsed_df), load
            )
            return self._store_responses(
                landing.select_valid_responses(parsed_df), load
            ).setting_aside(malformed)

    def _store_responses(self, responses_df: DataFrame, load: Load) -> LoadReport:
        with scratch.cached(
            classify_responses(responses_df, self.feeds, self.wanted)
        ) as classified_df:
            return loads.store_responses(
                self.warehouse, classified_df, self.feeds, self.wanted, load
            )

    def _follow_up(self, report: LoadReport, batch_id: int) -> LoadReport:
        return report


class LandedFileLoader(ResponseLoader):
    """A ``ResponseLoader`` for the JSON Lines files written by the pollers."""

    name = "landed_file_loader"
    file_format = "json"


class RefreshingLoader(ResponseLoader):
    """A ``ResponseLoader`` that refreshes the sample z-score table after each batch to match a full rebuild."""

    name = "refreshing_loader"
    keeps_state = False
    _counted_batch: int | None = None

    def writers(self) -> dict[str, DataStreamWriter]:
        writers = super().writers()
        self.warehouse.publish_health_view()
        # Other jobs may have changed prices, or built the other z-score variant, while this one was stopped.
        models.catch_up_zscores(self.warehouse, "sample")
        self._counted_batch = None
        return writers

    def results(self) -> DataFrame:
        return self.warehouse.scores()

    def _follow_up(self, report: LoadReport, batch_id: int) -> LoadReport:
        loaded_df = self.warehouse.loaded_by(report.load_id, report.days)
        models.follow_arrivals(
            self.warehouse,
            loaded_df.select("token", "timestamp", freshness.source_file()),
            "sample",
        )
        agg_exprs = F.zeroifnull(F.sum("count")).alias("total_rows"), F.count(
            "token"
        ).alias("distinct_tokens")
        return report.with_totals(
            self._rows_per_token(loaded_df, batch_id).agg(*agg_exprs)
        )

    def _rows_per_token(self, loaded_df: DataFrame, batch_id: int) -> DataFrame:
        """Count raw table rows per token, with a full scan on a run's first batch and incrementally after that."""
        counts_table = UpsertTable(
            self.spark,
            f"{self.checkpoint}/row_counts",
            "token STRING, count BIGINT",
            "token",
        )
        if self._counted_batch == batch_id - 1:
            batch_counts_df = loaded_df.groupBy("token").count()
            totals_df = (
                counts_table.read()
                .union(batch_counts_df)
                .groupBy("token")
                .agg(F.sum("count").alias("count"))
            )
        else:
            totals_df = self.warehouse.raw.read().groupBy("token").count()
        counts_table.replace(totals_df, batch_id)
        self._counted_batch = batch_id
        return counts_table.read()


class LandingWatcher(LandedFileLoader, RefreshingLoader):
    """A ``RefreshingLoader`` for the JSON Lines files written by the pollers.

    It shares its checkpoint with ``LandedFileLoader``, so switching between the two never loads a file twice.
    """
