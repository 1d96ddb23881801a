"""Low-latency monitors that evaluate prices in event time and produce append-only output.

A monitor reads prices in load order and waits ``max_delay`` seconds for late data. A row is on time if it
is complete and was loaded within that delay; all other rows are excluded. On-time rows are never behind
the watermark, so results are independent of batch boundaries and restarts.

Monitors that use the state store start with an aggregation, which pre-aggregates hot tokens before the shuffle.
"""

from abc import abstractmethod
from bisect import bisect_left, bisect_right

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from parwatch import schemas
from parwatch.config import (
    DAY,
    ZSCORE_WINDOW_SECONDS,
    HOUR,
    MAX_LOAD_DELAY,
    MAX_UPDATE_GAP,
    MINUTE,
)
from parwatch.functions.bands import deviation, peg_status
from parwatch.functions.clock import epoch_seconds, period_index, period_start
from parwatch.functions.predicates import is_complete_reading
from parwatch.operators import rolling, series, summary_frames
from parwatch.operators.skew import join_null_safe, with_previous
from parwatch.operators.zscores import sample_zscores_of_frames
from parwatch.sources import files, inputs, scratch
from parwatch.sources.tables import PartitionedTable
from parwatch.sources.warehouse import Warehouse
from parwatch.streaming.followers import PriceStreamJob
from parwatch.streaming.job import AppendOnlyJob, create_file_sink
from parwatch.streaming.upserts import UpsertTable


class Monitor(PriceStreamJob):
    """Base class for jobs over on-time prices. A result becomes final ``horizon`` seconds after its last reading."""

    horizon: int

    def __init__(
        self,
        warehouse: Warehouse,
        source: str | None = None,
        max_delay: int = MAX_LOAD_DELAY,
    ):
        super().__init__(warehouse, source)
        self.max_delay = max_delay
        self._end_marks = f"{self.checkpoint}/end_of_input"

    def events(self) -> DataFrame:
        """Return ``arrivals`` with a watermarked ``event_time`` column."""
        events_df = self.arrivals().withColumn(
            "event_time", F.timestamp_seconds("timestamp")
        )
        return events_df.withWatermark("event_time", f"{self._wait} seconds")

    def arrivals(self) -> DataFrame:
        """Stream the on-time readings plus any end-of-input markers, which have a null token and price."""
        files.make_dirs(self.spark, self._end_marks)
        markers_df = inputs.stream_files(
            self.spark, self._end_marks, "timestamp BIGINT"
        )
        on_time_df = (
            self.prices()
            .filter(self._is_on_time())
            .select("token", "timestamp", "price")
        )
        return on_time_df.unionByName(markers_df, allowMissingColumns=True)

    def finish(self) -> None:
        """Flush pending results by writing an end-of-input marker, since only new input advances the watermark."""
        on_time_df = inputs.read_files(
            self.spark, self.source, schemas.PRICES_SCHEMA
        ).filter(self._is_on_time())
        marker_df = on_time_df.agg(
            (F.max("timestamp") + self._wait + self.horizon).alias("timestamp")
        )
        marker_df.dropna().write.mode("append").parquet(self._end_marks)
        self.catch_up()

    def _is_on_time(self) -> Column:
        delay = epoch_seconds(F.col("loaded_at")) - F.col("timestamp")
        return (
            is_complete_reading()
            & F.col("loaded_at").isNotNull()
            & delay.between(0, self.max_delay)
        )

    @property
    def _wait(self) -> int:
        # Spark treats an event exactly at the watermark as late.
        return self.max_delay + 1


class WindowMonitor(Monitor, AppendOnlyJob):
    """A monitor built on one windowed aggregation. Spark emits each window when it closes and evicts its state."""

    def settings(self) -> dict[str, str]:
        # Session windows are shuffled by token only, so merge them locally first to limit skew from hot tokens.
        return super().settings() | {
            "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
        }


class SlidingHealth(WindowMonitor):
    """Compute per-token deviation statistics over a one-hour window that slides every 15 minutes."""

    name = "sliding_health"
    horizon = HOUR
    slide = 15 * MINUTE

    def rows(self) -> DataFrame:
        window = F.window(
            "event_time", f"{self.horizon} seconds", f"{self.slide} seconds"
        )
        stats_df = (
            self.events()
            .groupBy("token", window)
            .agg(
                F.count("price").alias("readings"),
                F.avg(deviation()).alias("mean_deviation"),
                F.max(F.abs(deviation())).alias("max_abs_deviation"),
                F.count_if(peg_status() != "healthy").alias("off_peg_rows"),
            )
        )
        window_start = F.unix_seconds("window.start").alias("window_start")
        return stats_df.filter("readings > 0").select(
            "token", window_start, *stats_df.columns[2:]
        )


class CriticalSessions(WindowMonitor):
    """Sessionize each token's critical readings into incidents, using a one-hour inactivity gap."""

    name = "critical_sessions"
    quiet_seconds = HOUR
    horizon = quiet_seconds + 1

    def rows(self) -> DataFrame:
        # A zero gap excludes non-critical readings from sessions but still lets them advance the watermark.
        is_critical = F.col("price").isNotNull() & (peg_status() == "critical")
        gap = F.when(is_critical, _inclusive_session_gap(self.quiet_seconds)).otherwise(
            "0 seconds"
        )
        incidents_df = (
            self.events()
            .groupBy("token", F.session_window("event_time", gap))
            .agg(
                F.min("timestamp").alias("started_at"),
                F.max("timestamp").alias("last_seen_at"),
                F.count("*").alias("readings"),
                F.max(F.abs(deviation())).alias("max_abs_deviation"),
            )
        )
        return incidents_df.drop("session_window")


class SilentTokens(WindowMonitor):
    """Alert when a token has no price for two hours while others keep updating. End of input triggers no alert."""

    name = "silent_tokens"
    max_silence = MAX_UPDATE_GAP
    horizon = 0

    def rows(self) -> DataFrame:
        session_window = F.session_window(
            "event_time", _inclusive_session_gap(self.max_silence)
        )
        sessions_df = (
            self.events()
            .groupBy("token", session_window)
            .agg(
                F.max("timestamp").alias("last_seen_at"),
                (F.max("timestamp") + self.max_silence).alias("due_at"),
                series.closing_price().alias("last_price"),
            )
        )
        return sessions_df.filter("last_price IS NOT NULL").drop("session_window")


class OrderedMonitor(Monitor):
    """Base class for monitors that process each token's readings in event-time order.

    Rows are buffered until the watermark finalizes their timestamp, so each batch covers a later time range
    than the previous one. That range is then processed with skew-aware batch operators. The output is
    appended to the partition for the ``period`` in which the range ends, and is replaced if the batch is retried.
    """

    horizon = 1
    period = DAY
    schema: str

    def writers(self) -> dict[str, DataStreamWriter]:
        self._table().create(self.schema)
        return {
            "results": self._stream().writeStream.foreachBatch(self._on_batch),
            "set_aside": create_file_sink(
                self.prices().filter(~self._is_on_time()), self._set_aside_folder
            ),
        }

    def set_aside(self) -> DataFrame:
        """Return the quarantined rows, which failed the on-time check and were never evaluated."""
        return self.spark.read.schema(schemas.PRICES_SCHEMA).parquet(
            self._set_aside_folder
        )

    def results(self) -> DataFrame:
        return self._table().read().drop("settled_in")

    @abstractmethod
    def _stream(self) -> DataFrame:
        """Return the stream of rows to evaluate, which must include a ``timestamp`` column."""

    def _settle(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows finalized by this batch. A watermarked aggregation already emits only finalized rows."""
        return batch_df

    @abstractmethod
    def _judge(
        self, finalized_df: DataFrame, min_ts: int, max_ts: int, batch_id: int
    ) -> DataFrame:
        """Compute the output for the finalized rows in ``[min_ts, max_ts]``."""

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Stage the batch in the warehouse's session, because AQE is disabled in a stateful query's session.
        with scratch.staged(batch_df, self.name, self.spark) as staged_df:
            finalized_df = self._settle(staged_df, batch_id)
            min_ts, max_ts = finalized_df.agg(
                F.min("timestamp"), F.max("timestamp")
            ).first()
            if max_ts is not None:
                replace_where = None
                if self._begin_batch(batch_id).is_retry:
                    self._table().recover()
                    replace_where = F.col("timestamp") >= min_ts
                result_df = self._judge(finalized_df, min_ts, max_ts, batch_id)
                self._table().put(
                    result_df, max_ts - max_ts % self.period, replace_where
                )

    @property
    def _set_aside_folder(self) -> str:
        return f"{self.output}_set_aside"

    def _table(self) -> PartitionedTable:
        return self.warehouse.table(self.name, "settled_in", "BIGINT")


class LiveZscores(OrderedMonitor):
    """Emit the sample z-score of each on-time price once its timestamp is finalized.

    Only rows that are not yet final are buffered, in a table in the checkpoint directory; all others are scored in
    the batch they arrive in. Full hours within a window frame come from per-token hourly summaries, which are evicted
    once no frame can need them. Only the partial hours at either end of a frame are read as rows, from the job's own
    output and only for the tokens in the batch.
    """

    name = "live_zscores"
    keeps_state = False
    period = HOUR
    schema = schemas.SAMPLE_ZSCORES_SCHEMA

    def _stream(self) -> DataFrame:
        return self.arrivals()

    def _settle(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        buffer_table = UpsertTable(
            self.spark, f"{self.checkpoint}/waiting", batch_df.schema.toDDL(), "token"
        )
        # The latest row is always buffered, so the previous watermark can be derived from the buffer.
        buffered_df = buffer_table.read(before_batch=batch_id)
        pending_df = buffered_df.unionByName(
            batch_df.filter(~self._is_settled_by(buffered_df))
        )
        is_finalized = self._is_settled_by(pending_df)
        buffer_table.replace(pending_df.filter(~is_finalized), batch_id)
        return pending_df.filter(is_finalized & is_complete_reading())

    def _is_settled_by(self, seen_df: DataFrame) -> Column:
        """Return a predicate matching rows at or before the watermark derived from ``seen_df``."""
        max_ts = seen_df.agg(F.max("timestamp")).first()[0]
        return (
            F.lit(False)
            if max_ts is None
            else F.col("timestamp") <= max_ts - self._wait
        )

    def _judge(
        self, finalized_df: DataFrame, min_ts: int, max_ts: int, batch_id: int
    ) -> DataFrame:
        tokens_df = finalized_df.select("token").distinct()
        first_frame_start = min_ts - ZSCORE_WINDOW_SECONDS
        last_frame_start = max_ts - ZSCORE_WINDOW_SECONDS
        if last_frame_start >= min_ts:
            # The batch spans at least its own lookback period, so use the regular rolling window over both.
            lookback_df = self._readings(first_frame_start, min_ts).join(
                tokens_df, "token", "left_semi"
            )
            windowed_df = rolling.with_frames(finalized_df.union(lookback_df)).filter(
                F.col("timestamp") >= min_ts
            )
            return sample_zscores_of_frames(windowed_df)

        hours_start = min(last_frame_start + -last_frame_start % HOUR, min_ts)
        hours_end = max(min_ts - min_ts % HOUR, hours_start)
        # Timestamps that fall within every frame in this batch can share a single summary.
        clamped_ts = F.least("timestamp", F.lit(last_frame_start))
        head_df = self._readings(first_frame_start, hours_start).withColumn(
            "timestamp", clamped_ts
        )
        tail_df = self._readings(hours_end, min_ts).withColumn(
            "timestamp", F.lit(hours_end)
        )
        per_second_df = summary_frames.summarize_by_second(
            finalized_df.union(
                head_df.union(tail_df).join(tokens_df, "token", "left_semi")
            )
        )
        hourly_df = self._hours(hours_start, hours_end, batch_id).join(
            tokens_df, "token", "left_semi"
        )
        frames = {"frame": ZSCORE_WINDOW_SECONDS}
        return sample_zscores_of_frames(
            summary_frames.with_frames(
                finalized_df, frames, per_second_df.unionByName(hourly_df)
            )
        )

    def _readings(self, start: int, end: int) -> DataFrame:
        """Read previously scored rows in ``[start, end)``. Some may be stored in the first partition after that range."""
        all_partitions = sorted(map(int, self._table().partitions()))
        partitions = all_partitions[
            bisect_right(all_partitions, start - self.period) : bisect_left(
                all_partitions, end
            )
            + 1
        ]
        scored_df = (
            self._table()
            .read(partitions)
            .filter((F.col("timestamp") >= start) & (F.col("timestamp") < end))
        )
        return scored_df.select("token", "timestamp", "price")

    def _hours(self, start: int, end: int, batch_id: int) -> DataFrame:
        """Return hourly summaries for ``[start, end)``, computing each only once. ``start`` must never decrease."""
        table = UpsertTable(
            self.spark,
            f"{self.checkpoint}/hours",
            summary_frames.SUMMARY_SCHEMA,
            "token",
        )
        existing_df = table.read(before_batch=batch_id).filter(
            F.col("timestamp") >= start
        )
        summarized_until = existing_df.agg(
            F.nvl(F.max("timestamp") + HOUR, F.lit(start))
        ).first()[0]
        if summarized_until >= end:
            return existing_df
        readings_df = self._readings(summarized_until, end).withColumn(
            "timestamp", period_start(F.col("timestamp"), HOUR)
        )
        table.replace(
            existing_df.unionByName(summary_frames.summarize_by_second(readings_df)),
            batch_id,
        )
        return table.read()


class StatusAlerts(OrderedMonitor):
    """Alert when a token's peg status changes. A token's first tick triggers an alert only if it is not healthy."""

    name = "status_alerts"
    schema = "token STRING, timestamp BIGINT, price DOUBLE, old_status STRING, new_status STRING"

    def _stream(self) -> DataFrame:
        ticks_df = (
            self.events()
            .groupBy("event_time", "token")
            .agg(F.max("price").alias("price"))
        )
        return ticks_df.filter("price IS NOT NULL").select(
            "token", _event_time_seconds(), "price"
        )

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Nearly all ticks repeat the previous status, so filter those out before staging.
        day_window = Window.partitionBy(
            "token", period_index(F.col("timestamp"), DAY)
        ).orderBy("timestamp")
        flagged_df = batch_df.withColumn(
            "repeats", peg_status().eqNullSafe(F.lag(peg_status()).over(day_window))
        )
        super()._on_batch(flagged_df.filter("NOT repeats").drop("repeats"), batch_id)

    def _judge(
        self, finalized_df: DataFrame, min_ts: int, max_ts: int, batch_id: int
    ) -> DataFrame:
        status_table = UpsertTable(
            self.spark,
            f"{self.checkpoint}/statuses",
            "token STRING, last_status STRING",
            "token",
        )
        ticks_df = finalized_df.withColumn("new_status", peg_status())
        status_table.upsert(
            ticks_df.groupBy("token").agg(
                F.max_by("new_status", "timestamp").alias("last_status")
            ),
            batch_id,
        )

        status = F.col("new_status")
        lagged_df = with_previous(
            ticks_df,
            "old_status",
            status,
            key="token",
            order=F.col("timestamp"),
            span=DAY,
        )
        changes_df = lagged_df.filter(~status.eqNullSafe(F.col("old_status")))
        return (
            join_null_safe(
                changes_df, status_table.read(before_batch=batch_id), ["token"], "left"
            )
            .withColumn("old_status", F.coalesce("old_status", "last_status"))
            .filter(status != F.nvl("old_status", F.lit("healthy")))
            .drop("last_status")
        )


def _event_time_seconds() -> Column:
    return F.unix_seconds("event_time").alias("timestamp")


def _inclusive_session_gap(seconds: int) -> str:
    """Return a session gap duration that merges whole-second events at most ``seconds`` apart."""
    return f"{seconds * 1000 + 500} milliseconds"
