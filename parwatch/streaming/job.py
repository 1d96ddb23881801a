"""Base classes for streaming jobs: query startup, backlog processing, retries and graceful shutdown."""

import logging
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from parwatch.config import POLL_SECONDS
from parwatch.schemas import PARQUET_OPTIONS
from parwatch.session import overridden
from parwatch.sources import files
from parwatch.sources.notes import VersionedStateFile
from parwatch.sources.warehouse import Load, Warehouse

log = logging.getLogger(__name__)

_POLL_INTERVAL_SECONDS = 0.5


class StreamJob(ABC):
    """One or more streaming queries that read the ``source`` directory and write to a warehouse.

    Checkpoints are stored in the warehouse under the job's ``name``, so a new instance in any Spark
    application resumes where the last one stopped. ``run`` and ``catch_up`` may alternate but must not overlap.
    """

    name: str
    source: str

    # Whether the state store can grow in proportion to the number of rows in a batch.
    keeps_state = True

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.checkpoint = f"{warehouse.location}/checkpoints/{self.name}"
        self.output = f"{warehouse.location}/{self.name}"

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by query name and ready to start."""

    @abstractmethod
    def results(self) -> DataFrame:
        """Return the output written so far."""

    def settings(self) -> dict[str, str]:
        """Return Spark config overrides for this job's queries only. Each query copies them at startup."""
        sc = self.spark.sparkContext
        partitions_key = "spark.sql.shuffle.partitions"
        if not sc.master.startswith("local"):
            return {}
        # Every state partition commits files in every batch, so cap partitions at the core count in local mode.
        return {
            partitions_key: str(
                min(int(self.spark.conf.get(partitions_key)), sc.defaultParallelism)
            )
        }

    def run(
        self,
        interval: float = POLL_SECONDS,
        stop: threading.Event | None = None,
        retries: int | None = None,
    ) -> None:
        """Process new input every ``interval`` seconds until ``stop`` is set, letting any in-flight batch finish.

        After a failed batch, the job waits one interval and restarts from its checkpoint. ``retries`` limits
        the number of consecutive retries; by default the job retries indefinitely.
        """
        stop = stop or threading.Event()
        consecutive_failures = 0
        while not stop.is_set():
            try:
                with self._started(
                    processingTime=f"{round(interval * 1000)} milliseconds"
                ) as queries:
                    while all(query.isActive for query in queries) and not stop.wait(
                        _POLL_INTERVAL_SECONDS
                    ):
                        if all(query.lastProgress for query in queries):
                            consecutive_failures = 0
                    for query in queries:
                        _await_batch(query)
            except StreamingQueryException:
                consecutive_failures += 1
                if retries is not None and consecutive_failures > retries:
                    raise
                log.exception(
                    "A batch of %s failed; trying again in %s seconds",
                    self.name,
                    interval,
                )
                stop.wait(interval)

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        with self._started(availableNow=True) as queries:
            for query in queries:
                query.awaitTermination()

    def finish(self) -> None:
        """Process the remaining data once the input has ended."""
        self.catch_up()

    def _begin_batch(self, batch_id: int) -> Load:
        """Start a load for a micro-batch. Only the latest batch can rerun, so one stored ID detects a retry."""
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        load_id = f"{self.name}-{query_id}-{batch_id}"
        state_file = VersionedStateFile(self.spark, f"{self.checkpoint}/begun")
        load = Load(load_id, is_retry=state_file.read() == load_id)
        state_file.write(load_id)
        return load

    @contextmanager
    def _started(self, **trigger_options) -> Iterator[list[StreamingQuery]]:
        queries = []
        try:
            for name, writer in self.writers().items():
                with overridden(self.spark, self.settings()):
                    queries.append(
                        writer.trigger(**trigger_options).start(
                            checkpointLocation=f"{self.checkpoint}/{name}"
                        )
                    )
            yield queries
        finally:
            for query in queries:
                query.stop()
        for query in queries:
            if error := query.exception():
                raise error


class AppendOnlyJob(StreamJob):
    """Base class for jobs whose rows are final when emitted, so Spark's file sink can append them exactly once."""

    @abstractmethod
    def rows(self) -> DataFrame:
        """Return the streaming DataFrame to append."""

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"results": create_file_sink(self.rows(), self.output)}

    def results(self) -> DataFrame:
        files.make_dirs(self.spark, self.output)
        return self.spark.read.schema(self.rows().schema).parquet(self.output)


def create_file_sink(df: DataFrame, path: str) -> DataStreamWriter:
    """Create a writer that appends a stream to a Parquet directory with exactly-once semantics."""
    return df.writeStream.format("parquet").options(path=path, **PARQUET_OPTIONS)


def _await_batch(query: StreamingQuery) -> None:
    """Block until the query's in-flight micro-batch, if any, completes."""

    def get_last_progress_timestamp() -> str | None:
        progress = query.lastProgress
        return progress["timestamp"] if progress else None

    initial_timestamp = get_last_progress_timestamp()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and get_last_progress_timestamp() == initial_timestamp
    ):
        query.awaitTermination(_POLL_INTERVAL_SECONDS)
