"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import logging
import signal
import threading
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from parwatch import schemas, session
from parwatch.config import ALL_TOKENS, POLL_SECONDS
from parwatch.operators.snapshots import combine_snapshots
from parwatch.operators.zscores import VARIANTS
from parwatch.plans import exports, loads, maintenance, models, pages
from parwatch.plans.freshness import zscore_freshness
from parwatch.queries.catalog import all_queries
from parwatch.sources import inputs
from parwatch.sources.warehouse import Warehouse
from parwatch.streaming import followers, loaders, monitors
from parwatch.streaming.job import StreamJob

PRICE_STREAMS = {
    "health": followers.HealthFollower,
    "latest-status": followers.LatestStatus,
    "refresh-zscores": followers.ZscoreRefresher,
    "zscores": monitors.LiveZscores,
    "status-alerts": monitors.StatusAlerts,
    "sliding-health": monitors.SlidingHealth,
    "critical-sessions": monitors.CriticalSessions,
    "silent-tokens": monitors.SilentTokens,
}

_OPTIONS = {
    "--responses": {
        "required": True,
        "help": "file or folder of typed oracle responses",
    },
    "--landing": {
        "required": True,
        "help": "folder in which the pollers' JSON-lines files land",
    },
    "--feeds": {"required": True, "help": "the feed registry"},
    "--wanted": {"required": True, "help": "the symbols to load"},
    "--format": {
        "default": "parquet",
        "choices": ("parquet", "orc", "json", "csv"),
        "help": "format of the inputs",
    },
    "--snapshots": {
        "required": True,
        "nargs": "+",
        "help": "Parquet snapshot batches, of either layout",
    },
    "--exports": {"required": True, "help": "folder of earlier CSV exports"},
    "--data": {"required": True, "help": "folder of input tables"},
    "--out": {"required": True, "help": "output folder; created if absent"},
    "--save": {"help": "new folder to write the result to, instead of showing it"},
    "--loaded-at": {
        "type": datetime.fromisoformat,
        "help": "load time in UTC (default: now)",
    },
    "--load-id": {"help": "name of the load; a named load can be retried safely"},
    "--variant": {
        "choices": tuple(VARIANTS),
        "default": "population",
        "help": "z-score definition",
    },
    "--days": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "UTC dates to work on (default: all)",
    },
    "--token": {"default": ALL_TOKENS, "help": "token to show (default: %(default)s)"},
    "--pick": {
        "choices": ("newest", "oldest"),
        "default": "newest",
        "help": "end of the slice to feature",
    },
    "--interval": {
        "type": float,
        "default": POLL_SECONDS,
        "help": "seconds between batches (default: %(default)s)",
    },
    "--retries": {
        "type": int,
        "help": "give up after so many failed retries in a row (default: never)",
    },
    "--cutoff": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "UTC time from which frames stay whole",
    },
    "--until": {
        "choices": ("stopped", "caught-up", "finished"),
        "default": "stopped",
        "help": "run on until stopped; process what has arrived; or do that and emit everything pending",
    },
    "stream": {"choices": tuple(PRICE_STREAMS)},
    "name": {
        "choices": tuple(all_queries()),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
}
_REGISTRY = ("--feeds", "--wanted", "--format")
_POLL = ("--responses", *_REGISTRY)
_LOAD = (*_POLL, "--loaded-at", "--load-id")
_STREAM = ("--interval", "--retries", "--until")

_COMMAND_REGISTRY: dict[str, tuple[Callable[["Run"], object], tuple[str, ...]]] = {}


class Run(argparse.Namespace):
    """Parsed CLI options, with accessors for the Spark session, warehouse and inputs they configure."""

    @cached_property
    def spark(self) -> SparkSession:
        active = SparkSession.getActiveSession()
        return active or (
            session.get_local_session(self.cores)
            if self.cores
            else session.get_cluster_session()
        )

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.database, self.location)

    def registry(self) -> tuple[DataFrame, DataFrame]:
        """Read the feed registry and the watchlist."""
        return self._read(self.feeds, schemas.FEEDS_SCHEMA), self._read(
            self.wanted, schemas.WATCHLIST_SCHEMA
        )

    def poll(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Read the oracle responses, the feed registry and the watchlist."""
        return self._read(self.responses, schemas.RESPONSES_SCHEMA), *self.registry()

    def batches(self) -> DataFrame:
        """Read and combine the snapshot batches from all input paths."""
        dfs = (
            inputs.read_files(self.spark, path, schemas.SNAPSHOT_BATCHES_SCHEMA)
            for path in self.snapshots
        )
        return combine_snapshots(*dfs)

    def deliver(self, result: DataFrame) -> None:
        """Write the result to Parquet if ``--save`` is set; otherwise show its first rows."""
        if self.save:
            result.write.parquet(self.save)
        else:
            result.show(truncate=60)

    def drive(self, job: StreamJob) -> None:
        """Run a streaming job in the ``--until`` mode. A continuous run stops gracefully on SIGINT or SIGTERM."""
        if self.until == "caught-up":
            job.catch_up()
        elif self.until == "finished":
            job.finish()
        else:
            stop_event = threading.Event()
            for signum in (signal.SIGINT, signal.SIGTERM):
                signal.signal(signum, lambda *_: stop_event.set())
            job.run(self.interval, stop_event, self.retries)

    def _read(self, path: str, schema: str) -> DataFrame:
        return inputs.read_files(self.spark, path, schema, self.format)


def command(*options: str) -> Callable:
    """Register the decorated function as a subcommand named after it, with the given options."""

    def register(handler: Callable[[Run], object]) -> Callable[[Run], object]:
        _COMMAND_REGISTRY[handler.__name__.replace("_", "-")] = handler, options
        return handler

    return register


@command("--save")
def setup(run: Run) -> None:
    """Create the raw table, the health view and the z-score table. Idempotent."""
    models.setup_warehouse(run.warehouse)
    run.deliver(models.describe_relations(run.warehouse))


@command(*_LOAD)
def load(run: Run) -> None:
    """Append prices from oracle responses and quarantine responses without a valid price."""
    loads.daily_price_load(run.warehouse, *run.poll(), run.loaded_at, run.load_id)


@command(*_LOAD)
def load_and_refresh(run: Run) -> None:
    """Load responses, then replace the health view and the sample z-score table."""
    loads.load_and_refresh(run.warehouse, *run.poll(), run.loaded_at, run.load_id)


@command(*_LOAD, "--save")
def daily_run(run: Run) -> None:
    """Load responses, build both models and report each token's state."""
    run.deliver(
        loads.daily_monitoring_run(
            run.warehouse, *run.poll(), run.loaded_at, run.load_id
        )
    )


@command("--variant", "--days")
def build_models(run: Run) -> None:
    """Rebuild the health view and z-score table, or recompute only the z-scores affected by the given days."""
    run.warehouse.ensure_raw_table()
    if run.days:
        models.refresh_zscores(run.warehouse, run.days, run.variant)
    else:
        models.build_models(run.warehouse, run.variant)


@command("--save")
def freshness(run: Run) -> None:
    """Show which days of the z-score table are stale relative to the raw table."""
    run.deliver(zscore_freshness(run.warehouse).orderBy("event_date", ascending=False))


@command()
def refresh(run: Run) -> None:
    """Recompute the stale days of the z-score table using its stored variant."""
    run.warehouse.ensure_raw_table()
    models.catch_up_zscores(run.warehouse, run.warehouse.stored_variant() or "sample")


@command("--load-id", "--save")
def report(run: Run) -> None:
    """Report each token's current state without refreshing the models."""
    run.deliver(models.token_states(run.warehouse, run.load_id))


@command("--snapshots", "--loaded-at", "--load-id")
def append_snapshots(run: Run) -> None:
    """Append fetched snapshots. Each batch is all-or-nothing."""
    loads.append_batches(
        run.warehouse, run.batches(), loaded_at=run.loaded_at, load_id=run.load_id
    )


@command("--snapshots", "--loaded-at", "--load-id")
def merge_snapshots(run: Run) -> None:
    """Upsert fetched snapshots by token and epoch second, and rescore the affected days."""
    report = maintenance.merge_batches(
        run.warehouse, run.batches(), run.loaded_at, run.load_id
    )
    models.rescore_days(run.warehouse, report.days)


@command("--exports", "--loaded-at", "--load-id")
def import_exports(run: Run) -> None:
    """Backfill the raw table from previous CSV exports and quarantine invalid lines."""
    loads.import_export_lines(
        run.warehouse,
        inputs.read_lines(run.spark, run.exports),
        run.loaded_at,
        run.load_id,
    )


@command("--days")
def compact(run: Run) -> None:
    """Deduplicate the raw table and rescore the affected days."""
    models.rescore_days(
        run.warehouse,
        maintenance.deduplicate_history(run.warehouse, run.days).partitions,
    )


@command("--days")
def repack(run: Run) -> None:
    """Compact the raw table's small files, keeping every row."""
    maintenance.compact_history_files(run.warehouse, run.days)


@command("--cutoff")
def archive(run: Run) -> None:
    """Move readings from more than a day before the cutoff from the raw table to the archive."""
    maintenance.archive_history(run.warehouse, run.cutoff)


@command(*_POLL, "--out")
def export_csv(run: Run) -> None:
    """Overwrite the CSV export in the output directory with prices from oracle responses."""
    exports.fetch_and_export(*run.poll(), run.out)


@command("--out")
def export_models(run: Run) -> None:
    """Export the health relation and the z-score table by token, newest first."""
    exports.export_health(run.warehouse.health(), run.out)
    exports.export_zscores(run.warehouse.scores(), run.out)


@command("--token", "--pick", "--out")
def publish_pages(run: Run) -> None:
    """Write all datasets for the deviation and z-score pages."""
    for name, page in pages.warehouse_pages(run.warehouse, run.token, run.pick).items():
        pages.publish_page(page, f"{run.out}/{name}")


@command("--landing", *_REGISTRY)
def catch_up(run: Run) -> None:
    """Load the JSON-lines files that have landed since the last run, then exit."""
    loaders.LandedFileLoader(run.warehouse, run.landing, *run.registry()).catch_up()


@command("--landing", *_REGISTRY, *_STREAM)
def watch(run: Run) -> None:
    """Continuously load JSON-lines files from the landing directory and refresh health and sample z-scores."""
    run.drive(loaders.LandingWatcher(run.warehouse, run.landing, *run.registry()))


@command(*_POLL, *_STREAM)
def stream_load(run: Run) -> None:
    """Continuously load responses from a directory."""
    run.drive(
        loaders.ResponseLoader(
            run.warehouse, run.responses, *run.registry(), file_format=run.format
        )
    )


@command(*_POLL, *_STREAM)
def stream_load_and_refresh(run: Run) -> None:
    """Continuously load responses from a directory and refresh health and sample z-scores."""
    run.drive(
        loaders.RefreshingLoader(
            run.warehouse, run.responses, *run.registry(), file_format=run.format
        )
    )


@command("--responses", "--format", *_STREAM)
def stream_rounds(run: Run) -> None:
    """Maintain a deduplicated change feed of oracle updates."""
    run.drive(followers.NewRoundsJob(run.warehouse, run.responses, run.format))


@command(*_POLL, *_STREAM)
def stream_warnings(run: Run) -> None:
    """Maintain a table of watchlist symbols whose feed is missing or failing."""
    run.drive(
        followers.FeedWarningsJob(
            run.warehouse, run.responses, *run.registry(), run.format
        )
    )


@command("stream", *_STREAM)
def follow(run: Run) -> None:
    """Run the selected streaming job on the raw table."""
    run.drive(PRICE_STREAMS[run.stream](run.warehouse))


@command("name", "--data", "--save")
def query(run: Run) -> None:
    """Run a named query on a directory of input tables."""
    run.deliver(all_queries()[run.name](run.spark, run.data))


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected subcommand."""
    parser = argparse.ArgumentParser(
        prog="parwatch", description="Price monitoring for dollar-pegged tokens."
    )
    parser.add_argument(
        "--database", default="parwatch", help="catalog database (default: %(default)s)"
    )
    parser.add_argument(
        "--location", help="folder of the database (default: the catalog's own)"
    )
    parser.add_argument(
        "--cores", type=int, help="run on this machine with so many cores"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in _COMMAND_REGISTRY.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])

    run = parser.parse_args(argv, Run())
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("parwatch").setLevel(logging.INFO)
    _COMMAND_REGISTRY[run.command][0](run)
