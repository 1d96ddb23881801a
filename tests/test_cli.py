"""End-to-end CLI tests, from setup to reporting."""

import pytest

from parwatch import cli
from parwatch.operators.zscores import sample_zscores
from parwatch.sources.warehouse import Warehouse
from tests.compare import assert_same_rows
from tests.rows import (
    T0,
    make_address,
    batches,
    registry,
    make_response_line,
    responses,
    encode_round_data,
    collect_sorted_tuples,
)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a CLI command and returns its warehouse. ``@`` expands to ``tmp_path``."""
    for name, df in zip(("feeds", "wanted"), registry(spark), strict=True):
        df.write.parquet(str(tmp_path / name))
    response_rows = [
        (T0 + step, make_address(1), encode_round_data(10**8 + step, round_id=step))
        for step in range(3)
    ]
    responses(spark, [*response_rows, (T0, make_address(2), None)]).write.parquet(
        str(tmp_path / "poll")
    )

    def run_command(command: str) -> Warehouse:
        command = command.replace("POLL", "--responses @/poll REGISTRY")
        command = command.replace("REGISTRY", "--feeds @/feeds --wanted @/wanted")
        cli.main(
            f"--database {tmp_path.name} --location @/db {command}".replace(
                "@", str(tmp_path)
            ).split()
        )
        return Warehouse(spark, tmp_path.name)

    return run_command


def test_daily_pipeline(spark, run, tmp_path):
    run("setup")
    run("load POLL --load-id first")
    run("daily-run POLL --save @/states")
    states = spark.read.parquet(str(tmp_path / "states"))
    assert collect_sorted_tuples(
        states, "token", "total_rows", "new_rows", "zscore_status"
    ) == [("USDC", 6, 3, "unusual")]

    for command in (
        "publish-pages --token USDC --out @/out",
        "export-models --out @/out",
        "export-csv POLL --out @/out",
    ):
        run(command)
    published = {path.name for path in (tmp_path / "out").iterdir()}
    assert published == {
        "deviation",
        "zscore",
        "peg_health.parquet",
        "peg_zscores.parquet",
        "oracle_prices.csv",
    }


def test_backfill_and_repair(spark, run, tmp_path):
    (tmp_path / "old.csv").write_text(
        f"timestamp,token_symbol,price\n{T0},A,1.0\n{T0},A,1.0\n"
    )
    batches(spark, [(1, T0, "B", 1.0), (2, T0, "B", 0.5)]).write.parquet(
        str(tmp_path / "batches")
    )
    run("import-exports --exports @/old.csv")
    run("build-models --variant sample")
    run("append-snapshots --snapshots @/batches")
    assert run("build-models --variant sample --days 2024-03-01").scores().count() == 4
    assert run("merge-snapshots --snapshots @/batches").scores().count() == 3
    warehouse = run("compact --days 2024-03-01")
    assert collect_sorted_tuples(warehouse.scores(), "token", "price") == [
        ("A", 1.0),
        ("B", 0.5),
    ]


def test_streaming_commands(run, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "a.jsonl").write_text(make_response_line())
    run("catch-up --landing @/landing REGISTRY")
    run("stream-load-and-refresh POLL --until caught-up")
    warehouse = run("follow zscores --until finished")
    assert warehouse.prices().count() == 4
    assert_same_rows(warehouse.scores(), sample_zscores(warehouse.prices()))


def test_watch_quarantines_truncated_line(run, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "a.jsonl").write_text(make_response_line())
    run("catch-up --landing @/landing REGISTRY")
    # Deliberately truncate the first line to simulate a corrupt record.
    lines = (
        make_response_line()[:40],
        make_response_line(T0 + 1, result=encode_round_data(99_000_000)),
        make_response_line(error="timeout"),
    )
    (tmp_path / "landing" / "b.jsonl").write_text("\n".join(lines))
    warehouse = run("watch --landing @/landing REGISTRY --until caught-up")
    assert collect_sorted_tuples(warehouse.scores(), "price", "zscore") == [
        (0.99, pytest.approx(-(0.5**0.5))),
        (1.0, 0.0),
    ]
    assert collect_sorted_tuples(
        warehouse.recorded("unreadable_lines"), "raw_line", "status"
    ) == [(lines[0], "corrupt")]
    assert collect_sorted_tuples(
        warehouse.recorded("rejected_responses"), "reason"
    ) == [("call_failed",)]

    assert run("archive --cutoff 2024-03-02T00:00:01").prices().count() == 1
    assert collect_sorted_tuples(run("refresh").scores(), "price", "zscore") == [
        (0.99, 0.0)
    ]


def test_truncated_line_does_not_block_json_streams(spark, run, tmp_path):
    for name, df in zip(("feeds.json", "wanted.json"), registry(spark), strict=True):
        df.write.json(str(tmp_path / name))
    (tmp_path / "landing").mkdir()
    # Deliberately truncate the first line to simulate a corrupt record.
    (tmp_path / "landing" / "a.jsonl").write_text(
        f"{make_response_line()[:40]}\n{make_response_line()}"
    )
    source_args = "--responses @/landing --format json --until caught-up"
    registry_args = "--feeds @/feeds.json --wanted @/wanted.json"
    assert run(f"stream-load {source_args} {registry_args}").prices().count() == 1
    assert run(f"stream-rounds {source_args}").recorded("new_rounds").count() == 1
    run(f"stream-warnings {source_args} {registry_args}")


@pytest.mark.usefixtures("spark")
def test_runs_query_by_name(sample_dir, capsys):
    cli.main(["query", "table_stats", "--data", sample_dir])
    assert "distinct_tokens" in capsys.readouterr().out
