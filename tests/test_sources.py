"""Tests for readers, exports and scratch storage."""

import csv
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from parwatch import schemas
from parwatch.operators.health import peg_health
from parwatch.plans import exports, loads
from parwatch.session import overridden
from parwatch.sources import csv_exports, inputs, scratch
from tests.rows import (
    INCOMPLETE_READINGS,
    T0,
    make_address,
    list_data_files,
    prices,
    registry,
    responses,
    encode_round_data,
    table,
    collect_sorted_tuples,
)

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

# Synthetic symbols that exercise edge cases in CSV writing and parsing.
EDGE_CASE_SYMBOLS = [
    "",
    " ",
    "a,b",
    '"',
    '""',
    'a"b',
    "a\nb",
    "a\rb",
    "a\r\n",
    "\\",
    '\\"',
    "#",
    "NULL",
    "\t",
    "₮",
    "😀",
]


def test_csv_export_round_trips_losslessly_in_sorted_order(spark, tmp_path):
    symbols = [*EDGE_CASE_SYMBOLS, "a\0b", "\ufeff", "x" * 100_000]
    rows = [
        (T0 + step, symbol, 1 / (step + 3), 1e-17 * step)
        for symbol in symbols
        for step in range(3)
    ]
    with overridden(spark, NO_COALESCE_SETTINGS):
        path = csv_exports.export_csv(
            table(spark, schemas.SNAPSHOT_SCHEMA, rows), str(tmp_path / "new")
        )
    assert collect_sorted_tuples(csv_exports.read_export(spark, path)) == sorted(rows)

    symbols_by_file = []
    for part_file in sorted(list_data_files(path)):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            header, *records = csv.reader(csv_file)
        assert tuple(header) == schemas.SNAPSHOT_COLUMNS
        symbols_by_file.append([record[1] for record in records])
    assert len(symbols_by_file) > 1
    assert [
        symbol for file_symbols in symbols_by_file for symbol in file_symbols
    ] == sorted(symbols * 3)


def test_export_overwrites_only_previous_export_and_requires_prices(spark, tmp_path):
    def run_export(*answers):
        responses_df = responses(
            spark,
            [(T0, make_address(1), encode_round_data(answer)) for answer in answers],
        )
        return exports.fetch_and_export(responses_df, *registry(spark), str(tmp_path))

    (tmp_path / "notes.txt").write_text("kept")
    run_export(10**8)
    report = run_export(50_000_000, 125_000_000)
    with pytest.raises(loads.NoPricesError):
        run_export(0)

    assert collect_sorted_tuples(
        csv_exports.read_export(spark, report.path), "price"
    ) == [(0.5,), (1.25,)]
    assert report == exports.ExportReport(
        report.path, 2, 0.875, -0.125, 0.5, -12.5, 50.0
    )
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_health_files_sorted_by_name_match_row_number_order(spark, tmp_path):
    rows = [
        (f"T{index % 7}", T0 + index % 11, 1 + index / 1e4) for index in range(200)
    ] + INCOMPLETE_READINGS
    with overridden(spark, NO_COALESCE_SETTINGS):
        numbered_df = exports.export_health(
            peg_health(prices(spark, rows)), str(tmp_path)
        )
    part_files = sorted(list_data_files(str(tmp_path)))
    stored_rows = [
        tuple(row.values())
        for part_file in part_files
        for row in pq.read_table(part_file).to_pylist()
    ]
    assert len(part_files) > 1
    assert collect_sorted_tuples(numbered_df) == [
        (position, *row) for position, row in enumerate(stored_rows, start=1)
    ]


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_responses_round_trip_in_every_format(spark, tmp_path, file_format):
    responses_df = responses(
        spark,
        [
            (T0 + 0.5, make_address(1), encode_round_data(1)),
            (T0, make_address(2), None, None, 'two\n"lines"'),
        ],
    )
    responses_df.write.options(header=True, escape='"').save(
        str(tmp_path / "poll"), file_format
    )
    assert collect_sorted_tuples(
        inputs.read_files(spark, str(tmp_path), schemas.RESPONSES_SCHEMA, file_format)
    ) == collect_sorted_tuples(responses_df)


def test_each_file_header_applies_across_input_splits(spark, tmp_path):
    for name, header in (
        ("a", "timestamp,token_symbol,price"),
        ("b", "price,token_symbol,timestamp"),
    ):
        (tmp_path / f"{name}.csv").write_text(
            "\n".join([header, *[f"7,{name},1"] * 500])
        )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        parsed_df = csv_exports.parse_export_lines(
            inputs.read_lines(spark, str(tmp_path))
        )
    assert collect_sorted_tuples(
        parsed_df.groupBy("token", "timestamp", "price").count()
    ) == [("a", 7, 1.0, 500), ("b", 1, 7.0, 500)]


def test_staged_files_use_checkpoint_root_and_are_deleted_on_exit(spark):
    checkpoint_root = Path(scratch.get_checkpoint_root(spark))
    with scratch.staged(spark.range(5), "test") as staged_df:
        staging_dir = Path(staged_df.inputFiles()[0].removeprefix("file://")).parent
        assert staging_dir.parent == checkpoint_root
        assert staged_df.count() == 5
    assert not staging_dir.exists()


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=spark_context
    )
    assert scratch.get_checkpoint_root(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_root(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )
