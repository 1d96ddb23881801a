"""Tests that skew-handling operators match the equivalent single-task computation."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from parwatch.config import DAY, TASK_ROWS_SETTING
from parwatch.operators import depegs, skew
from parwatch.operators.anomalies import robust_zscores
from parwatch.operators.components import connected_components
from parwatch.operators.medians import group_medians
from parwatch.operators.zscores import sample_zscores
from parwatch.plans import models
from parwatch.queries import reports
from parwatch.session import overridden
from parwatch.sources import ordered, scratch
from parwatch.sources.tables import PartitionedTable
from tests.compare import assert_same_rows, get_physical_plan
from tests.rows import T0, prices, table, collect_sorted_tuples

ROW_COUNT = 60_000
SMALL_TASK_SETTINGS = {TASK_ROWS_SETTING: "500"}


def count_rows_by_strategy(df):
    routed_df = skew.route_by_skew(
        df,
        "token",
        usual=lambda subset_df: subset_df.withColumn("way", F.lit("usual")),
        general=lambda subset_df: subset_df.withColumn("way", F.lit("general")),
        unless=skew.exceeds_group_limit(df),
    )
    return collect_sorted_tuples(routed_df.groupBy("token", "way").count())


@pytest.fixture
def uneven(spark):
    return prices(
        spark,
        [("HOT", T0, 1.0)] * 13 + [(None, T0, 1.0)] * 20 + [("hot", T0, 1.0)] * 12,
    )


@pytest.mark.usefixtures("small_groups")
def test_only_skewed_tokens_use_general_strategy(uneven):
    assert count_rows_by_strategy(uneven) == [
        (None, "general", 20),
        ("HOT", "general", 13),
        ("hot", "usual", 12),
    ]


@pytest.mark.usefixtures("small_groups")
def test_all_tokens_use_general_strategy_when_too_many_are_skewed(uneven, monkeypatch):
    monkeypatch.setattr(skew, "_MAX_LISTED", 1)
    assert count_rows_by_strategy(uneven) == [
        (None, "general", 20),
        ("HOT", "general", 13),
        ("hot", "general", 12),
    ]


@pytest.fixture
def scaled_down(spark):
    """Lower the AQE size thresholds so that a few thousand rows count as a skewed partition."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    with overridden(spark, settings):
        yield


@pytest.fixture
def mass_of_copies(spark):
    """Return prices in which a third of the rows are duplicates of a single row."""
    default_row_sql = (
        f"struct({T0} + id * 30, concat('T', id % 10000), 1 + id % 7 / 1e4D)"
    )
    row = F.expr(
        f"if(id % 3 = 0, struct({T0}L, 'HOT', 1.01D), {default_row_sql})"
    ).alias("row")
    return (
        spark.range(ROW_COUNT, numPartitions=12)
        .select(row)
        .select("row.*")
        .toDF("timestamp", "token", "price")
    )


def max_rows_per_task(df) -> int:
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()["task"]
    )
    assert len(partition_ids) == ROW_COUNT
    return partition_ids.value_counts().max()


@pytest.mark.usefixtures("scaled_down")
def test_join_null_safe_splits_hot_key_across_tasks(spark):
    df = spark.range(ROW_COUNT, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "id"
    )
    assert (
        max_rows_per_task(skew.join_null_safe(df, df.groupBy("key").count(), ["key"]))
        < 5_000
    )


@pytest.mark.usefixtures("scaled_down", "small_groups")
@pytest.mark.parametrize("score", [sample_zscores, robust_zscores])
def test_scoring_splits_duplicate_rows_across_tasks(mass_of_copies, score):
    assert max_rows_per_task(score(mass_of_copies)) < ROW_COUNT / 10


@pytest.mark.parametrize("span", [1, 7, 1000])
def test_with_previous_forward_fills_across_buckets(spark, span):
    rng = random.Random(span)
    positions = sorted(rng.sample(range(-100, 100), 60))
    rows = [
        (key, position, rng.choice([None, None, None, position]))
        for key in "ab"
        for position in positions
    ]
    expected, last_by_key = [], {}
    for key, position, value in rows:
        expected.append((key, position, value, last_by_key.get(key)))
        if value is not None:
            last_by_key[key] = value
    source_df = table(spark, "key STRING, place BIGINT, value BIGINT", rows)
    result_df = skew.with_previous(
        source_df, "before", F.col("value"), key="key", order=F.col("place"), span=span
    )
    assert collect_sorted_tuples(result_df) == expected


def test_repeat_rows_restores_any_number_of_copies(spark):
    counts = [(copies, copies) for copies in (1, 2, 4095, 4096, 4097, 20_000)]
    repeated_df = skew.repeat_rows(
        table(spark, "name BIGINT, copies BIGINT", counts), "copies"
    )
    assert collect_sorted_tuples(repeated_df.groupBy("name").count()) == counts


def test_medians_are_exact_for_groups_spanning_many_partitions(spark):
    rng = random.Random(5)
    groups = {
        "small": [1.0, 4.0],
        None: [7.0],
        "even": [rng.random() for _ in range(20_000)],
        "odd": [rng.gauss(0, 1) for _ in range(5_001)],
        "halves": [0.0] * 3_000 + [1.0] * 3_000,
        "mass": [0.5] * 3_000 + [rng.random() for _ in range(3_001)],
        "ledge": [0.0] * 2_000 + [1 + rng.random() for _ in range(2_000)],
    }
    rows = [(name, x) for name, values in groups.items() for x in [*values, None]]
    shuffle_settings = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, shuffle_settings):
        actual = dict(
            collect_sorted_tuples(
                group_medians(
                    table(spark, "name STRING, x DOUBLE", rows), ["name"], "x", "median"
                )
            )
        )
    assert actual == {
        name: statistics.median(values) for name, values in groups.items()
    }


def test_connected_components_follow_long_chains_and_ignore_self_loops(spark):
    chain = random.Random(6).sample(range(100, 140), 40)
    edges = [*zip(chain, chain[1:], strict=False), (7, 7), (2, 1), (1, 2), (3, 2)]
    components_df = connected_components(
        table(spark, "node BIGINT, other BIGINT", edges)
    )
    assert collect_sorted_tuples(components_df) == [
        (2, 1),
        (3, 1),
        *((node, 100) for node in range(101, 140)),
    ]


def test_row_numbers_are_contiguous_and_sort_splits_ties_across_partitions(spark):
    df = spark.range(9_000, numPartitions=9).selectExpr(
        "if(id % 10 = 0, id, 4500) AS x"
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = ordered.add_row_numbers(df, ["x"])
        partition_ids = (
            ordered.sort_globally(df, ["x"])
            .select(F.spark_partition_id().alias("task"))
            .toPandas()["task"]
        )
    assert collect_sorted_tuples(numbered_df) == [
        (position, x)
        for position, (x,) in enumerate(collect_sorted_tuples(df), start=1)
    ]
    assert partition_ids.value_counts().max() < 5_000


@pytest.fixture
def many_tokens(spark, tmp_path) -> str:
    """Write a 6,000-row price table with ten rows per token and return its parent directory."""
    levels = (1.0, 1.0001, 1.0, 1.0001, 1.003, 0.99, 1.0, 1.004, 0.98, 1.0)
    rows = [
        (f"T{token}", T0 + 60 * step, price)
        for token in range(600)
        for step, price in enumerate(levels)
    ]
    prices(spark, rows).write.parquet(f"{tmp_path}/prices.parquet")
    return str(tmp_path)


def max_rows_per_file(stored_df) -> int:
    return (
        stored_df.groupBy("_metadata.file_path").count().agg(F.max("count")).first()[0]
    )


def test_scoring_scales_task_count_with_row_count(spark, many_tokens):
    with overridden(spark, SMALL_TASK_SETTINGS):
        scores_df = sample_zscores(spark.read.parquet(f"{many_tokens}/prices.parquet"))
    assert (
        scores_df.withColumn("task", F.spark_partition_id())
        .toPandas()["task"]
        .value_counts()
        .max()
        < 1_000
    )


def test_rebuild_writes_scores_without_extra_shuffle(spark, warehouse, monkeypatch):
    rows = [
        (f"T{token}", T0 + step * DAY // 2, 1 + step % 5 / 1e3)
        for token in range(100)
        for step in range(36)
    ]
    warehouse.append_prices(prices(spark, [*rows, ("T1", None, 1.0), (None, T0, None)]))
    original_insert = PartitionedTable._insert
    plans = []

    def insert_spy(self, df, *args, **kwargs):
        plans.append(get_physical_plan(df))
        return original_insert(self, df, *args, **kwargs)

    monkeypatch.setattr(PartitionedTable, "_insert", insert_spy)
    with overridden(spark, SMALL_TASK_SETTINGS):
        models.build_models(warehouse, "sample")
    assert [plan.count("Exchange ") for plan in plans] == [1]
    assert_same_rows(warehouse.scores(), sample_zscores(warehouse.prices()))
    grouped_by_task = warehouse.zscores.read().groupBy(
        F.substring_index("_metadata.file_name", "-", 2)
    )
    for _, row_count, day_count in grouped_by_task.agg(
        F.count("*"), F.count_distinct("event_date")
    ).collect():
        assert row_count < 1_000
        assert day_count <= 7


def test_evenly_polled_hot_token_is_partitioned_without_join(spark, request):
    prices_df = prices(
        spark, [("HOT", T0 + step * 290, 1 + step % 11 / 1e4) for step in range(3_000)]
    )
    expected = collect_sorted_tuples(sample_zscores(prices_df))
    request.getfixturevalue("small_groups")
    with overridden(spark, SMALL_TASK_SETTINGS):
        scores_df = sample_zscores(prices_df)
    assert "Join " not in get_physical_plan(scores_df)
    assert collect_sorted_tuples(scores_df) == expected
    assert (
        scores_df.withColumn("task", F.spark_partition_id())
        .toPandas()["task"]
        .value_counts()
        .max()
        < 1_000
    )


def test_heatmap_aggregation_limits_rows_per_task(spark, many_tokens):
    with overridden(spark, SMALL_TASK_SETTINGS):
        heatmap_df = reports.zscore_heatmap(spark, many_tokens)
    assert max_rows_per_file(heatmap_df) < 1_000
    assert_same_rows(heatmap_df, reports.zscore_heatmap(spark, many_tokens))


def test_backtest_aggregation_limits_rows_per_task(spark, many_tokens, monkeypatch):
    prices_df = spark.read.parquet(f"{many_tokens}/prices.parquet")
    original_store = scratch._store
    max_row_counts = []
    expected = collect_sorted_tuples(depegs.alarm_backtest(prices_df))

    def store_spy(*args):
        stored_df = original_store(*args)
        max_row_counts.append(max_rows_per_file(stored_df))
        return stored_df

    monkeypatch.setattr(scratch, "_store", store_spy)
    with overridden(spark, SMALL_TASK_SETTINGS):
        assert collect_sorted_tuples(depegs.alarm_backtest(prices_df)) == expected
    assert max(max_row_counts) < 1_000


def test_latest_zscore_per_token_limits_rows_per_task(spark, many_tokens):
    with overridden(spark, SMALL_TASK_SETTINGS):
        latest_df = reports.latest_zscore_per_token(spark, many_tokens)
    assert max_rows_per_file(latest_df) < 100
    assert collect_sorted_tuples(latest_df) == collect_sorted_tuples(
        reports.latest_zscore_per_token(spark, many_tokens)
    )


def test_profile_keys_returns_row_count_and_keys_matching_each_predicate(
    uneven, monkeypatch
):
    predicates = [F.count("*") > 12, F.count("*") == 13, F.count("*") > 99]
    assert skew.profile_keys(uneven, "token", predicates) == (
        45,
        [{None, "HOT"}, {"HOT"}, set()],
    )
    assert skew.profile_keys(uneven, "token", predicates[1:]) == (45, [{"HOT"}, set()])
    assert skew.profile_keys(uneven.limit(0), "token", predicates[:1]) == (0, [set()])
    monkeypatch.setattr(skew, "_MAX_LISTED", 1)
    assert skew.profile_keys(uneven, "token", predicates) == (
        45,
        [None, {"HOT"}, set()],
    )
