"""Check targets against a reference water-filling implementation and positions against the schedule's integral."""

from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PySparkException

from parwatch.llm.columns import word_count
from parwatch.llm.corpus import tiered_schedule
from parwatch.llm.curriculum import plan_mix, training_order
from tests.compare import get_physical_plan
from tests.llm import texts

SCHEDULE_SCHEMA = "source STRING, time DOUBLE, weight DOUBLE"


def compute_tiered_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: rank % 3 + 1 for rank, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        remaining_budget, remaining_weight = sum(sizes.values()) - sum(
            targets.values()
        ), sum(weights.values())
        shares = {
            source: remaining_budget * weight / remaining_weight
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in shares if shares[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def build_tiered_plan(docs, **options):
    return plan_mix(docs, tiered_schedule(docs), word_count("text"), **options)


def make_skewed_rows() -> list[tuple]:
    counts = {
        "hot": 400,
        "B": 3,
        "a": 45,
        "é": 150,
        "\U0001f642": 60,
        "～": 70,
        None: 90,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [
        (n, texts.make_prose(5 + n % 37, n), source) for n, source in enumerate(sources)
    ] + [(-1, "", "wordless")]


@pytest.mark.parametrize(
    "rows", [make_skewed_rows(), texts.make_edge_case_rows()], ids=["uneven", "odd"]
)
def test_source_totals_are_within_half_a_document_of_targets(spark, rows):
    plan = build_tiered_plan(texts.make_documents(spark, rows)).collect()
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(texts.split(text))
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (n, len(texts.split(t))) for n, t, _ in rows
    )
    for source, target in compute_tiered_targets(sizes).items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            row.target == pytest.approx(target) and row.source_size == sizes[source]
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        epochs = [row.taken / row.size for row in source_rows if row.size]
        assert (
            set(epochs) <= {0, 1, 2, 3}
            and max(epochs, default=0) - min(epochs, default=0) <= 1
        )
    assert all(row.positions == [] for row in plan if not row.size)


def test_cumulative_tokens_match_schedule_integral(spark):
    knots = {
        "early": [(0, 4), (5, 0)],
        "late": [(2, 0), (4, 0), (6, 3), (10, 3)],
        "steady": [(0, 1), (10, 1)],
    }
    schedule_rows = [
        (source, float(time), float(weight))
        for source, points in knots.items()
        for time, weight in points
    ]
    docs = texts.make_documents(
        spark, [(n, "two words", [*knots, "unscheduled"][n % 4]) for n in range(2000)]
    )
    plan = plan_mix(
        docs,
        spark.createDataFrame(schedule_rows, SCHEDULE_SCHEMA),
        word_count("text"),
        budget=3500,
    )
    order = training_order(plan).collect()

    assert [row.position for row in order] == sorted(row.position for row in order)
    assert Counter(row.source for row in order) == {
        "early": 500,
        "late": 750,
        "steady": 500,
    }
    for source, points in knots.items():
        for time in (0.5, 2, 4.5, 5.5, 8, 10):
            grid = np.linspace(0, time, 20_001)
            expected_tokens = 100 * np.trapezoid(
                np.interp(grid, *zip(*points), left=0, right=0), grid
            )
            actual_tokens = sum(
                row.size
                for row in order
                if row.source == source and row.position <= time
            )
            assert actual_tokens == pytest.approx(expected_tokens, abs=1.1)
        epochs = [row.epoch for row in order if row.source == source]
        assert epochs == sorted(epochs)


def test_order_depends_on_seed_but_not_on_partitioning(spark):
    docs = texts.make_documents(spark, make_skewed_rows())
    orders = [
        [
            row.doc_id
            for row in training_order(build_tiered_plan(df, seed=seed)).collect()
        ]
        for df, seed in ((docs, 0), (docs.repartition(7, "text"), 0), (docs, 1))
    ]
    assert orders[0] == orders[1] != orders[2]


def test_oversized_budget_caps_each_source_at_max_epochs(spark):
    plan = build_tiered_plan(
        texts.make_documents(spark, make_skewed_rows()), budget=1e12, max_epochs=2
    )
    assert all(row.taken == 2 * row.size for row in plan.collect())


def test_rejects_negative_weight(spark):
    schedule = spark.createDataFrame(
        [("web", 0.0, 1.0), ("web", 1.0, -1.0)], SCHEDULE_SCHEMA
    )
    with pytest.raises(PySparkException, match="weights from 0 up"):
        plan_mix(texts.make_documents(spark, [(1, "a")]), schedule, word_count("text"))


def test_empty_input_and_conflicting_columns(spark):
    assert (
        training_order(build_tiered_plan(texts.make_documents(spark, []))).collect()
        == []
    )
    order = training_order(
        build_tiered_plan(
            texts.with_conflicting_columns(texts.make_documents(spark, [(1, "a b")]))
        )
    )
    texts.assert_conflicting_columns_preserved(order, "size", "position", "epoch")
    assert "rangepartitioning" in get_physical_plan(
        order
    ) and "Python" not in get_physical_plan(order)
