"""Test toxicity scoring on held-out documents. All insults are made-up words."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from parwatch.llm import sampling
from parwatch.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm import texts

INSULTS = ["zork", "quibbler", "wazzock", "grumpkin", "schnörkel", "yuckface"]
LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def post(n: int) -> str:
    """Generate a post seeded by ``n``, inserting three insults if ``n`` is a multiple of five."""
    rng = random.Random(n)
    words = texts.make_words(rng.randint(20, 200), n)
    for insult in rng.sample(INSULTS, 3) if n % 5 == 0 else ():
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def make_training_tables(spark):
    labels = [(n, int(n % 5 == 0)) for n in range(100, 600)] + [
        (None, 1),
        (100, 1),
        (101, None),
        (9999, 1),
    ]
    docs = texts.make_documents(
        spark, [*texts.make_edge_case_rows(), *((n, post(n)) for n in range(100, 600))]
    )
    return docs, spark.createDataFrame(
        labels + [(n, 0) for n in range(7)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(*make_training_tables(spark))


def scores(spark, model, *input_texts: str | None) -> list[float]:
    rows = (
        score_toxicity(texts.make_documents(spark, enumerate(input_texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    return [row.score for row in rows]


def test_classifies_held_out_posts(spark, model):
    actual = scores(spark, model, *map(post, range(1000, 1300)))
    assert [score >= 0.7 for score in actual] == [n % 5 == 0 for n in range(1000, 1300)]


def test_detects_toxic_passage_regardless_of_length_case_or_punctuation(spark, model):
    clean_text = texts.make_prose(150_000, "clean")
    passage = "you zork and wazzock and quibbler"
    passage_score, embedded_score, obfuscated_score, clean_score = scores(
        spark,
        model,
        passage,
        f"{clean_text} {passage}",
        passage.upper().replace(" ", "!!|"),
        clean_text,
    )
    assert embedded_score >= passage_score == obfuscated_score >= 0.7 > clean_score


def test_detects_both_short_and_long_insults(spark, model):
    assert (
        min(scores(spark, model, "zork, zork, zork", "quibbler, quibbler, quibbler"))
        >= 0.7
    )


def test_model_does_not_depend_on_partitioning(spark, model):
    docs, labels = make_training_tables(spark)
    refit_model = fit_toxicity(
        texts.with_conflicting_columns(docs.repartition(5)), labels.repartition(2)
    )
    assert refit_model.dictionaries == model.dictionaries and list(
        refit_model.weights
    ) == list(model.weights)


@pytest.mark.parametrize(
    "labels", [[], [(100, 1)], [(101, 0)], [(100, 1), (101, 0)], [(1, 1), (3, 0)]]
)
def test_model_with_too_few_labels_flags_nothing(spark, labels):
    trained_model = fit_toxicity(
        make_training_tables(spark)[0], spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert max(scores(spark, trained_model, post(1001), "", None)) < 0.7


def test_samples_whole_distinct_texts_within_row_and_size_limits(spark):
    docs = texts.make_documents(
        spark, [(n, f"{n % 50:010}") for n in range(200)] + [(200, "long" * 1000)]
    )
    candidates_df = docs.select(*sampling.sampling_columns("text")).distinct()
    assert len(sampling.select_sample_hashes(candidates_df, 7, 10**6)) == 7
    sampled_df = sampling.get_sampled_texts(
        docs, "text", sampling.select_sample_hashes(candidates_df, 100, 125)
    )
    assert [len(row.text) for row in sampled_df.collect()] == [10] * 12


def test_edge_case_rows_empty_input_and_conflicting_columns(spark, model):
    docs = texts.with_conflicting_columns(
        texts.make_documents(
            spark, [*texts.make_edge_case_rows(), (None, post(5)), (4, post(5))]
        )
    )
    filtered_df = drop_toxic(docs, model)
    assert Counter(filtered_df.collect()) == Counter(
        docs.filter(~F.col("text").eqNullSafe(post(5))).collect()
    )
    texts.assert_conflicting_columns_preserved(
        score_toxicity(docs, model), "score", "predicted"
    )
    assert drop_toxic(texts.make_documents(spark, []), model).collect() == []
