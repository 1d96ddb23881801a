"""Test each pipeline stage on a synthetic corpus with toxic posts, boilerplate, duplicates and edge-case rows."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from parwatch.llm.corpus import ENCODING_VOCABULARY
from parwatch.llm.stored_order import with_stored_position
from parwatch.session import overridden
from parwatch.sources import scratch
from tests.llm import texts
from tests.llm.test_tokenizers import get_vocabulary_path
from tests.llm.test_toxicity import LABELS_SCHEMA, post

FOOTER = "Follow us for more"
POST_IDS = range(100, 600)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("planted")
    posts = [
        (n, post(n) + f"\n{FOOTER}" * (n % 3 == 0), "abc"[n % 3]) for n in POST_IDS
    ]
    duplicates = [(700, post(101), "a"), (701, post(102).upper() + " indeed", "b")]
    texts.make_documents(
        spark, texts.make_edge_case_rows() + posts + duplicates
    ).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in POST_IDS], LABELS_SCHEMA
    ).write.parquet(f"{path}/labels.parquet")
    return str(path)


@pytest.fixture(scope="module")
def outputs(spark, folder) -> dict[str, list]:
    """Run the stages on an input with conflicting column names and return each stage's rows."""
    docs = texts.with_conflicting_columns(
        spark.read.parquet(f"{folder}/documents.parquet")
    )
    results = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, folder)
        docs = scratch.materialize(result, name)
        results[name] = (result if name == "mixing" else docs).collect()
    return results


def test_all_stages_except_last_preserve_columns(outputs):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert outputs[name][0].__fields__ == outputs["input"][0].__fields__
        assert {
            row[column] for row in outputs[name] for column in texts.CONFLICTING_COLUMNS
        } == {"theirs"}


def test_toxicity_stage_removes_only_toxic_posts(outputs):
    removed = Counter(outputs["input"]) - Counter(outputs["toxicity"])
    assert sorted(row.doc_id for row in removed.elements()) == list(POST_IDS[::5])


def test_line_dedup_removes_only_footer_and_updates_lengths(outputs):
    def strip_footer(text: str | None) -> str | None:
        return text and text.removesuffix(f"\n{FOOTER}")

    expected = Counter(
        (row.doc_id, strip_footer(row.text), len(strip_footer(row.text) or ""))
        for row in outputs["toxicity"]
    )
    assert (
        Counter((row.doc_id, row.text, row.n_chars) for row in outputs["line_dedup"])
        == expected
    )


def test_near_duplicate_stage_removes_only_duplicates(outputs):
    removed = Counter(outputs["line_dedup"]) - Counter(outputs["near_duplicates"])
    assert sorted(row.doc_id for row in removed.elements()) == [4, 700, 701]


def test_keeps_one_intact_copy_of_heavily_duplicated_document(spark, folder):
    story = f"{texts.make_prose(30, 'headline')}\n{texts.make_prose(60, 'story')}"
    bodies = {n: texts.make_prose(40, n) if n % 3 else story for n in range(90)}
    docs = texts.make_documents(
        spark, [(n, f"{body}\n{FOOTER}") for n, body in bodies.items()]
    )
    cleaned_df = scratch.materialize(
        corpus_pipeline.remove_boilerplate(spark, docs, folder), "cleaned"
    )
    deduped_df = corpus_pipeline.remove_near_duplicates(spark, cleaned_df, folder)
    assert dict(deduped_df.select("doc_id", "text").collect()) == {
        n: body for n, body in bodies.items() if n % 3 or not n
    }


def test_mixing_repeats_whole_documents_up_to_three_times(outputs):
    row_counts = Counter(outputs["mixing"])
    assert (
        set(row_counts) <= set(outputs["near_duplicates"])
        and max(row_counts.values()) == 3
    )
    assert all(texts.split(row.text) for row in row_counts)


def test_token_sequences_follow_training_order(outputs):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(ENCODING_VOCABULARY))
    expected = [
        (n, row.doc_id, tokenizer.encode(row.text).ids)
        for n, row in enumerate(outputs["mixing"], 1)
    ]
    assert (
        sorted(
            (row.position, row.doc_id, row.token_ids) for row in outputs["bpe_encoding"]
        )
        == expected
    )


def test_end_to_end_run_matches_stage_by_stage_output(spark, folder, outputs):
    result = corpus_pipeline.run(spark, folder).orderBy("position").collect()
    assert result == sorted(outputs["bpe_encoding"], key=lambda row: row.position)


def test_encoding_handles_in_memory_edge_case_rows(spark, folder):
    encoded_df = corpus_pipeline.encode(
        spark, texts.make_documents(spark, texts.make_edge_case_rows()), folder
    ).orderBy("position")
    expected = [
        (doc_id, bool(texts.split(text)))
        for doc_id, text, _ in texts.make_edge_case_rows()
    ]
    assert [(row.doc_id, row.n_tokens > 0) for row in encoded_df.collect()] == expected


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_each_stage_handles_empty_input(spark, folder, name, stage):
    assert (
        scratch.materialize(
            stage(spark, texts.make_documents(spark, []), folder), name
        ).collect()
        == []
    )


def test_stored_positions_with_files_split_and_packed_into_partitions(spark, tmp_path):
    df = spark.range(1, 60_001, numPartitions=5).selectExpr(
        "id", "repeat(sha(string(id)), int(id div 20000)) AS pad"
    )
    df.write.option("parquet.block.size", 20_000).parquet(f"{tmp_path}/rows")
    with overridden(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "150k",
            "spark.sql.files.openCostInBytes": "1k",
        },
    ):
        indexed_df = with_stored_position(spark.read.parquet(f"{tmp_path}/rows"))
        assert indexed_df.filter("position = id").count() == 60_000
