"""Compare each corpus query on the sample tables with its reference SQL or Python implementation."""

import html
import re
import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from parwatch.llm import corpus, queries
from tests.compare import assert_same_rows
from tests.llm import texts
from tests.llm.test_curriculum import compute_tiered_targets
from tests.llm.test_grid_join import brute_force_vector_components
from tests.llm.test_tokenizers import get_vocabulary_path

SQL_BY_QUERY = {
    queries.exact_copies: queries.EXACT_DUPLICATES_SQL,
    queries.near_copy_components: queries.NEAR_DUPLICATE_COMPONENTS_SQL,
    queries.site_line_dedup: queries.SITE_LINE_DEDUP_SQL,
}


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return pa.table(connection.sql(sql))


def column(data_dir: str, table_name: str, column_name: str) -> dict:
    """Read a column into a dict keyed by the ID in the table's first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def odd_corpus(sample_dir, tmp_path_factory) -> str:
    """Write the sample documents plus edge-case rows and return their directory."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    sample = pq.read_table(f"{sample_dir}/documents.parquet")
    edge_cases = [
        {"doc_id": doc_id, "text": text, "source": source}
        for doc_id, text, source in texts.make_edge_case_rows()
    ]
    pq.write_table(
        pa.concat_tables([sample, pa.Table.from_pylist(edge_cases, sample.schema)]),
        corpus_dir / "documents.parquet",
    )
    return str(corpus_dir)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, odd_corpus, query):
    assert_same_rows(query(spark, odd_corpus), run_sql(odd_corpus, SQL_BY_QUERY[query]))


def test_curriculum_mix(spark, sample_dir):
    mix = queries.curriculum_mix(spark, sample_dir).toPandas()
    sizes = {
        doc_id: len(texts.split(text))
        for doc_id, text in column(sample_dir, "documents", "text").items()
    }
    assert len(mix) == len(sizes) and dict(zip(mix.doc_id, mix["size"])) == sizes
    assert (
        mix.first_position.dropna().is_monotonic_increasing
        and (mix.taken <= 3 * mix["size"]).all()
    )
    by_source = mix.groupby("source")
    assert by_source.target.max().to_dict() == pytest.approx(
        compute_tiered_targets(by_source["size"].sum().to_dict())
    )
    assert (
        (by_source.taken.sum() - by_source.target.max()).abs()
        <= by_source["size"].max() / 2
    ).all()


def test_secret_spans(spark, large_dir):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    text_by_id = column(large_dir, "documents", "text")
    rows = queries.secret_spans(spark, large_dir).collect()
    for row in rows:
        base_spans = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, pattern, group, min_length) in enumerate(rules)
            for match in re.finditer(pattern, text_by_id[row.doc_id])
            if len(match[group]) >= min_length
        )
        assert row.base_sha256 == sha256_hex(
            ",".join(span for _, _, span in base_spans)
        )
        assert row[1:4] == tuple(
            sum(rank == n for _, rank, _ in base_spans) for n in range(3)
        )
        assert {span for _, _, span in base_spans} <= set(row.spans.split(","))
    assert (
        len(rows) == len(text_by_id)
        and sum(row.n_random for row in rows) <= len(rows) / 1000
    )


def test_page_main_texts(spark, sample_dir):
    def extract_article(page: str) -> str:
        markup = page[page.index("<article>") : page.index("</article>")]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())

    expected = {
        n: (extract_article(page), len(extract_article(page)))
        for n, page in column(sample_dir, "pages", "html").items()
    }
    assert {
        row.page_id: row[2:]
        for row in queries.page_main_texts(spark, sample_dir).collect()
    } == expected


def test_toxicity_precision_and_recall_on_held_out_labels(spark, large_dir):
    labels = column(large_dir, "labels", "toxic")
    rows = queries.toxicity_scores(spark, large_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    y_true, y_pred = np.array(
        [
            (labels[r.doc_id], r.predicted)
            for r in rows
            if r.held_out and r.doc_id in labels
        ]
    ).T
    assert y_true[y_pred == 1].mean() >= 0.95 and y_pred[y_true == 1].mean() >= 0.8


def test_held_out_labels_do_not_affect_scores(spark, sample_dir, tmp_path):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    for label in labels:
        label["toxic"] ^= zlib.crc32(str(label["doc_id"]).encode()) % 3 == 1
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert_same_rows(
        queries.toxicity_scores(spark, str(tmp_path)),
        queries.toxicity_scores(spark, sample_dir),
    )


def test_bpe_round_trips(spark, sample_dir):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(corpus.ENCODING_VOCABULARY))
    expected = []
    for doc_id, text in column(sample_dir, "documents", "text").items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(decoded))
        )
    assert sorted(queries.bpe_round_trips(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_document_token_counts(spark, sample_dir):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(corpus.COUNTING_VOCABULARY))
    expected = []
    for doc_id, text in column(sample_dir, "documents", "text").items():
        count = len(tokenizer.encode(text, add_special_tokens=False).ids)
        expected.append((doc_id, len(text.encode()), count, count > 1024))
    assert sorted(queries.document_token_counts(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_embedding_components(spark, sample_dir):
    matrix = np.array(
        [
            vector
            for _, vector in sorted(
                column(sample_dir, "embeddings", "embedding").items()
            )
        ]
    )
    assert sorted(queries.embedding_components(spark, sample_dir).collect()) == sorted(
        brute_force_vector_components(matrix, 0.9)
    )
