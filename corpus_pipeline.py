"""Pipeline that transforms raw documents into token sequences in training order.

Each stage is a function ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. Its output is written to
Parquet and read back as the next stage's ``docs``, so executor loss only reruns tasks of the current stage. All
stages except the last preserve the input columns, and empty input produces empty output.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parwatch.llm import corpus
from parwatch.llm.columns import pack_rows, word_count
from parwatch.llm.curriculum import plan_mix, training_order
from parwatch.llm.jaccard_join import drop_near_duplicates
from parwatch.llm.line_dedup import drop_boilerplate_lines
from parwatch.llm.stored_order import with_stored_position
from parwatch.llm.toxicity import drop_toxic
from parwatch.llm.trie_bpe import encode_documents
from parwatch.sources import scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels.

    Empty documents are kept, and duplicates are either all kept or all dropped.
    """
    return drop_toxic(docs, corpus.train_corpus_toxicity_model(spark, sf_dir))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines per source and recompute ``n_chars``.

    No rows are dropped, and rows without boilerplate are unchanged. Duplicate documents are counted once, so a
    heavily duplicated document reaches the deduplication stage, which keeps one copy.
    """
    cleaned = drop_boilerplate_lines(
        pack_rows(docs, text="text", source="source"), "source", count_copies=False
    )
    n_chars = F.length("clean_text").cast("long")
    updated_row = (
        F.col("row")
        .withField("text", F.col("clean_text"))
        .withField("n_chars", n_chars)
    )
    row = F.when(F.col("n_dropped") > 0, updated_row).otherwise(F.col("row"))
    return cleaned.select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id per group. Documents with no words are all kept."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents according to the curriculum, in training order. Documents with no words are excluded."""
    packed = pack_rows(docs, doc_id="doc_id", text="text", source="source")
    return training_order(
        plan_mix(packed, corpus.tiered_schedule(packed), word_count("text"))
    ).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, returning each row's ``position`` in storage order, token ids and decoded text."""
    indexed = with_stored_position(docs.select("doc_id", "lang", "source", "text"))
    encoded = encode_documents(
        indexed, corpus.load_vocabulary(corpus.ENCODING_VOCABULARY), decode=True
    )
    n_tokens = F.array_size("token_ids").cast("long").alias("n_tokens")
    return encoded.select(
        "doc_id", "position", "lang", "source", n_tokens, "token_ids", "decoded"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on the documents in ``sf_dir`` and return the final output."""
    docs = corpus.read_corpus_table(spark, sf_dir, "documents")
    *earlier_stages, (last_name, last_stage) = STAGES
    with ExitStack() as staged_tables:
        for name, stage in earlier_stages:
            # Release the previous table once this one is written, so at most two copies of the corpus exist.
            with staged_tables.pop_all():
                docs = staged_tables.enter_context(
                    scratch.staged(stage(spark, docs, sf_dir), name)
                )
        return scratch.materialize(last_stage(spark, docs, sf_dir), last_name)
