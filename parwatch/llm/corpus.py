"""Corpus table readers and configuration shared by the queries and the pipeline."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parwatch.llm.settings import apply_long_text_settings
from parwatch.llm.toxicity import ToxicityModel, fit_toxicity
from parwatch.llm.vocabulary import Vocabulary, read_vocabulary
from parwatch.sources.inputs import get_table_path
from parwatch.sources.ordered import add_row_numbers

TABLE_COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "toxic"),
    "pages": ("page_id", "url", "html"),
    "embeddings": ("vec_id", "embedding"),
}

# Vocabulary files used for encoding text and counting tokens.
ENCODING_VOCABULARY = "word_bpe_49k.json"
COUNTING_VOCABULARY = "byte_bpe_50k.json"

# Mean weights assigned to sources round-robin, and the initial weight of every source.
TIER_WEIGHTS = (1.0, 2.0, 3.0)
STARTING_WEIGHT = 2.0


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, selecting the columns listed in ``TABLE_COLUMNS``."""
    apply_long_text_settings(spark)
    return spark.read.parquet(get_table_path(data_dir, name)).select(
        *TABLE_COLUMNS[name]
    )


def load_vocabulary(file_name: str, folder: str | None = None) -> Vocabulary:
    """Load a vocabulary from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {file_name}")
    return read_vocabulary(str(Path(folder, file_name)))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the holdout split, the third of ids excluded from training. False for null."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in ``data_dir``, excluding the holdout split."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


def tiered_schedule(docs: DataFrame) -> DataFrame:
    """Build a curriculum schedule that starts with uniform source weights and shifts linearly towards higher tiers.

    Sources are sorted by code point, nulls last, and assigned ``TIER_WEIGHTS`` round-robin. Time runs from 0 to 1.
    Each source reaches its tier weight at the midpoint, so the tier weight is also its mean weight.
    """
    sources = add_row_numbers(
        docs.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    tier_weight = F.lit(list(TIER_WEIGHTS))[
        ((F.col("position") - 1) % len(TIER_WEIGHTS)).cast("int")
    ]
    endpoint_weights = F.array(
        F.lit(STARTING_WEIGHT), 2 * tier_weight - STARTING_WEIGHT
    )
    return sources.select(
        "source", F.posexplode(endpoint_weights).alias("time", "weight")
    )
