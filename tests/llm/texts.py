"""Synthetic test documents and pure-Python reference implementations for checking the operators."""

import random
import re
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

# Names that the operators use for intermediate and output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *"row id key count content site lines table size slice draw position epoch origin node serial locator".split(),
    *"page layout keeps result score predicted KEPT keep_id n_tokens token_ids secrets clean_text _sieve_word".split(),
    "odd.name",
)

_SYLLABLES = [consonant + vowel for consonant in "bdfglmnprstv" for vowel in "aeiou"]


def make_words(count: int, seed: Hashable) -> list[str]:
    """Generate deterministic pseudo-words of one to three syllables."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def make_prose(count: int, seed: Hashable) -> str:
    return " ".join(make_words(count, seed))


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    records = [
        (doc_id, text, "xx", *(source or ["web"]), len(text or ""))
        for doc_id, text, *source in rows
    ]
    return spark.createDataFrame(records, DOCUMENTS_SCHEMA)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, empty, blank and long texts, duplicate rows and IDs, and extreme IDs."""
    return [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \t\r\n", None),
        (None, make_prose(30, "nameless"), "b"),
        (None, make_prose(40, "also nameless"), None),
        (None, None, None),
        (4, make_prose(25, "twice"), "b"),
        (4, make_prose(25, "twice"), "b"),
        (5, make_prose(20, "one of two"), "a"),
        (5, make_prose(20, "two of two"), "b"),
        (6, "\n".join(make_prose(1000, line) for line in range(250)), "a"),
        (-(2**63), "Ünïcödé ΟΔΟΣ 日本語 🙂 \x00 end", "é"),
        (2**63 - 1, "x" * 100_000, "b"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("theirs").alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_conflicting_columns_preserved(
    result: DataFrame, *output_columns: str
) -> None:
    """Assert that each conflicting column appears once and keeps its input value unless it is an output column."""
    names = [name.lower() for name in result.columns]
    assert len(names) == len(set(names))
    row = result.first()
    assert all(
        row[name] == "theirs"
        for name in CONFLICTING_COLUMNS
        if name.lower() not in output_columns
    )
    assert all(row[name] != "theirs" for name in output_columns)


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node with the smallest node ID in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        min_label, max_label = sorted((labels[src], labels[dst]))
        if min_label != max_label:
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def min_doc_id(ids: Iterable[int | None]) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)
