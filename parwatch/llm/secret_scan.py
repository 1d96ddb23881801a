"""Detect credentials in text using known regex patterns and a random-string classifier.

Two character-level Markov models are trained on labelled samples, one on random strings and one on ordinary
identifiers. A long run of key characters is a secret if the log-likelihood ratio of some substring favours the random
model strongly enough.
"""

import re
import string
from bisect import bisect_left
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parwatch.llm import sampling
from parwatch.llm.batches import map_texts
from parwatch.llm.columns import pack_rows, unpack_rows

# Maps each pattern-based secret kind to its regex and the minimum length of the ``value`` capture group.
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(?P<value>AKIA[A-Z0-9]+)", 16),
    "hex": (r"(?P<value>[0-9a-f]{32,})", 32),
}
RANDOM_KIND = "random"

# Minimum run length to score, and the log-likelihood ratio threshold (in nats) for classifying a run as random.
MIN_RUN = 16
MIN_LOG_RATIO = 18.0

# Size limits of the text sample used to generate ordinary identifiers, and the number of random strings to generate.
SAMPLE_ROWS = 1000
SAMPLE_BYTES = 2**20
RANDOM_SAMPLES = 20_000

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
_KEY_CHARACTERS = "".join(_CHARACTER_CLASSES)
_KEY_CHARACTER = "[A-Za-z0-9+/_-]"
# Common key alphabets: lowercase and uppercase hex, base32, base36, base62 and base64 (standard and URL-safe).
_KEY_ALPHABETS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)
_CLASS_SMOOTHING_WEIGHT = 0.5
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "value_start": pa.int64(),
    }
)


def build_labelled_samples(
    docs: DataFrame,
    text_col: str = "text",
    *,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    random_samples: int = RANDOM_SAMPLES,
) -> DataFrame:
    """Generate synthetic training data (``sample``, ``is_random``) for an unlabelled corpus.

    Negative samples are identifiers built from at most ``sample_rows`` texts totalling at most ``sample_bytes``, so
    the model learns the corpus's languages. Positive samples are random strings over common key alphabets.
    """
    sample_hashes = sampling.select_sample_hashes(
        docs.select(*sampling.sampling_columns(text_col)).distinct(),
        sample_rows,
        sample_bytes,
    )
    identifiers_df = _generate_identifiers(
        sampling.get_sampled_texts(docs, text_col, sample_hashes)
    ).withColumn("is_random", F.lit(False))
    return identifiers_df.union(
        _generate_random_strings(docs.sparkSession, random_samples).withColumn(
            "is_random", F.lit(True)
        )
    )


def fit_log_ratios(samples: DataFrame) -> np.ndarray:
    """Estimate the log-likelihood ratio (random string vs. identifier) of each ASCII character transition.

    ``samples`` has columns ``sample`` and ``is_random``; rows with a null are ignored. Bigrams are counted in Spark,
    and only one count per label and pair of key characters is collected to the driver.
    """
    bigrams = F.explode(
        F.regexp_extract_all("sample", F.lit(f"(?=({_KEY_CHARACTER}{{2}}))"))
    ).alias("step")
    counts_df = (
        samples.dropna(subset=["is_random"])
        .select("is_random", bigrams)
        .groupBy("is_random", "step")
        .count()
    )
    counts = np.zeros((2, len(_KEY_CHARACTERS), len(_KEY_CHARACTERS)))
    for is_random, bigram, count in counts_df.collect():
        counts[int(is_random), *map(_KEY_CHARACTERS.index, bigram)] = count
    codes = list(_KEY_CHARACTERS.encode())
    log_ratios = np.zeros((128, 128))
    log_ratios[np.ix_(codes, codes)] = np.log(
        _transition_probabilities(counts[1]) / _transition_probabilities(counts[0])
    )
    return log_ratios


def find_secrets(
    docs: DataFrame,
    log_ratios: np.ndarray,
    text_col: str = "text",
    *,
    min_run: int = MIN_RUN,
    min_log_ratio: float = MIN_LOG_RATIO,
) -> DataFrame:
    """Add a ``secrets`` array of spans with ``kind``, ``start`` and exclusive ``end`` (zero-based code point offsets).

    A span covers the whole match, so an assignment's span includes the variable name; ``value_start`` is where masking
    must begin. Spans are ordered by start, then by kind as in ``PATTERNS``. Each pattern is matched left to right
    without overlap, and the models add random runs that do not overlap a matched value. Rows are scanned
    independently, and a null or empty text has no secrets.
    """
    scanner_factory = partial(_SecretScanner, log_ratios, min_run, min_log_ratio)
    secrets = map_texts(
        text_col,
        scanner_factory,
        "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, value_start: BIGINT>>",
    )
    return unpack_rows(pack_rows(docs, secrets=secrets), "secrets")


class _SecretScanner:
    """Finds secret spans in Arrow arrays of text."""

    def __init__(self, log_ratios: np.ndarray, min_run: int, min_log_ratio: float):
        self._log_ratios = log_ratios
        self._min_log_ratio = min_log_ratio
        self._patterns = [
            (kind, re.compile(pattern), min_length)
            for kind, (pattern, min_length) in PATTERNS.items()
        ]
        self._runs = re.compile(
            f"(?<!{_KEY_CHARACTER}){_KEY_CHARACTER}{{{min_run},}}={{0,2}}"
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._scan(text) for text in texts.to_pylist()], pa.list_(_SPAN_TYPE)
        )

    def _scan(self, text: str) -> list[tuple[str, int, int, int]]:
        spans = [
            (kind, *match.span(), match.start("value"))
            for kind, pattern, min_length in self._patterns
            for match in pattern.finditer(text)
            if len(match["value"]) >= min_length
        ]
        value_spans = sorted((value_start, end) for _, _, end, value_start in spans)
        starts = [start for start, _ in value_spans]
        max_ends = list(accumulate((end for _, end in value_spans), max, initial=0))
        for run in self._runs.finditer(text):
            is_disjoint = max_ends[bisect_left(starts, run.end())] <= run.start()
            if is_disjoint and self._best_log_ratio(run[0]) >= self._min_log_ratio:
                spans.append((RANDOM_KIND, *run.span(), run.start()))
        return sorted(spans, key=lambda span: span[1])

    def _best_log_ratio(self, run: str) -> float:
        """Return the maximum log-likelihood ratio of any substring, so that keys inside long paths are detected.

        Only a bigram's first occurrence can increase the score; otherwise a line of dashes would be a false positive.
        """
        codes = np.frombuffer(run.encode(), np.uint8)
        bigrams = np.ravel_multi_index((codes[:-1], codes[1:]), self._log_ratios.shape)
        unique_bigrams, first_indices = np.unique(bigrams, return_index=True)
        scores = np.minimum(self._log_ratios.flat[bigrams], 0)
        scores[first_indices] = self._log_ratios.flat[unique_bigrams]
        prefix_sums = np.append(0, np.cumsum(scores))
        return (prefix_sums - np.minimum.accumulate(prefix_sums)).max()


def _transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Compute character transition probabilities, smoothed by character class to handle unseen words."""
    membership = np.array(
        [
            [character in members for members in _CHARACTER_CLASSES]
            for character in _KEY_CHARACTERS
        ],
        float,
    )
    class_counts = membership.T @ counts @ membership + 1
    class_probs = (
        membership
        @ (class_counts / class_counts.sum(1, keepdims=True) / membership.sum(0))
        @ membership.T
    )
    character_probs = (counts + class_probs) / (counts.sum(1, keepdims=True) + 1)
    return (
        _CLASS_SMOOTHING_WEIGHT * class_probs
        + (1 - _CLASS_SMOOTHING_WEIGHT) * character_probs
    )


def _generate_identifiers(texts: DataFrame) -> DataFrame:
    """Format non-overlapping word trigrams as identifiers, using naming styles from code, paths and record ids."""
    trigrams = F.regexp_extract_all(
        F.lower("text"), F.lit(r"(?U)\b[a-z]+ [a-z]+ [a-z]+\b"), 0
    )
    words = F.col("words")
    words_hash = F.xxhash64("words")
    title_case = F.initcap(words)
    number = F.pmod(F.hash("words"), F.lit(3000))

    def join_words(phrase: Column, separator: str) -> Column:
        return F.replace(phrase, F.lit(" "), F.lit(separator))

    styles = [
        *(join_words(words, separator) for separator in ("", "_", "-", "/")),
        join_words(title_case, ""),
        join_words(title_case, "_"),
        join_words(F.upper(words), "_"),
        F.concat(join_words(title_case, ""), number),
        F.concat_ws(
            "-", number, join_words(words, "-"), F.pmod(words_hash, F.lit(10**9))
        ),
    ]
    identifier = F.array(*styles)[F.pmod(words_hash, F.lit(len(styles))).cast("int")]
    return texts.select(F.explode(trigrams).alias("words")).select(
        identifier.alias("sample")
    )


def _generate_random_strings(spark: SparkSession, count: int) -> DataFrame:
    alphabet = F.lit(list(_KEY_ALPHABETS))[
        (F.col("id") % len(_KEY_ALPHABETS)).cast("int")
    ]

    def sample_character(position: Column) -> Column:
        return F.substr(
            alphabet,
            F.pmod(F.xxhash64("id", position), F.length(alphabet)) + 1,
            F.lit(1),
        )

    characters = F.transform(F.sequence(F.lit(1), F.lit(32)), sample_character)
    return spark.range(count).select(F.array_join(characters, "").alias("sample"))
