"""Score toxicity by compression distance.

One zstandard dictionary is trained on words characteristic of toxic texts, and another on non-toxic texts. Each window
of a text is compressed with both, and is a hit if the toxic dictionary's compression gain exceeds a calibrated
threshold. A window is a single word with a space on each side: in longer windows, the few bytes saved on a toxic word
are lost in the noise from surrounding words. The score is a calibrated function of the passages with the most hits, so
adding non-toxic text does not dilute it.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parwatch.llm import sampling
from parwatch.llm.batches import WordCache, EncodedWords, map_texts, slices, split_words
from parwatch.llm.columns import pack_rows, unpack_rows
from parwatch.operators.skew import join_null_safe
from parwatch.sources import scratch

# Per-class limits on the training sample, and the minimum score at which a text is classified as toxic.
SAMPLE_ROWS = 4000
SAMPLE_BYTES = 8 * 2**20
TOXICITY_THRESHOLD = 0.7

_TOXIC_DICTIONARY_BYTES = 32 * 2**10
_ORDINARY_DICTIONARY_BYTES = 110 * 2**10
# Compressible padding, since zstandard would otherwise store a single word uncompressed.
_WINDOW_PADDING = bytes(24)
# zstandard does not search the last bytes of a dictionary for matches.
_DICTIONARY_SUFFIX = b"\n" * 8
# Search deep enough to find a whole-word match among many words with the same stem.
_SEARCH_LOG = 7

# A word is characteristic of toxic texts if it, or its prefix, meets both the minimum lift and the minimum
# log-likelihood ratio (in nats).
_STEM_BYTES = (5, 7)
_MIN_LIFT = 12
_MIN_LOG_LIKELIHOOD_RATIO = 7

_PASSAGE_WINDOWS = (50, 400)
_THRESHOLDS = np.arange(0.1, 0.8, 0.1)
# A hit's weight grows linearly with its gain above the threshold and saturates at this margin.
_HIT_SATURATION_MARGIN = 0.2
_FOLDS = 4
_RIDGE_PENALTY = 0.1
_NEWTON_STEPS = 50

_MODEL_SCHEMA = "dictionaries ARRAY<BINARY>, threshold DOUBLE, weights ARRAY<DOUBLE>"
_ASCII_NON_ALPHA_TO_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)


@dataclass(frozen=True)
class ToxicityModel:
    """The toxic and non-toxic dictionaries, the gain threshold for a hit, and the logistic regression weights."""

    dictionaries: tuple[bytes, bytes]
    threshold: float
    weights: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    text: str = "text",
    *,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Train in a single task on a sample of whole texts, capped at ``sample_rows`` and ``sample_bytes`` per class.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with a null in either are ignored. Texts are deduplicated and
    treated as toxic if at least half of their labels are. If either class has no examples, every text scores near 0.
    """
    mean_labels_df = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.expr("avg(double(toxic)) AS toxic"))
    )
    labelled_df = join_null_safe(
        docs.select("doc_id", *sampling.sampling_columns(text)),
        mean_labels_df,
        ["doc_id"],
    )
    deduplicated_df = labelled_df.groupBy("draw", "n_bytes").agg(
        F.expr("avg(toxic) >= 0.5 AS toxic")
    )
    with scratch.staged(deduplicated_df, "labelled") as candidates_df:
        class_sizes = dict(candidates_df.groupBy("toxic").count().collect())
        label_by_hash = {
            text_hash: is_toxic
            for is_toxic in class_sizes
            for text_hash in sampling.select_sample_hashes(
                candidates_df.filter(F.col("toxic") == is_toxic),
                sample_rows,
                sample_bytes,
            )
        }
    if len(set(label_by_hash.values())) < 2:
        return _UNTRAINED_MODEL
    toxic_prior = class_sizes[True] / sum(class_sizes.values())

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = pa.Table.from_batches(batches).sort_by("draw")
        is_toxic = np.array(
            [label_by_hash[text_hash] for text_hash in sample["draw"].to_pylist()]
        )
        model = _Trainer(sample["text"].combine_chunks(), is_toxic, toxic_prior).fit()
        yield pa.RecordBatch.from_pylist([asdict(model)])

    (model_row,) = (
        sampling.get_sampled_texts(docs, text, label_by_hash)
        .coalesce(1)
        .mapInArrow(fit_partition, _MODEL_SCHEMA)
        .collect()
    )
    return ToxicityModel(
        tuple(map(bytes, model_row.dictionaries)),
        model_row.threshold,
        np.array(model_row.weights),
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text: str = "text",
    cutoff: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Add ``score``, the estimated probability of toxicity, and ``predicted``: 1 if ``score >= cutoff``, else 0.

    The score depends only on the text, so duplicates score the same. Null or empty text is scored as having no hits.
    """
    scored_df = pack_rows(
        docs, score=map_texts(text, partial(_Scorer, model), "double")
    )
    return unpack_rows(
        scored_df.withColumn("predicted", (F.col("score") >= cutoff).cast("int")),
        "score",
        "predicted",
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text: str = "text",
    cutoff: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` predicts as toxic, leaving the columns unchanged."""
    return (
        score_toxicity(pack_rows(docs, text=text), model, cutoff=cutoff)
        .filter("predicted <=> 0")
        .select("row.*")
    )


class _Scorer:
    """Scores batches of texts, compressing each distinct window once per task."""

    def __init__(self, model: ToxicityModel):
        self._model = model
        compressors = _build_compressors(model.dictionaries)
        self._memo = WordCache(
            lambda words: _compression_gains(compressors, words).tolist()
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = _plain_words(texts)
        self._memo.learn(words.distinct)
        gains = np.fromiter(map(self._memo.known.__getitem__, words.distinct), float)[
            words.index
        ]
        features = [
            _extract_features(gains[start:end], self._model.threshold)
            for start, end in pairwise(words.offsets)
        ]
        return pa.array(
            [_logistic(row @ self._model.weights) for row in features], pa.float64()
        )


class _Trainer:
    """Fits a model to a sample. Thresholds are calibrated on texts held out from dictionary training."""

    def __init__(self, texts: pa.Array, is_toxic: np.ndarray, toxic_prior: float):
        word_to_id, encoded_texts = {}, []
        for words in map(_plain_words, slices(texts)):
            word_ids = np.array(
                [
                    word_to_id.setdefault(word, len(word_to_id))
                    for word in words.distinct
                ],
                np.int32,
            )[words.index]
            encoded_texts += [
                word_ids[start:end] for start, end in pairwise(words.offsets)
            ]
        # Drop near-duplicates so they do not count as independent samples. They usually share a word-trigram MinHash.
        representatives = {
            (is_toxic[i], _trigram_minhash(word_ids)): i
            for i, word_ids in enumerate(encoded_texts)
        }
        self._texts = [encoded_texts[i] for i in representatives.values()]
        self._is_toxic = is_toxic[list(representatives.values())]
        self._toxic_share = toxic_prior
        self._words = np.array(list(word_to_id), object)
        utf8_words = pa.array(self._words, pa.binary())
        stem_ids = [
            pc.binary_slice(utf8_words, 0, size).dictionary_encode().indices.to_numpy()
            for size in _STEM_BYTES
        ]
        self._groupings = [np.arange(len(utf8_words)), *stem_ids]

    def fit(self) -> ToxicityModel:
        folds = np.argsort(np.argsort(self._is_toxic, kind="stable")) % _FOLDS
        gains = {}
        for fold in np.unique(folds):
            held_out = np.flatnonzero(folds == fold)
            word_ids = np.flatnonzero(
                self._texts_with(self._groupings[0], folds == fold)
            )
            word_gains = np.zeros(len(self._words))
            word_gains[word_ids] = _compression_gains(
                _build_compressors(self._dictionaries(folds != fold)),
                self._words[word_ids],
            )
            gains |= {i: word_gains[self._texts[i]] for i in held_out}
        calibrations = (
            self._calibrate([gains[i] for i in sorted(gains)], threshold)
            for threshold in _THRESHOLDS
        )
        _, threshold, weights = min(
            calibrations, key=lambda calibration: calibration[0]
        )
        return ToxicityModel(self._dictionaries(folds >= 0), threshold, weights)

    def _dictionaries(self, train_mask: np.ndarray) -> tuple[bytes, bytes]:
        toxic_mask = train_mask & self._is_toxic
        nontoxic_mask = train_mask & ~self._is_toxic
        doc_freqs = [
            (
                self._texts_with(group_ids, toxic_mask),
                self._texts_with(group_ids, nontoxic_mask),
            )
            for group_ids in self._groupings
        ]
        word_mask, *stem_masks = (
            _has_significant_lift(*pair)[group_ids]
            for pair, group_ids in zip(doc_freqs, self._groupings, strict=True)
        )
        toxic_counts, nontoxic_counts = doc_freqs[0]
        toxic_word_ids = np.flatnonzero(
            word_mask | np.any(stem_masks, axis=0) & (nontoxic_counts == 0)
        )
        toxic_windows = [
            _pad_word(word)
            for word in np.repeat(
                self._words[toxic_word_ids], toxic_counts[toxic_word_ids]
            )
        ]
        nontoxic_texts = [
            b" ".join(self._words[self._texts[i]])
            for i in np.flatnonzero(nontoxic_mask)
        ]
        return _train_dictionary(
            toxic_windows, _TOXIC_DICTIONARY_BYTES
        ), _train_dictionary(nontoxic_texts, _ORDINARY_DICTIONARY_BYTES)

    def _texts_with(self, group_ids: np.ndarray, text_mask: np.ndarray) -> np.ndarray:
        """Return the document frequency of each word group among the texts selected by ``text_mask``."""
        counts = np.zeros(len(group_ids), np.int64)
        for i in np.flatnonzero(text_mask):
            counts[group_ids[self._texts[i]]] += 1
        return counts

    def _calibrate(
        self, gains: list[np.ndarray], threshold: float
    ) -> tuple[float, float, np.ndarray]:
        """Fit a logistic regression reweighted to the true class priors, and return its loss, threshold and weights."""
        features = np.array(
            [_extract_features(text_gains, threshold) for text_gains in gains]
        )
        labels = self._is_toxic
        sample_weights = np.where(
            labels,
            self._toxic_share / labels.mean(),
            (1 - self._toxic_share) / (1 - labels.mean()),
        )

        def loss(weights: np.ndarray) -> float:
            margins = np.where(labels, 1, -1) * (features @ weights)
            return (
                sample_weights @ np.logaddexp(0, -margins)
                + _RIDGE_PENALTY / 2 * weights @ weights
            )

        weights = np.zeros(features.shape[1])
        for _ in range(_NEWTON_STEPS):
            probs = _logistic(features @ weights)
            gradient = (
                features.T @ (sample_weights * (probs - labels))
                + _RIDGE_PENALTY * weights
            )
            hessian = features.T * (
                sample_weights * probs * (1 - probs)
            ) @ features + _RIDGE_PENALTY * np.eye(len(weights))
            step = np.linalg.solve(hessian, gradient)
            while loss(weights - step) > loss(weights):
                step /= 2
            weights -= step
            if np.abs(step).max() < 1e-6:
                return loss(weights), float(threshold), weights
        raise ArithmeticError("The calibration did not converge")


def _plain_words(texts: pa.Array) -> EncodedWords:
    """Lowercase texts and split them into words, treating non-alphabetic ASCII characters as separators."""
    lowercased = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    return split_words(
        pa.array(
            [text.translate(_ASCII_NON_ALPHA_TO_SPACE) for text in lowercased],
            pa.large_string(),
        )
    )


def _trigram_minhash(word_ids: np.ndarray) -> int:
    words = word_ids.tolist()
    return min(map(hash, zip(words, words[1:], words[2:])), default=hash(tuple(words)))


def _has_significant_lift(
    toxic_counts: np.ndarray, nontoxic_counts: np.ndarray
) -> np.ndarray:
    """Return a mask of the counts whose lift in toxic texts exceeds ``_MIN_LIFT`` and passes a likelihood-ratio test."""
    base_rate = (toxic_counts.sum() + 1) / (
        toxic_counts.sum() + nontoxic_counts.sum() + 2
    )
    total_counts = np.maximum(toxic_counts + nontoxic_counts, 1)
    log_likelihood_ratio = toxic_counts * np.log(
        np.maximum(toxic_counts, 1) / total_counts / base_rate
    )
    log_likelihood_ratio += nontoxic_counts * np.log(
        np.maximum(nontoxic_counts, 1) / total_counts / (1 - base_rate)
    )
    return (
        toxic_counts / base_rate > _MIN_LIFT * nontoxic_counts / (1 - base_rate)
    ) & (log_likelihood_ratio >= _MIN_LOG_LIKELIHOOD_RATIO)


def _pad_word(word: bytes) -> bytes:
    return b" " + word + b" " + _WINDOW_PADDING


def _train_dictionary(samples: list[bytes], max_bytes: int) -> bytes:
    """Train a zstandard dictionary, or just concatenate the distinct samples if they fit in ``max_bytes``."""
    concatenated = b"".join(
        sample.removesuffix(_WINDOW_PADDING) for sample in dict.fromkeys(samples)
    )
    if len(concatenated) <= max_bytes:
        return concatenated
    chunks = [
        sample[start : start + 256]
        for sample in samples
        for start in range(0, len(sample), 256)
    ]
    return zstandard.train_dictionary(
        max_bytes, chunks, k=32, d=6, split_point=1.0
    ).as_bytes()


def _build_compressors(
    dictionaries: tuple[bytes, bytes],
) -> list[zstandard.ZstdCompressor]:
    """Build a compressor per dictionary from raw content, without entropy tables, so a match costs the same in both."""
    compressors = []
    for content in dictionaries:
        params = zstandard.ZstdCompressionParameters.from_level(
            6,
            source_size=128,
            dict_size=len(content),
            min_match=4,
            search_log=_SEARCH_LOG,
        )
        dictionary = zstandard.ZstdCompressionDict(
            content + _DICTIONARY_SUFFIX, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        compressors.append(
            zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
        )
    return compressors


def _compression_gains(
    compressors: list[zstandard.ZstdCompressor], words: list[bytes] | np.ndarray
) -> np.ndarray:
    """Return each window's log ratio of compressed sizes (non-toxic / toxic dictionary), excluding frame overhead."""
    windows = list(map(_pad_word, words))
    toxic_sizes, nontoxic_sizes = (
        np.fromiter(map(len, map(compressor.compress, windows)), int)
        - len(compressor.compress(_WINDOW_PADDING))
        for compressor in compressors
    )
    return np.log1p(nontoxic_sizes) - np.log1p(toxic_sizes)


def _extract_features(gains: np.ndarray, threshold: float) -> np.ndarray:
    """Return an intercept term and, for each passage length, log1p of the maximum weighted hit count in a passage."""
    hits = np.flatnonzero(gains > threshold)
    cumulative_hits = np.append(
        0, np.cumsum(np.minimum((gains[hits] - threshold) / _HIT_SATURATION_MARGIN, 1))
    )
    max_hits = [
        (
            cumulative_hits[np.searchsorted(hits, hits + span)] - cumulative_hits[:-1]
        ).max(initial=0)
        for span in _PASSAGE_WINDOWS
    ]
    return np.append(1, np.log1p(max_hits))


def _logistic(log_odds: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


_UNTRAINED_MODEL = ToxicityModel(
    (_WINDOW_PADDING, _WINDOW_PADDING),
    np.inf,
    -20 * _extract_features(np.zeros(0), np.inf),
)
