"""Count BPE tokens with vectorized merges over a ragged array of words. No shuffle is required.

Each pass applies every word's lowest-ranked merge. Words with no merges left are counted and removed from the array.
"""

from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parwatch.llm.batches import WordCache, map_texts
from parwatch.llm.columns import pack_rows, unpack_rows, text_or_empty
from parwatch.llm.vocabulary import Vocabulary

CONTEXT_TOKENS = 1024


def token_count(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Count a text's tokens without inserting special tokens. An added token in the text counts as 1, and null as 0."""
    return map_texts(text, partial(_TokenCounter, vocabulary), "bigint")


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    limit: int = CONTEXT_TOKENS,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 length), ``n_tokens``, and ``over_limit`` (whether the token count exceeds ``limit``).

    Rows are counted independently, including duplicates. Null or empty text has 0 bytes and 0 tokens.
    """
    n_bytes = F.octet_length(text_or_empty(text)).cast("long")
    counts_df = pack_rows(docs, n_bytes=n_bytes, n_tokens=token_count(text, vocabulary))
    return unpack_rows(
        counts_df.withColumn("over_limit", F.col("n_tokens") > limit),
        "n_bytes",
        "n_tokens",
        "over_limit",
    )


class _TokenCounter:
    """Counts tokens in batches of texts. Word counts are cached per task, and cache misses are processed together."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        left, right, self._merged = (
            np.array(vocabulary.merges, np.int64).reshape(-1, 3).T
        )
        self._no_rank = len(self._merged)
        pair_keys = np.append(left << 32 | right, np.iinfo(np.int64).max)
        self._ranks = np.argsort(pair_keys)
        self._pairs = pair_keys[self._ranks]
        self._memo = WordCache(
            self._count_words,
            {(token,): 1 for token in vocabulary.split.added.values()},
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        words_per_text = [self._vocabulary.split(text) for text in texts.to_pylist()]
        self._memo.learn(set(chain.from_iterable(words_per_text)))
        return pa.array(
            [sum(map(self._memo.known.__getitem__, words)) for words in words_per_text],
            pa.int64(),
        )

    def _count_words(self, words: list[str]) -> list[int]:
        """Return the token count of each word.

        ``symbols`` holds the active words concatenated, and ``ranks`` the rank of merging each symbol with the next.
        """
        symbols, lengths = self._spell(words)
        ranks = self._ranks_at(np.arange(len(symbols)), symbols, lengths)
        counts = np.zeros(len(words), np.int64)
        active_words = np.arange(len(words))
        while len(active_words):
            starts = np.cumsum(lengths) - lengths
            min_ranks = np.minimum.reduceat(ranks, starts)
            is_active = min_ranks < self._no_rank
            counts[active_words] = lengths

            keep_mask = np.repeat(is_active, lengths)
            merge_positions = _leftmost_of_overlapping(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )
            symbols[merge_positions] = self._merged[ranks[merge_positions]]
            keep_mask[merge_positions + 1] = False

            new_positions = np.cumsum(keep_mask)[merge_positions] - 1
            lengths = np.add.reduceat(keep_mask, starts)[is_active]
            active_words = active_words[is_active]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            stale_positions = np.concatenate([new_positions - 1, new_positions])
            ranks[stale_positions] = self._ranks_at(stale_positions, symbols, lengths)
        return counts.tolist()

    def _spell(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        utf8_words = [word.encode() for word in words]
        lengths = np.fromiter(map(len, utf8_words), np.int64)
        flat_bytes = np.frombuffer(b"".join(utf8_words), np.uint8)
        symbols = np.array(self._vocabulary.inner_byte_ids)[flat_bytes]
        ends = np.cumsum(lengths) - 1
        symbols[ends] = np.array(self._vocabulary.final_byte_ids)[flat_bytes[ends]]
        return symbols, lengths

    def _ranks_at(
        self, positions: np.ndarray, symbols: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        is_word_end = np.zeros(len(symbols), bool)
        is_word_end[np.cumsum(lengths) - 1] = True
        pair_keys = symbols[positions] << 32 | symbols.take(positions + 1, mode="clip")
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            (self._pairs[indices] == pair_keys) & ~is_word_end[positions],
            self._ranks[indices],
            self._no_rank,
        )


def _leftmost_of_overlapping(positions: np.ndarray) -> np.ndarray:
    """Select non-overlapping merge positions. In a run such as ``aaaa``, only the first, third, etc. pair can merge."""
    is_run_start = np.diff(positions, prepend=-2) > 1
    run_starts = np.maximum.accumulate(np.where(is_run_start, positions, 0))
    return positions[(positions - run_starts) % 2 == 0]
