"""BPE encoding by depth-first traversal of a trie of distinct words, and decoding. Neither requires a shuffle.

Removing the last token from a word's encoding leaves the encoding of the remaining prefix. The only state needed is
therefore the last token of each prefix, and words with a common prefix share that state.
"""

from array import array
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parwatch.llm.batches import Kernel, WordCache, map_texts, map_values
from parwatch.llm.columns import pack_rows, unpack_rows
from parwatch.llm.vocabulary import Vocabulary, token_bytes

_MAX_CACHED_PAIRS = 300_000
_NO_MERGE = -1


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text", *, decode: bool = False
) -> DataFrame:
    """Add a ``token_ids`` column and, if ``decode`` is set, a ``decoded`` column with the round-tripped text.

    No special tokens are inserted, and there is no truncation or padding. An added token in the text maps to its own
    id. Null or empty text yields no ids. Rows are encoded independently, so duplicates get the same ids.
    """
    fields = ["token_ids", "decoded"] if decode else ["token_ids"]

    def make_kernel() -> Kernel:
        encoder = _Encoder(vocabulary)
        decoder = _Decoder(vocabulary)

        def encode_batch(texts: pa.Array) -> pa.Array:
            ids = encoder(texts)
            return pa.StructArray.from_arrays(
                [ids, decoder(ids)] if decode else [ids], fields
            )

        return encode_batch

    result_type = (
        "token_ids ARRAY<INT>, decoded STRING" if decode else "token_ids ARRAY<INT>"
    )
    encoded_df = pack_rows(docs, result=map_texts(text, make_kernel, result_type))
    return unpack_rows(encoded_df.select("row", "result.*"), *fields)


def decode_token_ids(token_ids: str, vocabulary: Vocabulary) -> Column:
    """Decode a column of ids, including added tokens. Null and unknown ids are skipped; a null array yields empty text.

    If the vocabulary has no decoder, the raw token strings are joined with spaces.
    """
    valid_ids = F.filter(
        token_ids, lambda token_id: token_id.between(0, len(vocabulary.tokens) - 1)
    )
    return map_values(
        F.coalesce(valid_ids, F.array()).cast("array<int>"),
        partial(_Decoder, vocabulary),
        "string",
    )


class Branch(NamedTuple):
    """The trie nodes a word adds below the node at ``depth``: one per byte of ``path``, plus a leaf for its last byte."""

    depth: int
    path: bytes
    word: bytes


def build_trie(words: list[bytes]) -> Iterator[Branch]:
    """Insert words into a trie and yield its branches in depth-first order.

    In sorted order, each word branches off the previous word's path, so nodes do not need to store their children.
    """
    previous_prefix = b""
    for word in sorted(words):
        prefix, depth = word[:-1], 0
        for byte, previous_byte in zip(prefix, previous_prefix):
            if byte != previous_byte:
                break
            depth += 1
        yield Branch(depth, prefix[depth:], word)
        previous_prefix = prefix


class _BoundaryMergeCache(dict):
    """Maps ``(token, next_token)`` to the result of merging a suffix of ``token`` with ``next_token``, if any.

    As merges are applied in rank order, a token's suffix is each of its nested right components in turn. The one used
    is the earliest that merges with the next token before being merged into its own token.
    """

    def __init__(self, merges: list[tuple[int, int, int]]):
        self._merged = {(left, right): merged for left, right, merged in merges}
        self._rank = {merged: rank for rank, (_, _, merged) in enumerate(merges)}
        self._right_part = {merged: right for _, right, merged in merges}

    def __missing__(self, pair: tuple[int, int]) -> int:
        if len(self) >= _MAX_CACHED_PAIRS:
            self.clear()
        suffix, next_token = pair
        result, parent_rank = _NO_MERGE, len(self._rank)
        while suffix is not None:
            merged = self._merged.get((suffix, next_token))
            if merged is not None and self._rank[merged] < parent_rank:
                result = merged
            suffix, parent_rank = self._right_part.get(suffix), self._rank.get(suffix)
        self[pair] = result
        return result


class _Encoder:
    """Encodes batches of texts. Word encodings are cached per task, and each batch's cache misses share one trie."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._absorptions = _BoundaryMergeCache(vocabulary.merges)
        self._lengths = [1] * len(vocabulary.tokens)
        for left, right, merged in vocabulary.merges:
            self._lengths[merged] = self._lengths[left] + self._lengths[right]
        added_tokens = {
            (token,): array("i", [token]).tobytes()
            for token in vocabulary.split.added.values()
        }
        self._memo = WordCache(self._encode_words, added_tokens)

    def __call__(self, texts: pa.Array) -> pa.Array:
        words_per_text = [self._vocabulary.split(text) for text in texts.to_pylist()]
        self._memo.learn(set(chain.from_iterable(words_per_text)))
        encoded = [
            b"".join(map(self._memo.known.__getitem__, words))
            for words in words_per_text
        ]
        offsets = np.cumsum([0, *map(len, encoded)]) // np.int32().itemsize
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.frombuffer(b"".join(encoded), np.int32)
        )

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Return each word's ids as packed int32s. ``last_tokens[n]`` is the last token of the path's first n bytes."""
        inner_ids = self._vocabulary.inner_byte_ids
        final_ids = self._vocabulary.final_byte_ids
        utf8_words = [word.encode() for word in words]
        last_tokens, encodings = [_NO_MERGE], {}
        for depth, path, word in build_trie(utf8_words):
            del last_tokens[depth + 1 :]
            for byte in path:
                self._descend(last_tokens, inner_ids[byte])
            self._descend(last_tokens, final_ids[word[-1]])
            encodings[word] = self._read_back(last_tokens)
        return [encodings[word] for word in utf8_words]

    def _descend(self, last_tokens: list[int], token: int) -> None:
        """Append the state for the next byte, merging its token leftwards until no merge applies."""
        depth = len(last_tokens)
        start = depth - 1
        while (
            start
            and (merged := self._absorptions[last_tokens[start], token]) != _NO_MERGE
        ):
            token = merged
            start = depth - self._lengths[merged]
        last_tokens.append(token)

    def _read_back(self, last_tokens: list[int]) -> bytes:
        tokens, end = array("i"), len(last_tokens) - 1
        while end:
            tokens.append(last_tokens[end])
            end -= self._lengths[last_tokens[end]]
        tokens.reverse()
        return tokens.tobytes()


class _Decoder:
    """Decodes batches of token id lists."""

    def __init__(self, vocabulary: Vocabulary):
        to_bytes = token_bytes if vocabulary.decodes_to_bytes else str.encode
        self._pieces = pa.array(map(to_bytes, vocabulary.tokens), pa.binary())
        self._separator = b"" if vocabulary.decodes_to_bytes else b" "

    def __call__(self, ids: pa.Array) -> pa.Array:
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._pieces.take(ids.flatten())),
            self._separator,
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )
