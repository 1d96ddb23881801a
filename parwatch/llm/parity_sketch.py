"""Parity sketches of shingle sets, computed on the executors during the Jaccard similarity join.

Each shingle flips one bit of a sketch. Shingles that two sets share flip the same bits in both, so the Hamming distance
of two sketches is at most the size of the sets' symmetric difference. If that is at most ``k``, the sketches differ in
at most ``k`` of their 64-bit blocks, and by the pigeonhole principle any ``k + 1`` blocks include at least one match.
"""

from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from parwatch.llm.batches import split_words

_FIRST_BAND_SIZE = 128
_MIN_BLOCKS = 64
# Use twice as many blocks as can differ, so that a set can drop blocks that are very frequent in the corpus.
_BLOCKS_PER_DIFFERENCE = 2
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text with at least one but fewer than ``width`` words produces a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words.distinct), np.uint64)[
        words.index
    ]
    multipliers = np.array(
        [xxhash.xxh3_64_intdigest(b"", position) | 1 for position in range(width)],
        np.uint64,
    )

    def hash_shingles(word_hashes: np.ndarray) -> np.ndarray:
        if not len(word_hashes):
            return word_hashes
        shingle_hashes = np.sort(
            np.correlate(word_hashes, multipliers[: len(word_hashes)])
        )
        return shingle_hashes[
            np.append(True, shingle_hashes[1:] != shingle_hashes[:-1])
        ]

    return [hash_shingles(hashes[start:end]) for start, end in pairwise(words.offsets)]


def parity_sketch(shingles: np.ndarray, n_blocks: int) -> np.ndarray:
    """Build a sketch of ``n_blocks`` 64-bit blocks by flipping the bit selected by each shingle's hash."""
    sketch = np.zeros(n_blocks, np.uint64)
    np.bitwise_xor.at(
        sketch, _block_indices(shingles, n_blocks), np.uint64(1) << (shingles & 63)
    )
    return sketch


def band_keys(
    shingles: np.ndarray, threshold_pct: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield the block join keys, and how many can be dropped, for each size band in which the set could match.

    Each band's upper bound is twice the previous one, and a pair is joined in the band of its smaller set. As long as
    all sets drop keys in the same global order, two similar sets still share at least one key.
    """
    size = len(shingles)
    for upper_bound in (_FIRST_BAND_SIZE << band for band in count()) if size else ():
        if 100 * upper_bound >= threshold_pct * size:
            n_required = _max_differences(min(size, upper_bound), threshold_pct) + 1
            keys = _block_keys(shingles, _block_count(upper_bound, threshold_pct))
            if len(keys) < n_required:
                # The only matching blocks may be empty ones, so these rare sets all share a fallback join key.
                keys = np.append(keys, np.uint64(0))
            yield (keys + np.uint64(upper_bound)).view(np.int64), max(
                len(keys) - n_required, 0
            )
        if upper_bound >= size:
            return


def merge_similar(
    sets: list[np.ndarray], labels: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Return new component labels, merging the components of any two similar sets under the smaller label.

    A pair is verified only if its labels still differ and its sketches are within the Hamming distance bound.
    """
    sizes = np.array(list(map(len, sets)))
    labels = labels.copy()
    sketches = np.array(
        [
            parity_sketch(shingles, _block_count(int(sizes.max()), threshold_pct))
            for shingles in sets
        ]
    )
    for i, shingles in enumerate(sets):
        candidates = np.flatnonzero(labels[:i] != labels[i])
        distances = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(axis=1)
        for j in candidates[
            distances * (100 + threshold_pct)
            <= (sizes[candidates] + sizes[i]) * (100 - threshold_pct)
        ]:
            if labels[j] != labels[i] and _are_similar(
                shingles, sets[j], threshold_pct
            ):
                min_label, max_label = sorted((labels[i], labels[j]))
                labels[labels == max_label] = min_label
    return labels


def _are_similar(left: np.ndarray, right: np.ndarray, threshold_pct: int) -> bool:
    intersection_size = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * intersection_size >= threshold_pct * (
        len(left) + len(right) - intersection_size
    )


def _max_differences(smaller_size: int, threshold_pct: int) -> int:
    return smaller_size * (100 - threshold_pct) // threshold_pct


def _block_count(size: int, threshold_pct: int) -> int:
    return max(
        _BLOCKS_PER_DIFFERENCE * _max_differences(size, threshold_pct), _MIN_BLOCKS
    )


def _block_indices(shingles: np.ndarray, n_blocks: int) -> np.ndarray:
    return ((shingles >> 32) * n_blocks >> 32).view(np.int64)


def _block_keys(shingles: np.ndarray, n_blocks: int) -> np.ndarray:
    """Return a join key for each non-empty block.

    Sparse blocks often collide, so the key also includes an XOR checksum of the block's full shingle hashes. The
    checksum likewise matches in any block that contains no differing shingle.
    """
    checksums = np.zeros(n_blocks, np.uint64)
    np.bitwise_xor.at(checksums, _block_indices(shingles, n_blocks), shingles)
    return (parity_sketch(shingles, n_blocks) * _HASH_MULTIPLIER + checksums)[
        checksums != 0
    ]
