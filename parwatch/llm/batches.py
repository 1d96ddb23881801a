"""Running Python over texts inside tasks, in memory that does not grow with the task."""

import gc
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from parwatch.llm.columns import text_or_empty
from parwatch.llm.settings import apply_long_text_settings

Kernel = Callable[[pa.Array], pa.Array]

SLICE_BYTES = 2**20
MEMO_BYTES = 96 * 2**20

_ENTRY_BYTES = 140
_BYTES_PER_CHARACTER = 5


def map_values(
    values: Column, make_kernel: Callable[[], Kernel], result_type: str
) -> Column:
    """One result per text or array. Each task makes one kernel and feeds it its values in ``slices``."""
    apply_long_text_settings(SparkSession.active())

    @F.arrow_udf(result_type)
    def in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for batch in batches:
            yield from map(kernel, slices(batch))
        # The worker lives on, and would keep the kernel's memo and Arrow's buffers beside those of the next task.
        del kernel
        gc.collect()
        pa.default_memory_pool().release_unused()

    return in_slices(values)


def map_texts(
    text: Column | str, make_kernel: Callable[[], Kernel], result_type: str
) -> Column:
    """``map_values`` for a kernel that is spared nulls, which become empty, and broken UTF-8, which becomes U+FFFD."""
    return map_values(F.make_valid_utf8(text_or_empty(text)), make_kernel, result_type)


def make_elementwise_kernel(
    function: Callable, result_type: str
) -> Callable[[], Kernel]:
    """A maker of kernels that call a plain function on each value."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def kernel(values: pa.Array) -> pa.Array:
        return pa.array(map(function, values.to_pylist()), arrow_type)

    return lambda: kernel


def slices(values: pa.Array) -> Iterator[pa.Array]:
    """Runs of whole values with about ``SLICE_BYTES`` bytes or elements each."""
    length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    filled = (
        np.cumsum(length(values).fill_null(0).to_numpy(), dtype=np.int64) // SLICE_BYTES
    )
    cuts = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), len(values)]
    return (values[start:end] for start, end in pairwise(cuts))


class EncodedWords(NamedTuple):
    """The words of some texts. Those of text ``i`` are ``distinct[index[offsets[i]:offsets[i + 1]]]``, as bytes."""

    distinct: np.ndarray
    index: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts at ASCII white space."""
    pieces = pc.ascii_split_whitespace(texts)
    flat = pieces.flatten().cast(pa.large_binary())
    is_word = pc.binary_length(flat).to_numpy() > 0
    coded = flat.filter(is_word).dictionary_encode()
    offsets = np.append(0, np.cumsum(is_word))[pieces.offsets.to_numpy()]
    return EncodedWords(
        coded.dictionary.to_numpy(zero_copy_only=False),
        coded.indices.to_numpy(),
        offsets,
    )


class WordCache:
    """Results by word in ``known``, computed in bulk. When it outgrows ``MEMO_BYTES``, all but ``fixed`` is dropped."""

    def __init__(
        self, compute: Callable[[list], Iterable], fixed: Mapping | None = None
    ):
        self._compute = compute
        self._fixed = fixed or {}
        self._bytes = 0
        self.known = dict(self._fixed)

    def learn(self, distinct_words: Iterable[Hashable]) -> None:
        """Make sure that all these words are known."""
        if self._bytes > MEMO_BYTES:
            self.known, self._bytes = dict(self._fixed), 0
        known = self.known
        new = [word for word in distinct_words if word not in known]
        if new:
            known.update(zip(new, self._compute(new), strict=True))
            self._bytes += _ENTRY_BYTES * len(new) + _BYTES_PER_CHARACTER * sum(
                map(len, new)
            )
