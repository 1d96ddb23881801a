"""A Bloom filter built from DataFrame operations, for filtering a corpus without shuffling its texts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parwatch.sources import scratch

# Maximum number of 64-bit words in a Bloom filter, which also caps the number of broadcast rows.
MAX_WORDS = 2**20
MAX_WORDS_SETTING = "spark.parwatch.sieveWords"

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


class BloomFilter:
    """Filters rows by key membership, with no false negatives and few false positives.

    Its size is capped regardless of the number of keys. Above four keys per word the false positive rate rises.
    Callers must follow it with an exact check, so that false positives only affect performance.
    """

    def __init__(self, keys: DataFrame, key: str):
        """Build the filter from the column ``key``, treating null as a regular key. ``keys`` is read twice."""
        max_words = int(keys.sparkSession.conf.get(MAX_WORDS_SETTING, str(MAX_WORDS)))
        self._key = key
        self._n_words = min(keys.count() // _KEYS_PER_WORD + 1, max_words)
        words_df = keys.groupBy(self._word().alias("_sieve_word")).agg(
            F.bit_or(self._bits()).alias("_sieve_bits")
        )
        self._words = scratch.materialize(words_df, "sieve")

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key might be in the filter."""
        return self._sifted(df, True)

    def stopped(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._sifted(df, False)

    def _sifted(self, df: DataFrame, keep_matches: bool) -> DataFrame:
        joined_df = df.join(
            F.broadcast(self._words), self._word() == F.col("_sieve_word"), "left"
        )
        matched_bits = F.coalesce("_sieve_bits", F.lit(0)).bitwiseAND(self._bits())
        return joined_df.filter((matched_bits == self._bits()) == keep_matches).drop(
            "_sieve_word", "_sieve_bits"
        )

    def _word(self) -> Column:
        return F.pmod(
            F.shiftright(F.xxhash64(self._key), 6 * _BITS_PER_KEY), F.lit(self._n_words)
        )

    def _bits(self) -> Column:
        bit_positions = (
            f"int(shiftright(xxhash64({self._key}), {6 * i}) & 63)"
            for i in range(_BITS_PER_KEY)
        )
        return F.expr(
            " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
        )


def bloom_semi_join(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Semi-join on ``key``, shuffling only the rows that pass a Bloom filter."""
    return BloomFilter(keys, key).passed(df).join(keys, key, "left_semi")


def bloom_anti_join(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Anti-join on ``key``, shuffling only the rows that pass a Bloom filter. ``df`` is read twice.

    The shuffled rows are sorted, so for a stored table with unique keys the row order is stable across task retries.
    """
    bloom_filter = BloomFilter(keys, key)
    return bloom_filter.stopped(df).unionByName(
        bloom_filter.passed(df).join(keys, key, "left_anti").sortWithinPartitions(key)
    )
