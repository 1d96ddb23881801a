"""Validation and decoding of oracle responses, in built-in functions only.

A response's ``result`` is ``0x`` and five 256-bit words in hex. The expressions here read the ``result``,
``decimals`` and ``error`` columns of a response. They cut the result as bytes, which takes constant time,
where cutting text would count characters from its start.
"""

from enum import IntEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_DIGITS = 64
MAX_DECIMALS = 255

_ADDRESS_PATTERN = r"\A0x[0-9a-f]{40}\z"


class ResultWord(IntEnum):
    """The words of a result, in the order in which the oracle returns them."""

    ROUND_ID = 0
    ANSWER = 1
    STARTED_AT = 2
    UPDATED_AT = 3
    ANSWERED_IN_ROUND = 4


_IS_WELL_FORMED_SQL = f"""(
    octet_length(result) = {len("0x") + len(ResultWord) * WORD_DIGITS} AND startswith(result, '0x')
    AND unhex(string(substring(binary(result), 3))) IS NOT NULL
)"""


def canonical_address() -> Column:
    """``feed_address`` as a join key. Mixed case in an address is only a checksum."""
    return F.lower("feed_address")


def is_valid_address(address: Column) -> Column:
    """Whether a canonical address is ``0x`` and 40 hex digits."""
    return address.rlike(_ADDRESS_PATTERN)


def is_decodable() -> Column:
    """Whether the call succeeded and returned five whole words."""
    return F.expr(f"error IS NULL AND {_IS_WELL_FORMED_SQL}")


def rejection_reason() -> Column:
    """The first reason why a response yields no price, or null for a good response."""
    answer = _word_hex_sql(ResultWord.ANSWER)
    return F.expr(f"""CASE
        WHEN error IS NOT NULL THEN 'call_failed'
        WHEN {_IS_WELL_FORMED_SQL} IS NOT TRUE THEN 'malformed'
        WHEN decimals IS NULL OR decimals < 0 OR decimals > {MAX_DECIMALS} THEN 'bad_decimals'
        WHEN {_has_sign_bit(answer)} OR {answer} = repeat('0', {WORD_DIGITS}) THEN 'not_positive'
    END""")


def decoded(word: ResultWord) -> Column:
    """One word of a whole result as an exact number, under its lower-case name; null if it is too large.

    Round ids have 80 bits and become ``decimal(25,0)``, the signed answer ``decimal(38,0)``, and times bigints.
    """
    if word is ResultWord.ANSWER:
        inverted = f"translate({_word_hex_sql(word)}, '0123456789abcdefABCDEF', 'fedcba9876543210543210')"
        negative = f"try_subtract(-1, {_unsigned_decimal(f'binary({inverted})', 1)})"
        number = f"if({_has_sign_bit(_word_hex_sql(word))}, {negative}, {_unsigned_decimal(*_locate_word(word))})"
    elif word in (ResultWord.ROUND_ID, ResultWord.ANSWERED_IN_ROUND):
        number = f"try_cast({_unsigned_decimal(*_locate_word(word))} AS DECIMAL(25, 0))"
    else:
        number = _unsigned_long(*_locate_word(word))
    return F.expr(f"{number} AS {word.name.lower()}")


def decode_price() -> Column:
    """The price of a good response: its answer over 10^decimals, each taken as the nearest double."""
    # A hexadecimal floating-point literal rounds an answer of any width correctly.
    wide = f"try_cast(concat('0x', {_word_hex_sql(ResultWord.ANSWER)}, 'p0') AS DOUBLE)"
    answer = (
        f"coalesce(double({_unsigned_long(*_locate_word(ResultWord.ANSWER))}), {wide})"
    )
    return F.expr(f"try_divide({answer}, try_cast(concat('1e', decimals) AS DOUBLE))")


def _locate_word(word: ResultWord) -> tuple[str, int]:
    """The bytes that hold a word, and the position of its first digit in them."""
    return "binary(result)", len("0x") + word * WORD_DIGITS + 1


def _substring_sql(source: str, start: int, length: int) -> str:
    return f"string(substring({source}, {start}, {length}))"


def _word_hex_sql(word: ResultWord) -> str:
    return _substring_sql(*_locate_word(word), WORD_DIGITS)


def _has_sign_bit(digits: str) -> str:
    # The digits 8, 9 and a to f of either case all sort after 7.
    return f"{digits} >= '8'"


def _unsigned_long(source: str, start: int) -> str:
    low = _substring_sql(source, start + 48, 16)
    fits = f"{_substring_sql(source, start, 48)} = repeat('0', 48) AND NOT {_has_sign_bit(low)}"
    return f"if({fits}, bigint(conv({low}, 16, 10)), NULL)"


def _unsigned_decimal(source: str, start: int) -> str:
    high, low = (
        f"CAST(conv({_substring_sql(source, start + skip, 16)}, 16, 10) AS DECIMAL(20, 0))"
        for skip in (32, 48)
    )
    return f"if({_substring_sql(source, start, 32)} = repeat('0', 32), try_add(try_multiply({high}, {2**64}BD), {low}), NULL)"
