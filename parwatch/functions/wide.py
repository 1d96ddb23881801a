"""Exact multi-precision arithmetic for integers wider than 64 bits, as SQL over bigints.

A wide integer is a list of bigint expressions: its base-2^30 digits, least significant first. Element-wise
addition and subtraction can leave digits negative or larger than the base; ``propagate_carries`` normalizes
them. Unlike decimals, which are limited to 126 bits, this uses only primitive types in generated code.
"""

from collections.abc import Sequence

DIGIT_BITS = 30

_DIGIT_MASK = 2**DIGIT_BITS - 1


def names(prefix: str, count: int) -> list[str]:
    """Return column names for the digits of a wide integer."""
    return [f"{prefix}_{i}" for i in range(count)]


def digits_to_columns(prefix: str, digits: Sequence[str]) -> dict[str, str]:
    """Map the column names generated by ``names`` to their digit expressions."""
    return dict(zip(names(prefix, len(digits)), digits, strict=True))


def propagate_carries(digits: Sequence[str]) -> list[str]:
    """Normalize each digit to [0, 2^30), appending one extra digit for the overflow and sign."""
    normalized, carry = [], None
    for digit in digits:
        total = f"({digit} + {carry})" if carry else f"({digit})"
        normalized.append(f"({total} & {_DIGIT_MASK}L)")
        carry = f"shiftright({total}, {DIGIT_BITS})"
    return [*normalized, carry]


def multiply(left: Sequence[str], right: Sequence[str]) -> list[str]:
    """Multiply two wide integers normalized by ``propagate_carries``. The shorter must have at most four digits."""
    partial_products = [[] for _ in range(len(left) + len(right) - 1)]
    for i, left_digit in enumerate(left):
        for j, right_digit in enumerate(right):
            partial_products[i + j].append(f"{left_digit} * {right_digit}")
    return [f"({' + '.join(terms)})" for terms in partial_products]


def squared(digits: Sequence[str]) -> list[str]:
    """Square a wide integer normalized by ``propagate_carries``. It must have at most four digits."""
    partial_products = [[] for _ in range(2 * len(digits) - 1)]
    for i, digit in enumerate(digits):
        partial_products[2 * i].append(f"{digit} * {digit}")
        for j in range(i + 1, len(digits)):
            partial_products[i + j].append(f"2L * {digit} * {digits[j]}")
    return [f"({' + '.join(terms)})" for terms in partial_products]


def as_double(digits: Sequence[str]) -> str:
    """Convert a wide integer to a double, accurate to one or two ULPs. The result is 0 only if the input is 0."""
    *lower_digits, result = propagate_carries(digits)
    for digit in reversed(lower_digits):
        result = f"({result} * {2**DIGIT_BITS}D + {digit})"
    return result
