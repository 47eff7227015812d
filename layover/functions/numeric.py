"""Exactly rounded ratios and vector arithmetic."""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sums over vectors up to this length are unrolled for Spark codegen. Longer ones use F.aggregate.
MAX_UNROLL_LENGTH = 32


def total(terms: Iterable[Column]) -> Column:
    return functools.reduce(operator.add, terms)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without converting to floating point."""
    return F.call_function("div", dividend, F.lit(divisor))


def rounded_ratio(numerator: Column, denominator: Column, decimals: int = 4) -> Column:
    """Return the ratio of two counts, rounded half to even, or null if the denominator is 0.

    Rounding uses integer arithmetic because ties such as 1/160 have no exact binary representation.
    """
    scale = 10**decimals
    scaled = numerator.cast("long") * scale
    denominator = F.nullif(denominator, F.lit(0))
    quotient = integer_divide(scaled, denominator)
    round_up = 2 * (scaled % denominator) + quotient % 2 > denominator
    return (quotient + round_up.cast("long")) / scale


def _sum_elementwise(
    left: Column,
    right: Column,
    term_fn: Callable[[Column, Column], Column],
    length: int | None,
) -> Column:
    if length and length <= MAX_UNROLL_LENGTH:
        return total(term_fn(left[index], right[index]) for index in range(length))
    return F.aggregate(
        F.zip_with(left, right, term_fn), F.lit(0.0), lambda acc, x: acc + x
    )


def dot(left: Column, right: Column, length: int | None = None) -> Column:
    """Compute the dot product of two double arrays. Pass ``length`` to speed up short vectors."""
    return _sum_elementwise(left, right, lambda a, b: a * b, length)


def squared_distance(left: Column, right: Column, length: int | None = None) -> Column:
    """Compute the squared Euclidean distance between two double arrays."""
    return _sum_elementwise(left, right, lambda a, b: (a - b) * (a - b), length)
