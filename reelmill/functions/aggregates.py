"""Aggregate expressions with deterministic tie-breaking and well-defined edge cases."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    covar_pop,
    lit,
    pmod,
    shiftright,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from reelmill.functions.numbers import INTEGER_DECIMAL

# Counters are split into three digits of this many bits, which keeps the sums from overflowing
# for up to 2 * 10^12 rows per group.
_DIGIT_BITS = 21
_BASE = 2**_DIGIT_BITS


def nulls_last(value: Column) -> Column:
    """Build a sort key for ``top_by_score`` that orders nulls last."""
    return struct(value.isNull().alias("missing"), value.alias("value"))


def top_by_score(score: Column, condition: Column, **tie_breakers: Column) -> Column:
    """Select the highest-scoring row matching ``condition``, with ascending tie-breakers.

    Returns a struct of the tie-breakers and ``score``, or null if no row qualifies.
    """
    tie_breaker_cols = [value.alias(name) for name, value in tie_breakers.items()]
    sort_key = struct(
        (-score).alias("shortfall"), *tie_breaker_cols, score.alias("score")
    )
    return F.min(when(condition & score.isNotNull(), sort_key))


def pearson_corr(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation over non-null pairs, or null if either column is constant.

    ``corr`` raises on a constant column, and merging partial aggregates can give a constant column
    a tiny nonzero variance, so constant columns are detected by comparing min and max.
    """
    x, y = when(y.isNotNull(), x.cast("double")), when(x.isNotNull(), y.cast("double"))
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))


def exact_stddev(counter: Column, *, sample: bool) -> Column:
    """Compute the standard deviation of 64-bit counters using exact sums.

    The result is independent of row order, so equal deviations rank as ties. The variance
    numerator, ``n * sum(x^2) - sum(x)^2``, can overflow a decimal, so it is computed digit by
    digit as in long multiplication.
    """

    def exact_sum(term: Column) -> Column:
        return F.sum(term.cast(INTEGER_DECIMAL))

    digits = [
        counter.bitwiseAND(_BASE - 1),
        shiftright(counter, _DIGIT_BITS).bitwiseAND(_BASE - 1),
        shiftright(counter, 2 * _DIGIT_BITS),
    ]
    count = F.count(counter)
    squared_sum = _square_digits([exact_sum(digit) for digit in digits])
    numerator_digits = [
        count * exact_sum(row_term) - sum_term
        for row_term, sum_term in zip(_square_digits(digits), squared_sum)
    ]
    denominator = count.cast("double") * (count - 1 if sample else count)
    return sqrt(try_divide(_digits_to_double(numerator_digits), denominator))


def _square_digits(digits: list[Column]) -> list[Column]:
    """Square a three-digit number, returning digits least significant first, without carrying."""
    low, middle, high = digits
    return [
        low * low,
        2 * low * middle,
        2 * low * high + middle * middle,
        2 * middle * high,
        high * high,
    ]


def _digits_to_double(digits: list[Column]) -> Column:
    """Combine digits into a double. Carrying makes each non-negative, avoiding cancellation."""

    def make_state(carry: Column, value: Column, unit: Column) -> Column:
        return struct(
            carry.cast(INTEGER_DECIMAL).alias("carry"),
            value.alias("value"),
            unit.alias("unit"),
        )

    def propagate_carry(acc: Column, digit: Column) -> Column:
        total = digit + acc["carry"]
        remainder = pmod(total, lit(_BASE))
        value = acc["value"] + remainder * acc["unit"]
        return make_state((total - remainder) / _BASE, value, acc["unit"] * _BASE)

    return aggregate(
        array(*digits),
        make_state(lit(0), lit(0.0), lit(1.0)),
        propagate_carry,
        lambda acc: acc["value"] + acc["carry"] * acc["unit"],
    )
