"""Expressions for parsing numbers and rounding ratios without floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, expr, lit, try_divide
from pyspark.sql.types import DataType, DecimalType

from reelmill.functions.text import regexp_extract_or_null
from reelmill.schemas import LONG, RATE

UNITS_PER_PERCENT = 10**RATE.scale

# Spark rounds the quotient of two decimals of this type once, half up, to six decimal places.
INTEGER_DECIMAL = "decimal(38,0)"
_QUOTIENT_SCALE = 6


def parse_counter(text: Column, kind: DataType = LONG) -> Column:
    """Parse an API counter with optional sign and padding; return 0 if invalid or out of range."""
    digits = regexp_extract_or_null(text, r"(?U)\A\s*+([+-]?[0-9]++)\s*+\z")
    return coalesce(digits.try_cast(kind.simpleString()), lit(0))


def parse_number(text: Column, kind: DataType) -> Column:
    """Parse plain decimal notation as type ``kind``; return null if invalid or out of range.

    Decimals round half up to their scale. Integers may have a zero fractional part, as in ``13.0``.
    """
    if isinstance(kind, DecimalType):
        pattern = r"\A *+([+-]?[0-9]++(?:\.[0-9]++)?) *+\z"
    else:
        pattern = r"\A *+([+-]?[0-9]++)(?:\.0++)? *+\z"
    return regexp_extract_or_null(text, pattern).try_cast(kind.simpleString())


def rate_units_sql(rate_col: str) -> str:
    """Build the SQL for ``rate_units``. Doubles are precise enough and faster than decimals."""
    return f"bigint(rint(double({rate_col}) * {UNITS_PER_PERCENT}))"


def rate_units(rate_col: str) -> Column:
    """Convert a rate column to fixed-point integer units, which sum exactly and cheaply."""
    return expr(rate_units_sql(rate_col))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(part * 100.0, total)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, avoiding the cast to double that ``/`` applies."""
    return call_function("div", dividend, lit(divisor))


def rounded_quotient(dividend: Column, divisor: Column, scale: int) -> Column:
    """Divide two integers, returning a decimal rounded exactly to ``scale`` places (at most six).

    Ties round away from zero, and a zero divisor returns null.
    """
    numerator = dividend.cast(INTEGER_DECIMAL)
    denominator = divisor.cast(INTEGER_DECIMAL)
    if scale == _QUOTIENT_SCALE:
        return F.round(try_divide(numerator, denominator), scale)
    scale_factor = 10 ** (_QUOTIENT_SCALE - scale)
    return F.round(
        try_divide(numerator, denominator * scale_factor) * scale_factor, scale
    )


def rounded_percent(part: Column, total: Column, scale: int) -> Column:
    """Return the percentage rounded exactly to ``scale`` places, or null if ``total`` is 0."""
    return rounded_quotient(part, total, scale + 2) * 100
