"""Numeric parsing, validation and rounding."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits, allowing surrounding ASCII whitespace.
INTEGER_PATTERN = r"\A\s*+[+-]?\d++\s*+\z"


def parse_integer(text: Column) -> Column:
    """Parse text as a BIGINT. Return null if it is not an integer or overflows 64 bits."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def is_finite(number: Column) -> Column:
    """Return false for null, NaN and infinities, otherwise true. Spark orders NaN above infinity."""
    return number.isNotNull() & (number > -math.inf) & (number < math.inf)


def rounded_ratio(dividend: Column, divisor: Column, decimals: int) -> Column:
    """Divide two positive counts, rounding half up in integer arithmetic so that ties are handled exactly."""
    scale = 10**decimals
    dividend = dividend.cast("bigint")
    divisor = divisor.cast("bigint")
    return F.call_function(
        "div", dividend * (2 * scale) + divisor, divisor * 2
    ) / float(scale)


def round_significant(number: Column, digits: int) -> Column:
    """Round to significant digits so that floating-point error from summation order does not affect rankings."""
    scale = F.pow(F.lit(10.0), digits - 1 - F.floor(F.log10(F.abs(number))))
    return F.coalesce(
        F.nanvl(F.try_divide(F.rint(number * scale), scale), number), number
    )


def clip(number: Column, lower: float, upper: float) -> Column:
    """Clamp the number to the range ``[lower, upper]``."""
    return F.when(number < lower, lower).when(number > upper, upper).otherwise(number)


def numeric_array_literal(
    numbers: Iterable[float], element_type: str = "double"
) -> Column:
    """Build an array literal, encoded as a single string so that large arrays do not slow down query planning."""
    elements = F.array_remove(F.split(F.lit(",".join(map(str, numbers))), ","), "")
    return elements.cast(f"array<{element_type}>")
