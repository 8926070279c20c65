"""Numeric input parsing and exact formatting of doubles."""

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
UNICODE_WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
FLOAT_PATTERN = r"\A[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

_BIGINT_LIMIT = 2.0**63
_MILLION = 1_000_000


@cache
def _build_digit_translation() -> tuple[str, str]:
    """Return all non-ASCII decimal digits and their ASCII equivalents."""
    digits = "".join(filter(str.isdecimal, map(chr, range(128, sys.maxunicode + 1))))
    return digits, "".join(str(unicodedata.decimal(digit)) for digit in digits)


def normalize_digits(raw_text: Column | str) -> Column:
    """Trim numeric input, convert its digits to ASCII and remove underscores between digits."""
    text = F.btrim(raw_text, F.lit(UNICODE_WHITESPACE))
    is_ascii = F.length(raw_text) == F.octet_length(raw_text)
    text = F.when(is_ascii, text).otherwise(
        F.translate(text, *_build_digit_translation())
    )
    return F.regexp_replace(text, r"_(?<=[0-9]_)(?=[0-9])", "")


def is_finite(value: Column) -> Column:
    """Check whether a double is neither infinite nor NaN."""
    return F.abs(value) < float("inf")


def truncate_to_bigint(value: Column) -> Column:
    """Truncate a double toward zero; return null if it is outside the signed 64-bit range."""
    return F.when(
        (value >= -_BIGINT_LIMIT) & (value < _BIGINT_LIMIT), value.try_cast("bigint")
    )


def _round_to_millionths(fraction: Column) -> Column:
    """Multiply a double in [0, 1) by one million and round the exact product half to even.

    Floating-point error only affects the result when the computed product ends in exactly .5. In
    that case, the fraction is split into high and low parts, whose products are exact, and the
    sign of the error determines the rounding direction.
    """
    product = fraction * _MILLION
    high = fraction.cast("float").cast("double")
    rounding_error = (high * _MILLION - product) + (fraction - high) * _MILLION
    correction = F.when(product % 1 == 0.5, F.signum(rounding_error) / 4).otherwise(0)
    return F.rint(product + correction).try_cast("bigint")


def six_decimals(value: Column) -> Column:
    """Format a double with six decimal places, matching C's `%f`.

    Spark's built-in formatters round a double's shortest decimal representation rather than its
    exact value, which changes tie-breaking and the low-order digits of large numbers.
    """
    magnitude = F.abs(value)
    fraction = magnitude % 1
    millionths = _round_to_millionths(fraction)
    whole = magnitude - fraction + (millionths == _MILLION).cast("double")
    whole_digits = F.when(
        whole < _BIGINT_LIMIT, whole.try_cast("bigint").cast("string")
    ).otherwise(F.reflect(F.lit("scala.math.BigDecimal"), F.lit("exact"), whole))
    decimals = F.lpad((millionths % _MILLION).cast("string"), 6, "0")
    formatted = F.when(is_finite(value), F.concat(whole_digits, F.lit("."), decimals))
    formatted = formatted.when(F.isnan(value), "nan").when(value.isNotNull(), "inf")
    # Use the sign of the reciprocal to distinguish -0.0 from 0.0.
    is_negative = (value < 0) | (F.pow(value, -1) < 0)
    return F.concat(F.when(is_negative, "-").otherwise(""), formatted)
