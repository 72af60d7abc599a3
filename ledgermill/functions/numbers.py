"""Financial arithmetic and parsing of formatted numbers in filings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    greatest,
    lit,
    regexp_substr,
    replace,
    try_divide,
    when,
)

from ledgermill.functions.text import strip_text

# A plain number: an optional minus sign, ASCII digits and an optional fraction, with no surrounding characters.
PLAIN_NUMBER_PATTERN = r"^-?[0-9]+(?:\.[0-9]+)?\z"

# A dollar amount in free text, such as $1,204.5 or, if negative, ($88). Matches the longest number after the '$'.
DOLLAR_AMOUNT_PATTERN = r"\(?\$[0-9]++(?:,[0-9]{3})*+(?:\.[0-9]++)?+"

# Two amounts are considered equal if they differ by at most this fraction of the larger magnitude.
RELATIVE_TOLERANCE = 1e-9


def is_finite(value: Column) -> Column:
    """Check whether a value is finite. NaN also fails the check, because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def finite(value: Column) -> Column:
    """Return the value if it is finite, otherwise null."""
    return when(is_finite(value), value)


def nullify_non_finite(*names: str) -> list[Column]:
    """Return the named columns with non-finite values replaced by null."""
    return [
        expr(f"if(abs({name}) < double('inf'), {name}, NULL) AS {name}")
        for name in names
    ]


def round2(value: Column) -> Column:
    """Round to two decimal places, with ties away from zero: 1.005 becomes 1.01."""
    return F.round(value, 2)


def percent_of(part: Column, whole: Column) -> Column:
    """Return `part` as a percentage of `whole`, or null if `whole` is zero."""
    return try_divide(part, whole) * 100


def percent_change(value: Column, previous: Column) -> Column:
    """Return the percentage change from `previous`. A zero base returns null and a negative base flips the sign."""
    return percent_of(value - previous, previous)


def to_billions(millions: Column) -> Column:
    return millions / 1000


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp the value to [low, high], preserving nulls."""
    return (
        when(value < low, float(low)).when(value > high, float(high)).otherwise(value)
    )


def is_close(left: Column, right: Column) -> Column:
    """Check whether two amounts are equal within floating-point tolerance. Two zeros compare as equal."""
    abs_diff = F.abs(left - right)
    return is_finite(abs_diff) & (
        abs_diff <= RELATIVE_TOLERANCE * greatest(F.abs(left), F.abs(right))
    )


def remove_commas(text: Column) -> Column:
    """Remove all commas, regardless of position: '1,5' becomes '15'."""
    return replace(text, lit(","), lit(""))


def clean_number_text(displayed: Column) -> Column:
    """Strip surrounding whitespace and remove commas from a formatted number."""
    return remove_commas(strip_text(displayed))


def is_plain_number(text: Column) -> Column:
    """Check whether the text is a plain number: true for '-12.5'; false for '(123)', '.5', '+5' and '1e3'."""
    return text.rlike(PLAIN_NUMBER_PATTERN)


def _extract_plain_number(displayed: Column) -> Column:
    return regexp_substr(clean_number_text(displayed), lit(PLAIN_NUMBER_PATTERN))


def parse_number(displayed: Column) -> Column:
    """Parse a formatted number as a double. Return null if the cleaned text is not a plain number."""
    return _extract_plain_number(displayed).cast("double")


def to_millions(displayed: Column, scale: Column, sign: Column) -> Column:
    """Parse a plain number, multiply it by 10^scale and convert it to millions, negating it if `sign` is '-'.

    The scale is applied as a decimal exponent during parsing, so '110,502' thousands yields exactly the double
    110.502. Multiplying by 0.001 would introduce a rounding error.
    """
    exponent = coalesce(scale.cast("bigint"), lit(0)) - 6
    magnitude = concat(
        _extract_plain_number(displayed), lit("e"), exponent.cast("string")
    ).cast("double")
    return magnitude * when(sign == "-", -1.0).otherwise(1.0)
