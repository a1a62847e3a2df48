"""Parsing, validation and rounding of prices and counts."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    replace,
    rint,
    when,
    zeroifnull,
)

from quotelab.functions.text import (
    NON_SPACE,
    any_of_pattern,
    null_if_empty,
    full_match_pattern,
)
from quotelab.schema import COUNT_COLUMNS

# Regexes for plain decimal numbers. A cast alone would also accept strings such as 3d, 0x1p3 and NaN.
POINT_DECIMAL = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
POINT_OR_COMMA_DECIMAL = POINT_DECIMAL.replace(r"\.", "[.,]")

# Sentinel values for a missing measure in text reports. Other zeros, such as 0.00, are real values.
MISSING_MEASURE_MARKERS = ("0", "0.000", "0,000")

_MISSING_MEASURE_PATTERN = any_of_pattern(MISSING_MEASURE_MARKERS)
REPORT_DECIMAL = (
    f"(?!{_MISSING_MEASURE_PATTERN}(?!{NON_SPACE})){POINT_OR_COMMA_DECIMAL}"
)

# Differences this small are floating-point error and must not affect rounding, binning or outlier detection.
TOLERANCE = 1e-9


def finite_or_null(number: Column) -> Column:
    """Return the number, or null if it is NaN or infinite."""
    return when((number > -math.inf) & (number < math.inf), number)


def is_valid_price(number: Column) -> Column:
    """Check whether the number is finite and positive. NaN fails because Spark orders it above infinity."""
    return (number > 0) & (number < math.inf)


def to_double(text: Column) -> Column:
    """Cast a string that matched one of the decimal patterns to double. An empty string becomes null."""
    return null_if_empty(replace(text, lit(","), lit("."))).cast("double")


def parse_decimal(cell: Column, decimal_comma: bool = False) -> Column:
    """Parse a decimal number, ignoring surrounding whitespace."""
    pattern = POINT_OR_COMMA_DECIMAL if decimal_comma else POINT_DECIMAL
    return to_double(regexp_extract(cell, full_match_pattern(f"({pattern})"), 1))


def parse_report_decimal(cell: Column) -> Column:
    """Parse a number using text report rules. Padding is allowed, and a whitespace-padded zero is not null."""
    return to_double(
        regexp_extract(
            cell,
            full_match_pattern(
                rf"(?!\A{_MISSING_MEASURE_PATTERN}\z)({POINT_OR_COMMA_DECIMAL})"
            ),
            1,
        )
    )


def cast_measure(column_name: str, number: Column) -> Column:
    """Cast a parsed number to its column type: a finite double, or a long that defaults to 0 for counts."""
    if column_name in COUNT_COLUMNS:
        return when(
            (number >= -(2.0**63)) & (number < 2.0**63), number.cast("long")
        ).otherwise(0)
    return finite_or_null(number)


def sum_counts(counts: str) -> Column:
    """Sum counts or their subtotals as ``decimal(38,0)`` to avoid overflow."""
    return F.sum(col(counts).cast("decimal(38,0)"))


def total(counts: str) -> Column:
    """Sum counts or their subtotals as a long: 0 if there are none, and null if bad data overflows 64 bits."""
    return zeroifnull(sum_counts(counts)).try_cast("long")


def round_half_even(number: Column, decimals: int = 2) -> Column:
    """Round half to even, treating near-ties as ties so that summation order cannot change a reported value."""
    scale = 10.0**decimals
    scaled = number * scale
    nearest_half = rint(scaled * 2) / 2
    snapped = when(
        F.abs(scaled - nearest_half) <= TOLERANCE * scale, nearest_half
    ).otherwise(scaled)
    can_have_fraction = F.abs(number) < 2.0**52
    # Small negative values round to -0.0; adding zero normalizes that to 0.0.
    return when(can_have_fraction, rint(snapped) / scale + 0.0).otherwise(number)
