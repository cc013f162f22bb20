"""Parsing, aggregation and formatting of coin amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    call_function,
    col,
    count,
    format_number,
    greatest,
    least,
    lit,
    min_by,
    regexp_extract,
    substring,
    try_divide,
    unix_micros,
    when,
)

from cardtape.functions.text import is_full_match

PRICE_TYPE = "decimal(18,2)"

# Digits, an optional fraction and an optional K for thousands or M for millions.
AMOUNT_PATTERN = r"\d{1,9}(?:\.\d+)?[kKmM]?"

_NUMBER_PATTERN = r"\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d{1,2})?\s*"


def parse_amount(text: Column) -> Column:
    """Parse an amount such as `750`, `12k` or `4.1M` as a decimal, or return null if invalid.

    The value is rounded half up to two decimal places. Nine decimal places of the input determine
    the result even for millions, so the cast can ignore the rest.
    """
    number = regexp_extract(text, r"\d+(?:\.\d{1,9})?", 0).try_cast("decimal(18,9)")
    suffix = substring(text, -1, 1)
    unit = (
        when(suffix.isin("k", "K"), 1_000)
        .when(suffix.isin("m", "M"), 1_000_000)
        .otherwise(1)
    )
    return when(is_full_match(text, AMOUNT_PATTERN), (number * unit).cast(PRICE_TYPE))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision, returning null when the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to `[low, high]`, returning `low` if it is null."""
    return least(greatest(value, lit(low)), lit(high))


def mean_price(price: Column | str = "price") -> Column:
    """Compute the mean from an exact decimal sum, so the result is independent of row order.

    Spark's `avg` would round a decimal mean to six places.
    """
    return safe_divide(F.sum(price), count(price))


def latest_price(timestamp: Column | str = "dttm_price") -> Column:
    """Return the `price` at the latest non-null timestamp, breaking ties by lowest price."""
    return _first_price(-unix_micros(timestamp))


def earliest_price(timestamp: Column | str = "dttm_price") -> Column:
    """Return the `price` at the earliest non-null timestamp, breaking ties by lowest price."""
    return _first_price(unix_micros(timestamp))


def to_cents(price: Column) -> Column:
    """Convert a price to an integer number of cents."""
    return (price * 100).cast("bigint")


def format_amount(cell: Column) -> Column:
    """Round numeric strings half to even and add thousands separators; pass others through."""
    formatted = format_number(bround(cell.try_cast("double")), 0)
    return when(is_full_match(cell, _NUMBER_PATTERN), formatted).otherwise(cell)


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build an exact sort key for the ratio of two positive integers below 1e30.

    The key is an array holding the integer part and 64 decimal places from long division. Two
    distinct ratios differ by more than 1e-60, a gap that can be too small for a double to resolve.
    """
    dividend = numerator.cast("decimal(38,0)")
    divisor = denominator.cast("decimal(30,0)")
    digits = []
    for _ in range(9):
        digits.append(call_function("div", dividend, divisor))
        dividend = dividend % divisor * 10**8
    return array(*digits)


def _first_price(sort_key: Column) -> Column:
    # Pack (sort_key, price) into one decimal, with the key above the price's 16 integer digits.
    # Unlike a struct, a decimal supports hash aggregation, so Spark avoids sorting all rows.
    return min_by("price", sort_key.cast("decimal(18,0)") * 10**16 + col("price"))
