"""Type casting rules. Invalid values become null regardless of the session's ANSI mode."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    regexp_extract,
    trim,
    unix_seconds,
    upper,
    when,
)

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DECIMAL_NUMBER = (
    r"\A *+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?) *+\z"
)


def trim_upper(text: Column) -> Column:
    """Trim surrounding spaces and convert to uppercase."""
    return upper(trim(text))


def to_date(text: Column) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format, ignoring surrounding spaces.

    A regex-guarded cast is twice as fast as a format string and ignores the time parser policy.
    """
    trimmed = trim(text)
    return when(trimmed.rlike(_ISO_DATE), trimmed.try_cast("date"))


def to_value(number: Column) -> Column:
    """Cast a customs value to decimal, rounding half-up to cents."""
    return number.try_cast("decimal(12,2)")


def to_weight(number: Column) -> Column:
    """Cast a weight in kilograms to decimal, rounding half-up to grams."""
    return number.try_cast("decimal(12,3)")


def to_price(number: Column) -> Column:
    """Cast a shop price to decimal, rounding half-up to cents."""
    return number.try_cast("decimal(10,2)")


def to_number(text: Column) -> Column:
    """Parse a finite decimal as a double. A plain cast would also accept '5D' and 'Infinity'."""
    return finite_or_null(regexp_extract(text, _DECIMAL_NUMBER, 1).try_cast("double"))


def text_to_price(text: Column) -> Column:
    """Parse a decimal string as a shop price, rounding the exact digits rather than a double.

    The double is only used to detect magnitudes where a decimal cast would fail or be very slow.
    """
    magnitude = F.abs(to_number(text))
    digits = regexp_extract(text, _DECIMAL_NUMBER, 1)
    return to_price(when(magnitude < 0.001, "0").when(magnitude < 1e9, digits))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity."""
    return when(F.abs(number) < float("inf"), number)


def positive(number: Column) -> Column:
    """Return the number as a double if it is finite and positive, otherwise null."""
    value = number.cast("double")
    return when((value > 0) & (value < float("inf")), value)


def to_cents(amount: Column) -> Column:
    """Convert a two-decimal amount to integer cents for exact arithmetic."""
    return (amount * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal shop price."""
    return to_price(cents * lit(Decimal("0.01")))


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(instant) / 86_400).cast("int"))
