"""Parse and format the numbers used on the ordering site and on ballots."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}*+"
# Turkish currency format: dot as thousands separator, comma as decimal separator, trailing lira sign.
_LIRA_AMOUNT_PATTERN = (
    rf"(?<![0-9])([0-9]++(?:\.[0-9]++)*+(?:,[0-9]++)?+){_WHITESPACE_PATTERN}₺"
)
_INTEGER_PATTERN = rf"\A{_WHITESPACE_PATTERN}([+-]?[0-9]++){_WHITESPACE_PATTERN}\z"
_DECIMAL_PATTERN = rf"\A{_WHITESPACE_PATTERN}([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)){_WHITESPACE_PATTERN}\z"
_COUNT_PATTERN = r"\A([0-9]{1,18})\z"


def lira_amount(text: Column | str) -> Column:
    """Extract the first lira amount in a text, such as 1234.56 for '1.234,56 ₺', or null if there is none."""
    return F.translate(
        F.regexp_extract(text, _LIRA_AMOUNT_PATTERN, 1), ",.", "."
    ).try_cast("double")


def plain_integer(text: Column | str) -> Column:
    """Parse a 64-bit integer with an optional sign and surrounding whitespace. Returns null for any other text."""
    return F.regexp_extract(text, _INTEGER_PATTERN, 1).try_cast("bigint")


def plain_decimal(text: Column | str) -> Column:
    """Parse a decimal with an optional sign and surrounding whitespace. Returns null for '12,5', '1e3' or 'nan'."""
    return F.regexp_extract(text, _DECIMAL_PATTERN, 1).try_cast("double")


def plain_count(text: Column | str) -> Column:
    """Parse a digits-only string as an integer. Returns null for any other text."""
    return F.regexp_extract(text, _COUNT_PATTERN, 1).try_cast("bigint")


def to_two_decimals(amount: Column) -> Column:
    """Round a sum of prices half up to two decimals, after removing accumulated floating-point error."""
    return F.round(F.round(amount, 8), 2)


def price_text(amount: Column) -> Column:
    """Format a price without trailing zeros, such as 275 or 1040.5, or as '?' if it is unknown."""
    return F.coalesce(
        F.regexp_replace(amount.try_cast("decimal(38, 2)"), r"\.00$|0$", ""), F.lit("?")
    )
