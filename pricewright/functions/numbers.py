"""Number parsing for text from provider responses, web pages and files."""

import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewright.functions.columns import ColumnOrName

# An optional sign, then ASCII digits with at most one decimal point.
_DECIMAL_PREFIX = r"^[+-]?(?=\.?\d)\d*+(?:\.\d*+)?"
_NUMBER_PATTERN = rf"{_DECIMAL_PREFIX}\z"
_SCIENTIFIC_PATTERN = rf"{_DECIMAL_PREFIX}(?:[eE][+-]?\d++)?\z"


def number_text(text: ColumnOrName) -> Column:
    """Return the text if it is a plain number, else null. Keeps every digit for a decimal cast."""
    return F.regexp_substr(text, F.lit(_NUMBER_PATTERN))


def is_finite(number: ColumnOrName) -> Column:
    """Return false for NaN and infinities, which Spark orders above every finite magnitude."""
    return F.abs(number) <= sys.float_info.max


def parse_number(text: ColumnOrName) -> Column:
    """Parse a plain number as a double, returning null on invalid input or overflow."""
    return _finite_or_null(number_text(text).cast("double"))


def parse_scientific(text: ColumnOrName) -> Column:
    """Like `parse_number`, but also accept spreadsheet-style values such as ` 1.5E-07 `."""
    return _finite_or_null(
        F.regexp_substr(F.trim(text), F.lit(_SCIENTIFIC_PATTERN)).cast("double")
    )


def parse_money(text: ColumnOrName) -> Column:
    """Parse a dollar amount: `$1,234.50` becomes 1234.5."""
    return parse_number(F.translate(text, "$,", ""))


def parse_percent(text: ColumnOrName) -> Column:
    """Parse a percentage: `-2.5%` becomes -2.5."""
    return parse_number(F.translate(text, "%", ""))


def parse_digits(text: ColumnOrName) -> Column:
    """Strip non-digits and parse the rest as an integer: `72 (Greed)` becomes 72."""
    return F.regexp_replace(text, r"\D+", "").try_cast("bigint")


def parse_bracket_percent(text: ColumnOrName) -> Column:
    """Extract the first integer percentage in parentheses: `17/30 (57%)` becomes 57."""
    return parse_number(F.regexp_extract(text, r"\((\d+)%\)", 1))


def parse_first_number(text: ColumnOrName) -> Column:
    """The first amount in the text: `$45,100.25 (3.1%)` as 45100.25."""
    return parse_number(F.regexp_extract(F.translate(text, "$,", ""), r"[\d.]+", 0))


def _finite_or_null(number: Column) -> Column:
    """Replace infinities with null, using an array because `when` would evaluate `number` twice."""
    return F.get(
        F.array_remove(F.array_remove(F.array(number), math.inf), -math.inf), 0
    )
