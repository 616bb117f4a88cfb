"""Number parsing with the tolerance rules of the report extractors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rockledger.functions.text import col_, strip_ws

# A plain decimal number as Python's float() reads it: optional sign, digits
# with an optional fraction, optional exponent. Names such as nan or inf and
# suffixes such as 1d are not numbers here.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER = r"^[+-]?[0-9]+$"


def parse_number(c) -> Column:
    """Double value of a numeric text (surrounding white space allowed), else NULL."""
    s = strip_ws(col_(c))
    return F.when(s.rlike(PLAIN_NUMBER), s.try_cast("double"))


def parse_decimal(c, precision: int = 38, scale: int = 10) -> Column:
    """Exact decimal value of a numeric text, else NULL."""
    s = strip_ws(col_(c))
    return F.when(s.rlike(PLAIN_NUMBER), s.try_cast(f"decimal({precision},{scale})"))


def is_number(c) -> Column:
    return strip_ws(col_(c)).rlike(PLAIN_NUMBER)


def digits_and_dots(c) -> Column:
    """Keep only ASCII digits and dots (signs and units are dropped)."""
    return F.regexp_replace(col_(c), "[^0-9.]", "")


def extractor_number(c) -> Column:
    """Clean a report cell to a number: keep digits and dots, parse, else 0.

    An empty result, a lone dot, text that is still not a number (1.2.3) and
    NULL all give 0. Minus signs are lost by design of the report format.
    """
    cleaned = digits_and_dots(c)
    return F.coalesce(
        F.when(cleaned.rlike(r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"), cleaned.try_cast("double")),
        F.lit(0.0),
    )


def extractor_number_or_null(c) -> Column:
    """As extractor_number, but NULL where the token holds no number."""
    cleaned = digits_and_dots(c)
    return F.when(cleaned.rlike(r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"), cleaned.try_cast("double"))


def money(c, precision: int = 10, scale: int = 2) -> Column:
    """Round a numeric text half up to decimal(precision, scale); NULL if not a number."""
    s = strip_ws(col_(c))
    return F.when(s.rlike(PLAIN_NUMBER), s.try_cast(f"decimal({precision},{scale})"))
