"""Predicates over raw text fields and keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional minus, digits, optional point followed by digits.
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# Optional minus and digits.
INTEGER_PATTERN = r"^-?[0-9]+\z"
# One or more ASCII digits, a colon, then seconds 00 to 59, nothing else.
PLAIN_MINSEC_PATTERN = r"^[0-9]+:[0-5][0-9]\z"

_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def is_decimal_text(col: Column) -> Column:
    return col.rlike(DECIMAL_PATTERN)


def is_int_text(col: Column) -> Column:
    """Digits with an optional minus that fit a 32-bit integer."""
    return col.rlike(INTEGER_PATTERN) & col.try_cast("int").isNotNull()


def is_plain_minsec(col: Column) -> Column:
    return col.rlike(PLAIN_MINSEC_PATTERN)


def ascii_upper(col: Column) -> Column:
    """Upper-case ASCII letters only; other characters are left alone."""
    return F.translate(col, _LOWER, _UPPER)


def key_variant_form(col: Column) -> Column:
    """A key without surrounding spaces, ASCII letters upper-cased."""
    return ascii_upper(F.trim(col))
