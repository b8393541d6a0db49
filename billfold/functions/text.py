"""Text forms of statement values.

Amounts print as the shortest decimal that reads back to the same double,
with at least one digit after the point, switching to E-notation from 10^7
(``700.5``, ``56.0``, ``1.23456789E7``): the text Spark itself gives a double
cast to string. Money text is the fixed two-decimal alternative.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def amount_text(col: Column) -> Column:
    """Shortest round-trip text of a double; null stays null."""
    return col.cast("double").cast("string")


def money_text(col: Column) -> Column:
    """Two decimals, rounded half away from zero, plain notation, no grouping."""
    return F.round(col.cast("double"), 2).cast("decimal(38,2)").cast("string")


def cut_at_colon(col: Column) -> Column:
    """Text before the first colon, as delimited-text reports truncate values."""
    return F.substring_index(col, ":", 1)


def csv_field(col: Column) -> Column:
    """One CSV field of a statement line.

    Null and empty print as nothing; leading and trailing spaces are dropped;
    a field holding a comma or a double quote is enclosed in double quotes
    with inner quotes doubled.
    """
    text = F.trim(col.cast("string"))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    needs_quotes = F.instr(text, ",") > 0
    needs_quotes = needs_quotes | (F.instr(text, '"') > 0)
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(text), F.lit(""))


def csv_line(*fields: Column) -> Column:
    """Comma-joined CSV fields; nulls become empty fields, never disappear."""
    return F.concat_ws(",", *[csv_field(f) for f in fields])


def csv_number(col: Column) -> Column:
    """A numeric CSV field: its text, or nothing for null. Numbers never need quotes."""
    return F.coalesce(col.cast("string"), F.lit(""))


def csv_join(*rendered: Column) -> Column:
    """Join already rendered CSV fields with commas."""
    return F.concat_ws(",", *rendered)
