"""The invoice summary: nine labelled rows of first non-null totals."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold.functions.text import amount_text, cut_at_colon, money_text
from billfold.layout import SUMMARY_FIELDS
from billfold.operators.gather import gather
from billfold.plans.inputs import STATS, stats_input

TEXT = "text"
MONEY = "money"
LEGACY = "legacy"


def summary_value(field: str, value: Column, style: str = TEXT) -> Column:
    """The printed Value of one summary field; empty when there is none."""
    if field == "InvoiceNumber":
        text = value.cast("string")
    elif style == MONEY:
        text = money_text(value)
    else:
        text = amount_text(value)
    if style == LEGACY:
        text = cut_at_colon(text)
    return F.coalesce(text, F.lit(""))


def summary_rows(style: str = TEXT, value: Callable[[str], Column] | None = None) -> Column:
    """Array of ``(row_no, Data, Value)`` structs from a gathered stats choice."""
    get = value or (lambda c: F.col(f"{STATS}__{c}"))
    return F.array(*[
        F.struct(
            F.lit(i).alias("row_no"),
            F.lit(field).alias("Data"),
            summary_value(field, get(field), style).alias("Value"),
        )
        for i, field in enumerate(SUMMARY_FIELDS, start=1)
    ])


def invoice_summary(stats: DataFrame, invoices: DataFrame | None, style: str = TEXT) -> DataFrame:
    """Per invoice, nine rows ``(invoice_id, row_no, Data, Value)``.

    The invoice set is every non-null stats key plus ``invoices`` (column
    ``invoice_id``); an invoice without stats rows gets nine empty values.
    ``style`` picks the number text: shortest round-trip (``text``), two
    decimals (``money``) or cut at the first colon (``legacy``).
    """
    g = gather([stats_input(stats)], invoices)
    return g.select("invoice_id", F.inline(summary_rows(style=style)))


def single_summary(stats: DataFrame) -> DataFrame:
    """The keyless summary: the whole extract as one invoice, null keys included."""
    g = gather([stats_input(stats)], keyed=False)
    return g.select(F.inline(summary_rows()))
