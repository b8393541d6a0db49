"""Gather inputs built from bound extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold.layout import SUMMARY_FIELDS, Section
from billfold.operators.gather import FIRST_NON_NULL, LAST, Input

STATS = "stats"


def stats_input(stats: DataFrame) -> Input:
    """Bound stats rows, keyed by their invoice number; first non-null choice."""
    df = stats.withColumn("invoice_id", F.col("InvoiceNumber"))
    return Input(STATS, df, SUMMARY_FIELDS, FIRST_NON_NULL)


def section_input(section: Section, bound: DataFrame) -> Input:
    """A positionally bound extract; last-row choice."""
    cols = tuple(
        f"g{g}_{m}" for g in range(1, len(section.groups) + 1) for m, _ in section.measures
    )
    return Input(section.raw_name, bound, cols, LAST)
