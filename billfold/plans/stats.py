"""Plans over the stats extract: per-invoice views of the invoice totals.

Extract order is ``(src_file, src_line)``; rows with a null key are ignored
unless a plan says otherwise; keys are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billfold.functions.text import amount_text
from billfold.layout import AMOUNT_FIELDS, SUMMARY_FIELDS
from billfold.operators.order import extract_order, first_non_null, first_non_null_value

KEY = "InvoiceNumber"
TOP_VALUES = 4


def _keyed(stats: DataFrame) -> DataFrame:
    return stats.where(F.col(KEY).isNotNull()).withColumn("invoice_id", F.col(KEY))


def _value_text(field: str, value):
    return value.cast("string") if field == KEY else amount_text(value)


def _texter(field: str):
    return lambda v: _value_text(field, v)


def stats_first_non_null(stats: DataFrame) -> DataFrame:
    """One typed row per invoice: each amount's first non-null value."""
    return first_non_null(_keyed(stats), ["invoice_id"], AMOUNT_FIELDS)


def stats_column_lists(stats: DataFrame) -> DataFrame:
    """Per invoice, each column's non-null values in extract order, repeats kept.

    The lists are the result itself, so each invoice's values end up in one
    row; they are built as partial lists on the map side and merged.
    """
    aggs = []
    for c in SUMMARY_FIELDS:
        item = F.when(F.col(c).isNotNull(), F.struct("src_file", "src_line", F.col(c).alias("v")))
        aggs.append(F.transform(F.array_sort(F.collect_list(item)), lambda x: x["v"]).alias(c))
    return _keyed(stats).groupBy("invoice_id").agg(*aggs)


def stats_joined_values(stats: DataFrame) -> DataFrame:
    """Per invoice and column, the values' text joined with colons, as delimited-text statements stored them."""
    lists = stats_column_lists(stats)
    rows = F.array(*[
        F.struct(
            F.lit(i).alias("column_no"),
            F.lit(c).alias("column_name"),
            F.array_join(F.transform(F.col(c), _texter(c)), ":").alias("joined"),
        )
        for i, c in enumerate(SUMMARY_FIELDS, start=1)
    ])
    return lists.select("invoice_id", F.inline(rows))


def _long_with_order(stats: DataFrame, fields) -> DataFrame:
    """One row per stats row and field, with the value as text and its position."""
    rows = F.array(*[
        F.struct(
            F.lit(i).alias("column_no"),
            F.lit(c).alias("column_name"),
            _value_text(c, F.col(c)).alias("value"),
        )
        for i, c in enumerate(fields, start=1)
    ])
    return _keyed(stats).select("invoice_id", "src_file", "src_line", F.inline(rows))


def stats_transpose(stats: DataFrame, top: int = TOP_VALUES) -> DataFrame:
    """Per invoice and column, the first ``top`` non-null values as text.

    A row-number filter over each (invoice, column) is limited per partition
    before the shuffle (Spark's window group limit), so a hot invoice sends at
    most ``top`` rows per column from each map task.
    """
    long = _long_with_order(stats, SUMMARY_FIELDS)
    w = Window.partitionBy("invoice_id", "column_no").orderBy(
        F.col("value").isNull(), "src_file", "src_line"
    )
    ranked = long.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= top)
    cols = [
        F.max(F.when(F.col("rn") == i, F.col("value"))).alias(f"col{i}") for i in range(1, top + 1)
    ]
    return ranked.groupBy("invoice_id", "column_no", "column_name").agg(*cols)


def summary_value_sources(stats: DataFrame) -> DataFrame:
    """For each invoice and amount field, the row that supplied its summary value."""
    order = extract_order()
    aggs = []
    for c in AMOUNT_FIELDS:
        src = F.struct(F.col(c).alias("value"), "src_file", "src_line")
        aggs.append(first_non_null_value(F.when(F.col(c).isNotNull(), src), order).alias(c))
        aggs.append(F.count(c).alias(f"{c}__n"))
    wide = _keyed(stats).groupBy("invoice_id").agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("field"),
            F.col(c)["value"].alias("value"),
            F.col(c)["src_file"].alias("src_file"),
            F.col(c)["src_line"].alias("src_line"),
            F.col(f"{c}__n").alias("rows_with_value"),
        )
        for c in AMOUNT_FIELDS
    ])
    return wide.select("invoice_id", F.inline(rows)).where(F.col("rows_with_value") > 0)


def stats_long(stats: DataFrame) -> DataFrame:
    """Every stored stats row as eight field rows, nulls and null keys kept."""
    rows = F.array(*[
        F.struct(F.lit(i).alias("field_no"), F.lit(c).alias("field"), F.col(c).alias("value"))
        for i, c in enumerate(AMOUNT_FIELDS, start=1)
    ])
    return stats.select(
        F.col(KEY).alias("invoice_id"), "src_file", "src_line", F.inline(rows)
    )


def top_invoices_by_balance(stats: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` invoices by first non-null TotalBalance, ties by invoice_id."""
    firsts = first_non_null(_keyed(stats), ["invoice_id"], ["TotalBalance"])
    best = (
        firsts.where(F.col("TotalBalance").isNotNull())
        .orderBy(F.col("TotalBalance").desc(), F.col("invoice_id").asc())
        .limit(top)
    )
    w = Window.orderBy(F.col("TotalBalance").desc(), F.col("invoice_id").asc())
    return best.select(F.row_number().over(w).alias("rank"), "invoice_id", "TotalBalance")


def conflicting_stats_values(stats: DataFrame) -> DataFrame:
    """Invoice fields whose stats rows hold two or more distinct non-null values."""
    rows = F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in AMOUNT_FIELDS
    ])
    long = _keyed(stats).select("invoice_id", "src_file", "src_line", F.inline(rows)).where(
        F.col("value").isNotNull()
    )
    order = extract_order()
    per_value = long.groupBy("invoice_id", "field", "value").agg(
        F.min(order).alias("first_pos"), F.max(order).alias("last_pos")
    )
    return (
        per_value.groupBy("invoice_id", "field")
        .agg(
            F.count(F.lit(1)).alias("distinct_values"),
            F.min_by("value", "first_pos").alias("first_value"),
            F.max_by("value", "last_pos").alias("last_value"),
        )
        .where(F.col("distinct_values") >= 2)
    )
