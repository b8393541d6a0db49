"""Choosing rows by extract order.

Extract order is the delivery position ``(src_file, src_line)``: file names
sort in delivery order, lines in file order. Struct comparison orders by the
first field, then the second, strings by their UTF-8 bytes.

Both choices are aggregates, so Spark combines them map-side before the
shuffle: an invoice holding a large share of an extract's rows reaches the
final aggregate as one partial row per map task, never as one huge group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def extract_order(file_col: str = "src_file", line_col: str = "src_line") -> Column:
    return F.struct(F.col(file_col).alias("src_file"), F.col(line_col).alias("src_line"))


def first_non_null_value(value: Column, order: Column) -> Column:
    """The value of the earliest row where ``value`` is not null.

    The order is masked on null values, because ``min_by`` skips rows whose
    ordering is null but not rows whose value is null.
    """
    return F.min_by(value, F.when(value.isNotNull(), order))


def last_value(value: Column, order: Column) -> Column:
    """``value`` of the latest row, nulls included."""
    return F.max_by(value, order)


def first_non_null(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], order: Column | None = None
) -> DataFrame:
    """Per key, each column's first non-null value, columns chosen independently."""
    order = extract_order() if order is None else order
    aggs = [first_non_null_value(F.col(c), order).alias(c) for c in columns]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def last_row(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], order: Column | None = None
) -> DataFrame:
    """Per key, the last row whole (as columns), and the number of rows."""
    order = extract_order() if order is None else order
    aggs = [
        last_value(F.struct(*[F.col(c) for c in columns]), order).alias("_last"),
        F.count(F.lit(1)).alias("rows"),
    ]
    grouped = df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
    return grouped.select(*keys, *[F.col("_last")[c].alias(c) for c in columns], "rows")
