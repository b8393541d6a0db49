"""Invoice numbers mistyped in the extracts, put right from the register."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold.functions.checks import key_variant_form
from billfold.operators.skew import join_hot


def key_repairs(keys: DataFrame, register: DataFrame) -> DataFrame:
    """(delivered_key, repaired_key, rows): the keys of ``keys`` (invoice_id) that are to be replaced, with their rows.

    A key is replaced by the one registered number that equals it but for
    surrounding spaces and the case of ASCII letters. With several such numbers
    it stays, and so does a registered number itself.
    """
    form = key_variant_form(F.col("invoice_no"))
    known = register.groupBy(form.alias("_form")).agg(
        F.count(F.lit(1)).alias("_numbers"), F.min("invoice_no").alias("repaired_key"))
    used = keys.where(F.col("invoice_id").isNotNull()).groupBy(F.col("invoice_id").alias("delivered_key")).agg(
        F.count(F.lit(1)).alias("rows"))
    return (
        used.withColumn("_form", key_variant_form(F.col("delivered_key")))
        .join(known.where(F.col("_numbers") == 1), "_form")
        .where(F.col("delivered_key") != F.col("repaired_key"))
        .select("delivered_key", "repaired_key", "rows")
    )


def repair_keys(rows: DataFrame, key: str, repairs: DataFrame) -> DataFrame:
    """``rows`` with the keys of ``repairs`` (see :func:`key_repairs`) replaced; all else is unchanged.

    A mistyped key may belong to any number of rows, as the join spreads common keys.
    """
    found = join_hot(rows, repairs.withColumnRenamed("delivered_key", key), key, "rows", F.xxhash64("src_file", "src_line"))
    return found.withColumn(key, F.coalesce("repaired_key", key)).select(*rows.columns)
