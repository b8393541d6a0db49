"""Data-quality audits over the register and the seven extracts.

Inputs are the stacked extract keys (``extract, invoice_id, src_file,
src_line, extracted_at``, one row per stored row). Every audit is an
aggregate first, so hot keys are combined on the map side before any
shuffle, and joins only ever see one row per distinct key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billfold.functions.checks import is_plain_minsec, key_variant_form
from billfold.layout import EXTRACTS
from billfold.operators.scan import exclusive_prefix, number_rows

_FLAG_NAMES = {
    "invoice_stats": "in_stats",
    "outbound_usage": "in_outbound",
    "inbound_usage": "in_inbound",
    "directory_usage": "in_directory",
    "calling_card_usage": "in_calling_card",
    "ring_to_usage": "in_ring_to",
    "nonusage_charges": "in_nonusage",
}


def invoice_coverage(keys: DataFrame, register: DataFrame) -> DataFrame:
    """Which of the register and the seven extracts hold each invoice."""
    reg = register.select(F.lit("invoice_register").alias("extract"), F.col("invoice_no").alias("invoice_id"))
    both = keys.select("extract", "invoice_id").unionByName(reg).where(F.col("invoice_id").isNotNull())
    flags = [F.bool_or(F.col("extract") == "invoice_register").alias("in_register")]
    flags += [F.bool_or(F.col("extract") == t).alias(_FLAG_NAMES[t]) for t in EXTRACTS]
    out = both.groupBy("invoice_id").agg(*flags)
    missing = sum(F.when(~F.col(_FLAG_NAMES[t]), 1).otherwise(0) for t in EXTRACTS)
    return out.withColumn("sections_missing", missing.cast("int"))


def _per_key(keys: DataFrame) -> DataFrame:
    return (
        keys.where(F.col("invoice_id").isNotNull())
        .groupBy("extract", "invoice_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("src_file").alias("first_src_file"),
            F.max("src_file").alias("last_src_file"),
        )
    )


def orphan_extract_invoices(keys: DataFrame, register: DataFrame) -> DataFrame:
    """Extract keys that equal no registered invoice number."""
    reg = register.select(F.col("invoice_no").alias("invoice_id"))
    return _per_key(keys).join(reg, "invoice_id", "left_anti").select(
        "extract", "invoice_id", "rows", "first_src_file", "last_src_file"
    )


def invoice_key_variants(keys: DataFrame, register: DataFrame) -> DataFrame:
    """Orphan keys equal to a register number up to surrounding spaces and ASCII case."""
    orphans = orphan_extract_invoices(keys, register).select(
        "extract", F.col("invoice_id").alias("raw_key"), "rows"
    )
    reg = register.select(F.col("invoice_no").alias("register_key")).withColumn(
        "_form", key_variant_form(F.col("register_key"))
    )
    return (
        orphans.withColumn("_form", key_variant_form(F.col("raw_key")))
        .join(reg, "_form", "inner")
        .select("extract", "raw_key", "register_key", "rows")
    )


def duplicate_extract_rows(keys: DataFrame) -> DataFrame:
    """Positions stored more than once, with their number of copies."""
    return (
        keys.groupBy("extract", "src_file", "src_line")
        .agg(F.max("invoice_id").alias("invoice_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("extract", "src_file", "src_line", "invoice_id", "copies")
    )


def extract_rows_per_invoice(keys: DataFrame) -> DataFrame:
    """Stored and distinct rows per extract and key; rows a last-row choice skips."""
    positions = (
        keys.where(F.col("invoice_id").isNotNull())
        .groupBy("extract", "invoice_id", "src_file", "src_line")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return (
        positions.groupBy("extract", "invoice_id")
        .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("superseded", F.col("distinct_rows") - 1)
    )


def top_invoices_by_rows(keys: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` keys by stored rows per extract, ties by key (byte order).

    Shares are of all the extract's rows, null keys included. Rows are counted by key
    and by extract in one aggregate. The extract's own count sorts before its keys, so
    that the ranking, which Spark limits before the shuffle, carries the total along.
    """
    counts = keys.groupingSets([["extract", "invoice_id"], ["extract"]], "extract", "invoice_id").agg(
        F.count(F.lit(1)).alias("rows"), F.grouping("invoice_id").alias("_whole")
    )
    extract = Window.partitionBy("extract")
    order = extract.orderBy(F.col("_whole").desc(), F.col("rows").desc(), F.col("invoice_id").asc())
    first = (
        counts.where((F.col("_whole") == 1) | F.col("invoice_id").isNotNull())
        .withColumn("_place", F.row_number().over(order))
        .where(F.col("_place") <= top + 1)
        .withColumn("_total", F.max(F.when(F.col("_whole") == 1, F.col("rows"))).over(extract))
    )
    return first.where(F.col("_whole") == 0).select(
        "extract", (F.col("_place") - 1).alias("rank"), "invoice_id", "rows",
        (F.col("rows") / F.col("_total")).alias("share"),
    )


def late_extract_rows(keys: DataFrame) -> DataFrame:
    """Distinct rows cut before the latest of their key's earlier rows."""
    distinct_rows = (
        keys.where(F.col("invoice_id").isNotNull())
        .groupBy("extract", "invoice_id", "src_file", "src_line")
        .agg(F.max("extracted_at").alias("extracted_at"))
    )
    with_prior = exclusive_prefix(
        distinct_rows, ["extract", "invoice_id"], "extracted_at", "max", "prior_max"
    )
    return with_prior.where(F.col("extracted_at") < F.col("prior_max")).select(
        "extract", "invoice_id", "src_file", "src_line", "extracted_at", "prior_max"
    )


def extract_row_numbers(keys: DataFrame) -> DataFrame:
    """Each key's rows numbered from 1 in extract order, repeats consecutive."""
    return number_rows(keys.where(F.col("invoice_id").isNotNull()), ["extract", "invoice_id"]).select(
        "extract", "invoice_id", "row_no", "src_file", "src_line"
    )


def minsec_format_audit(usage: DataFrame) -> DataFrame:
    """Duration texts that are not plain minutes:seconds, per extract and column.

    ``usage`` holds ``extract`` and the stored ``*_minsec`` columns of the
    usage extracts (absent groups as nulls).
    """
    minsec_cols = [c for c in usage.columns if c.endswith("_minsec")]
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in minsec_cols
    ])
    long = usage.select("extract", F.inline(rows))
    return (
        long.where(F.col("value").isNotNull() & ~is_plain_minsec(F.col("value")))
        .groupBy("extract", "column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
