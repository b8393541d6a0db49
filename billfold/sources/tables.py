"""Readers for the register and the seven typed extracts.

Stored extracts carry their data columns first and three helper columns at
the end: ``src_file`` and ``src_line`` (the delivery position that defines
extract order) and ``extracted_at``. Positional extracts are bound by
position, as the statement layout defines them, and cast to the declared
measure types; an extract narrower than its layout is rejected while the
plan is built, before any data is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.layout import (
    EXTRACT_KEYS,
    MAX_USAGE_GROUPS,
    REGISTER_TABLE,
    STATS_TABLE,
    SUMMARY_FIELDS,
    USAGE_MEASURES,
    Section,
)

HELPER_COLUMNS = ("src_file", "src_line", "extracted_at")


class ExtractWidthError(ValueError):
    """An extract has fewer data columns than its layout binds."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table as delivered (Parquet, schema from the files)."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The invoice register with its declared column types."""
    df = read_table(spark, tables_dir, REGISTER_TABLE)
    return df.select(
        F.col("invoice_no").cast("string").alias("invoice_no"),
        F.col("account_no").cast("string").alias("account_no"),
        F.col("cycle_end").cast("date").alias("cycle_end"),
        F.col("issued_at").cast("timestamp_ntz").alias("issued_at"),
    )


def data_columns(df: DataFrame) -> list[str]:
    """The extract's own columns: everything before the helper columns."""
    return [c for c in df.columns if c not in HELPER_COLUMNS]


def _helpers(df: DataFrame) -> list:
    return [
        F.col("src_file").cast("string").alias("src_file"),
        F.col("src_line").cast("int").alias("src_line"),
        F.col("extracted_at").cast("timestamp_ntz").alias("extracted_at"),
    ]


def bind_positional(df: DataFrame, section: Section, name: str | None = None) -> DataFrame:
    """Bind a positional extract to ``invoice_id`` and generic group columns.

    Position 0 is the key; the following positions are the section's measure
    groups (``g1_calls``, ``g1_minsec`` ... or ``g1_nonrecurring`` ...), cast
    to their declared types. Surplus columns are ignored. Usage sections with
    fewer than three groups get null ``g2``/``g3`` columns so that all usage
    extracts share one schema.
    """
    cols = data_columns(df)
    label = name or section.table
    if len(cols) < section.width:
        raise ExtractWidthError(
            f"{label} has {len(cols)} data columns; its layout needs {section.width}"
        )
    out = [F.col(cols[0]).cast("string").alias("invoice_id")]
    pos = 1
    for g in range(1, len(section.groups) + 1):
        for measure, dtype in section.measures:
            out.append(F.col(cols[pos]).cast(dtype).alias(f"g{g}_{measure}"))
            pos += 1
    if section.measures == USAGE_MEASURES:
        for g in range(len(section.groups) + 1, MAX_USAGE_GROUPS + 1):
            for measure, dtype in section.measures:
                out.append(F.lit(None).cast(dtype).alias(f"g{g}_{measure}"))
    return df.select(*out, *_helpers(df))


def bind_stats(df: DataFrame) -> DataFrame:
    """Bind the stats extract by column name, with declared types."""
    missing = [c for c in SUMMARY_FIELDS if c not in df.columns]
    if missing:
        raise ExtractWidthError(f"{STATS_TABLE} lacks columns {missing}")
    out = [F.col("InvoiceNumber").cast("string").alias("InvoiceNumber")]
    out += [F.col(c).cast("double").alias(c) for c in SUMMARY_FIELDS[1:]]
    return df.select(*out, *_helpers(df))


def read_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bind_stats(read_table(spark, tables_dir, STATS_TABLE))


def read_section(spark: SparkSession, tables_dir: str, section: Section) -> DataFrame:
    """A positional extract bound to its section layout."""
    return bind_positional(read_table(spark, tables_dir, section.table), section)


def read_extract_keys(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """An extract's key (as ``invoice_id``) with its helper columns, as stored."""
    df = read_table(spark, tables_dir, table)
    return df.select(
        F.col(EXTRACT_KEYS[table]).cast("string").alias("invoice_id"), *_helpers(df)
    )


def read_csv_extract(spark: SparkSession, path: str) -> DataFrame:
    """A delivered CSV extract with a header line, every field read as text.

    Types are never inferred: a duration such as ``12:30`` must stay text and
    an invoice number such as ``000123`` must keep its zeros; bind and cast
    with :func:`bind_positional` or :func:`bind_stats`. Spaces are kept.

    CSV has no row index, so the helper columns record file order instead:
    ``src_file`` is the file path with the start of its split (zero-padded),
    ``src_line`` the row's position within that split (the low bits of
    ``monotonically_increasing_id``, taken directly on the scan). Sorting by
    both restores the file order however the file was split. A zero-byte file
    has no columns and reads as an empty extract.
    """
    df = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("mode", "FAILFAST")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    position = F.struct(
        F.concat(
            F.col("_metadata.file_path"), F.lit("#"),
            F.lpad(F.col("_metadata.file_block_start").cast("string"), 20, "0"),
        ).alias("src_file"),
        (F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))).cast("int").alias("src_line"),
    )
    with_pos = df.select("*", position.alias("_pos"))
    return with_pos.select(
        *[F.col(f"`{c}`") for c in df.columns],
        F.col("_pos.src_file").alias("src_file"),
        F.col("_pos.src_line").alias("src_line"),
        F.lit(None).cast("timestamp_ntz").alias("extracted_at"),
    )


# The seven CSV inputs of one statement, by file name.
CSV_INPUTS = {
    "invoice_stats": "stats.csv",
    "outbound_usage": "outbound.csv",
    "inbound_usage": "inbound.csv",
    "directory_usage": "directoryassistance.csv",
    "calling_card_usage": "callingcard.csv",
    "ring_to_usage": "ringto.csv",
    "nonusage_charges": "nonusage.csv",
}


def read_csv_inputs(spark: SparkSession, csv_dir: str, sections) -> tuple[DataFrame, dict]:
    """The stats extract and the bound positional extracts from a folder of CSV files."""
    import os

    def load(table: str) -> DataFrame:
        return read_csv_extract(spark, os.path.join(csv_dir, CSV_INPUTS[table]))

    stats = load("invoice_stats")
    if not [c for c in stats.columns if c not in HELPER_COLUMNS]:
        stats = _empty_stats(spark)
    bound = {}
    for s in sections:
        raw = load(s.table)
        if not [c for c in raw.columns if c not in HELPER_COLUMNS]:
            raw = _empty_positional(spark, s)
        bound[s.table] = bind_positional(raw, s)
    return bind_stats(stats), bound


def _empty_stats(spark: SparkSession) -> DataFrame:
    cols = ", ".join(f"{c} string" for c in SUMMARY_FIELDS)
    return spark.createDataFrame([], f"{cols}, src_file string, src_line int, extracted_at timestamp_ntz")


def _empty_positional(spark: SparkSession, section: Section) -> DataFrame:
    cols = ", ".join(f"c{i} string" for i in range(section.width))
    return spark.createDataFrame([], f"{cols}, src_file string, src_line int, extracted_at timestamp_ntz")


def read_all_extract_keys(spark: SparkSession, tables_dir: str, tables=None) -> DataFrame:
    """Key and position of every stored row of the given extracts (default: all seven).

    Columns: ``extract`` (the table name), ``invoice_id``, ``src_file``,
    ``src_line``, ``extracted_at``. Repeats and null keys are kept.
    """
    from functools import reduce

    names = tuple(tables or EXTRACT_KEYS)
    parts = [
        read_extract_keys(spark, tables_dir, t).select(F.lit(t).alias("extract"), "*")
        for t in names
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)
