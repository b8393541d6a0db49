"""Jobs: one function per job, each taking ``(spark, tables_dir)``.

``tables_dir`` holds one Parquet table per input, named after the table
(``invoice_register.parquet``, ``outbound_usage.parquet`` ...). Each job reads
what it needs, builds its plan and returns the result DataFrame; jobs that
write files take an optional ``target`` and otherwise write a fresh run folder
under the session's shared checkpoint folder, then return what they wrote,
read back from the files.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.layout import (
    ALL_SECTIONS,
    EXTRACT_KEYS,
    EXTRACTS,
    CALLING_CARD,
    DIRECTORY,
    INBOUND,
    NONUSAGE,
    OUTBOUND,
    RING_TO,
    USAGE_SECTIONS,
    Section,
)
from billfold.operators.scan import global_offsets
from billfold.plans import analytics as an
from billfold.plans import archive as ar
from billfold.plans import audits as au
from billfold.plans import billing as bl
from billfold.plans import callers as cl
from billfold.plans import calls as ca
from billfold.plans import maintenance as mt
from billfold.plans import payments as pay
from billfold.plans import repair as rp
from billfold.plans import sections as sec
from billfold.plans import statements as st
from billfold.plans import stats as stx
from billfold.plans import summary as sm
from billfold.session import run_dir, shared_dir
from billfold.sinks import fs
from billfold.sinks.text import (
    append_block,
    merge_files,
    read_bucket_files,
    read_single_file,
    read_statement_lines,
    write_bucket_files,
    write_single_file,
    write_statement_files,
)
from billfold.sinks.tables import read_keyed_table, upsert_by_key, write_table
from billfold.sources import raw_lines as raw
from billfold.sources.tables import (
    read_all_extract_keys,
    read_register,
    read_section,
    read_stats,
    read_table,
)


def register_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registered invoice numbers as ``invoice_id``."""
    return read_register(spark, tables_dir).select(F.col("invoice_no").alias("invoice_id"))


def bound_sections(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The six positional extracts bound to their layouts, by table name."""
    return {s.table: read_section(spark, tables_dir, s) for s in ALL_SECTIONS}


# --- summary -----------------------------------------------------------------

def invoice_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nine labelled summary rows per invoice, first non-null value per field."""
    return sm.invoice_summary(read_stats(spark, tables_dir), register_invoices(spark, tables_dir))


def invoice_summary_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The invoice summary with amounts as two-decimal money text."""
    return sm.invoice_summary(
        read_stats(spark, tables_dir), register_invoices(spark, tables_dir), style=sm.MONEY
    )


def legacy_invoice_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The invoice summary with every value cut at its first colon."""
    return sm.invoice_summary(
        read_stats(spark, tables_dir), register_invoices(spark, tables_dir), style=sm.LEGACY
    )


# --- sections ----------------------------------------------------------------

def _section(spark: SparkSession, tables_dir: str, section: Section) -> DataFrame:
    return sec.usage_section(
        section, read_section(spark, tables_dir, section), register_invoices(spark, tables_dir)
    )


def usage_outbound(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Outbound section of every statement."""
    return _section(spark, tables_dir, OUTBOUND)


def usage_inbound(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Inbound section of every statement."""
    return _section(spark, tables_dir, INBOUND)


def usage_directory_assistance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Directory Assistance section of every statement."""
    return _section(spark, tables_dir, DIRECTORY)


def usage_calling_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Calling Card section of every statement."""
    return _section(spark, tables_dir, CALLING_CARD)


def usage_ring_to(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Ring To section of every statement."""
    return _section(spark, tables_dir, RING_TO)


def usage_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usage block of every statement: five sections in fixed order."""
    return sec.usage_charges(bound_sections(spark, tables_dir), register_invoices(spark, tables_dir))


def non_usage_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The non-usage block of every statement."""
    return _section(spark, tables_dir, NONUSAGE)


# --- statements --------------------------------------------------------------

def statement_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(invoice_id, line_no, line)`` of every statement, not written."""
    return st.statement_lines(
        read_stats(spark, tables_dir), bound_sections(spark, tables_dir),
        register_invoices(spark, tables_dir),
    )


def statement_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One index row per statement: line count and sections with data."""
    return st.statement_manifest(
        read_stats(spark, tables_dir), bound_sections(spark, tables_dir),
        register_invoices(spark, tables_dir),
    )


def statement_report(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The statement run: every invoice's statement written as its own CSV text file.

    Reads the register and the seven extracts with declared types (an extract
    narrower than its layout is rejected), writes ``target`` (default: a fresh
    run folder under the shared checkpoint folder) and returns the written
    lines. An existing target is refused and left unchanged.
    """
    target = target or run_dir(spark, "statement_report")
    write_statement_files(spark, statement_lines(spark, tables_dir), target, partitioned_by_key=True)
    return read_statement_lines(spark, target)


def statement_report_bucketed(
    spark: SparkSession, tables_dir: str, target: str | None = None, files: int = 64
) -> DataFrame:
    """The statement run written into ``files`` text files, each statement contiguous."""
    target = target or run_dir(spark, "statement_report_bucketed")
    write_bucket_files(spark, statement_lines(spark, tables_dir), target, files)
    return read_bucket_files(spark, target)


def cycle_statement_report(
    spark: SparkSession, tables_dir: str, cycle_end: str = "2026-04-30", target: str | None = None
) -> DataFrame:
    """Statements of the register invoices whose billing cycle ends on ``cycle_end``.

    Only extract rows whose key equals one of these invoice numbers are used,
    so orphan and variant keys never appear. Written under a folder for the
    cycle, one file per statement.
    """
    register = read_register(spark, tables_dir)
    cycle = register.where(F.col("cycle_end") == F.to_date(F.lit(cycle_end))).select(
        F.col("invoice_no").alias("invoice_id")
    )
    stats, bound = _rows_of(cycle, read_stats(spark, tables_dir), bound_sections(spark, tables_dir))
    lines = st.statement_lines(stats, bound, cycle)
    target = target or f"{run_dir(spark, 'cycle_statement_report')}/cycle_end={cycle_end}"
    write_statement_files(spark, lines, target, partitioned_by_key=True)
    return read_statement_lines(spark, target)


def combined_statement_file(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """All statements in one text file, invoices in byte order, lines in order.

    Returns ``(file_line_no, invoice_id, line)`` of the file's lines.
    """
    shared_dir(spark)
    target = target or f"{run_dir(spark, 'combined_statement_file')}/statements.csv"
    lines = statement_lines(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_single_file(spark, lines, ["invoice_id", "line_no"], target)
        # The file is ordered by (invoice_id, line_no): an invoice's lines start
        # after the lines of every smaller invoice.
        sizes = lines.groupBy("invoice_id").agg(F.count(F.lit(1)).alias("lines"))
        starts = global_offsets(sizes, ["invoice_id"], "lines")
        return lines.join(starts, "invoice_id").select(
            (F.col("start") + F.col("line_no")).cast("bigint").alias("file_line_no"), "invoice_id", "line"
        ).checkpoint()
    finally:
        lines.unpersist()


def single_statement_report(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The keyless statement (each whole extract is one invoice) written as one CSV file."""
    target = target or f"{run_dir(spark, 'single_statement_report')}/statement.csv"
    lines = st.single_statement_lines(read_stats(spark, tables_dir), bound_sections(spark, tables_dir))
    write_single_file(spark, lines, ["line_no"], target)
    return read_single_file(spark, target).select(F.col("line_no").cast("int"), "line")


def _single_blocks(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return st.single_statement_blocks(read_stats(spark, tables_dir), bound_sections(spark, tables_dir))


def append_statement_blocks(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Append the keyless statement's three tables to a folder, one CSV part per call.

    Returns ``(block, line_no, line)``: each part file's lines read back.
    """
    folder = folder or run_dir(spark, "append_statement_blocks")
    out = []
    for name, block in _single_blocks(spark, tables_dir).items():
        path = append_block(spark, block, folder, ["k1", "k2"])
        out.append(read_single_file(spark, path).select(
            F.lit(name).alias("block"), F.col("line_no").cast("int"), "line"))
    from functools import reduce

    return reduce(lambda a, b: a.unionByName(b), out)


def merged_statement_file(
    spark: SparkSession, tables_dir: str, target: str | None = None, staging: str | None = None
) -> DataFrame:
    """The keyless statement as three CSV blocks in a staging folder, merged into one file.

    The staging folder is fresh for every run, so no block of an earlier run
    can reach the merged file. Returns the merged file's ``(line_no, line)``.
    """
    run = run_dir(spark, "merged_statement_file")
    target = target or f"{run}/statement.csv"
    staging = staging or f"{run}/blocks"
    fs.refuse_existing(spark, target)
    for block in _single_blocks(spark, tables_dir).values():
        append_block(spark, block, staging, ["k1", "k2"])
    merge_files(spark, staging, target)
    return read_single_file(spark, target).select(F.col("line_no").cast("int"), "line")


def merge_report_parts(spark: SparkSession, source_dir: str, target_file: str) -> DataFrame:
    """Concatenate the files directly inside ``source_dir`` into ``target_file``; read it back."""
    merge_files(spark, source_dir, target_file)
    return read_single_file(spark, target_file)


# --- stats views -------------------------------------------------------------

def stats_first_non_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide typed row per invoice of first non-null amounts."""
    return stx.stats_first_non_null(read_stats(spark, tables_dir))


def stats_column_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per invoice, each stats column's non-null values in extract order."""
    return stx.stats_column_lists(read_stats(spark, tables_dir))


def stats_joined_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per invoice and stats column, the values joined with colons."""
    return stx.stats_joined_values(read_stats(spark, tables_dir))


def stats_transpose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per invoice and stats column, its first four non-null values as text."""
    return stx.stats_transpose(read_stats(spark, tables_dir))


def summary_value_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each invoice amount, the stats row that supplied it."""
    return stx.summary_value_sources(read_stats(spark, tables_dir))


def stats_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stats row unpivoted into eight field rows."""
    return stx.stats_long(read_stats(spark, tables_dir))


def top_invoices_by_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred invoices with the largest summary TotalBalance."""
    return stx.top_invoices_by_balance(read_stats(spark, tables_dir))


def conflicting_stats_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice fields whose stats rows disagree."""
    return stx.conflicting_stats_values(read_stats(spark, tables_dir))


# --- audits ------------------------------------------------------------------

def _keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_all_extract_keys(spark, tables_dir)


def invoice_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of the register and the seven extracts hold each invoice."""
    return au.invoice_coverage(_keys(spark, tables_dir), read_register(spark, tables_dir))


def orphan_extract_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract keys matching no registered invoice."""
    return au.orphan_extract_invoices(_keys(spark, tables_dir), read_register(spark, tables_dir))


def invoice_key_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract keys that differ from a registered number only by spaces or case."""
    return au.invoice_key_variants(_keys(spark, tables_dir), read_register(spark, tables_dir))


def duplicate_extract_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract rows stored more than once."""
    return au.duplicate_extract_rows(_keys(spark, tables_dir))


def extract_rows_per_invoice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored and distinct rows per extract and key."""
    return au.extract_rows_per_invoice(_keys(spark, tables_dir))


def top_invoices_by_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten keys with the most rows in each extract."""
    return au.top_invoices_by_rows(_keys(spark, tables_dir))


def late_extract_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows cut before rows that precede them in delivery order."""
    return au.late_extract_rows(_keys(spark, tables_dir))


def extract_row_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each key's rows numbered in extract order."""
    return au.extract_row_numbers(_keys(spark, tables_dir))


def minsec_format_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration texts that are not plain minutes:seconds."""
    from functools import reduce

    parts = []
    for s in USAGE_SECTIONS:
        df = read_table(spark, tables_dir, s.table)
        cols = [f"{g}_minsec" for g in s.groups]
        parts.append(df.select(F.lit(s.table).alias("extract"), *cols))
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return au.minsec_format_audit(stacked)


# --- analyses ----------------------------------------------------------------

def usage_last_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per usage extract and invoice, the last row whole."""
    return an.usage_last_rows(bound_sections(spark, tables_dir))


def nonusage_last_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per invoice, the last non-usage row whole."""
    return an.nonusage_last_rows(read_section(spark, tables_dir, NONUSAGE))


def usage_buckets_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usage row unpivoted into one row per bucket."""
    return an.usage_buckets_long(bound_sections(spark, tables_dir))


def nonusage_buckets_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-usage row unpivoted into four service rows."""
    return an.nonusage_buckets_long(read_section(spark, tables_dir, NONUSAGE))


def bucket_charge_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls and charges per usage bucket over all printed statements."""
    return an.bucket_charge_totals(bound_sections(spark, tables_dir))


def approx_bucket_charge_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of printed charges per bucket."""
    return an.approx_bucket_charge_quantiles(bound_sections(spark, tables_dir))


def approx_invoice_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct invoices and exact rows per extract."""
    return an.approx_invoice_counts(_keys(spark, tables_dir))


def approx_hot_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys holding more than 1% of an extract's rows, found in one pass."""
    return an.approx_hot_invoices(_keys(spark, tables_dir))


# --- raw deliveries ----------------------------------------------------------

def _prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw.prepare(read_table(spark, tables_dir, "extract_lines"))


def _written(spark: SparkSession, df: DataFrame, job: str, target: str | None) -> DataFrame:
    target = target or run_dir(spark, job)
    write_table(spark, df, target)
    return spark.read.parquet(target)


def ingest_stats_lines(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Raw stats lines loaded into typed rows (bound by header name); written as a table."""
    return _written(spark, raw.loaded_stats(_prepared(spark, tables_dir)), "ingest_stats_lines", target)


def ingest_usage_lines(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Raw usage lines of the five extracts loaded into typed rows by position."""
    return _written(spark, raw.loaded_usage(_prepared(spark, tables_dir)), "ingest_usage_lines", target)


def ingest_nonusage_lines(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Raw non-usage lines loaded into typed rows by position."""
    return _written(spark, raw.loaded_nonusage(_prepared(spark, tables_dir)), "ingest_nonusage_lines", target)


def extract_line_quarantine(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Every raw data line the ingest jobs reject, with its first failing reason."""
    return _written(spark, raw.quarantine(_prepared(spark, tables_dir)), "extract_line_quarantine", target)


def extract_file_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: header width, data lines, loaded, quarantined and blank lines."""
    return raw.file_validation(_prepared(spark, tables_dir))


def extract_schema_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The type schema inference would give each raw column, from all its values."""
    return raw.infer_column_types(_prepared(spark, tables_dir))


def _raw_inputs(spark: SparkSession, tables_dir: str):
    prepared = _prepared(spark, tables_dir)
    stats = raw.loaded_stats(prepared)
    bound = {s.table: raw.loaded_positional(prepared, s) for s in ALL_SECTIONS}
    return stats, bound


def raw_statement_lines(spark: SparkSession, tables_dir: str, cycle_end: str = "2026-05-31") -> DataFrame:
    """Statements of one cycle built from its raw deliveries (not written)."""
    stats, bound = _raw_inputs(spark, tables_dir)
    invoices = read_register(spark, tables_dir).where(
        F.col("cycle_end") == F.to_date(F.lit(cycle_end))
    ).select(F.col("invoice_no").alias("invoice_id"))
    return st.statement_lines(stats, bound, invoices)


def raw_statement_report(
    spark: SparkSession, tables_dir: str, cycle_end: str = "2026-05-31", target: str | None = None
) -> DataFrame:
    """End to end from delivered CSV lines: parse, validate, and write one statement per invoice.

    The invoice set is the register's invoices of ``cycle_end`` plus every key
    of a loaded line; quarantined and blank lines are left out.
    """
    target = target or run_dir(spark, "raw_statement_report")
    lines = raw_statement_lines(spark, tables_dir, cycle_end)
    write_statement_files(spark, lines, target, partitioned_by_key=True)
    return read_statement_lines(spark, target)


def raw_single_statement_report(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The keyless statement from raw deliveries: declared schemas, bad lines quarantined, one file."""
    stats, bound = _raw_inputs(spark, tables_dir)
    target = target or f"{run_dir(spark, 'raw_single_statement_report')}/statement.csv"
    write_single_file(spark, st.single_statement_lines(stats, bound), ["line_no"], target)
    return read_single_file(spark, target).select(F.col("line_no").cast("int"), "line")


# --- maintenance -------------------------------------------------------------

def clean_extract_copies(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write a copy of each of the seven extracts with repeated loads removed.

    The tables go under ``target/<table name>``; the cleaned outbound_usage is
    returned, read back.
    """
    target = target or run_dir(spark, "clean_extract_copies")
    fs.refuse_existing(spark, target)
    staging = fs.staging_for(target)
    for table in EXTRACTS:
        mt.without_repeated_loads(read_table(spark, tables_dir, table)).write.parquet(f"{staging}/{table}")
    fs.publish(spark, staging, target)
    return spark.read.parquet(f"{target}/outbound_usage")


def repair_extract_keys(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write a copy of each of the seven extracts with mistyped invoice numbers put right.

    The tables go under ``target/<table name>.parquet``, so that ``target`` can
    be read like the delivered tables. Returns every stored row's position, its delivered key and
    its key after the repair.
    """
    target = target or run_dir(spark, "repair_extract_keys")
    fs.refuse_existing(spark, target)
    keys = _keys(spark, tables_dir).select("extract", "src_file", "src_line", "invoice_id")
    shared_dir(spark)
    repairs = rp.key_repairs(keys, read_register(spark, tables_dir)).checkpoint()
    staging = fs.staging_for(target)
    for table, key in EXTRACT_KEYS.items():
        rp.repair_keys(read_table(spark, tables_dir, table), key, repairs).write.parquet(f"{staging}/{table}.parquet")
    fs.publish(spark, staging, target)
    delivered = keys.withColumn("delivered_key", F.col("invoice_id"))
    return rp.repair_keys(delivered, "invoice_id", repairs).select("extract", "src_file", "src_line", "delivered_key", "invoice_id")


def load_statement_archive(archive: DataFrame) -> DataFrame:
    """The printed rows of archived statements (invoice_id, text), typed."""
    return ar.archived_rows(archive)


def write_usage_extracts(spark: SparkSession, calls: DataFrame, target: str | None = None, source: str = "calls") -> DataFrame:
    """Total single calls into the five usage extracts and write each in its own layout.

    ``calls`` holds invoice_id, extract, bucket, seconds and charge (see
    ``plans.calls.usage_totals``). The extracts go under ``target/<table name>.parquet``, calls without an
    invoice or a known extract under ``target/rejected_calls``. Returns the totals of all extracts.
    """
    target = target or run_dir(spark, "usage_extracts")
    fs.refuse_existing(spark, target)
    staging = fs.staging_for(target)
    ca.usage_totals(calls).write.parquet(f"{staging}/usage_totals")
    totals = spark.read.parquet(f"{staging}/usage_totals")
    for section in USAGE_SECTIONS:
        ca.as_extract(totals, section, source).write.parquet(f"{staging}/{section.table}.parquet")
    calls.where(~ca.is_billable(calls)).write.parquet(f"{staging}/rejected_calls")
    fs.publish(spark, staging, target)
    return spark.read.parquet(f"{target}/usage_totals")


def rolling_active_callers(spark: SparkSession, calls: DataFrame, target: str | None = None) -> DataFrame:
    """How many different customers called in the day, week and month up to each day.

    Stores one sketch a day of ``calls`` (user_id, day) under ``target`` and answers from these alone.
    """
    target = target or run_dir(spark, "daily_callers")
    write_table(spark, cl.daily_callers(calls), target)
    return cl.rolling_callers(spark.read.parquet(target))


def _split_inputs(spark: SparkSession, tables_dir: str, before: str):
    """Stats and bound sections split into rows delivered before ``before`` and the rest."""
    cut = F.to_date(F.lit(before))
    stats = read_stats(spark, tables_dir)
    bound = bound_sections(spark, tables_dir)
    def early(df: DataFrame) -> DataFrame:
        return df.where(mt.delivery_date(F.col("src_file")) < cut)

    def late(df: DataFrame) -> DataFrame:
        return df.where(~(mt.delivery_date(F.col("src_file")) < cut))

    return (
        (early(stats), {k: early(v) for k, v in bound.items()}),
        (late(stats), {k: late(v) for k, v in bound.items()}),
        (stats, bound),
    )


def _rows_of(invoices: DataFrame, stats: DataFrame, bound: dict) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The extract rows of ``invoices``, by a semi join that becomes a broadcast when the list is small."""
    named = invoices.select(F.col("invoice_id").alias("InvoiceNumber"))
    return (
        stats.join(named, "InvoiceNumber", "left_semi"),
        {table: rows.join(invoices, "invoice_id", "left_semi") for table, rows in bound.items()},
    )


def upsert_statements(
    spark: SparkSession, table: str, stats: DataFrame, bound: dict, delta_keys: DataFrame, buckets: int
) -> None:
    """Rebuild the statements of ``delta_keys`` from all their rows and replace them in ``table``.

    Extract rows are first reduced to the touched invoices, so the per-invoice
    gather only shuffles their rows.
    """
    touched = delta_keys.where(F.col("invoice_id").isNotNull()).distinct()
    rebuilt = st.statement_lines(*_rows_of(touched, stats, bound), touched)
    upsert_by_key(spark, table, rebuilt, "invoice_id", buckets)


def statement_upsert(
    spark: SparkSession, tables_dir: str, before: str = "2026-04-01", target: str | None = None,
    buckets: int = 16,
) -> DataFrame:
    """Build statements from deliveries before ``before``, then upsert the later deliveries.

    Invoices with a later row in any extract are rebuilt from all their rows;
    the rest keep their base statements. Returns the final table.
    """
    target = target or run_dir(spark, "statement_upsert")
    register = register_invoices(spark, tables_dir)
    (b_stats, b_bound), (d_stats, d_bound), (a_stats, a_bound) = _split_inputs(spark, tables_dir, before)
    fs.refuse_existing(spark, target)
    upsert_by_key(spark, target, st.statement_lines(b_stats, b_bound, register), "invoice_id", buckets)
    from functools import reduce

    delta_keys = reduce(
        lambda a, b: a.unionByName(b),
        [d_stats.select(F.col("InvoiceNumber").alias("invoice_id"))]
        + [v.select("invoice_id") for v in d_bound.values()],
    )
    upsert_statements(spark, target, a_stats, a_bound, delta_keys, buckets)
    return read_keyed_table(spark, target).select("invoice_id", "line_no", "line")


def csv_single_statement_report(spark: SparkSession, csv_dir: str, target: str | None = None) -> DataFrame:
    """The keyless statement from the seven CSV inputs (``stats.csv``, ``outbound.csv`` ...).

    Inputs are read as text with their headers and cast to the declared types
    (never inferred); file order is the extract order. Writes one CSV file.
    """
    from billfold.sources.tables import read_csv_inputs

    stats, bound = read_csv_inputs(spark, csv_dir, ALL_SECTIONS)
    target = target or f"{run_dir(spark, 'csv_single_statement_report')}/statement.csv"
    write_single_file(spark, st.single_statement_lines(stats, bound), ["line_no"], target)
    return read_single_file(spark, target).select(F.col("line_no").cast("int"), "line")


def statement_changes(spark: SparkSession, tables_dir: str, since: str = "2026-04-01") -> DataFrame:
    """Statements that the deliveries from ``since`` on change, line by line.

    Compares each invoice's statement built from the rows delivered before
    ``since`` with its statement built from all rows, to review a rerun before
    sending it. Only invoices whose statements differ are returned.
    """
    return st.statement_changes(st.gathered_statements(
        read_stats(spark, tables_dir), bound_sections(spark, tables_dir), register_invoices(spark, tables_dir),
        earlier=mt.delivery_date(F.col("src_file")) < F.to_date(F.lit(since)),
    ))


# --- billing figures ---------------------------------------------------------

def _first_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bl.first_totals(read_stats(spark, tables_dir), raw.loaded_stats(_prepared(spark, tables_dir)))


def cycle_billing_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was billed, paid and is outstanding per billing cycle."""
    return bl.cycle_billing_totals(read_register(spark, tables_dir), _first_totals(spark, tables_dir))


def account_billing_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's invoices in order, with the balance carried over and the change in charges."""
    return bl.account_billing_history(read_register(spark, tables_dir), _first_totals(spark, tables_dir))


def payment_matching(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """What each payment settles of its account's debts, oldest first.

    Writes ``target/payments``, which is returned, and ``target/debts`` with the unpaid rest of every debt.
    """
    target = target or run_dir(spark, "payment_matching")
    fs.refuse_existing(spark, target)
    payments, debts = pay.match_payments(read_register(spark, tables_dir), _first_totals(spark, tables_dir))
    staging = fs.staging_for(target)
    payments.write.parquet(f"{staging}/payments")
    debts.write.parquet(f"{staging}/debts")
    fs.publish(spark, staging, target)
    return spark.read.parquet(f"{target}/payments")


def statement_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each statement's totals add up, and how its printed charges compare with its gross charges."""
    return bl.statement_reconciliation(st.gathered_statements(
        read_stats(spark, tables_dir), bound_sections(spark, tables_dir), register_invoices(spark, tables_dir)
    ))
