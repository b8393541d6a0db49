"""Small typed extract tables built by tests and written as Parquet folders.

All invoice numbers and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import SparkSession

USAGE_SCHEMAS = {
    "outbound_usage": ("switched", "dedicated", "intl"),
    "inbound_usage": ("switched", "dedicated", "intl"),
    "directory_usage": ("assist",),
    "calling_card_usage": ("domestic", "intl", "assist"),
    "ring_to_usage": ("switched", "dedicated", "intl"),
}
HELPERS = "src_file string, src_line int, extracted_at timestamp_ntz"
STATS_SCHEMA = (
    "InvoiceNumber string, CurrentGrossCharges double, DiscountsPromotionsFees double, Taxes double, "
    "CurrentNetCharges double, PreviousBalance double, PaymentsReceived double, Adjustments double, "
    "TotalBalance double, " + HELPERS
)
NONUSAGE_SCHEMA = (
    "invoice_id string, dedicated_nonrecurring double, dedicated_monthly double, "
    "equipment_nonrecurring double, equipment_monthly double, dial_nonrecurring double, "
    "dial_monthly double, vpn_nonrecurring double, vpn_monthly double, " + HELPERS
)
REGISTER_SCHEMA = "invoice_no string, account_no string, cycle_end date, issued_at timestamp_ntz"
TS = dt.datetime(2026, 1, 1, 12, 0, 0)


def usage_schema(table: str) -> str:
    groups = USAGE_SCHEMAS[table]
    cols = ", ".join(f"{g}_calls int, {g}_minsec string, {g}_charges double" for g in groups)
    return f"invoice_id string, {cols}, {HELPERS}"


def schema_of(table: str) -> str:
    if table == "invoice_stats":
        return STATS_SCHEMA
    if table == "nonusage_charges":
        return NONUSAGE_SCHEMA
    if table == "invoice_register":
        return REGISTER_SCHEMA
    return usage_schema(table)


def write_tables(spark: SparkSession, tables: dict[str, list[tuple]]) -> str:
    """Write every table (missing ones empty) into a fresh folder; return it."""
    folder = tempfile.mkdtemp(prefix="billfold-tables-")
    names = ["invoice_register", "invoice_stats", "nonusage_charges", *USAGE_SCHEMAS]
    for name in names:
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema_of(name)).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder
