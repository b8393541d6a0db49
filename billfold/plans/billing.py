"""Billing figures across invoices: cycles, accounts and the balance of each statement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold.layout import NONUSAGE, SUMMARY_FIELDS, USAGE_SECTIONS
from billfold.operators.order import first_non_null
from billfold.operators.scan import global_offsets
from billfold.plans.inputs import STATS

AMOUNTS = SUMMARY_FIELDS[1:]


def _cents(value: Column) -> Column:
    return F.round(value, 2)


def first_totals(stored: DataFrame, loaded: DataFrame) -> DataFrame:
    """Per ``InvoiceNumber`` the first non-null value of each amount.

    ``stored`` are stats rows of the typed table and ``loaded`` those of raw
    deliveries; every loaded row comes after the stored ones.
    """
    rows = stored.select(F.lit(0).alias("_source"), *AMOUNTS, "InvoiceNumber", "src_file", "src_line").unionByName(
        loaded.select(F.lit(1).alias("_source"), *AMOUNTS, "InvoiceNumber", "src_file", "src_line")
    )
    order = F.struct("_source", "src_file", "src_line")
    return first_non_null(rows.where(F.col("InvoiceNumber").isNotNull()), ["InvoiceNumber"], AMOUNTS, order)


def _registered(register: DataFrame, totals: DataFrame) -> DataFrame:
    return register.join(totals, register.invoice_no == totals.InvoiceNumber, "left")


def cycle_billing_totals(register: DataFrame, totals: DataFrame) -> DataFrame:
    """Per billing cycle its invoices, those with totals, and the sum of each amount in cents, 0.0 if there is none.

    An invoice counts once, however often it was extracted. Totals of
    unregistered invoices belong to no cycle.
    """
    return _registered(register, totals).groupBy("cycle_end").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count("InvoiceNumber").alias("with_stats"),
        *[_cents(F.coalesce(F.sum(c), F.lit(0.0))).alias(c) for c in AMOUNTS],
    )


def account_billing_history(register: DataFrame, totals: DataFrame) -> DataFrame:
    """Every registered invoice with its place in its account's history and its change from the invoice before.

    Invoices are ordered by cycle end, issue time and number. Differences are null
    where a value is missing. Invoices without an account have no predecessor.

    All invoices are numbered in one distributed order and each is joined to the
    number before its own, so an account of any size is spread over tasks.
    """
    invoices = _registered(register, totals).select(
        "account_no", "cycle_end", "issued_at", F.col("invoice_no").alias("invoice_id"),
        "CurrentNetCharges", "PreviousBalance", "TotalBalance", F.lit(1).alias("_one"),
    )
    order = ["account_no", "cycle_end", "issued_at", "invoice_id"]
    numbered = global_offsets(invoices, order, "_one", "_at").drop("_one")
    starts = numbered.groupBy("account_no").agg(F.min("_at").alias("_start"))
    before = numbered.select(
        "account_no", (F.col("_at") + 1).alias("_at"),
        F.col("TotalBalance").alias("prior_total"), F.col("CurrentNetCharges").alias("_prior_net"),
    )
    return numbered.join(before, ["_at", "account_no"], "left").join(starts, "account_no", "left").select(
        "account_no",
        F.coalesce(F.col("_at") - F.col("_start") + 1, F.lit(1)).cast("int").alias("position"),
        "invoice_id", "cycle_end", "CurrentNetCharges", "PreviousBalance", "TotalBalance", "prior_total",
        _cents(F.col("PreviousBalance") - F.col("prior_total")).alias("carry_difference"),
        _cents(F.col("CurrentNetCharges") - F.col("_prior_net")).alias("net_change"),
    )


def statement_reconciliation(gathered: DataFrame) -> DataFrame:
    """Per gathered invoice, what its printed totals and charges differ by, in cents.

    Differences are null if a total is missing. ``status`` is ``unbalanced`` if the
    net charges or the balance don't add up, else ``incomplete`` if either cannot be
    told, else ``balanced``. The charges printed in the sections are compared with the
    gross charges for information only.
    """
    total = {c: F.col(f"{STATS}__{c}") for c in AMOUNTS}
    charges = F.lit(0.0)
    for section in USAGE_SECTIONS + (NONUSAGE,):
        for group in range(1, len(section.groups) + 1):
            for measure, dtype in section.measures:
                if dtype == "double":
                    charges = charges + F.coalesce(F.col(section.raw_name)[f"g{group}_{measure}"], F.lit(0.0))
    net = total["CurrentGrossCharges"] + total["DiscountsPromotionsFees"] + total["Taxes"]
    balance = total["PreviousBalance"] + total["PaymentsReceived"] + total["Adjustments"] + total["CurrentNetCharges"]
    unbalanced = (F.col("net_difference") != 0) | (F.col("balance_difference") != 0)
    unknown = F.col("net_difference").isNull() | F.col("balance_difference").isNull()
    return gathered.select(
        "invoice_id",
        _cents(charges).alias("detail_charges"),
        _cents(total["CurrentGrossCharges"] - charges).alias("gross_difference"),
        _cents(total["CurrentNetCharges"] - net).alias("net_difference"),
        _cents(total["TotalBalance"] - balance).alias("balance_difference"),
    ).withColumn(
        "status", F.when(unbalanced, "unbalanced").when(unknown, "incomplete").otherwise("balanced")
    )
