"""Payments matched to what an account owes, oldest debt first.

Debts laid end to end, and payments laid end to end, cover the same line of
money. Cut at the end of every debt and payment, each piece of it belongs to one
payment and one debt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_EXACT = "decimal(28,2)"
_ACCOUNT = ["account_no", "_alone"]


def _owed(amount: Column) -> Column:
    return F.greatest(F.coalesce(amount.cast(_EXACT), F.lit(0).cast(_EXACT)), F.lit(0).cast(_EXACT))


def _entries(register: DataFrame, totals: DataFrame) -> DataFrame:
    """(account, debt_no, id, debt, payment, and where each ends): an account's opening balance, then its invoices in order."""
    invoices = register.join(totals, register.invoice_no == totals.InvoiceNumber, "left").withColumn(
        "_alone", F.when(F.col("account_no").isNull(), F.col("invoice_no")))
    order = Window.partitionBy(*_ACCOUNT).orderBy("cycle_end", "issued_at", "invoice_no")
    number = F.row_number().over(order)
    opening = F.struct(
        F.lit(0).alias("debt_no"), F.lit(None).cast("string").alias("id"),
        _owed(F.col("PreviousBalance")).alias("debt"), _owed(F.lit(None)).alias("payment"))
    invoice = F.struct(
        F.col("_no").alias("debt_no"), F.col("invoice_no").alias("id"),
        _owed(F.col("CurrentNetCharges")).alias("debt"), _owed(-F.col("PaymentsReceived")).alias("payment"))
    entries = invoices.withColumn("_no", number).select(
        *_ACCOUNT, F.inline(F.when(F.col("_no") == 1, F.array(opening, invoice)).otherwise(F.array(invoice))))
    so_far = Window.partitionBy(*_ACCOUNT).orderBy("debt_no").rowsBetween(Window.unboundedPreceding, 0)
    return entries.withColumns({"debt_end": F.sum("debt").over(so_far), "payment_end": F.sum("payment").over(so_far)})


def match_payments(register: DataFrame, totals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What each payment settles, and what is left of each debt.

    ``totals`` holds the chosen amounts of each invoice (InvoiceNumber, ...). An
    account owes the balance before its first invoice (debt 0), then its
    invoices' net charges (1 to n). Each payment settles the oldest debts still open, later
    invoices included; what exceeds all of them is credit (debt n + 1). Null and
    negative amounts count as 0. Invoices without an account stand alone.

    Returns (account_no, payment_id, debt_no, settled_id, amount), amounts above
    0 only, and (account_no, debt_no, invoice_id, debt, unpaid) of every debt. An
    account's invoices, one a billing cycle, are sorted in one task.
    """
    entries = _entries(register, totals)
    account = Window.partitionBy(*_ACCOUNT)
    ends = entries.withColumns({
        "_credit_no": F.max("debt_no").over(account) + 1, "_paid": F.sum("payment").over(account), "_owed": F.sum("debt").over(account)})
    debt = F.struct("debt_no", F.col("id").alias("settled_id"))
    none = F.lit(None)
    points = ends.select(*_ACCOUNT, "_credit_no", F.inline(F.array(
        F.struct(F.col("debt_end").alias("end"), F.when(F.col("debt") > 0, debt).alias("debt"), none.cast("string").alias("payment_id")),
        F.struct(F.col("payment_end").alias("end"), F.when(F.lit(False), debt).alias("debt"),
                 F.when(F.col("payment") > 0, F.col("id")).alias("payment_id")),
    ))).where("debt is not null or payment_id is not null")
    by_end = account.orderBy("end")
    onwards = by_end.rowsBetween(0, Window.unboundedFollowing)
    pieces = points.select(
        "account_no", "_credit_no",
        F.first("payment_id", ignorenulls=True).over(onwards).alias("payment_id"),
        F.first("debt", ignorenulls=True).over(onwards).alias("debt"),
        (F.col("end") - F.coalesce(F.lag("end").over(by_end), F.lit(0))).alias("amount"),
    ).where("amount > 0 and payment_id is not null")
    matched = pieces.groupBy(
        "account_no", "payment_id", F.coalesce("debt.debt_no", "_credit_no").alias("debt_no"), F.col("debt.settled_id").alias("settled_id"),
    ).agg(F.sum("amount").cast("double").alias("amount"))
    settled = F.least(F.greatest(F.col("_paid") - (F.col("debt_end") - F.col("debt")), F.lit(0)), F.col("debt"))
    unpaid = ends.select(
        "account_no", "debt_no", F.col("id").alias("invoice_id"), F.col("debt").cast("double").alias("debt"),
        (F.col("debt") - settled).cast("double").alias("unpaid"))
    return matched, unpaid
