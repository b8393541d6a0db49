"""Single calls: priced, totalled into usage extracts, and counted while they are in progress."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billfold.layout import MAX_USAGE_GROUPS, USAGE_SECTIONS, USAGE_TABLES, Section


def is_billable(calls: DataFrame) -> Column:
    """Whether a call names an invoice and a usage extract."""
    return calls.invoice_id.isNotNull() & F.coalesce(calls.extract.isin(*USAGE_TABLES), F.lit(False))


def usage_totals(calls: DataFrame) -> DataFrame:
    """One row per extract and invoice: calls, duration and charges of each bucket.

    ``calls`` holds invoice_id, extract (a usage table), bucket (from 1), seconds
    and charge. Buckets without calls are zero, buckets that an extract doesn't have
    null. Charges are added up exactly and rounded to cents. Calls that are not billable are left out.
    """
    totals = []
    for g in range(1, MAX_USAGE_GROUPS + 1):
        here = F.col("bucket") == g
        totals += [
            F.count_if(here).cast("int").alias(f"g{g}_calls"),
            F.coalesce(F.sum(F.when(here, F.col("seconds"))), F.lit(0)).alias(f"g{g}_minsec"),
            F.coalesce(F.sum(F.when(here, F.col("charge").cast("decimal(28,10)"))), F.lit(0)).alias(f"g{g}_charges"),
        ]
    summed = calls.where(is_billable(calls)).groupBy("extract", "invoice_id").agg(*totals)
    has = {g: F.col("extract").isin(*(s.table for s in USAGE_SECTIONS if len(s.groups) >= g)) for g in range(1, MAX_USAGE_GROUPS + 1)}

    def minutes(seconds: Column) -> Column:
        return F.concat(F.floor(seconds / 60).cast("string"), F.lit(":"), F.lpad((seconds % 60).cast("string"), 2, "0"))

    return summed.select("extract", "invoice_id", *(
        F.when(has[g], value).alias(f"g{g}_{measure}")
        for g in has
        for measure, value in (
            ("calls", F.col(f"g{g}_calls")),
            ("minsec", minutes(F.col(f"g{g}_minsec"))),
            ("charges", F.round(f"g{g}_charges", 2).cast("double")),
        )
    ))


def as_extract(totals: DataFrame, section: Section, source: str) -> DataFrame:
    """The rows of one extract in its stored layout, as a delivery named ``source``."""
    columns = zip(section.generic_columns(), section.stored_columns(), strict=True)
    return totals.where(F.col("extract") == section.table).select(
        "invoice_id", *(F.col(generic).alias(stored) for generic, stored in columns),
        F.lit(source).alias("src_file"), F.lit(2).alias("src_line"), F.lit(None).cast("timestamp_ntz").alias("extracted_at"),
    )


def peak_concurrency(calls: DataFrame) -> DataFrame:
    """The most calls each customer had in progress at once: (user_id, calls, peak, peak_from, peak_seconds).

    ``calls`` holds user_id, begins and ends, one row per call; a call is in
    progress from its beginning up to its end. Calls without one of these or of no length are left
    out. ``peak_seconds`` is the time during which exactly that many are in progress.

    The number in progress changes where calls begin and end. Changes are added
    up by day first, so a task follows one customer for one day at most.
    """
    whole = calls.where("user_id is not null and begins < ends")
    changes = (
        whole.select("user_id", F.inline(F.array(
            F.struct(F.col("begins").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("begun")),
            F.struct(F.col("ends").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("begun")),
        )))
        .groupBy("user_id", F.to_date("at").alias("day"), "at").agg(F.sum("change").alias("change"), F.sum("begun").alias("begun"))
    )
    by_day = Window.partitionBy("user_id").orderBy("day")
    days = changes.groupBy("user_id", "day").agg(F.sum("change").alias("change"), F.min("at").alias("first")).select(
        "user_id", "day",
        F.coalesce(F.sum("change").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.lead("first").over(by_day).alias("next_day"),
    )
    in_day = Window.partitionBy("user_id", "day").orderBy("at")
    levels = changes.join(days, ["user_id", "day"]).select(
        "user_id", "at", "begun",
        (F.col("before") + F.sum("change").over(in_day)).alias("level"),
        F.coalesce(F.lead("at").over(in_day), "next_day").alias("until"),
    )
    micros = F.unix_micros(F.col("until").cast("timestamp")) - F.unix_micros(F.col("at").cast("timestamp"))
    by_level = levels.groupBy("user_id", "level").agg(
        F.min("at").alias("from"), F.sum(micros).alias("micros"), F.sum("begun").alias("begun"))
    return by_level.groupBy("user_id").agg(
        F.sum("begun").alias("calls"), F.max(F.struct("level", "from", "micros")).alias("top"),
    ).select(
        "user_id", "calls", F.col("top.level").alias("peak"), F.col("top.from").alias("peak_from"),
        (F.col("top.micros") / 1_000_000).alias("peak_seconds"),
    )


def rate_calls(calls: DataFrame, rates: DataFrame) -> DataFrame:
    """Every call with the rate its customer had when it began, and its charge.

    ``calls`` holds call_id, user_id, begins and length (seconds as a double);
    rows equal in all four are one call delivered twice. ``rates`` holds user_id,
    set_at, rate_id and cents (a minute); rows with a null are left out. The latest
    rate set at or before a call counts; at one time the greatest rate_id, then the greatest
    cents. Returns (call_id, user_id, begins, seconds, rate, rate_from, charge), the last
    three null for calls without a rate, a customer or a time. Null and negative lengths are 0 seconds.

    Rates are first carried from hour to hour, so a task follows one customer for one hour at most.
    """
    facts = ["call_id", "user_id", "begins", "length"]
    placed = F.col("user_id").isNotNull() & F.col("begins").isNotNull()
    entries = calls.where(placed).select(*facts).distinct().withColumns(
        {"at": F.col("begins"), "set": F.lit(None).cast("struct<set_at:timestamp_ntz,rate_id:bigint,cents:double>")}
    ).unionByName(
        rates.where("user_id is not null and set_at is not null and rate_id is not null and cents is not null").select(
            "user_id", F.col("set_at").alias("at"), F.struct(
                "set_at", F.col("rate_id").cast("bigint").alias("rate_id"), F.col("cents").cast("double").alias("cents"),
            ).alias("set")),
        allowMissingColumns=True,
    ).withColumn("hour", F.date_trunc("hour", F.col("at").cast("timestamp")))

    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = entries.groupBy("user_id", "hour").agg(F.max("set").alias("set")).select(
        "user_id", "hour", F.max("set").over(earlier).alias("before"))
    # Entries of one time are peers in a range frame, so a rate set at the time of a call counts for it.
    so_far = Window.partitionBy("user_id", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rated = (
        entries.withColumn("set_here", F.max("set").over(so_far)).where("set is null")
        .join(hours, ["user_id", "hour"]).select(*facts, F.coalesce("set_here", "before").alias("set"))
    )
    others = calls.where(~placed).select(*facts).distinct()
    seconds = F.floor(F.greatest(F.coalesce("length", F.lit(0.0)), F.lit(0.0)))
    rate = F.col("set.cents") / 100
    return rated.unionByName(others, allowMissingColumns=True).select(
        "call_id", "user_id", "begins", seconds.alias("seconds"), rate.alias("rate"),
        F.col("set.set_at").alias("rate_from"), (seconds / 60 * rate).alias("charge"),
    )
