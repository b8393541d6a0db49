"""How many different customers called in a period, from one stored sketch a day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Log of the registers in a sketch: 16 KB at most, with a standard error of 0.8%.
SKETCH_SIZE = 14


def daily_callers(calls: DataFrame) -> DataFrame:
    """(day, callers): one sketch of the customers of each day in ``calls`` (user_id, day); rows with a null are ignored.

    A sketch has a bounded size whatever the number of calls, and is gathered
    where the calls are read. Sketches of other days can be appended as they come.
    """
    known = calls.where("user_id is not null and day is not null")
    return known.groupBy("day").agg(F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("callers"))


def rolling_callers(sketches: DataFrame, periods: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """(day, callers_1d, ...): for every day from the first to the last the customers of the periods that end with it.

    Only ``sketches`` (see :func:`daily_callers`) are read. A day may have several
    sketches, and a day without any adds no customers. Estimates are within 3% but for
    one in thousands.
    """
    span = sketches.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = span.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("day"))
    # A day counts towards its own periods and those of the days after it.
    reached = sketches.select(F.posexplode(F.sequence("day", F.date_add("day", max(periods) - 1))).alias("later", "day"), "callers")
    counted = reached.groupBy("day").agg(*(
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("later") < p, F.col("callers")))).cast("double").alias(f"callers_{p}d")
        for p in periods))
    return days.join(counted, "day", "left").na.fill(0.0)
