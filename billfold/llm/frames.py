"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold.session import shared_dir

#: Spark's setting that deletes a query's shuffle files as soon as the query ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that later steps reread equal rows.

    Survives lost executors, unlike a cached or locally checkpointed frame. The shuffle files
    behind it are freed at once: nothing reads them again, and they can be larger than the input.
    """
    spark = df.sparkSession
    shared_dir(spark)
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        return df.select("*").checkpoint()  # a new frame, as the setting is read when a frame is made
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def sized(small: DataFrame, max_rows: int) -> DataFrame:
    """``small`` marked for broadcast if it has at most ``max_rows`` rows, else unchanged.

    ``small`` should be a saved or otherwise cheap frame, as it is counted here.
    Beyond the bound the join using it is an ordinary shuffle join with the same result.
    """
    return F.broadcast(small) if small.limit(max_rows + 1).count() <= max_rows else small
