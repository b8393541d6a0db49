"""Gather every input of a statement into one row per invoice.

All inputs are tagged and unioned, then grouped once by the key: one shuffle
for any number of inputs, with partial aggregation on the map side. For each
input the aggregate keeps either its last row whole or, column by column, its
first non-null value, plus the input's row count. Invoices that appear only in
the invoice list (the register) still get a row, with every choice null.

Without a key column the whole of each input forms one invoice, and the same
aggregate runs as a global aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from billfold.operators.order import extract_order, first_non_null_value, last_value

KEY = "invoice_id"
LAST = "last"
FIRST_NON_NULL = "first_non_null"
EARLIER = "earlier_"


@dataclass(frozen=True)
class Input:
    """One gathered input.

    ``df`` holds ``invoice_id``, ``src_file``, ``src_line`` and ``columns``.
    ``choice`` is :data:`LAST` (the last row whole, as struct column ``name``,
    carrying its position) or :data:`FIRST_NON_NULL` (column ``{name}__{c}``
    for every ``c``). ``{name}_rows`` counts the input's rows.
    """

    name: str
    df: DataFrame
    columns: tuple[str, ...]
    choice: str = LAST


def _payload(inp: Input):
    cols = list(inp.columns)
    if inp.choice == LAST:
        cols += ["src_file", "src_line"]
    return F.struct(*[F.col(c) for c in cols])


def _payload_type(inp: Input) -> StructType:
    """The payload struct's type, read from the input's schema (no extra analysis)."""
    cols = list(inp.columns) + (["src_file", "src_line"] if inp.choice == LAST else [])
    schema = inp.df.schema
    return StructType([StructField(c, schema[c].dataType, True) for c in cols])


def gather(
    inputs: Sequence[Input], invoices: DataFrame | None = None, keyed: bool = True, earlier: Column | None = None
) -> DataFrame:
    """One row per invoice with each input's chosen values.

    ``invoices`` (column ``invoice_id``) adds invoices that have no input rows
    and flags them in ``in_register``. With ``keyed=False`` all rows form one
    invoice, null keys included; otherwise rows with a null key are ignored.
    With ``earlier``, a condition on ``src_file``, every choice and count is made a
    second time among the rows that meet it, in columns named ``EARLIER`` + name.
    """
    payload_types = {inp.name: _payload_type(inp) for inp in inputs}

    def tagged(df: DataFrame, tag: int, own: str | None) -> DataFrame:
        cols = [F.col(KEY).cast("string").alias(KEY), F.lit(tag).alias("_tag")]
        cols.append(
            extract_order().alias("_ord") if own else F.lit(None).cast("struct<src_file:string,src_line:int>").alias("_ord")
        )
        for inp in inputs:
            if inp.name == own:
                cols.append(_payload(inp).alias(f"_p_{inp.name}"))
            else:
                cols.append(F.lit(None).cast(payload_types[inp.name]).alias(f"_p_{inp.name}"))
        out = df.select(*cols)
        return out.where(F.col(KEY).isNotNull()) if keyed else out

    parts = [tagged(inp.df, i, inp.name) for i, inp in enumerate(inputs)]
    if invoices is not None and keyed:
        parts.append(tagged(invoices.select(KEY), -1, None))
    union = reduce(lambda a, b: a.unionByName(b), parts)

    tag, order = F.col("_tag"), F.col("_ord")
    among = {"": F.lit(True)}
    if earlier is not None:
        union = union.withColumn("src_file", F.col("_ord.src_file")).withColumn("_earlier", earlier).drop("src_file")
        among[EARLIER] = F.coalesce("_earlier", F.lit(False))
    aggs = []
    for prefix, wanted in among.items():
        for i, inp in enumerate(inputs):
            p = F.col(f"_p_{inp.name}")
            mine = (tag == F.lit(i)) & wanted
            if inp.choice == LAST:
                aggs.append(last_value(p, F.when(mine, order)).alias(f"{prefix}{inp.name}"))
            else:
                for c in inp.columns:
                    aggs.append(
                        first_non_null_value(p[c], F.when(mine, order)).alias(f"{prefix}{inp.name}__{c}")
                    )
            aggs.append(F.count_if(mine).alias(f"{prefix}{inp.name}_rows"))
    if invoices is not None and keyed:
        aggs.append(F.bool_or(tag == F.lit(-1)).alias("in_register"))
    if keyed:
        return union.groupBy(KEY).agg(*aggs)
    return union.agg(*aggs)
