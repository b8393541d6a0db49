"""Whole statements: summary, usage and non-usage blocks as ordered CSV lines.

One gather over the register and the seven extracts gives one row per
invoice; the statement is then a projection to an array of lines and a
``posexplode``. No join, window or second shuffle is involved, so the plan
stays one exchange however many invoices there are.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold.functions.text import amount_text, csv_field, csv_join, csv_line, csv_number
from billfold.layout import (
    NONUSAGE,
    NONUSAGE_HEADER,
    SUMMARY_FIELDS,
    SUMMARY_HEADER,
    USAGE_HEADER,
    USAGE_SECTIONS,
    Section,
)
from billfold.operators.gather import EARLIER, gather
from billfold.plans.inputs import STATS, section_input, stats_input
from billfold.plans.sections import placeholder_values
from billfold.plans.summary import summary_value


def _rendered(value: Column, dtype: str) -> Column:
    """One measure as a CSV field: numbers as plain text, text quoted when needed."""
    if dtype == "double":
        return csv_number(amount_text(value))
    if dtype == "int":
        return csv_number(value)
    return csv_field(value)


def section_line_array(section: Section, chosen: Column) -> Column:
    """The printed lines of one section for one invoice (see ``section_rows``).

    Labels are literal, so their CSV form is computed here once; only the
    text measures go through quoting at run time.
    """
    heading = F.lit(_literal_field(section.heading) + "," * len(section.measures))
    details = [
        csv_join(
            F.lit(_literal_field(label)),
            *[_rendered(chosen[f"g{i}_{m}"], dtype) for m, dtype in section.measures],
        )
        for i, label in enumerate(section.labels, start=1)
    ]
    placeholder = csv_join(
        F.lit(""),
        *[_rendered(v, dtype) for (_, dtype), v in zip(section.measures, placeholder_values(section))],
    )
    return F.when(chosen.isNotNull(), F.array(heading, *details)).otherwise(
        F.array(heading, placeholder)
    )


def _literal_field(text: str) -> str:
    """CSV form of a constant field, by the same rules as ``csv_field``."""
    text = text.strip(" ")
    if "," in text or '"' in text:
        return '"' + text.replace('"', '""') + '"'
    return text


def summary_line_array(prefix: str = "") -> Column:
    """The nine printed summary lines of a gathered invoice."""
    lines = []
    for field in SUMMARY_FIELDS:
        value = summary_value(field, F.col(f"{prefix}{STATS}__{field}"))
        rendered = csv_field(value) if field == "InvoiceNumber" else value
        lines.append(csv_join(F.lit(_literal_field(field)), rendered))
    return F.array(*lines)


def statement_inputs(stats: DataFrame, bound: Mapping[str, DataFrame]) -> list:
    """Gather inputs of a statement: stats, five usage extracts, non-usage."""
    sections: tuple[Section, ...] = USAGE_SECTIONS + (NONUSAGE,)
    return [stats_input(stats)] + [section_input(s, bound[s.table]) for s in sections]


def statement_parts(prefix: str = "") -> list[Column]:
    """The line arrays of one gathered invoice's headers, summary and sections, in print order.

    ``prefix`` selects among the choices that ``gather`` made.
    """
    return [
        F.array(F.lit(SUMMARY_HEADER)),
        summary_line_array(prefix),
        F.array(F.lit(USAGE_HEADER)),
        *[section_line_array(s, F.col(f"{prefix}{s.raw_name}")) for s in USAGE_SECTIONS],
        F.array(F.lit(NONUSAGE_HEADER)),
        section_line_array(NONUSAGE, F.col(f"{prefix}{NONUSAGE.raw_name}")),
    ]


def statement_line_array() -> Column:
    """All lines of one gathered invoice's statement, in print order."""
    return F.concat(*statement_parts())


def statement_line_count() -> Column:
    """Lines of a gathered invoice's statement, from which sections carry data.

    Three block headers and nine summary lines, then per section its heading
    plus either one line per group or one placeholder.
    """
    total = F.lit(3 + 9)
    for s in USAGE_SECTIONS + (NONUSAGE,):
        present = F.col(f"{s.raw_name}_rows") > 0
        total = total + 1 + F.when(present, F.lit(len(s.labels))).otherwise(F.lit(1))
    return total.cast("int")


def gathered_statements(
    stats: DataFrame, bound: Mapping[str, DataFrame], invoices: DataFrame | None, keyed: bool = True,
    earlier: Column | None = None,
) -> DataFrame:
    """One row per invoice with every input's chosen values (see ``gather``)."""
    return gather(statement_inputs(stats, bound), invoices, keyed=keyed, earlier=earlier)


def explode_lines(gathered: DataFrame, keyed: bool = True) -> DataFrame:
    keys = ["invoice_id"] if keyed else []
    return gathered.select(*keys, F.posexplode(statement_line_array()).alias("pos", "line")).select(
        *keys, (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def statement_lines(
    stats: DataFrame, bound: Mapping[str, DataFrame], invoices: DataFrame | None
) -> DataFrame:
    """``(invoice_id, line_no, line)`` for every invoice of the run.

    The invoice set is every non-null key of the seven extracts plus
    ``invoices``; keys are compared exactly. Each statement has 24 to 35 lines.
    """
    return explode_lines(gathered_statements(stats, bound, invoices))


def single_statement_lines(stats: DataFrame, bound: Mapping[str, DataFrame]) -> DataFrame:
    """``(line_no, line)`` of the keyless statement: each whole extract is one invoice."""
    return explode_lines(gathered_statements(stats, bound, None, keyed=False), keyed=False)


def statement_manifest(
    stats: DataFrame, bound: Mapping[str, DataFrame], invoices: DataFrame | None
) -> DataFrame:
    """One index row per statement: line count and which sections carry data."""
    g = gathered_statements(stats, bound, invoices)
    usage_present = [F.col(f"{s.raw_name}_rows") > 0 for s in USAGE_SECTIONS]
    return g.select(
        "invoice_id",
        statement_line_count().alias("line_count"),
        (F.col(f"{STATS}_rows") > 0).alias("has_stats"),
        sum(F.when(p, 1).otherwise(0) for p in usage_present).cast("int").alias("usage_sections"),
        (F.col(f"{NONUSAGE.raw_name}_rows") > 0).alias("has_nonusage"),
    )


SUMMARY_BLOCK = "summary"
USAGE_BLOCK = "usage"
NONUSAGE_BLOCK = "non_usage"


def _with_header(rows: DataFrame, header: str, line: Column) -> DataFrame:
    body = rows.select(
        F.col("section_no").alias("k1"), F.col("row_no").alias("k2"), line.alias("line")
    )
    head = rows.sparkSession.range(1).select(
        F.lit(-1).alias("k1"), F.lit(-1).alias("k2"), F.lit(header).alias("line")
    )
    return head.unionByName(body)


def single_statement_blocks(stats: DataFrame, bound: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The keyless statement's three tables rendered as CSV blocks.

    Each block is ``(k1, k2, line)``: its header line first (``k1 = -1``),
    then the table's rows in order; sort by ``k1, k2`` to print.
    """
    from billfold.plans import sections as sec
    from billfold.plans import summary as sm

    summary = sm.single_summary(stats).withColumn("section_no", F.lit(1))
    usage = sec.single_usage_charges(bound)
    nonusage = sec.single_non_usage(bound[NONUSAGE.table])
    return {
        SUMMARY_BLOCK: _with_header(summary, SUMMARY_HEADER, csv_line(F.col("Data"), F.col("Value"))),
        USAGE_BLOCK: _with_header(
            usage, USAGE_HEADER,
            csv_line(F.col("Description"), F.col("Calls"), F.col("MinSec"), amount_text(F.col("Charges"))),
        ),
        NONUSAGE_BLOCK: _with_header(
            nonusage, NONUSAGE_HEADER,
            csv_line(
                F.col("Description"), amount_text(F.col("NonrecurringCharges")),
                amount_text(F.col("MonthlyCharges")),
            ),
        ),
    }


def statement_changes(gathered: DataFrame) -> DataFrame:
    """Per invoice, how its statement differs from the one made of its earlier rows.

    ``gathered`` holds both choices (see ``gather``). Lines are compared by their
    place within their section, so a longer section doesn't mark what follows it as
    changed. Returns only invoices whose statements differ: ``lines_before`` (0 if the
    invoice had no statement) and ``lines_after``, ``changed_lines`` (places whose
    text differs or that one statement lacks) and ``first_changed_line`` of the new one.
    """
    inputs = (STATS, *(s.raw_name for s in USAGE_SECTIONS + (NONUSAGE,)))
    existed = F.col("in_register")
    for name in inputs:
        existed = existed | (F.col(f"{EARLIER}{name}_rows") > 0)
    old, new = statement_parts(EARLIER), statement_parts()
    none = F.array_repeat(F.array().cast("array<string>"), len(old))

    def differing(before: Column, after: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.size(before), F.size(after)))
        return F.filter(
            places, lambda i: ~F.try_element_at(before, i).eqNullSafe(F.try_element_at(after, i))
        )

    def in_statement(places: Column, part: Column) -> Column:
        """The line number of a part's first changed place, null if it has none."""
        return F.size(F.flatten(F.slice("_new", F.lit(1), part))) + F.get(places, F.lit(0))

    return (
        gathered.select("invoice_id", F.when(existed, F.array(*old)).otherwise(none).alias("_old"), F.array(*new).alias("_new"))
        .withColumn("_places", F.zip_with("_old", "_new", differing))
        .select(
            "invoice_id",
            F.size(F.flatten("_old")).alias("lines_before"),
            F.size(F.flatten("_new")).alias("lines_after"),
            F.size(F.flatten("_places")).alias("changed_lines"),
            F.array_min(F.transform("_places", in_statement)).alias("first_changed_line"),
        )
        .where(F.col("changed_lines") > 0)
    )
