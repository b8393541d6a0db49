"""Usage and non-usage sections: a heading, then the last row as labelled rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold.layout import NONUSAGE, USAGE_MEASURES, USAGE_SECTIONS, Section
from billfold.operators.gather import gather
from billfold.plans.inputs import section_input

USAGE_COLUMNS = ("Description", "Calls", "MinSec", "Charges")
NONUSAGE_COLUMNS = ("Description", "NonrecurringCharges", "MonthlyCharges")


def _out_names(section: Section) -> tuple[str, ...]:
    return USAGE_COLUMNS if section.measures == USAGE_MEASURES else NONUSAGE_COLUMNS


def _row(section: Section, row_no: int, label: str, values: Sequence[Column]) -> Column:
    names = _out_names(section)
    fields = [F.lit(section.section_no).alias("section_no"), F.lit(row_no).alias("row_no"),
              F.lit(label).alias(names[0])]
    for (_, dtype), name, v in zip(section.measures, names[1:], values):
        fields.append(v.cast(dtype).alias(name))
    return F.struct(*fields)


def placeholder_values(section: Section) -> list[Column]:
    """Values of the placeholder row: 0 for counts and amounts, '' for text."""
    zero = {"int": F.lit(0), "double": F.lit(0.0), "string": F.lit("")}
    return [zero[dtype] for _, dtype in section.measures]


def section_rows(section: Section, chosen: Column) -> Column:
    """Array of the section's rows for one invoice.

    ``chosen`` is the invoice's last row (a struct with generic group columns)
    or null when the invoice has no rows in the extract. Row 0 is the heading
    with null measures; then one row per group, or one placeholder row.
    """
    nulls = [F.lit(None)] * len(section.measures)
    heading = _row(section, 0, section.heading, nulls)
    details = [
        _row(section, i, label, [chosen[f"g{i}_{m}"] for m, _ in section.measures])
        for i, label in enumerate(section.labels, start=1)
    ]
    placeholder = _row(section, 1, "", placeholder_values(section))
    return F.when(chosen.isNotNull(), F.array(heading, *details)).otherwise(
        F.array(heading, placeholder)
    )


def usage_section(section: Section, bound: DataFrame, invoices: DataFrame | None) -> DataFrame:
    """One usage (or the non-usage) section for every invoice."""
    g = gather([section_input(section, bound)], invoices)
    return g.select("invoice_id", F.inline(section_rows(section, F.col(section.raw_name))))


def usage_charges(bound: Mapping[str, DataFrame], invoices: DataFrame | None) -> DataFrame:
    """The five usage sections stacked in statement order, one gather for all."""
    inputs = [section_input(s, bound[s.table]) for s in USAGE_SECTIONS]
    g = gather(inputs, invoices)
    rows = F.concat(*[section_rows(s, F.col(s.raw_name)) for s in USAGE_SECTIONS])
    return g.select("invoice_id", F.inline(rows))


def non_usage_charges(bound: DataFrame, invoices: DataFrame | None) -> DataFrame:
    return usage_section(NONUSAGE, bound, invoices)


def single_usage_charges(bound: Mapping[str, DataFrame]) -> DataFrame:
    """The keyless usage block: each extract's single last row."""
    inputs = [section_input(s, bound[s.table]) for s in USAGE_SECTIONS]
    g = gather(inputs, keyed=False)
    rows = F.concat(*[section_rows(s, F.col(s.raw_name)) for s in USAGE_SECTIONS])
    return g.select(F.inline(rows))


def single_non_usage(bound: DataFrame) -> DataFrame:
    g = gather([section_input(NONUSAGE, bound)], keyed=False)
    return g.select(F.inline(section_rows(NONUSAGE, F.col(NONUSAGE.raw_name))))
