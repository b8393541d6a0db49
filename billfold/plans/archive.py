"""Written statements read back into typed rows.

A statement's text is read by position alone: the same words head a section and
label a row of another, and a row may print no values at all. Only one thing has
to be looked at: a section without data has a single row, whose label is empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold.layout import NONUSAGE, SUMMARY_FIELDS, USAGE_SECTIONS, Section
from billfold.sources.raw_lines import split_fields

# A line end with an even number of double quotes after it is outside quoted fields.
_LINE_END = '\n(?=(?:[^"]*+"[^"]*+")*+[^"]*+\\z)'


def _section(section: Section, start: Column) -> tuple[Column, Column]:
    """The printed rows of the section whose heading is line ``start``, and the line after it."""
    details = F.when(F.get("_lines", start + 1).startswith(","), 1).otherwise(len(section.labels))
    rows = F.transform(F.sequence(F.lit(0), details), lambda i: _row(section.section_no, i, start + i))
    return rows, start + details + 1


def _row(section_no: int, row_no: Column, at: Column) -> Column:
    return F.struct(
        F.lit(section_no).alias("section_no"), row_no.cast("int").alias("row_no"), F.get("_lines", at).alias("_line"))


def archived_rows(archive: DataFrame) -> DataFrame:
    """One row per printed row of every statement in ``archive`` (invoice_id, text).

    Header lines give no row. Rows are numbered from 1 in the summary and from 0,
    the heading, in the other sections. Columns that a block doesn't have and empty
    fields are null. Null texts give no rows, repeated statements repeated rows;
    lines that a text lacks give rows without values.
    """
    lines = archive.where(F.col("text").isNotNull()).select("invoice_id", F.split("text", _LINE_END, -1).alias("_lines"))
    summary = F.transform(F.sequence(F.lit(1), F.lit(len(SUMMARY_FIELDS))), lambda i: _row(1, i, i))
    lines, parts = lines.withColumn("_rows1", summary), ["_rows1"]
    at: Column = F.lit(len(SUMMARY_FIELDS) + 2)  # after both header lines
    for section in (*USAGE_SECTIONS, NONUSAGE):
        if section is NONUSAGE:
            at = at + 1
        rows, after = _section(section, at)
        number = section.section_no
        lines = lines.withColumns({f"_rows{number}": rows, f"_at{number}": after})
        parts.append(f"_rows{number}")
        at = F.col(f"_at{number}")
    printed = lines.select("invoice_id", F.inline(F.concat(*parts)))
    fields = printed.select("invoice_id", "section_no", "row_no", split_fields(F.col("_line")).alias("_fields"))

    def value(position: int, dtype: str, first: int, last: int) -> Column:
        return F.when(F.col("section_no").between(first, last), F.get("_fields", F.lit(position))).cast(dtype)

    return fields.select(
        "invoice_id", "section_no", "row_no", F.get("_fields", F.lit(0)).alias("label"),
        value(1, "string", 1, 1).alias("Value"),
        value(1, "int", 2, 6).alias("Calls"), value(2, "string", 2, 6).alias("MinSec"), value(3, "double", 2, 6).alias("Charges"),
        value(1, "double", 7, 7).alias("NonrecurringCharges"), value(2, "double", 7, 7).alias("MonthlyCharges"),
    )
