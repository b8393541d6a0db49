"""Raw CSV deliveries: parse, bind, validate and route every physical line.

Input is one row per delivered line: ``extract, src_file, line_no, line``.
Line 1 of each file is its header; blank lines are skipped. Fields split on
commas outside double quotes; quotes are removed (a doubled quote inside a
quoted field is one quote); an empty field is null; other text is kept
verbatim. Stats files bind by header name; the other extracts by position.

Every data line ends up exactly once: loaded into a typed row or quarantined
with the first reason it fails (``missing_column``, ``field_count``, then the
first bad field from the left: ``bad_integer`` or ``bad_number``). All of it
is column expressions; the only join is data lines to their file's header.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold.functions.checks import is_decimal_text, is_int_text
from billfold.layout import (
    NONUSAGE,
    STATS_RAW_NAME,
    SUMMARY_FIELDS,
    USAGE_SECTIONS,
    Section,
)

HEADER = "header"
BLANK = "blank"
LOADED = "loaded"
QUARANTINED = "quarantined"

MISSING_COLUMN = "missing_column"
FIELD_COUNT = "field_count"
BAD_INTEGER = "bad_integer"
BAD_NUMBER = "bad_number"

# A comma with an even number of double quotes before it lies outside any
# quoted field. Java regex has no unbounded look-behind, so the line is
# reversed and split where an even number of quotes follows; possessive
# quantifiers keep the scan linear.
EVEN_QUOTES_AHEAD = ',(?=(?:[^"]*+"[^"]*+")*+[^"]*+\\z)'
# Quoted sections (doubled quotes inside), unquoted runs, or a lone quote.
QUOTE_TOKENS = '"(?:[^"]|"")*+"|[^"]++|"'


def clean_text(line: Column, line_no: Column) -> Column:
    """The line without a trailing carriage return and, on line 1, a leading byte-order mark."""
    text = F.regexp_replace(line, "\r\\z", "")
    return F.when(line_no == 1, F.regexp_replace(text, "^\ufeff", "")).otherwise(text)


def unquote(field: Column) -> Column:
    """Remove CSV quoting: quoted sections lose their quotes, a doubled quote inside is one."""
    tokens = F.regexp_extract_all(field, F.lit(QUOTE_TOKENS), 0)
    return F.array_join(F.transform(tokens, _token_text), "")


def _token_text(token: Column) -> Column:
    quoted = token.startswith('"') & token.endswith('"') & (F.length(token) >= 2)
    inner = F.replace(token.substr(F.lit(2), F.length(token) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).when(token == F.lit('"'), F.lit("")).otherwise(token)


def split_fields(text: Column) -> Column:
    """Array of field values; empty fields are null. Most lines hold no quotes and need no more than a split."""
    reversed_parts = F.split(F.reverse(text), EVEN_QUOTES_AHEAD, -1)
    quoted = F.transform(F.reverse(reversed_parts), lambda f: unquote(F.reverse(f)))
    values = F.when(text.contains('"'), quoted).otherwise(F.split(text, ",", -1))
    return F.transform(values, lambda f: F.nullif(f, F.lit("")))


def prepare(lines: DataFrame) -> DataFrame:
    """Add ``text``, ``fields`` and ``kind`` (header, blank or data) to raw lines.

    ``fields`` comes from an explode of one value, so that a line is split once. As a
    plain expression it would be put into each of the many checks and values that use it.
    """
    text = clean_text(F.col("line"), F.col("line_no"))
    kind = (
        F.when(F.col("line_no") == 1, F.lit(HEADER))
        .when(text == "", F.lit(BLANK))
        .otherwise(F.lit("data"))
    )
    return lines.select(
        "extract", "src_file", "line_no", "line",
        text.alias("text"), F.explode(F.array(split_fields(text))).alias("fields"), kind.alias("kind"),
    )


def headers(prepared: DataFrame) -> DataFrame:
    """One row per file: its header fields."""
    return prepared.where(F.col("kind") == HEADER).select(
        "src_file", F.col("fields").alias("header_fields")
    )


def _first_reason(checks: list[tuple[Column, str]]) -> Column:
    out = F.lit(None).cast("string")
    for bad, reason in reversed(checks):
        out = F.when(bad, F.lit(reason)).otherwise(out)
    return out


def _field(i: int) -> Column:
    """Field ``i`` (0-based) of the line, null when the line is shorter."""
    return F.get(F.col("fields"), i)


def _with_stats_headers(lines: DataFrame, prepared: DataFrame) -> DataFrame:
    """``lines`` with the ``header_fields`` of their stats file, null for other extracts.

    There is one header row per file; with AQE the join becomes a broadcast when the
    header side is small and stays a shuffle join (split when skewed) otherwise.
    """
    return lines.join(headers(prepared.where(F.col("extract") == STATS_RAW_NAME)), "src_file", "left")


def _stats_checks() -> tuple[Column, dict[str, Column]]:
    """The first reason a stats line fails, and its values bound by header name."""
    positions = {c: F.array_position(F.col("header_fields"), F.lit(c)) for c in SUMMARY_FIELDS}
    missing = reduce(lambda a, b: a | b, [p == 0 for p in positions.values()])
    missing = F.col("header_fields").isNull() | missing
    values = {c: F.when(p > 0, F.get(F.col("fields"), p.cast("int") - 1)) for c, p in positions.items()}
    field_count = F.size("fields") != F.size("header_fields")
    bad_number = reduce(
        lambda a, b: a | b, [values[c].isNotNull() & ~is_decimal_text(values[c]) for c in SUMMARY_FIELDS[1:]]
    )
    reason = _first_reason([(missing, MISSING_COLUMN), (field_count, FIELD_COUNT), (bad_number, BAD_NUMBER)])
    return reason, values


def classify_stats(prepared: DataFrame) -> DataFrame:
    """Stats data lines with typed values and a status; binding by header name."""
    data = prepared.where((F.col("extract") == STATS_RAW_NAME) & (F.col("kind") == "data"))
    reason, values = _stats_checks()
    typed = [values["InvoiceNumber"].alias("InvoiceNumber")]
    typed += [F.when(reason.isNull(), values[c]).cast("double").alias(c) for c in SUMMARY_FIELDS[1:]]
    return _with_stats_headers(data, prepared).select(
        "extract", "src_file", "line_no", "line",
        F.when(reason.isNull(), F.lit(LOADED)).otherwise(F.lit(QUARANTINED)).alias("status"),
        reason.alias("reason"), *typed,
    )


def _positional_checks(section: Section) -> tuple[Column, list[Column]]:
    checks = [(F.size("fields") < section.width, FIELD_COUNT)]
    typed = [_field(0).alias("invoice_id")]
    pos = 1
    for g in range(1, len(section.groups) + 1):
        for measure, dtype in section.measures:
            v = _field(pos)
            if dtype == "int":
                checks.append((v.isNotNull() & ~is_int_text(v), BAD_INTEGER))
            elif dtype == "double":
                checks.append((v.isNotNull() & ~is_decimal_text(v), BAD_NUMBER))
            typed.append((v, dtype, f"g{g}_{measure}"))
            pos += 1
    return _first_reason(checks), typed


def classify_positional(prepared: DataFrame, section: Section) -> DataFrame:
    """Data lines of one positional extract with typed generic columns and a status."""
    data = prepared.where((F.col("extract") == section.raw_name) & (F.col("kind") == "data"))
    reason, typed = _positional_checks(section)
    ok = reason.isNull()
    cols = [typed[0]]
    for v, dtype, name in typed[1:]:
        cols.append(F.when(ok, v).cast(dtype).alias(name))
    if section in USAGE_SECTIONS:
        for g in range(len(section.groups) + 1, 4):
            for measure, dtype in section.measures:
                cols.append(F.lit(None).cast(dtype).alias(f"g{g}_{measure}"))
    return data.select(
        "extract", "src_file", "line_no", "line",
        F.when(ok, F.lit(LOADED)).otherwise(F.lit(QUARANTINED)).alias("status"),
        reason.alias("reason"), *cols,
    )


def classify_usage(prepared: DataFrame) -> DataFrame:
    """Data lines of the five usage extracts, one shared generic schema."""
    parts = [classify_positional(prepared, s) for s in USAGE_SECTIONS]
    return reduce(lambda a, b: a.unionByName(b), parts)


def classify_nonusage(prepared: DataFrame) -> DataFrame:
    return classify_positional(prepared, NONUSAGE)


def _classified(prepared: DataFrame) -> DataFrame:
    """Every prepared line with ``status`` and ``reason``; its extract chooses the checks, so lines are read once."""
    reason = F.lit("unknown_extract")
    for section in USAGE_SECTIONS + (NONUSAGE,):
        reason = F.when(F.col("extract") == section.raw_name, _positional_checks(section)[0]).otherwise(reason)
    reason = F.when(F.col("extract") == STATS_RAW_NAME, _stats_checks()[0]).otherwise(reason)
    is_data = F.col("kind") == "data"
    return (
        _with_stats_headers(prepared, prepared)
        .withColumn("reason", F.when(is_data, reason))
        .withColumn("status", F.when(~is_data, F.col("kind")).when(F.col("reason").isNull(), LOADED).otherwise(QUARANTINED))
    )


def line_status(prepared: DataFrame) -> DataFrame:
    """Every line with its status (header, blank, loaded, quarantined) and reason."""
    return _classified(prepared).select("extract", "src_file", "line_no", "line", "status", "reason")


def loaded_stats(prepared: DataFrame) -> DataFrame:
    c = classify_stats(prepared).where(F.col("status") == LOADED)
    return c.select(*SUMMARY_FIELDS, "src_file", F.col("line_no").alias("src_line"))


def loaded_positional(prepared: DataFrame, section: Section) -> DataFrame:
    c = classify_positional(prepared, section).where(F.col("status") == LOADED)
    gen = [x for x in c.columns if x.startswith("g") and "_" in x]
    return c.select("invoice_id", *gen, "src_file", F.col("line_no").alias("src_line"))


def loaded_usage(prepared: DataFrame) -> DataFrame:
    c = classify_usage(prepared).where(F.col("status") == LOADED)
    gen = [f"g{g}_{m}" for g in range(1, 4) for m in ("calls", "minsec", "charges")]
    return c.select("extract", "invoice_id", *gen, "src_file", F.col("line_no").alias("src_line"))


def loaded_nonusage(prepared: DataFrame) -> DataFrame:
    c = classify_nonusage(prepared).where(F.col("status") == LOADED)
    stored = NONUSAGE.stored_columns()
    generic = NONUSAGE.generic_columns()
    return c.select(
        "invoice_id", *[F.col(g).alias(s) for g, s in zip(generic, stored)],
        "src_file", F.col("line_no").alias("src_line"),
    )


def quarantine(prepared: DataFrame) -> DataFrame:
    """Rejected data lines with their first failing reason and original text."""
    return line_status(prepared).where(F.col("status") == QUARANTINED).select(
        "extract", "src_file", "line_no", "reason", "line"
    )


def file_validation(prepared: DataFrame) -> DataFrame:
    """One row per delivered file: header width and how its lines were routed."""
    per_file = _classified(prepared).groupBy("extract", "src_file").agg(
        F.max(F.when(F.col("kind") == HEADER, F.size("fields"))).alias("header_fields"),
        F.count_if(F.col("status").isin(LOADED, QUARANTINED)).alias("data_lines"),
        F.count_if(F.col("status") == LOADED).alias("loaded"),
        F.count_if(F.col("status") == QUARANTINED).alias("quarantined"),
        F.count_if(F.col("status") == BLANK).alias("blank_lines"),
        F.count_if(F.col("status") != HEADER).alias("_after_header"),
    )
    return per_file.select(
        "extract", "src_file", "header_fields", "data_lines", "loaded", "quarantined", "blank_lines",
        (F.col("_after_header") == 0).alias("header_only"),
    )


def infer_column_types(prepared: DataFrame) -> DataFrame:
    """The type a CSV reader with schema inference would give each raw column.

    Stats columns are identified by header name (their order varies between
    files), the others by position. For each column the narrowest type that
    every non-null value fits is chosen, in the order int, bigint, double,
    timestamp (date-led text), boolean, then string; a column without values
    is ``null``. Durations such as ``12:30`` stay strings.
    """
    data = prepared.where(F.col("kind") == "data")
    hdr = headers(prepared)
    cells = data.join(hdr, "src_file", "left").select(
        "extract",
        F.posexplode("fields").alias("pos", "value"),
        "header_fields",
    ).withColumn("header_name", F.get(F.col("header_fields"), F.col("pos")))
    is_stats = F.col("extract") == STATS_RAW_NAME
    key = F.when(is_stats, F.coalesce(F.col("header_name"), F.concat(F.lit("_c"), F.col("pos").cast("string"))))
    cells = cells.withColumn("_name_key", F.coalesce(key, F.lit("")))
    cells = cells.withColumn("_pos_key", F.when(is_stats, F.lit(-1)).otherwise(F.col("pos")))
    v = F.col("value")
    agg = cells.groupBy("extract", "_name_key", "_pos_key").agg(
        F.min("pos").alias("first_pos"),
        F.min("header_name").alias("some_name"),
        F.count(v).alias("values"),
        F.count_if(v.isNull()).alias("nulls"),
        F.bool_and(v.isNull() | is_int_text(v)).alias("all_int"),
        F.bool_and(v.isNull() | (v.rlike(r"^-?[0-9]+\z") & v.try_cast("bigint").isNotNull())).alias("all_long"),
        F.bool_and(v.isNull() | v.try_cast("double").isNotNull()).alias("all_double"),
        F.bool_and(
            v.isNull() | (v.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}") & F.try_to_timestamp(v).isNotNull())
        ).alias("all_timestamp"),
        F.bool_and(v.isNull() | F.lower(v).isin("true", "false")).alias("all_bool"),
    )
    inferred = (
        F.when(F.col("values") == 0, F.lit("null"))
        .when(F.col("all_int"), F.lit("int"))
        .when(F.col("all_long"), F.lit("bigint"))
        .when(F.col("all_double"), F.lit("double"))
        .when(F.col("all_timestamp"), F.lit("timestamp"))
        .when(F.col("all_bool"), F.lit("boolean"))
        .otherwise(F.lit("string"))
    )
    return agg.select(
        "extract",
        (F.when(F.col("_pos_key") >= 0, F.col("_pos_key")).otherwise(F.col("first_pos")) + 1)
        .cast("int").alias("column_no"),
        F.when(F.col("_pos_key") >= 0, F.col("some_name")).otherwise(F.col("_name_key")).alias("column_name"),
        inferred.alias("inferred_type"),
        "values",
        "nulls",
    )
