"""A line-by-line Python reading of raw deliveries, used to check the Spark jobs.

It walks each line with a small quote state machine instead of regular
expressions, so it is an independent statement of the same rules.
"""

from __future__ import annotations

import re
from collections import defaultdict

import pyarrow.parquet as pq

STATS = ["InvoiceNumber", "CurrentGrossCharges", "DiscountsPromotionsFees", "Taxes",
         "CurrentNetCharges", "PreviousBalance", "PaymentsReceived", "Adjustments", "TotalBalance"]
WIDTH = {"outbound": 10, "inbound": 10, "directoryassistance": 4, "callingcard": 10,
         "ringto": 10, "nonusage": 9}
DECIMAL = re.compile(r"-?[0-9]+(\.[0-9]+)?")
INTEGER = re.compile(r"-?[0-9]+")


def parse(text: str) -> list:
    fields, cur, inq, i = [], [], False, 0
    while i < len(text):
        c = text[i]
        if c == '"':
            if inq and i + 1 < len(text) and text[i + 1] == '"':
                cur.append('"')
                i += 2
                continue
            inq = not inq
        elif c == "," and not inq:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(c)
        i += 1
    fields.append("".join(cur))
    return [f if f != "" else None for f in fields]


def is_number(v):
    return v is None or DECIMAL.fullmatch(v) is not None


def is_int(v):
    return v is None or (INTEGER.fullmatch(v) is not None and -(2**31) <= int(v) < 2**31)


def clean(line: str, line_no: int) -> str:
    if line.endswith("\r"):
        line = line[:-1]
    if line_no == 1 and line.startswith("﻿"):
        line = line[1:]
    return line


def read(tables_dir: str):
    rows = pq.read_table(f"{tables_dir}/extract_lines.parquet").to_pylist()
    files = defaultdict(list)
    for r in rows:
        files[r["src_file"]].append(r)
    return files


def route(tables_dir: str):
    """Return (stats rows, usage rows, nonusage rows, quarantine rows, status rows)."""
    stats, usage, nonusage, quarantine, status = [], [], [], [], []
    for src_file, rows in read(tables_dir).items():
        rows.sort(key=lambda r: r["line_no"])
        header = None
        for r in rows:
            if r["line_no"] == 1:
                header = parse(clean(r["line"], 1))
        for r in rows:
            ex, no, line = r["extract"], r["line_no"], r["line"]
            text = clean(line, no)
            if no == 1:
                status.append((ex, src_file, no, "header", None))
                continue
            if text == "":
                status.append((ex, src_file, no, "blank", None))
                continue
            f = parse(text)
            reason = None
            if ex == "stats":
                pos = {c: header.index(c) if header and c in header else -1 for c in STATS}
                if header is None or min(pos.values()) < 0:
                    reason = "missing_column"
                elif len(f) != len(header):
                    reason = "field_count"
                else:
                    vals = {c: f[p] for c, p in pos.items()}
                    if any(not is_number(vals[c]) for c in STATS[1:]):
                        reason = "bad_number"
                    else:
                        stats.append((vals["InvoiceNumber"], *[
                            float(vals[c]) if vals[c] is not None else None for c in STATS[1:]
                        ], src_file, no))
            else:
                width = WIDTH[ex]
                if len(f) < width:
                    reason = "field_count"
                else:
                    kinds = (["int", "text", "num"] * 3) if ex != "nonusage" else ["num"] * 8
                    for k, v in zip(kinds, f[1:width]):
                        if k == "int" and not is_int(v):
                            reason = "bad_integer"
                            break
                        if k == "num" and not is_number(v):
                            reason = "bad_number"
                            break
                if reason is None:
                    vals = []
                    for k, v in zip(kinds, f[1:width]):
                        if v is None or k == "text":
                            vals.append(v)
                        else:
                            vals.append(int(v) if k == "int" else float(v))
                    if ex == "nonusage":
                        nonusage.append((f[0], *vals, src_file, no))
                    else:
                        vals += [None] * (9 - len(vals))
                        usage.append((ex, f[0], *vals, src_file, no))
            if reason is None:
                status.append((ex, src_file, no, "loaded", None))
            else:
                quarantine.append((ex, src_file, no, reason, line))
                status.append((ex, src_file, no, "quarantined", reason))
    return stats, usage, nonusage, quarantine, status
