"""Statement layouts: which extract columns feed which labelled rows.

A layout is data, not code. The default billing layout below reproduces the
printed statement: its headings, detail labels and positional bindings are
part of the printed statement format and must stay exactly as written (including
the unclosed parenthesis of the three usage ``International`` labels).
"""

from __future__ import annotations

from dataclasses import dataclass

# Summary rows of the statement, in print order: the key column first, then
# the eight invoice totals.
SUMMARY_FIELDS = (
    "InvoiceNumber",
    "CurrentGrossCharges",
    "DiscountsPromotionsFees",
    "Taxes",
    "CurrentNetCharges",
    "PreviousBalance",
    "PaymentsReceived",
    "Adjustments",
    "TotalBalance",
)
AMOUNT_FIELDS = SUMMARY_FIELDS[1:]

# Header lines of the three statement blocks.
SUMMARY_HEADER = "Data,Value"
USAGE_HEADER = "Description,Calls,MinSec,Charges"
NONUSAGE_HEADER = "Description,NonrecurringCharges,MonthlyCharges"

# Measures of one usage group and of one non-usage group, with their types.
USAGE_MEASURES = (("calls", "int"), ("minsec", "string"), ("charges", "double"))
NONUSAGE_MEASURES = (("nonrecurring", "double"), ("monthly", "double"))


@dataclass(frozen=True)
class Section:
    """One statement section fed by one positional extract.

    ``table`` is the stored extract, ``raw_name`` its name in raw deliveries,
    ``groups`` the stored column prefixes of its measure groups in positional
    order, ``labels`` the printed description of each group.
    """

    table: str
    raw_name: str
    section_no: int
    heading: str
    groups: tuple[str, ...]
    labels: tuple[str, ...]
    measures: tuple[tuple[str, str], ...] = USAGE_MEASURES

    @property
    def width(self) -> int:
        """Fields a row needs: the key plus every group's measures."""
        return 1 + len(self.groups) * len(self.measures)

    def stored_columns(self) -> list[str]:
        return [f"{g}_{m}" for g in self.groups for m, _ in self.measures]

    def generic_columns(self) -> list[str]:
        return [f"g{i}_{m}" for i in range(1, len(self.groups) + 1) for m, _ in self.measures]


# The five usage sections and the non-usage section, in statement order.
# Labels are printed verbatim.
OUTBOUND = Section(
    "outbound_usage", "outbound", 2, "Outbound",
    ("switched", "dedicated", "intl"),
    ("Domestic Switched", "Domestic Dedicated", "International(including Canada & Mexico"),
)
INBOUND = Section(
    "inbound_usage", "inbound", 3, "Inbound",
    ("switched", "dedicated", "intl"),
    ("Domestic Switched", "Domestic Dedicated", "International(including Canada & Mexico"),
)
DIRECTORY = Section(
    "directory_usage", "directoryassistance", 4, "Directory Assistance",
    ("assist",),
    ("Directory Assistance",),
)
CALLING_CARD = Section(
    "calling_card_usage", "callingcard", 5, "Calling Card",
    ("domestic", "intl", "assist"),
    ("Domestic", "International(including Canada & Mexico)", "Directory Assistance"),
)
RING_TO = Section(
    "ring_to_usage", "ringto", 6, "Ring To",
    ("switched", "dedicated", "intl"),
    ("Domestic Switched", "Domestic Dedicated", "International(including Canada & Mexico"),
)
NONUSAGE = Section(
    "nonusage_charges", "nonusage", 7, "Non-Usages",
    ("dedicated", "equipment", "dial", "vpn"),
    ("Dedicated Services", "Equipment/Other Charges", "Dial Services", "VPN Services"),
    NONUSAGE_MEASURES,
)

USAGE_SECTIONS = (OUTBOUND, INBOUND, DIRECTORY, CALLING_CARD, RING_TO)
ALL_SECTIONS = USAGE_SECTIONS + (NONUSAGE,)

STATS_TABLE = "invoice_stats"
STATS_RAW_NAME = "stats"
REGISTER_TABLE = "invoice_register"

# The seven typed extracts and the name of each one's key column.
EXTRACT_KEYS = {
    "invoice_stats": "InvoiceNumber",
    "outbound_usage": "invoice_id",
    "inbound_usage": "invoice_id",
    "directory_usage": "invoice_id",
    "calling_card_usage": "invoice_id",
    "ring_to_usage": "invoice_id",
    "nonusage_charges": "invoice_id",
}
EXTRACTS = tuple(EXTRACT_KEYS)
USAGE_TABLES = tuple(s.table for s in USAGE_SECTIONS)

# Usage groups hold at most three measure groups; shorter extracts pad with nulls.
MAX_USAGE_GROUPS = 3
