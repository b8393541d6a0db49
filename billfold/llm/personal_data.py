"""Personal data in texts, found by anchors.

One Aho-Corasick pass over a text finds the places where personal data can
start: at-signs, plus signs, digits, address schemes and account cues. A small
parser for each kind then expands its anchor to the exact bounds and validates
what it holds. Texts without anchors cost one pass.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from billfold.llm.frames import text_or_empty

#: Kinds in the order in which spans are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url", "iban")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_domain = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+").match
_ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)").match
_card = re.compile(r"[0-9](?:[\x20-]?[0-9])+").match
_phone = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]").match
_digits = re.compile(r"[0-9]+").match
_url = re.compile(r"(?:https?|ftp)://[^\s<>\"'`]+").match
_iban = re.compile(r"(?:IBAN|iban)[:\s]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])").match

Span = tuple[str, int, int]


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, cues in {"@": "@", "+": "+", "0": "0123456789"}.items():
        for cue in cues:
            automaton.add_word(cue, (kind, 1))
    for cue in ("http://", "https://", "ftp://"):
        automaton.add_word(cue, ("url", len(cue)))
    for cue in ("IBAN", "iban"):
        automaton.add_word(cue, ("iban", len(cue)))
    automaton.make_automaton()
    return automaton


def _luhn(digits: str) -> bool:
    """The check digit rule of payment cards: from the right, every second digit counts double."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _is_byte(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) < 3 or len(digits) == 3 and int(digits) <= 255


def _iban_valid(account: str) -> bool:
    """The check of international account numbers: as a number in base 36 digits, 1 modulo 97."""
    account = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def find_spans(text: str) -> list[Span]:
    """All (kind, start, end) of ``text``, by kind as in KINDS, then start; ends are exclusive.

    Matches of a kind are leftmost, longest and don't overlap. A match that fails
    its validation is passed over whole. Kinds may overlap each other, as a card
    number may hold a phone number.
    """
    found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    after = dict.fromkeys(KINDS, 0)  # where the next match of a kind may start
    run_end = 0  # of the last run of digits: an address starts at the start of a run
    for last, (anchor, size) in _anchors().iter(text):
        at = last - size + 1
        if anchor == "0":
            if at >= after["card"]:
                if match := _card(text, at):
                    after["card"] = match.end()
                    digits = match[0].replace(" ", "").replace("-", "")
                    if 16 <= len(digits) <= 19 and _luhn(digits):
                        found["card"].append(("card", at, match.end()))
                else:
                    after["card"] = at + 1
            if at >= run_end and at >= after["ip"]:
                if match := _ip(text, at):
                    run_end = after["ip"] = match.end()
                    if all(map(_is_byte, match[0].split("."))):
                        found["ip"].append(("ip", at, match.end()))
                else:
                    run_end = _digits(text, at).end()
        elif anchor == "@":
            start = at
            while start > after["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (match := _domain(text, at + 1)):
                after["email"] = match.end()
                found["email"].append(("email", start, match.end()))
        elif anchor == "+":
            if at >= after["phone"] and (match := _phone(text, at)):
                after["phone"] = match.end()
                if 8 <= sum(c.isdigit() for c in match[0]) <= 15:
                    found["phone"].append(("phone", at, match.end()))
        elif anchor == "url":
            if at >= after["url"] and (match := _url(text, at)):
                after["url"] = match.end()
                end = at + len(match[0].rstrip(".,;:!?)]}"))
                found["url"].append(("url", at, end))
        elif at >= after["iban"] and (match := _iban(text, at)) and _iban_valid(match[1]):
            after["iban"] = match.end()
            found["iban"].append(("iban", *match.span(1)))
    return [span for kind in KINDS for span in found[kind]]


def spans_text(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``personal_data``: array of (kind, start, end) in code points, end exclusive.

    Ordered by kind (as in KINDS), then start. Null and empty texts have no
    spans. An existing column of that name is replaced; others pass through.
    """

    @pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series(
            [[{"kind": k, "start": s, "end": e} for k, s, e in find_spans(x)] for x in texts], dtype=object
        )

    return df.withColumn("personal_data", spans(text_or_empty(text)))
