"""Fill-in-the-middle documents: a text cut in three, with the middle moved to the end.

Texts are cut between units: a word with the white space before it, or white
space at the end. To find a cut, a text's bytes are divided into fixed blocks
and two Fenwick trees hold how many units end and how many code points start in
each block. A binary-lifting descent leads to the block of a cut, which is then
looked for in that block alone. Tasks return the places of the cuts; the texts
themselves are put together by Spark.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from billfold.llm.frames import text_or_empty
from billfold.operators.skew import unused

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARKS = "<[PSM]>"
BLOCK_BYTES = 1024


def _tree(counts: np.ndarray) -> np.ndarray:
    """The Fenwick tree of ``counts``: place i (from 1) holds the sum of the last i & -i counts up to i."""
    sums = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(len(sums))
    return sums - sums[at - (at & -at)]


class Blocks:
    """The units and code points of a text by blocks of its UTF-8 bytes."""

    def __init__(self, text: str, block: int = BLOCK_BYTES):
        raw = np.frombuffer(text.encode(), dtype=np.uint8)
        space = (raw == 0x20) | ((raw >= 0x09) & (raw <= 0x0D))
        self.block = block
        self.ends = ~space
        self.ends[:-1] &= space[1:]
        self.ends[-1:] = True
        self.starts = (raw & 0xC0) != 0x80
        firsts = np.arange(0, len(raw), block)
        self.units_in = _tree(np.add.reduceat(self.ends, firsts, dtype=np.int64) if len(raw) else firsts)
        self.chars_in = _tree(np.add.reduceat(self.starts, firsts, dtype=np.int64) if len(raw) else firsts)
        self.units = int(np.count_nonzero(self.ends))

    def chars_before(self, units: int) -> int:
        """The code points of the first ``units`` units."""
        if not units:
            return 0
        at, chars, left = 0, 0, units
        step = 1 << len(self.units_in).bit_length()
        while step:
            if at + step < len(self.units_in) and self.units_in[at + step] < left:
                at += step
                left -= int(self.units_in[at])
                chars += int(self.chars_in[at])
            step >>= 1
        inside = slice(at * self.block, (at + 1) * self.block)
        last = np.flatnonzero(self.ends[inside])[left - 1]
        return chars + int(np.count_nonzero(self.starts[inside][: last + 1]))


def _cuts(texts: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
    found = []
    for text, a, b in zip(texts, one, other, strict=True):
        blocks = Blocks(text)
        first, second = sorted((a % (blocks.units + 1), b % (blocks.units + 1)))
        prefix = blocks.chars_before(first)
        found.append((blocks.units, prefix, blocks.chars_before(second) - prefix))
    return pd.DataFrame(found, columns=["units", "prefix_chars", "middle_chars"])


def _draw(seed: int, key: Column, number: int) -> Column:
    """The ``number``-th of the random numbers (unsigned, 32 bits) that a key always draws."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number - 7, 8), 16, 10).cast("long")


def fill_in_middle(
    docs: DataFrame, key: str = "doc_id", seed: int = 42, percent: int = 50, suffix_first_percent: int = 80
) -> DataFrame:
    """Add ``units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` to ``docs`` (key, text, ...).

    ``percent`` of the texts are cut at two random places. Of these,
    ``suffix_first_percent`` take the form ``spm`` (suffix, prefix, middle), the
    others ``psm``. All else stays ``plain``, with null sizes: so do empty and null
    texts (their output is empty) and texts that hold one of the marks, which could
    not be told apart afterwards. Key and seed alone decide, so equal keys draw
    equal numbers, and all null keys draw the same. Texts are handled whole, in time
    proportional to their length. Existing columns of these names are replaced.
    """
    text, cut = text_or_empty(), unused(docs, "_cut")
    stays = (text == "") | text.rlike(_MARKS) | (_draw(seed, F.col(key), 3) % 100 >= percent)
    form = F.when(stays, "plain").when(_draw(seed, F.col(key), 4) % 100 < suffix_first_percent, "spm").otherwise("psm")
    cuts = pandas_udf(_cuts, "units long, prefix_chars long, middle_chars long")
    placed = docs.withColumn(cut, cuts(text, _draw(seed, F.col(key), 1), _draw(seed, F.col(key), 2)))
    sizes = {name: F.when(~stays, F.col(cut)[name]) for name in ("prefix_chars", "middle_chars")}
    first, middle = (F.col(cut)[name].cast("int") for name in sizes)
    prefix = F.concat(F.lit(PREFIX), F.substring(text, F.lit(1), first))
    suffix = F.concat(F.lit(SUFFIX), F.substring(text, first + middle + 1, F.char_length(text)))
    rest = F.concat(F.lit(MIDDLE), F.substring(text, first + 1, middle))
    output = F.when(form == "plain", text).when(form == "spm", F.concat(suffix, prefix, rest)).otherwise(
        F.concat(prefix, suffix, rest))
    return placed.withColumns({"units": F.col(cut)["units"], "form": form, **sizes, "output": output}).drop(cut)


def restored(output: Column, form: Column) -> Column:
    """The text that an output of :func:`fill_in_middle` was made from."""
    parts = F.split(output, _MARKS, -1)
    return F.when(form == "plain", output).when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(
        F.concat(parts[1], parts[3], parts[2]))
