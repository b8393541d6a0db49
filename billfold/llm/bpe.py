"""Byte-level BPE encoding and decoding with a given vocabulary.

A text is cut into pieces by the vocabulary's split pattern, and each piece is
merged on its own. Pieces of similar length are merged together as the rows of
one padded matrix: in every round each row joins its leftmost pair of least
rank, then the gaps close. Most pieces of a corpus repeat, so each task keeps
the ids of pieces it has seen.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from billfold.llm.frames import text_or_empty
from billfold.operators.skew import unused

#: The split pattern of the vocabulary files. White space is spelled as the Unicode property.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Pieces remembered by a task; beyond it the memory starts anew.
MEMORY_PIECES = 500_000
#: Characters of texts whose new pieces are merged together.
CHARS_AT_ONCE = 4_000_000
#: Cells of one merge matrix; small enough to stay in a processor's cache.
MATRIX_CELLS = 1 << 14
_NONE = np.iinfo(np.int64).max


class Vocabulary:
    """Token ids by rank: a pair merges if the joined bytes are a token, the lowest id first."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        # Every split of a token into two tokens is a pair that merges to it.
        pairs = {
            (ranks[t[:i]] << 32) | ranks[t[i:]]: rank
            for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks
        }
        bits = max(4, (4 * len(pairs)).bit_length())
        self._shift = np.uint64(64 - bits)
        self._keys = np.full(1 << bits, -1, dtype=np.int64)
        self._ranks = np.full(1 << bits, _NONE, dtype=np.int64)
        keys = np.fromiter(pairs, dtype=np.int64, count=len(pairs))
        ranks_of = np.fromiter(pairs.values(), dtype=np.int64, count=len(pairs))
        slots, self.probes = self._slot(keys), 0
        while len(keys):  # open addressing: what finds its slot taken moves on to the next
            self.probes += 1
            free = self._keys[slots] == -1
            self._keys[slots[free]] = keys[free]
            placed = self._keys[slots] == keys
            self._ranks[slots[placed]] = ranks_of[placed]
            keys, ranks_of, slots = keys[~placed], ranks_of[~placed], (slots[~placed] + 1) % len(self._keys)
        self.seen: dict[str, bytes] = {}

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self._shift).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank that each pair of neighbouring ids merges to, or a value above all ranks."""
        keys = (left << 32) | right
        slots = self._slot(keys)
        out = np.where(self._keys[slots] == keys, self._ranks[slots], _NONE)
        open_ = np.flatnonzero((self._keys[slots] != keys) & (self._keys[slots] != -1))
        for step in range(1, self.probes):
            if not len(open_):
                break
            at = (slots.flat[open_] + step) % len(self._keys)
            held = self._keys[at]
            hit = held == keys.flat[open_]
            out.flat[open_[hit]] = self._ranks[at[hit]]
            open_ = open_[~hit & (held != -1)]
        return out

    def merge(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Token ids of each of ``pieces``, which should be of similar length."""
        lengths = np.array([len(p) for p in pieces])
        width = int(lengths.max())
        ids = np.full((len(pieces), width), -1, dtype=np.int64)
        flat = self.byte_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        ids[np.arange(width) < lengths[:, None]] = flat
        out: list[np.ndarray] = [ids[0]] * len(pieces)
        rows = np.arange(len(pieces))

        def ranked(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return np.where((left < 0) | (right < 0), _NONE, self.pair_ranks(left, right))

        ranks = ranked(ids[:, :-1], ids[:, 1:])
        while True:
            best = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(ids), dtype=np.int64)
            least = ranks[np.arange(len(ids)), best] if ranks.shape[1] else np.full(len(ids), _NONE)
            done = least == _NONE
            if done.any():
                for i in np.flatnonzero(done):
                    out[rows[i]] = ids[i][:lengths[i]]
                keep = ~done
                ids, ranks, lengths, rows, best, least = (
                    x[keep] for x in (ids, ranks, lengths, rows, best, least))
                if not len(ids):
                    return out
            # Join the pair at ``best`` and close the gap to its right.
            every = np.arange(len(ids))
            ids[every, best] = least
            width = ids.shape[1] - 1
            after = np.arange(width) > best[:, None]
            ids = np.where(after, ids[:, 1:], ids[:, :-1])
            ranks = np.where(after[:, :-1], ranks[:, 1:], ranks[:, :-1]) if width > 1 else ranks[:, :0]
            lengths = lengths - 1
            if width > 1:  # only the pairs on either side of the joined one are new
                right = np.minimum(best, width - 2)
                ranks[every, right] = ranked(ids[every, right], ids[every, right + 1])
                left = np.maximum(best - 1, 0)
                ranks[every, left] = ranked(ids[every, left], ids[every, left + 1])
            longest = int(lengths.max())
            if longest < width:
                ids, ranks = ids[:, :longest], ranks[:, :max(longest - 1, 0)]

    def learn(self, pieces: Iterable[str]) -> None:
        """Remember the ids of ``pieces`` as little-endian 32-bit integers."""
        todo = sorted(((p.encode("utf-8"), p) for p in pieces), key=lambda x: len(x[0]))
        start = 0
        while start < len(todo):
            # A bucket: lengths within a quarter of each other, a bounded number of cells.
            least, end = len(todo[start][0]), start + 1
            while end < len(todo) and (size := len(todo[end][0])) <= least + least // 4 \
                    and size * (end - start) < MATRIX_CELLS:
                end += 1
            for (_, piece), ids in zip(todo[start:end], self.merge([b for b, _ in todo[start:end]]), strict=True):
                self.seen[piece] = ids.astype("<u4").tobytes()
            start = end

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Token ids of each text as little-endian 32-bit integers; new pieces of many texts are merged at once."""
        group: list[list[str]] = []
        size = 0
        for text in texts:
            group.append(_split(text))
            size += len(text)
            if size >= CHARS_AT_ONCE:
                yield from self._encoded(group)
                group, size = [], 0
        yield from self._encoded(group)

    def _encoded(self, group: list[list[str]]) -> Iterator[bytes]:
        pieces = set().union(*group)
        if len(self.seen) > MEMORY_PIECES:
            self.seen.clear()
        self.learn(pieces.difference(self.seen))
        return (b"".join(map(self.seen.__getitem__, own)) for own in group)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


_split = regex.compile(PATTERN).findall


def parse_vocabulary(lines: Iterable[str]) -> dict[bytes, int]:
    """Ranks from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


@lru_cache(maxsize=2)
def _vocabulary(lines: tuple[str, ...]) -> Vocabulary:
    return Vocabulary(parse_vocabulary(lines))


def encode(df: DataFrame, vocabulary_path: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (binary: little-endian unsigned 32-bit integers) and ``decoded`` (binary).

    ``decoded`` is what the ids decode to: the UTF-8 bytes of the text. Null texts
    count as empty and have no ids. Existing columns of these names are replaced;
    other columns pass through. The vocabulary, a fixed file of a rank a line, is
    read by Spark and sent to every task.
    """
    spark = df.sparkSession
    lines = tuple(r[0] for r in spark.read.text(vocabulary_path).collect())
    shared = spark.sparkContext.broadcast(lines)

    @pandas_udf("struct<ids: binary, decoded: binary>")
    def coded(texts: pd.Series) -> pd.DataFrame:
        vocabulary = _vocabulary(shared.value)
        ids = list(vocabulary.encode(texts))
        return pd.DataFrame({"ids": ids, "decoded": [vocabulary.decode(x) for x in ids]})

    both = unused(df, "_coded")
    return (
        df.withColumn(both, coded(text_or_empty(text)))
        .withColumns({"token_ids": F.col(both).ids, "decoded": F.col(both).decoded})
        .drop(both)
    )
