"""Column expressions and per-task text features shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Texts are turned into numbers in blocks of this many characters, which bounds memory.
BLOCK_CHARS = 1 << 19


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged; NULL counts as empty.

    ``lower`` would also change other letters, so it serves only for texts
    that are ASCII throughout, where it is several times faster.
    """
    t = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(t) == F.length(t), F.lower(t)).otherwise(F.translate(t, _UPPER, _UPPER.lower()))


def word_count(text: Column) -> Column:
    """Number of words of ``text``; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def id_remainder(id_col: Column, divisor: int) -> Column:
    """crc32 of the id written as text, modulo ``divisor``: a stable split of documents. NULL ids count as empty text."""
    return F.crc32(F.coalesce(id_col.cast("string"), F.lit("")).cast("binary")) % divisor


def cut(text: str, size: int) -> Iterator[str]:
    """``text`` in parts of at most ``size`` characters, cut after a space or line break where there is one."""
    start = 0
    while len(text) - start > size:
        end = max(text.rfind(" ", start, start + size), text.rfind("\n", start, start + size)) + 1
        end = end if end > start else start + size
        yield text[start:end]
        start = end
    yield text[start:]


class Block:
    """Some texts as one array of code points, each followed by a space.

    ``rows`` gives the row of each part, ``starts`` where it begins.  A text
    longer than a block is spread over several blocks, so results per part are
    combined per row by the caller.
    """

    def __init__(self, rows: list[int], parts: list[str]):
        self.rows = np.array(rows)
        lengths = np.fromiter((len(p) + 1 for p in parts), np.int64, len(parts))
        self.starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
        joined = " ".join(parts) + " "
        self.raw = np.minimum(np.frombuffer(joined.encode("utf-32-le", "replace"), "<u4"), _TABLE_SIZE - 1)

    @property
    def ends(self) -> np.ndarray:
        """Where each part ends, the space after it included."""
        return np.append(self.starts[1:], len(self.raw))

    @property
    def part_of(self) -> np.ndarray:
        """The part each character belongs to."""
        return np.repeat(np.arange(len(self.starts)), np.diff(np.append(self.starts, len(self.raw))))


def blocks(texts: Iterable[str | None], size: int = BLOCK_CHARS) -> Iterator[Block]:
    """All texts (NULL counts as empty), whole, in blocks of about ``size`` characters."""
    rows: list[int] = []
    parts: list[str] = []
    total = 0
    for row, text in enumerate(texts):
        for part in cut(text if isinstance(text, str) else "", size):
            if rows and total + len(part) > size:
                yield Block(rows, parts)
                rows, parts, total = [], [], 0
            rows.append(row)
            parts.append(part)
            total += len(part) + 1
    if rows:
        yield Block(rows, parts)


_TABLE_SIZE = 0x20000  # common letters lie below; rarer characters share the last entry


@lru_cache(maxsize=1)
def lower_table() -> np.ndarray:
    """Lower-case code point of each letter, and 32 (a space) for everything that is not a letter."""
    out = np.full(_TABLE_SIZE, 32, np.uint32)
    for i in range(_TABLE_SIZE - 1):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            out[i] = ord(low) if len(low) == 1 else i
    return out


_PRIME = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_PRIME), -1, 1 << 64))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.cumprod(np.full(n, _PRIME, np.uint64))
    down = np.cumprod(np.full(n, _INVERSE, np.uint64))
    return up, down


def mix(h: np.ndarray, bits: int) -> np.ndarray:
    """Buckets below ``2**bits`` from 64-bit hashes."""
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (h >> np.uint64(64 - bits)).astype(np.int64)


def letter_runs(chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of characters other than a space."""
    inside = np.concatenate(([False], chars != 32, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def span_hashes(chars: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray] | np.ndarray:
    """64-bit polynomial hash of ``chars[start:end]`` for every span, from one running sum."""
    size = 1 << max(BLOCK_CHARS.bit_length(), int(len(chars)).bit_length())
    up, down = _powers(size)
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(chars.astype(np.uint64) * up[: len(chars)])))
    return (total[ends] - total[starts]) * down[starts]
