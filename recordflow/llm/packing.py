"""Packing token sequences by cutting-stock column generation.

Documents are tokenised and cut into pieces that fit one sequence.  The
histogram of piece lengths is a cutting-stock problem: a linear program picks
how often each pattern of lengths is used so that the fewest sequences hold all
pieces.  New patterns are priced by a knapsack dynamic program over the
lengths' shadow prices.  The solution is rounded down, a few patterns for the
rest are filled largest first, and pieces are dealt to patterns by their rank
among the pieces of their length.
"""

from __future__ import annotations

import json
import re
import struct
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.storage import stored
from recordflow.session import ship_package

UNIT = 16  # lengths are planned in steps of this many tokens
RANKED_TOGETHER = 20_000  # pieces of one length class ranked in one task
_REMEMBERED = 250_000  # words after which a worker forgets those it has not met since the last such time
_READ_BYTES = 1 << 22  # texts turned into tokens at a time


# Latin letters, digits and punctuation: such words are stable under composition (NFC), and lower case leaves them so.
_PLAIN = re.compile("[!-~\u00c0-\u024f\u2010-\u2027]+")
# A tokenizer of this kind cuts words by a pattern and codes each unit on its own, byte by byte.
_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
_SPLITTERS = ["Split", "ByteLevel"]


class _WordCoder:
    """Token ids of single words, remembered for words and units that come up again and again.

    Distinct words are many, but they share units: a word with a comma is the
    word and a comma.  Where the tokenizer's definition allows it, plain words are cut by
    its own pattern and only new units are coded.  All other words go through the whole tokenizer.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.words: list[dict[str, bytes]] = [{}, {}]  # met lately, and before that
        self.units: list[dict[str, bytes]] = [{}, {}]
        rules = json.loads(definition)
        special = "|".join(re.escape(t["content"]) for t in rules["added_tokens"])
        self.special = re.compile(special or r"(?!)").search
        steps = (rules.get("pre_tokenizer") or {}).get("pretokenizers", [])
        known = [n["type"] for n in (rules.get("normalizer") or {}).get("normalizers", [])] == _NORMALIZERS and [p["type"] for p in steps] == _SPLITTERS
        self.cut = regex.compile(steps[0]["pattern"]["Regex"]).findall if known and steps[0]["invert"] else None
        # The model knows bytes by printable characters: their own where there is one, else the next above 255.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        spare = iter(range(256, 512))
        self.letters = {b: b if b in printable else next(spare) for b in range(256)}

    def _unit(self, unit: str) -> bytes:
        recent, earlier = self.units
        ids = earlier.get(unit)
        if ids is None:
            letters = unit if unit.isascii() else unit.encode().decode("latin-1").translate(self.letters)
            ids = b"".join([t.id.to_bytes(4, "little") for t in self.tokenizer.model.tokenize(letters)])
        recent[unit] = ids
        return ids

    def ids(self, words: list[str]) -> list[bytes]:
        """Ids of each word as little-endian 32-bit numbers."""
        for known in (self.words, self.units):
            if len(known[0]) > _REMEMBERED:
                known[:] = [{}, known[0]]
        recent, earlier = self.words
        units, plain = self.units[0], _PLAIN.fullmatch
        other = []
        for w in words:
            if w in recent:
                continue
            if w in earlier:
                recent[w] = earlier[w]
            elif self.cut and plain(w) and not self.special(w):
                low = w.lower()
                parts = [low] if low.isalpha() else self.cut(low)
                recent[w] = b"".join([units.get(u) or self._unit(u) for u in parts])
            else:
                other.append(w)
        for at in range(0, len(other), 4096):
            part = other[at:at + 4096]
            encoded = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            recent.update(zip(part, (struct.pack(f"<{len(e)}I", *e.ids) for e in encoded)))
        return [recent[w] for w in words]


@lru_cache(maxsize=1)
def _word_coder(definition: str) -> _WordCoder:
    return _WordCoder(definition)


def _encode_texts(texts: pa.Array, definition: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in one array, each text followed by ``end_id``, and where each text ends.

    The tokenizer never joins characters across white space, so each distinct
    word is encoded once and its ids are put in place of every occurrence.
    """
    words = pc.ascii_split_whitespace(texts)
    counts = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    coded = words.flatten().dictionary_encode()
    names = coded.dictionary.to_pylist()
    ids = [*_word_coder(definition).ids(names), struct.pack("<I", end_id)]
    table = np.frombuffer(b"".join(ids), "<u4")
    size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    begin = np.cumsum(size) - size
    # The closing id stands after the last word of each text.
    order = np.insert(coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), np.cumsum(counts), len(names))
    each = size[order]
    after = np.cumsum(each)
    out = table[np.repeat(begin[order] - after + each, each) + np.arange(after[-1] if len(after) else 0)]
    return out, after[np.cumsum(counts + 1) - 1]


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Every document as pieces of at most ``capacity`` tokens.

    Columns: the id, ``start`` (tokens of the document before the piece),
    ``length``, ``doc_tokens`` (the closing ``end_id`` included) and ``ids``, the
    tokens as little-endian unsigned 32-bit numbers.  NULL counts as empty:
    one piece that holds only the closing id.  ``tokenizer_file`` is read on the driver.
    The tokenizer must keep words apart at white space.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            if not whole.num_rows:
                continue
            sizes = np.cumsum(pc.binary_length(whole.column(1)).to_numpy(zero_copy_only=False))
            cuts = np.unique(np.append(0, np.searchsorted(sizes, np.arange(0, sizes[-1], _READ_BYTES)))).tolist()
            for a, b in zip(cuts, [*cuts[1:], whole.num_rows]):
                batch = whole.slice(a, b - a)
                ids, ends = _encode_texts(batch.column(1), definition.value, end_id)
                total = np.diff(ends, prepend=0)
                n = -(-total // capacity)
                doc = np.repeat(np.arange(len(total)), n)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)) * capacity
                length = np.minimum(capacity, total[doc] - start)
                data = pa.py_buffer(ids.astype("<u4").tobytes())
                offsets = np.append(0, np.cumsum(length) * 4)
                for i in range(0, len(doc), 5000):
                    part = slice(i, i + 5000)
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).take(pa.array(doc[part])), pa.array(start[part]), pa.array(length[part]), pa.array(total[doc[part]]),
                        pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(offsets), data])[part].cast(pa.binary()),
                    ], names=[id_col, "start", "length", "doc_tokens", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    return rows.mapInArrow(run, f"`{id_col}` {kind}, start long, length long, doc_tokens long, ids binary")


def _knapsack(value: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Most valuable multiset of lengths 1.. (as classes 0..) that fits; every length may repeat."""
    best, pick = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for c in range(1, capacity + 1):
        k = min(c, len(value))
        worth = value[:k] + best[c - k:c][::-1]
        i = int(worth.argmax())
        best[c], pick[c] = (worth[i], i) if worth[i] > best[c - 1] + 1e-12 else (best[c - 1], -1)
    pattern, c = np.zeros(len(value)), capacity
    while c > 0:
        if pick[c] < 0:
            c -= 1
        else:
            pattern[pick[c]] += 1
            c -= pick[c] + 1
    return float(best[capacity]), pattern


def cutting_patterns(demand: np.ndarray, capacity: int, gap: float = 1e-3, rounds: int = 4000) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use them so that ``demand[i]`` pieces of length ``i + 1`` are covered.

    Column generation starts from patterns of one length each and ends once
    the pricing bound shows the program within ``gap`` of its optimum.
    """
    used = np.flatnonzero(demand)
    if not len(used):
        return []
    need = demand[used].astype(float)
    columns = np.diag((capacity // (used + 1)).astype(float))
    inverse = np.diag(1 / np.diag(columns))
    x = inverse @ need
    for _ in range(rounds):
        price = np.zeros(len(demand))
        price[used] = np.maximum(inverse.sum(axis=0), 0)
        worth, pattern = _knapsack(price, capacity)
        if worth <= 1 + gap:
            break
        enter = inverse @ pattern[used]
        ratio = np.where(enter > 1e-9, x / np.where(enter > 1e-9, enter, 1), np.inf)
        leave = int(ratio.argmin())
        x -= ratio[leave] * enter
        x[leave] = ratio[leave]
        columns[:, leave] = pattern[used]
        row = inverse[leave] / enter[leave]
        inverse -= np.outer(enter, row)
        inverse[leave] = row
    rest = demand.astype(np.int64).copy()
    plan: Counter[tuple[int, ...]] = Counter()
    for k, times in enumerate(np.floor(np.maximum(x, 0) + 1e-9).astype(np.int64)):
        if times:
            pattern = np.zeros(len(demand), np.int64)
            pattern[used] = columns[:, k]
            plan[tuple(pattern)] += int(times)
            rest -= pattern * times
    rest = np.maximum(rest, 0)
    while rest.any():  # what rounding left: fill sequences with the largest pieces that fit
        pattern, room = np.zeros(len(demand), np.int64), capacity
        for i in np.flatnonzero(rest)[::-1]:
            pattern[i] = min(rest[i], room // (i + 1))
            room -= pattern[i] * (i + 1)
        times = int(min(rest[pattern > 0] // pattern[pattern > 0]))
        plan[tuple(pattern)] += times
        rest -= pattern * times
    return [(np.array(p), n) for p, n in plan.items()]


def _slots(plan: list[tuple[np.ndarray, int]]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per length class: the first rank each pattern serves, its pieces of that class, and its first sequence."""
    served: dict[int, list[tuple[int, int, int]]] = {}
    ranks: Counter[int] = Counter()
    sequence = 0
    for pattern, times in plan:
        for i in np.flatnonzero(pattern):
            served.setdefault(int(i), []).append((ranks[i], int(pattern[i]), sequence))
            ranks[i] += int(pattern[i]) * times
        sequence += times
    return {i: tuple(np.array(x) for x in zip(*rows)) for i, rows in served.items()}


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, gapless from 0 within each sequence.

    ``pieces`` has a ``length`` from 1 to ``capacity``; its other columns are
    carried along.  No sequence holds more than ``capacity`` tokens.  Only the
    histogram of lengths, at most ``capacity / 16`` rows, reaches the driver.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    # Places are worked out on slim rows; the pieces with all their columns are stored once and joined once.
    kept = stored(pieces.withColumn("_piece", F.monotonically_increasing_id()))
    rows = kept.select("_piece", "length", (F.ceil(F.col("length") / UNIT) - 1).cast("int").alias("_class"))
    demand = np.zeros(-(-capacity // UNIT), np.int64)
    for r in rows.groupBy("_class").count().collect():
        demand[r["_class"]] = r["count"]
    slots = spark.sparkContext.broadcast(_slots(cutting_patterns(demand, capacity // UNIT)))

    salts = int(demand.sum()) // RANKED_TOGETHER + 1
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64("_piece"), F.lit(salts)))
    sizes = salted.groupBy("_class", "_salt").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_class").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_class", "_salt", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    ranked = salted.withColumn("_rank", F.row_number().over(Window.partitionBy("_class", "_salt").orderBy("_piece")) - 1).join(offsets, ["_class", "_salt"])

    def deal(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for classes, ranks in batches:
            out = np.zeros(len(classes), np.int64)
            rank, kind = ranks.to_numpy(), classes.to_numpy()
            for i in np.unique(kind):
                first, each, sequence = slots.value[int(i)]
                mine = np.flatnonzero(kind == i)
                p = np.searchsorted(first, rank[mine], side="right") - 1
                out[mine] = sequence[p] + (rank[mine] - first[p]) // each[p]
            yield pd.Series(out)

    deal.__annotations__ = {"batches": Iterator[tuple[pd.Series, pd.Series]], "return": Iterator[pd.Series]}
    dealt = ranked.withColumn("sequence_id", F.pandas_udf(deal, "long")("_class", F.col("_rank") + F.col("_before")))
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "_piece").rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.select("_piece", "sequence_id", F.coalesce(F.sum("length").over(inside), F.lit(0)).alias("offset"))
    return kept.join(placed, "_piece").select(*pieces.columns, "sequence_id", "offset")
