"""Near-duplicates by SimHash fingerprints and the generalised pigeonhole principle.

A fingerprint has 64 bits, each the majority over the hashes of a text's word
shingles.  Two fingerprints that differ in at most ``d`` bits must agree
closely in one of several groups of bits: if group ``i`` is searched up to
``t_i`` differing bits and the thresholds add up to ``d - groups + 1``, no
pair is missed.  Correlated bits share a group, and dynamic programming gives
each group the threshold with the fewest expected candidates.

Each distinct fingerprint is looked up once per group and tolerated pattern.
Those that meet under one key are verified bit by bit and linked as a forest,
not as all pairs, and the links are joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.llm.components import connected_components
from recordflow.llm.storage import keep_decided, settled
from recordflow.session import ship_package

HASH_SEED = 42
SAMPLE = 20_000  # distinct fingerprints that the driver looks at to plan the search; the result doesn't depend on them
HELD = 200_000  # fingerprints under one search key that a task holds; larger keys are made finer and dealt out again
_READ_BYTES = 1 << 20


def _word_blocks(data: bytes, overlap: int) -> Iterator[list[bytes]]:
    """Words of a text in blocks; each block begins with the last ``overlap`` words of the one before."""
    start, kept = 0, []
    while start < len(data):
        end = min(len(data), start + _READ_BYTES)
        while end < len(data) and data[end] not in b" \t\n\v\f\r":
            end += 1
        words = kept + data[start:end].split()
        yield words
        kept = words[-overlap:] if overlap else []
        start = end


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a whole text, unsigned.

    A-Z count as a-z, words are separated by ASCII white space, and repeated
    shingles count each time.  A text with fewer words is one shingle; one
    without words has fingerprint 0.
    """
    ones, total = np.zeros(64, np.int64), 0
    seen: list[bytes] = []
    for words in _word_blocks((text or "").encode("utf-8", "replace").lower(), shingle - 1):
        seen = words if len(words) < shingle else []
        if seen or not words:
            continue
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        spans = zip(starts[: len(words) - shingle + 1].tolist(), ends[shingle - 1:].tolist())
        digest = xxhash.xxh64_intdigest
        h = np.array([digest(joined[s:e], HASH_SEED) for s, e in spans], np.uint64)
        total += len(h)
        for part in np.array_split(h, len(h) // 65536 + 1):
            ones += np.unpackbits(part.astype(">u8").view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(seen), HASH_SEED) if seen else 0
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprint_of(docs: DataFrame, text: Column, shingle: int) -> Column:
    """Fingerprint of each text as a signed 64-bit column."""
    ship_package(docs.sparkSession)

    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    hashed.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(hashed, "long")(text)


def _grouped_bits(bits: np.ndarray, groups: int) -> list[list[int]]:
    """Split the 64 bit positions into equal groups, gathering those that vary together."""
    spread = bits - bits.mean(axis=0)
    norm = np.sqrt((spread ** 2).sum(axis=0)) + 1e-9
    related = np.abs(spread.T @ spread / norm / norm[:, None])
    left, out = list(range(64)), []
    for g in range(groups, 0, -1):
        size = len(left) // g
        group = [left.pop(int(np.argmax(related[np.ix_(left, left)].sum(axis=1))))]
        while len(group) < size:
            group.append(left.pop(int(np.argmax(related[np.ix_(left, group)].sum(axis=1)))))
        out.append(group)
    return out


def _masks(group: list[int], threshold: int) -> list[int]:
    """Bit masks under which two values agree if they differ in at most ``threshold`` bits of the group."""
    return [sum(1 << b for b in group if b not in free) for free in combinations(group, threshold)] if threshold >= 0 else []


def search_masks(sample: np.ndarray, total: int, distance: int) -> list[int]:
    """Masks to look fingerprints up by: every pair within ``distance`` agrees under at least one.

    The cost of a group at a threshold is the number of keys it writes plus
    the pairs that would meet, estimated from ``sample`` and scaled to
    ``total`` fingerprints.  For each number of groups, dynamic programming
    spreads the thresholds; the cheapest plan wins.
    """
    if not len(sample):
        sample = np.zeros(1, np.uint64)
    bits = ((sample[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)).astype(np.float64)
    scale = (total / max(len(sample), 1)) ** 2
    plans: list[tuple[float, list[int]]] = []
    for groups in range(max(2, (distance + 1) // 2), distance + 2) if distance else [1]:
        split = _grouped_bits(bits, groups)
        budget = distance - groups + 1
        best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}  # by the sum of (threshold + 1)
        for group in split:
            found: dict[int, tuple[float, list[int]]] = {}
            for t in range(-1, min(budget + groups - 1, 2) + 1):
                masks = _masks(group, t)
                cost = float(len(masks) * total)
                for mask in masks[:: max(1, len(masks) // 16)]:  # masks of one group are alike: a few stand for all
                    same = np.unique(sample & np.uint64(mask), return_counts=True)[1].astype(float)
                    cost += scale * (same * (same - 1) / 2).sum() * max(1, len(masks) / 16) / 8
                for used, (before, chosen) in best.items():
                    if (u := used + t + 1) <= budget + groups and (u not in found or before + cost < found[u][0]):
                        found[u] = (before + cost, chosen + masks)
            best = found
        if budget + groups in best:
            plans.append(best[budget + groups])
    return min(plans, key=lambda p: p[0])[1]


def _flood(values: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Link all values reachable from one another; each value is expanded once and linked once."""
    left = np.arange(len(values))
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(values[left] ^ values[at]) <= distance
            if near.any():
                yield np.full(near.sum(), at), left[near]
                queue.extend(left[near])
                left = left[~near]


def link_bucket(values: np.ndarray, distance: int, free: int = (1 << 64) - 1) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links (as positions) that connect all distinct ``values`` within ``distance`` bits.

    A large bucket is split again by the pigeonhole principle over its
    remaining bits, as long as that makes its parts smaller.
    """
    varying = int(np.bitwise_or.reduce(values ^ values[0])) & free
    bits = [b for b in range(64) if varying >> b & 1]
    if len(values) <= 4096 or len(bits) < 2 * (distance + 1):
        yield from _flood(values, distance)
        return
    for group in np.array_split(bits, distance + 1):
        mask = np.uint64(sum(1 << int(b) for b in group))
        order = np.argsort(values & mask, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(values[order] & mask)) + 1):
            if len(part) > 1:
                smaller = len(part) <= 0.5 * len(values)
                for a, b in (link_bucket(values[part], distance, free & ~int(mask)) if smaller else _flood(values[part], distance)):
                    yield part[a], part[b]


def _links(distance: int, held: int):
    """Task function: rows sorted by key in, links ``a``, ``b`` between fingerprints out.

    A key with more than ``held`` fingerprints is passed on as it is: rows with
    ``large`` true, the fingerprint in ``a``, and its ``mask`` and ``key``.
    """

    def pairs(keys: np.ndarray, values: np.ndarray) -> pd.DataFrame:
        edges = np.concatenate(([0], np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, [len(keys)]))
        size = np.repeat(np.diff(edges), np.diff(edges))
        out = []
        small = size <= 16  # compared side by side, all buckets at once
        for step in range(1, 16):
            near = small[step:] & (keys[step:] == keys[:-step]).all(axis=1)
            if not near.any():
                break
            near &= np.bitwise_count(values[step:] ^ values[:-step]) <= distance
            at = np.flatnonzero(near)
            out.append((values[at], values[at + step]))
        for k in np.flatnonzero(np.diff(edges) > 16):
            bucket = values[edges[k]:edges[k + 1]]
            out.extend((bucket[a], bucket[b]) for a, b in link_bucket(bucket, distance))
        a, b = (np.concatenate([x[i] for x in out]) if out else np.zeros(0, np.uint64) for i in (0, 1))
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64), "mask": 0, "key": 0, "large": False})

    def passed_on(keys: np.ndarray, values: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"a": values.view(np.int64), "b": 0, "mask": keys[:, 0], "key": keys[:, 1], "large": True})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, values = np.zeros((0, 2), np.int64), np.zeros(0, np.uint64)
        too_large = None
        for pdf in batches:
            keys = np.concatenate((keys, pdf[["mask", "key"]].to_numpy(np.int64)))
            values = np.concatenate((values, pdf["print"].to_numpy(np.int64).view(np.uint64)))
            if too_large is not None:
                n = int((keys == too_large).all(axis=1).sum())  # they come first
                yield passed_on(keys[:n], values[:n])
                keys, values = keys[n:], values[n:]
            if not len(keys):
                continue
            too_large = None
            differs = np.flatnonzero((keys != keys[-1]).any(axis=1))
            done = differs[-1] + 1 if len(differs) else 0  # the last bucket may go on in the next batch
            if done:
                yield pairs(keys[:done], values[:done])
                keys, values = keys[done:], values[done:]
            if len(keys) > held:
                yield passed_on(keys, values)
                too_large = keys[0]
                keys, values = keys[:0], values[:0]
        if len(keys):
            yield pairs(keys, values)

    return run


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _finer(large: DataFrame, distance: int) -> DataFrame:
    """Rows of large search keys under finer keys: ``mask``, ``key`` and ``print``.

    The bits that still vary under a key are split into one group more than
    may differ, so any two close fingerprints agree in all bits of some group.
    """

    def masks(mask: pd.Series, varying: pd.Series) -> pd.Series:
        bits = [[b for b in range(64) if v >> b & 1] for v in varying.to_numpy(np.int64).view(np.uint64).tolist()]
        return pd.Series([[_signed((m % (1 << 64)) | sum(1 << int(b) for b in g)) for g in np.array_split(some, distance + 1)] for m, some in zip(mask, bits)])

    masks.__annotations__ = {"mask": pd.Series, "varying": pd.Series, "return": pd.Series}
    varying = F.bit_or("a").bitwiseXOR(F.bit_and("a"))
    keys = large.groupBy("mask", "key").agg(varying.alias("varying")).select("mask", "key", F.pandas_udf(masks, "array<long>")("mask", "varying").alias("finer"))
    # Each of these keys has more than HELD rows, so they are few.
    return large.join(F.broadcast(keys), ["mask", "key"]).select("a", F.explode("finer").alias("mask")).select(
        "mask", F.col("a").bitwiseAND(F.col("mask")).alias("key"), F.col("a").alias("print"))


def link_prints(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``distance`` bits; ``prints`` has distinct ones in ``print``."""
    total = prints.count()
    sample = (
        prints.where(F.pmod(F.xxhash64("print"), F.lit(1 << 30)) < min(1.0, SAMPLE / max(total, 1)) * (1 << 30)).toPandas()["print"]
    )
    masks = [F.lit(_signed(m)) for m in search_masks(np.sort(sample.to_numpy(np.int64).view(np.uint64)), total, distance)]
    keyed = prints.select("print", F.explode(F.array(*masks)).alias("mask")).select(
        "mask", F.col("print").bitwiseAND(F.col("mask")).alias("key"), "print")
    # So many fingerprints always vary in enough bits to be split.
    held = max(HELD, 4 << (2 * distance))
    links = prints.sparkSession.createDataFrame([], "a long, b long")
    while True:
        dealt = keyed.repartition("mask", "key").sortWithinPartitions("mask", "key", "print")
        found = settled(dealt.mapInPandas(_links(distance, held), "a long, b long, mask long, key long, large boolean"))
        links = links.unionByName(found.where("not large").select("a", "b"))
        large = found.where("large")
        if large.isEmpty():
            return links
        keyed = _finer(large, distance)


def near_duplicates(docs: DataFrame, shingle: int, distance: int, text_col: str = "text", id_col: str = "doc_id",
                    carry: dict[str, Column] | None = None) -> DataFrame:
    """One row per document: its id, ``print`` (signed), ``component_id`` and ``root``.

    ``component_id`` is the smallest id among the documents reachable over
    links of at most ``distance`` differing bits, the document included;
    ``root`` names the component even where no document of it has an id.
    ``carry`` adds further small columns computed from ``docs``.
    """
    extra = carry or {}
    rows = settled(docs.select(
        F.col(id_col).alias("_id"), *[c.alias(n) for n, c in extra.items()], fingerprint_of(docs, F.col(text_col), shingle).alias("print")))
    distinct = settled(rows.groupBy("print").agg(F.min("_id").alias("first_id")))
    roots = connected_components(link_prints(distinct.select("print"), distance))
    member = distinct.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root"))
    smallest = member.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = member.select("print", "root").join(smallest, "root")
    return rows.join(classes, "print").select(F.col("_id").alias(id_col), *extra, "print", "component_id", "root")


def drop_near_copies(docs: DataFrame, shingle: int, distance: int, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each component: the smallest id, then the smallest text hash."""
    text_hash = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    found = settled(near_duplicates(docs, shingle, distance, text_col, id_col, {"_text_hash": text_hash}))
    rank = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.col("_text_hash").alias("hash"))
    first = found.groupBy("root").agg(F.min(rank).alias("first"))
    decided = found.join(first, "root").select(id_col, "_text_hash", (rank == F.col("first")).alias("kept"))
    return keep_decided(docs, {id_col: F.col(id_col), "_text_hash": text_hash}, decided)
