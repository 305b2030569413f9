"""Clustering vectors, resampling towards a target and dropping shared lines, against plain Python versions."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from recordflow.llm import line_dedup, resampling
from recordflow.llm.centroids import cluster_vectors
from recordflow.llm.line_dedup import repeated_lines, without_repeated_lines
from recordflow.llm.resampling import cut_off, resample

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WHITE = " \t\n\v\f\r"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def table(folder, name, columns):
    return duckdb.sql(f"SELECT {columns} FROM read_parquet('{os.path.join(folder, name)}.parquet')").fetchall()


def plain_clusters(rows, k, rounds, size, scale=256, seed=2):
    """Every distance worked out anew in each round."""
    vectors = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
               if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted((sha(f"{seed}:{'' if i is None else i}"), v) for i, v in vectors)
    centroids = [v for _, v in order[:k]]
    for turn in range(rounds + 1):
        found = []
        for i, v in vectors:
            far = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
            found.append((i, far.index(min(far)), min(far)))
        if turn < rounds:
            for j in range(len(centroids)):
                mine = [v for (_, v), (_, c, _) in zip(vectors, found) if c == j]
                if mine:
                    centroids[j] = [sum(x) // len(mine) for x in zip(*mine)]
    spread = Counter()
    for _, c, d in found if vectors else []:
        spread[c] += d
    return Counter((i, c, d, spread[c], sum(spread.values()), sha(",".join(map(str, centroids[c])))) for i, c, d in (found if vectors else []))


def test_clusters_match_plain_rounds(spark, folder):
    rows = table(folder, "embeddings", "vec_id, embedding")
    found = cluster_vectors(spark.read.parquet(os.path.join(folder, "embeddings.parquet")), 12, 3, 64)
    assert Counter(map(tuple, found.collect())) == plain_clusters(rows, 12, 3, 64)


VECTORS = [
    (1, [0.0, 1.0]), (2, [0.0, 1.0]), (2, [0.5, -1.0]), (3, [1.0]), (4, None), (5, [None, 1.0]), (6, [float("nan"), 1.0]), (7, [float("inf"), 1.0]),
    (8, [-0.001, 0.999]), (9, [3.0, 3.0]), (10, [3.0, 3.01]), (None, [3.0, 2.0]),
]


@pytest.mark.parametrize("k", [1, 3, 50])
def test_clusters_of_odd_vectors(spark, k):
    rows = spark.createDataFrame([(i, v, i, "x") for i, v in VECTORS], "vec_id long, embedding array<double>, cluster long, _x string")
    assert Counter(map(tuple, cluster_vectors(rows, k, 4, 2).collect())) == plain_clusters(VECTORS, k, 4, 2)


def test_clusters_of_nothing(spark):
    rows = spark.createDataFrame([], "vec_id long, embedding array<float>")
    found = cluster_vectors(rows, 4, 2, 64)
    assert found.collect() == [] and found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs_of(text):
    words = WORD.findall((text or "").translate(LOWER))
    return words, [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain_draw(docs, target, percent, least):
    runs = [(i, *runs_of(t)) for i, t in docs]
    s, t = Counter(b for *_, r in runs for b in r), Counter(b for (x,) in target for b in runs_of(x)[1])
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in s}
    rows = []
    for i, words, r in runs:
        h = int(sha(f"42:{'' if i is None else i}")[:8], 16)
        weight = sum(gain[b] for b in r)
        rows.append((i, len(r), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), len(words)))
    able = sorted((r for r in rows if r[4] >= least), key=lambda r: (-r[3], r[0] is None, r[0]))
    n = percent * len(able) // 100
    left = Counter(rows) - Counter(able[:n])
    return Counter((*r[:4], k) for k, r in enumerate(able[:n], 1)) + Counter({(*r[:4], None): c for r, c in left.items()})


def test_draw_matches_a_full_sort(spark, folder):
    docs, target = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "benchmark"))
    expected = plain_draw(table(folder, "documents", "doc_id, text"), table(folder, "benchmark", "text"), 5, 20)
    found = resample(docs, target, 5)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert Counter(map(tuple, found.collect())) == expected


def test_draw_among_repeated_rows(spark):
    docs = [(1, "one two three"), (2, None), (3, ""), (4, "Éa b-c 9"), (None, "one two"), (None, "one two")] + [(5, "one two")] * 9
    rows = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, score int, _id int")
    target = [("one two",), (None,)]
    found = resample(rows, spark.createDataFrame(target, "text string"), 50, least_words=1)
    assert Counter(map(tuple, found.collect())) == plain_draw(docs, target, 50, 1)
    assert resample(rows.limit(0), rows, 50).collect() == []


def test_long_texts_are_read_in_stretches(monkeypatch):
    text = "One two, three four 5 été " * 40
    whole = [b for _, found in resampling._run_buckets(text.encode()) for b in found]
    monkeypatch.setattr(resampling, "_READ_BYTES", 7)
    parts = list(resampling._run_buckets(text.encode()))
    assert len(parts) > 10 and sum(n for n, _ in parts) == 240
    assert Counter(b for _, found in parts for b in found) == Counter(whole) == Counter(runs_of(text)[1])


@pytest.mark.parametrize("wanted", [1, 2, 7, 40, 100])
def test_cut_off_counts_ties(spark, wanted):
    values = [(i * i) % 37 - 10 for i in range(99)] + [1 << 40]
    low, above = cut_off(spark.createDataFrame([(v,) for v in values], "v long"), F.col("v"), wanted)
    assert low == sorted(values, reverse=True)[wanted - 1] and above == sum(v > low for v in values)


def plain_lines(docs, chars, least):
    holders = defaultdict(set)
    for i, t in docs:
        for line in (t or "").split("\n"):
            holders[line.strip(WHITE).translate(LOWER)].add(i)
    newest = {k: max((i for i in ids if i is not None), default=None) for k, ids in holders.items() if len(k) >= chars and len(ids) >= least}
    out = Counter()
    for i, t in docs:
        lines = (t or "").split("\n")
        kept = [x for x in lines if newest.get(x.strip(WHITE).translate(LOWER), i) == i]
        out[i, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    return out


def shortened(docs, chars, least):
    return Counter(map(tuple, without_repeated_lines(docs, repeated_lines(docs, chars, least)).collect()))


def test_lines_match_a_dictionary(spark, folder):
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    assert shortened(docs, 40, 5) == plain_lines(table(folder, "documents", "doc_id, text"), 40, 5)


@pytest.mark.parametrize("least", [2, 3, 5])
@pytest.mark.parametrize("batch", [1, 3, 10_000])
def test_lines_that_spread_over_ranges_and_batches(spark, least, batch):
    # Made-up lines: one in every document and twice in some, one in few, and odd rows.
    docs = [(i, "\n".join(["Shared line", f"own {i}"] + [" SHARED line\t"] * (i % 3) + ["rare one"] * (i % 17 == 0))) for i in range(90)]
    docs += [(90, None), (91, ""), (92, "\n\n"), (None, "shared line\nx"), (3, "shared line"), (3, "shared line"), (93, "É line of its own")]
    rows = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, line int, bitmap string")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        assert shortened(rows, 5, least) == plain_lines(docs, 5, least)
        assert shortened(rows.limit(0), 5, least) == Counter()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_bitmap_keeps_lines_after_its_end():
    import numpy as np

    text = "\n".join(map(str, range(40)))
    bitmap = line_dedup._bitmap(np.array([0, 3, 9]))
    assert line_dedup.kept_lines(text, bitmap).split("\n") == [str(i) for i in range(40) if i not in (0, 3, 9)]
