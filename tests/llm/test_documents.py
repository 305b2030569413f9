"""Operators that judge or compare documents, against brute-force versions and held-out labels."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from recordflow.llm import jobs, quality_rules, simhash
from recordflow.llm.components import connected_components
from recordflow.llm.exact_dedup import drop_copies, text_groups
from recordflow.llm.language import UNKNOWN, fit_languages, language_of
from recordflow.llm.quality_rank import fit_pairs, fit_quality, measures, quality_of
from recordflow.llm.text import ascii_lower, cut, word_count

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

# Made-up documents with odd texts, repeated rows and ids, and NULL in every column.
ODD = [
    (1, "One two three four", "en", "a", 18), (2, "ONE two three four", "en", "a", 18), (3, None, None, None, None),
    (4, "", "en", "b", 0), (5, " \n\t ", "en", "b", 4), (5, " \n\t ", "en", "b", 4), (None, "one two three four", "en", None, 18),
    (7, "É one", "fr", "b", 5), (8, "é one", "fr", "b", 5), (9, "word " * 30_000, "en", "a", 150_000), (9, "other text", "en", "a", 10),
    (10, "a|b <|im_end|> \x00   x", "en", "c", 20), (None, None, None, None, None),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_of(folder):
    rows = duckdb.sql(f"SELECT doc_id, text FROM read_parquet('{os.path.join(folder, 'documents.parquet')}')").fetchall()
    return [(i, t or "") for i, t in rows]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_ascii_lower_changes_only_ascii_letters(spark):
    rows = spark.createDataFrame([("ÀB İ ABC",), ("ABC z",), (None,)], "t string")
    assert [r[0] for r in rows.select(ascii_lower(F.col("t"))).collect()] == ["Àb İ abc", "abc z", ""]


def test_word_count_splits_at_ascii_space_only(spark):
    rows = spark.createDataFrame([("a b c\n d",), ("",), (None,)], "t string")
    assert [r[0] for r in rows.select(word_count(F.col("t"))).collect()] == [3, 0, 0]


def test_cut_keeps_every_character():
    text = "ab cde " * 50 + "x" * 100
    assert "".join(cut(text, 32)) == text and max(map(len, cut(text, 32))) <= 32


def equal_text_groups(rows):
    groups = defaultdict(list)
    for i, t in rows:
        groups[(t or "").translate(LOWER)].append(i)
    return groups


def test_exact_groups_match_a_dictionary(spark, folder):
    groups = equal_text_groups(texts_of(folder))
    expected = Counter(
        (i, max((x for x in ids if x is not None), default=None), len(ids), hashlib.sha256(t.encode()).hexdigest())
        for t, ids in groups.items() for i in ids)
    got = jobs.exact_copies(spark, folder).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected
    assert all(r.doc_id == r.keep_id for r in got if r.kept) and sum(r.kept for r in got) == len(groups)


def test_a_text_that_fills_several_ranges_is_one_group(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "same").otherwise(F.col("id").cast("string")).alias("text"))
    got = text_groups(rows, F.col("text"), partitions=16).groupBy("keep_id", "group_size").agg(F.sum(F.col("kept").cast("int"))).collect()
    assert Counter((r.group_size, r[2]) for r in got) == {(2000, 1): 1, (1, 1): 1000}


def test_drop_copies_keeps_one_row_per_text(odd, nothing):
    left = drop_copies(odd)
    assert left.columns == odd.columns
    assert Counter((r.text or "").translate(LOWER) for r in left.collect()) == Counter(equal_text_groups([(r[0], r[1]) for r in ODD]).keys())
    assert drop_copies(nothing).count() == 0


def slow_fingerprint(text):
    words = WORD.findall((text or "").translate(LOWER))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    h = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


@pytest.mark.parametrize("text", [r[1] for r in ODD if not r[1] or len(r[1]) < 1000] + ["a b", "a b c", "a b c d a b c", "x" * 99])
def test_fingerprint_matches_its_definition(text):
    assert simhash.fingerprint(text, 3) == slow_fingerprint(text)


def test_fingerprint_reads_long_texts_in_blocks(monkeypatch):
    text = " ".join(str(i * 7919 % 1000) for i in range(500))
    whole = simhash.fingerprint(text, 3)
    monkeypatch.setattr(simhash, "_READ_BYTES", 50)
    assert simhash.fingerprint(text, 3) == whole == slow_fingerprint(text)


def clustered_prints(n, seed):
    """Random fingerprints, most of them a few bits away from one of a few centres."""
    rng = np.random.default_rng(seed)
    base = rng.integers(0, 1 << 63, 12, dtype=np.uint64)[rng.integers(0, 12, n)]
    for _ in range(5):
        base ^= np.where(rng.random(n) < 0.7, np.uint64(1) << rng.integers(0, 64, n, dtype=np.uint64), np.uint64(0))
    return np.unique(base)


def slow_components(values, distance):
    label = list(range(len(values)))
    for i in range(len(values)):
        for j in np.flatnonzero(np.bitwise_count(values[i + 1:] ^ values[i]) <= distance) + i + 1:
            a, b = label[i], label[j]
            if a != b:
                label = [a if x == b else x for x in label]
    return {frozenset(np.flatnonzero(np.array(label) == x).tolist()) for x in set(label)}


def joined(n, links):
    parent = list(range(n))

    def find(a):
        while parent[a] != a:
            a = parent[a]
        return a

    for a, b in links:
        parent[find(a)] = find(b)
    groups = defaultdict(set)
    for i in range(n):
        groups[find(i)].add(i)
    return {frozenset(g) for g in groups.values()}


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_search_masks_miss_no_pair(distance):
    values = clustered_prints(600, distance)
    for total in (600, 10**7, 10**10):
        masks = np.array(simhash.search_masks(values, total, distance), np.uint64)
        for v in values[:100]:
            near = values[np.bitwise_count(values ^ v) <= distance]
            assert (((near[:, None] & masks) == (v & masks)).any(axis=1)).all()


def test_large_buckets_are_linked_as_by_brute_force():
    values = clustered_prints(6000, 5)
    links = [(int(x), int(y)) for a, b in simhash.link_bucket(values, 3) for x, y in zip(a, b)]
    direct = [(int(x), int(y)) for a, b in simhash._flood(values, 3) for x, y in zip(a, b)]
    assert joined(len(values), links) == joined(len(values), direct)
    assert len(direct) < len(values)
    few = values[::12]
    assert joined(len(few), [(int(x), int(y)) for a, b in simhash.link_bucket(few, 3) for x, y in zip(a, b)]) == slow_components(few, 3)


def test_linked_prints_form_the_right_components(spark):
    values = clustered_prints(900, 9)
    place = {int(v): i for i, v in enumerate(values.view(np.int64))}
    prints = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "print long")
    links = [(place[r.a], place[r.b]) for r in simhash.link_prints(prints, 3).collect()]
    assert joined(len(values), links) == slow_components(values, 3)


def test_connected_components_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (100, 102), (7, 7)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {(r.node, r.root) for r in got} == {(i, 0) for i in range(61)} | {(100, 100), (101, 100), (102, 100)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_of_edited_copies(spark, odd, nothing):
    # Made-up texts: long ones where one word differs end up a few bits apart.
    words = [str(i * 31 % 997) for i in range(3000)]
    rows = [(10 + k, " ".join([*words[:k], "changed", *words[k + 1:]])) for k in range(4)] + [(5, "something else entirely, and short")]
    rows += [(20, ""), (21, None)]
    got = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 3).collect()}
    values = np.array([slow_fingerprint(t) for _, t in rows], np.uint64)
    for group in slow_components(values, 3) if len(set(values)) == len(values) else joined(len(values), [
            (i, j) for i in range(len(values)) for j in range(i) if int(values[i] ^ values[j]).bit_count() <= 3]):
        assert {got[rows[i][0]].component_id for i in group} == {min(rows[i][0] for i in group)}
    left = simhash.drop_near_copies(odd, 3, 3)
    assert left.columns == odd.columns
    assert len({slow_fingerprint(r.text) for r in left.collect()}) == left.count()
    assert simhash.drop_near_copies(nothing, 3, 3).count() == 0


def slow_measures(text):
    words, covered, seen = WORD.findall(text), set(), defaultdict(list)
    for i in range(len(words) - 7):
        seen[tuple(words[i:i + 8])].append(i)
    for places in seen.values():
        if len(places) > 1:
            covered.update(p + k for p in places for k in range(8))
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_text_measures_match_their_definition(spark, odd):
    rows = [(r[1] or "") for r in ODD if r[1] is None or len(r[1]) < 1000]
    rows += ["a b c d e f g h " * 3 + "x", "one\none\n \n \none two", "the " * 20, "1 2 3 4 5 6 7 8 9 1 2 3 4 5 6 7 8 1 2 3 4 5 6 7 8"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = quality_rules.text_measures(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == {i: slow_measures(t) for i, t in enumerate(rows)}


def test_rule_weights_recover_reliable_rules(spark):
    # Made-up votes: one rule follows the truth, one is right as often as wrong.
    rng = np.random.default_rng(3)
    good = rng.random(4000) < 0.8
    sure = np.where(good, 1, -1)
    second = np.where(rng.random(4000) < 0.95, sure, 0)
    noise = rng.choice([-1, 1], 4000, p=[0.02, 0.98])
    votes = spark.createDataFrame([tuple(int(v) for v in r) for r in zip(sure, second, noise)], "sure int, second int, noise int")
    prior, weight = quality_rules.fit_votes(votes, ["sure", "second", "noise"])
    assert abs(prior - np.log(4)) < 0.3
    assert weight["sure"][-1] < -2 < 2 < weight["sure"][1] and abs(weight["noise"][1]) < 0.2


def test_quality_rules_agree_with_labels(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(os.path.join(d, "labels.parquet"))
    rows = jobs.rule_verdicts(spark, d).join(labels, "doc_id").where("n_words >= 20").collect()
    good = [r.kept for r in rows if r.quality == 1]
    assert np.mean(good) > 0.97 and np.mean([r.kept == (r.quality == 1) for r in rows]) > 0.95


def test_language_is_recognised_in_held_out_texts(spark, data_root, nothing):
    d = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(os.path.join(d, "documents.parquet")).select("doc_id", "lang")
    rows = jobs.document_languages(spark, d).join(truth, "doc_id").where("held_out").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)
    model = fit_languages(nothing)
    assert model.languages == ()


def test_language_of_odd_texts(spark, odd, nothing):
    model = fit_languages(odd)
    got = odd.select("text", language_of(odd, F.col("text"), model).alias("p")).collect()
    for r in got:
        letters = any(c.isalpha() for c in r.text or "")
        assert (r.p.lang_pred in model.languages) if letters else (r.p.lang_pred, r.p.score) == (UNKNOWN, 0.0)
    untaught = odd.select(language_of(odd, F.col("text"), fit_languages(nothing)).alias("p")).collect()
    assert {r.p.lang_pred for r in untaught} == {UNKNOWN}


def test_rare_letters_are_letters(spark, odd):
    model = fit_languages(odd)
    rows = spark.createDataFrame([("\U00020000\U0002A6D6",), ("\U0001F600 12",)], "text string")
    assert [r[0] in model.languages for r in rows.select(language_of(rows, F.col("text"), model)["lang_pred"]).collect()] == [True, False]


def test_ranking_separates_held_out_quality(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(os.path.join(d, "labels.parquet"))
    rows = jobs.document_quality(spark, d).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95


def test_ranking_learns_a_preference_from_pairs():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(500, 3))
    y = (x[:, 1] > -1).astype(int)
    model = fit_pairs(x, y)
    assert np.mean((model.rank(x) >= model.threshold) == (y == 1)) > 0.97
    assert fit_pairs(x, np.ones(500, int)).weights.tolist() == [0, 0, 0]


def test_ranking_weighs_every_pair(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(400, 3))
    y = (x[:, 1] + rng.normal(size=400) > -1).astype(int)
    z = (x - x.mean(axis=0)) / (x.std(axis=0) + 1e-3)
    ahead = (z[y == 1][:, None] - z[y == 0]).reshape(-1, 3)
    weights = fit_pairs(x, y).weights
    lost = 1 / (1 + np.exp(ahead @ weights))
    assert np.abs(ahead.T @ lost / len(ahead) - 1e-3 * weights).max() < 1e-4  # the slope of the loss over all pairs
    texts = [" ".join(["Word"] * int(n) + ["#"] * int(m)) for n, m in rng.integers(1, 9, (200, 2))]
    labels = [int(t.count("#") < 5) for t in texts]
    spread = fit_quality(spark.createDataFrame(list(zip(texts, labels)), "text string, label int").repartition(5))
    together = fit_pairs(measures(texts), np.array(labels))
    assert np.allclose(spread.weights, together.weights, atol=1e-3) and spread.threshold == pytest.approx(together.threshold, abs=1e-2)


def test_quality_scores_of_odd_texts(spark, odd, nothing):
    model = fit_quality(nothing.select("text", F.lit(1).alias("label"), F.lit(0.5).alias("_u")))
    scores = [r[0] for r in odd.select(quality_of(odd, F.col("text"), model, 0.7)).collect()]
    assert all(0 <= s <= 1 for s in scores)
    assert np.isfinite(measures([r[1] for r in ODD])).all()


def test_toxicity_is_found_in_held_out_texts(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(d, "labels.parquet"))
    scored = jobs.document_toxicity(spark, d)
    rows = scored.join(labels, "doc_id").where("held_out").collect()
    caught = np.mean([r.predicted for r in rows if r.toxic == 1])
    clean = np.mean([r.predicted for r in rows if r.toxic == 0])
    assert caught > 0.7 and clean < 0.02


def test_toxicity_of_odd_tables(spark, data_root):
    rows = jobs.document_toxicity(spark, os.path.join(data_root, "odd")).collect()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)


def test_large_search_keys_are_dealt_out_again(spark, monkeypatch):
    """Fingerprints that share most of their bits meet under few keys; splitting these loses no link."""
    monkeypatch.setattr(simhash, "HELD", 10)
    monkeypatch.setattr(simhash, "search_masks", lambda *a: [0xFFFF << i for i in (0, 16, 32, 48)])
    rng = np.random.default_rng(11)
    shared = 0x9E3779B97F4A7C15
    values = {shared ^ sum(1 << int(b) for b in rng.choice(64, 5, replace=False)) for _ in range(500)}
    values |= {shared ^ (int(x) << 20) for x in rng.integers(0, 1 << 14, 1200)}
    prints = np.array(sorted(values), np.uint64)
    rows = spark.createDataFrame([(int(x),) for x in prints.view(np.int64)], "print long")
    finer, split = simhash._finer, []
    monkeypatch.setattr(simhash, "_finer", lambda *a: split.append(a) or finer(*a))
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, 100)
    try:
        links = simhash.link_prints(rows, 3)
    finally:
        spark.conf.set(batch, before)
    assert split
    root = {r.node: r.root for r in connected_components(links).collect()}
    left, expected = set(range(len(prints))), []
    while left:
        queue, group = [left.pop()], []
        while queue:
            at = queue.pop()
            group.append(int(prints[at : at + 1].view(np.int64)[0]))
            near = {int(i) for i in np.flatnonzero(np.bitwise_count(prints ^ prints[at]) <= 3)} & left
            left -= near
            queue += near
        expected.append(frozenset(group))
    found = defaultdict(set)
    for x in prints.view(np.int64).tolist():
        found[root.get(x, x)].add(x)
    assert set(map(frozenset, found.values())) == set(expected)
    assert all(bin((r.a ^ r.b) % (1 << 64)).count("1") <= 3 for r in links.collect())
