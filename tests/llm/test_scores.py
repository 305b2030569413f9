"""Scores of texts: the same in any company, and as plain Python gives them."""

import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from pyspark.sql import functions as F

from recordflow.llm import jobs, language, text, toxicity
from recordflow.llm.samples import labelled_rows, labelled_texts, unpacked

# Made-up texts; short ones stand next to long ones, and some have odd characters or none.
TEXTS = ["no", "the thing", "", None, "good day", "a", "día 5", "Été à la mer", "12 !?", "word " * 50, "\U00020000", "x\ny", "the cat sat on the mat"]


@pytest.fixture(scope="module")
def languages():
    rows = pd.DataFrame({"lang": ["en", "en", "es", "fr"] * 3, "text": ["the thing and the other", "a good day", "no hay nada el día", "la mer est belle été"] * 3})
    counts = pd.concat(language._counts([rows]))
    names = ("en", "es", "fr")
    table = np.full((3, 1 << language.BITS), 0.5)
    for r in counts.itertuples():
        table[names.index(r.lang), r.bucket] += r.n
    log = np.pad(np.log(table / table.sum(axis=1, keepdims=True)), ((0, 0), (0, 1))).astype(np.float32)
    return language.LanguageModel(names, log, np.log(np.array([0.5, 0.25, 0.25], np.float32)))


def orders(n):
    rng = np.random.default_rng(3)
    return [np.arange(n), np.arange(n)[::-1], *(rng.permutation(n) for _ in range(5))]


def test_language_does_not_depend_on_other_texts(languages):
    alone = [tuple(language.classify(pd.Series([t], dtype=object), languages).iloc[0]) for t in TEXTS]
    for order in orders(len(TEXTS)):
        found = language.classify(pd.Series([TEXTS[i] for i in order], dtype=object), languages)
        assert [tuple(r) for r in found.itertuples(index=False)] == [alone[i] for i in order]




def ngrams(t):
    chars = "".join(c.lower() if c.isalpha() and ord(c) < 0x1FFFF else " " for c in t or "") + " "
    # The hash of a shorter n-gram begins with its order, that of each character follows.
    return [chars[i:i + n] for n in language.ORDERS for i in range(len(chars) - n + 1)]


def plain_bucket(gram):
    h = len(gram)
    for c in gram:
        h = h * 0x100000001B3 + ord(c)
    h %= 1 << 64
    return ((h ^ (h >> 29)) * 0xBF58476D1CE4E5B9 % (1 << 64)) >> (64 - language.BITS)


def test_language_matches_plain_naive_bayes(languages):
    found = language.classify(pd.Series(TEXTS, dtype=object), languages)
    for t, lang, score in zip(TEXTS, found["lang_pred"], found["score"]):
        if not language.has_letter(t):
            assert (lang, score) == ("und", 0)
            continue
        logs = languages.log_prior + sum(languages.log_prob[:, plain_bucket(g)].astype(float) for g in ngrams(t))
        share = np.exp(logs - logs.max()) / np.exp(logs - logs.max()).sum()
        assert lang == languages.languages[int(logs.argmax())] and score == pytest.approx(share.max(), rel=1e-6)


@pytest.fixture(scope="module")
def toxic():
    rng = np.random.default_rng(5)
    bad, fine = ["you vile toad", "vile words here"], ["good day to you", "the thing is fine"]
    texts = [rng.choice(bad if i % 2 else fine) for i in range(80)]
    return toxicity.train(texts, np.arange(80) % 2, min_docs=2)


def test_toxicity_does_not_depend_on_other_texts(toxic):
    texts = [*TEXTS, "you vile toad", "vile"]
    alone = [toxicity.probabilities([t], toxic)[0] for t in texts]
    assert alone[-2] > 0.5 > alone[4]
    for order in orders(len(texts)):
        assert toxicity.probabilities([texts[i] for i in order], toxic).tolist() == [alone[i] for i in order]


def test_toxicity_matches_plain_convolution(toxic):
    for t in ["you vile toad", "vile", "", "good day to you", "Été à la mer"]:
        (_, _, units), = toxicity.word_units([t])
        words = re.findall(r"[^\W\d_]+", t)
        assert len(units) == len(words) + 1
        x = toxic.embedding[units].sum(axis=1).tolist() + [[0.0] * toxicity.DIM] * 2
        best = []
        for width, f in zip(toxicity.WIDTHS, toxic.filters):
            for k in range(toxicity.FILTERS):
                best.append(max(sum(x[i + j][d] * f[j][d][k] for j in range(width) for d in range(toxicity.DIM)) for i in range(len(units))))
        z = sum(max(b + c, 0) * w for b, c, w in zip(best, toxic.bias, toxic.weights)) + toxic.intercept
        assert toxicity.probabilities([t], toxic)[0] == pytest.approx(1 / (1 + np.exp(-z)), rel=1e-4)


def test_texts_longer_than_a_block_are_scored_whole(languages, toxic):
    filler = "good day to you " * (text.BLOCK_CHARS // 16 + 100)
    assert toxicity.probabilities([filler + "you vile toad", filler], toxic)[0] == pytest.approx(toxicity.probabilities(["good day to you vile toad"], toxic)[0], abs=0.2)
    mixed = language.classify(pd.Series(["no hay nada el día " * (text.BLOCK_CHARS // 12) + filler[:1000]]), languages)
    assert mixed["lang_pred"][0] == "es"
    assert Counter(len(b.rows) for b in text.blocks([filler])).total() > 1


def test_every_labelled_text_is_learned_from(spark):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 10 > 0, F.col("doc_id") % 2).alias("toxic"))
    assert labelled_texts(docs, labels, "toxic", F.col("doc_id") >= 10_000).count() == 18_000


def shuffled_columns(df):
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", df._jdf.queryExecution().explainString(mode))
    return {name for columns in inputs for name in re.findall(r"(\w+)#", columns)}


def test_labelled_texts_move_compressed_and_come_back_whole(spark):
    texts = [None, "", "Été à la mer\n", *(f"the cat {i} sat on the mat, then on the chair and the table. " * 20 for i in range(50))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = labelled_texts(docs, docs.selectExpr("doc_id", "1 AS toxic"), "toxic", F.lit(True))
    assert sorted(r[0] for r in rows.select(unpacked(F.col("packed"))).collect()) == sorted(t or "" for t in texts)
    assert rows.agg(F.sum(F.length("packed"))).first()[0] < sum(len(t or "") for t in texts) / 2
    moved = shuffled_columns(rows)
    assert "packed" in moved and "text" not in moved


def test_quality_moves_measures_not_texts(spark):
    docs = spark.createDataFrame([(i, f"the cat {i}") for i in range(20)], "doc_id long, text string")
    rows = jobs.measured_texts(docs).hint("merge")  # as with more labels than Spark would broadcast
    moved = shuffled_columns(labelled_rows(rows, docs.selectExpr("doc_id", "1 AS quality"), "quality", F.lit(True)))
    assert "x" in moved and "text" not in moved


def test_language_counts_every_text(spark):
    rows = spark.range(20_000).select(
        F.lit("en").alias("lang"), F.when(F.col("id") % 1000 == 0, F.char(F.lit(97) + F.col("id") / 1000)).otherwise("z").alias("text"))
    model = language.fit_languages(rows)
    seen = [model.log_prob[0, plain_bucket(chr(97 + i))] for i in range(20)]
    assert min(seen) > np.median(model.log_prob[0])


def test_toxic_words_of_single_tasks_are_learned(spark):
    # Made-up insults; each is known to one partition only.
    insults = ["vile toad", "foul weed", "grim slug"]
    rows = [(f"you {insults[part]}" if i % 2 else f"good day {i % 7} to you", i % 2) for part in range(3) for i in range(120)]
    dealt = spark.createDataFrame(spark.sparkContext.parallelize(rows, 3), "text string, label int")
    model = toxicity.train_on_all(dealt.union(dealt.where("label > 1")))  # some tasks have no text
    found = toxicity.probabilities([*insults, "good day", "to you"], model)
    assert min(found[:3]) > 0.5 > max(found[3:])
