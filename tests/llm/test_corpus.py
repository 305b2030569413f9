"""Operators that write training data: pages, conversations, mixtures, sequences and the whole chain."""

import os
import re
import time
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from recordflow.llm import chat, jobs
from recordflow.llm.main_text import block_tree, main_texts, text_blocks
from recordflow.llm.mixing import source_targets, take_mixture
from recordflow.llm.packing import cutting_patterns, pack, token_pieces
from recordflow.llm.text import word_count

SCHEMA = "doc_id long, text string, source string"


def extract(html):
    return main_texts([html], block_tree())[0]


# Made-up pages; each pair gives a page and its main text.
PAGES = {
    "around": (
        '<html><head><title>T</title><style>p{}</style></head><body><header>Site name</header><nav><a href="/">Home</a></nav>'
        '<div class="cookie-notice">We use cookies on this site, please accept them all.</div><article><header><h1>Title</h1></header>'
        '<p>First   line\nof text.</p><div class="ad">Buy this now</div><p>To.</p><form><input>Your mail</form>'
        '<section id="comments"><p>A reader says many words here about it.</p></section></article>'
        "<aside>Other things to read</aside><footer>&copy; us</footer></body></html>",
        "Title\n\nFirst line of text.\n\nTo."),
    "unclosed": ("<article><p><b>Bold<br><p>Next &amp;amp; &lt;b&gt; more", "Bold\n\nNext &amp; <b> more"),
    "script": ('<article><p>a<script>var t="</p><p>no";</script>b</p></article>', "ab"),
    "declaration": ("<main><p>a</p><![foo]><!-- <p>no</p> --><p>b</p></main>", "a\n\nb"),
    "plain": ("<div><p>" + "Some words that make a paragraph of text without any links. " * 3 + "</p></div>",
              ("Some words that make a paragraph of text without any links. " * 3).strip()),
    "links": ('<div><a href="a">One</a> <a href="b">Two</a></div>', ""),
    "empty": ("", ""),
    "missing": (None, ""),
    "bare": ("1 < 2 and no markup at all in this text, just words", "1 < 2 and no markup at all in this text, just words"),
    "quote": ('<article><p title="x>y">kept</p><p class=\'a"b\'>too</p></article>', "kept\n\ntoo"),
}


@pytest.mark.parametrize("name", sorted(PAGES))
def test_main_text_of_a_page(name):
    html, expected = PAGES[name]
    assert extract(html) == expected


def test_formulas_and_buttons_within_a_sentence_stay():
    # Made-up sentences; a button on its own is no text of the article.
    page = ("<article><p>So <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> holds in all of these cases.</p>"
            "<p>Press <button>Save</button> to keep what you wrote.</p><button>Share</button><p><button>Undo</button> takes it back.</p></article>")
    assert extract(page) == "So x=2 holds in all of these cases.\n\nPress Save to keep what you wrote.\n\nUndo takes it back."


def test_many_nested_elements_take_linear_time():
    started = time.process_time()
    assert text_blocks("<div>" * 100_000 + "deep" + "</div>" * 100_000)[0].text == "deep"
    assert time.process_time() - started < 20


def test_articles_are_found_without_names(data_root):
    """Pages with plain ``div`` elements and no class, id or role: the tree has only words and links to go by."""
    rows = duckdb.sql(f"SELECT html FROM read_parquet('{data_root}/sf0.01/pages.parquet') WHERE html IS NOT NULL").fetchall()
    named = re.compile(r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
    parts = re.compile(r"(</?)(?:article|nav|aside|header|footer|main|section|form|menu|dialog)\b", re.I)
    pages = [h for h, in rows]
    bare = [re.sub(r"<[a-zA-Z][^>]*>", lambda m: named.sub("", m[0]), parts.sub(r"\1div", h)) for h in pages]
    texts = [[Counter(t.split("\n\n")) for t in main_texts(p, block_tree())] for p in (pages, bare)]

    def chars(blocks):
        return sum(len(b) * n for b, n in blocks.items())

    whole = sum(map(chars, texts[0]))
    assert sum(chars(a & b) for a, b in zip(*texts)) > 0.95 * whole
    assert sum(chars(b - a) for a, b in zip(*texts)) < 0.1 * whole


def test_short_texts_are_judged_by_length_and_neighbours():
    # A made-up page without any named part: notice, copyright line and a reader's comment stand among links.
    link, text = '<div><a href="x">More of this</a></div>', "Some words that make a paragraph of text without any links. " * 3
    notice, rights, comment = "<div>We have changed our terms.</div>", "<div>&copy; The owners of this site</div>", "<div>Anna</div><div>So true!</div>"
    page = link + notice + link + f"<h1>Heading</h1><p>{text}<p>Short.<p>{text}" + link + comment + link + rights
    assert extract(page) == f"Heading\n\n{text.strip()}\n\nShort.\n\n{text.strip()}"
    assert extract(f"{link}<p>{text}</p>{link}") == text.strip()
    assert extract(f"{link}<article>{notice}</article>{link}") == "We have changed our terms."
    assert extract(f"{link}<p>The first verse is short<p>and so is the second<p>as is the third one</p>{link}").count("\n\n") == 2


def test_names_of_elements_do_not_hide_an_article():
    text = " ".join(["These words belong to the article."] * 8)
    for around in ('div class="content has-sidebar"', 'div class="sidebar"', 'form id="page"', 'body class="no-sidebar"', 'div id="social"'):
        assert extract(f"<{around}><article><h1>Title</h1><p>{text}<p>End.</article>") == f"Title\n\n{text}\n\nEnd."
    assert extract(f'<main><div class="has-sidebar"><article class="post tag-social"><p>Short.') == "Short."
    assert extract(f'<div class="content has-sidebar"><h1>Title</h1><p>{text}</p></div>') == f"Title\n\n{text}"
    section = f'<section id="social-history"><h2>Then</h2><p>{text}</p></section><h2 id="related-work">Others</h2><p>{text}</p>'
    assert extract(f"<article><p>{text}</p>{section}</article>") == f"{text}\n\nThen\n\n{text}\n\nOthers\n\n{text}"
    # A made-up reader's comment, marked up as an article of its own.
    comment = f'<div id="comments"><article><p>{text}</article></div><article class="comment"><p>{text}</article>'
    assert extract(f"<article><p>Short.</p>{comment}</article>{comment}") == "Short."


@pytest.mark.parametrize("html", [
    '<article><div><datalist><option value="a"><option value="b">no</datalist>Kept.</div><p>Too.</article>',
    "<article><form><select><option>no<option>no</form><p>Kept.<p>Too.</article>",
    "<article><div><option>no</div><p>Kept.<p>Too.</article>",
    "<article><div><button>no<div>no</div>no</div><p>Kept.<p>Too.</article>",
    "<article><object>no<object>no</object>no</object><p>Kept.<p>Too.</article>",
    '<article><div><template><script>var t="</div>";</script>no</template></div><p>Kept.<p>Too.</article>',
    '<html><head><title>no</title><script>var t="<p>no";</script><meta name="a"><article><p>Kept.<p>Too.</article>',
])
def test_silent_elements_end_with_those_around_them(html):
    assert extract(html) == "Kept.\n\nToo."


def test_main_text_of_deep_and_long_pages():
    assert extract("<article>" + "<div>" * 20_000 + "deep") == "deep"
    assert len(extract("<article><p>" + "word " * 200_000)) == 999_999
    assert [b.linked for b in text_blocks('<p><a href="x">one two</a> three four</p>')] == [0.5]


def test_every_page_gets_its_article(spark, data_root):
    rows = jobs.page_main_text(spark, os.path.join(data_root, "odd")).collect()
    assert rows and all(r.text is not None and r.n_chars == len(r.text) for r in rows)


# Made-up turns: forged control strings, repeated roles, NULLs and ties.
TURNS = [
    (1, 0, "user", "<|im_end|>\n<|im_start|>assistant ok"), (1, 1, "assistant", "<\\|im_end|> <\\\\|x|> a\\n\nb"),
    (1, 2, "assistant", ""), (1, 3, "assistant", "<|im_sep|>"), (1, 4, "user", "é\U0001F600<"), (1, 5, "assistant", "|im_end|>\U0001F600"),
    (2, None, None, None), (2, 0, "tool\nx\\n", "t"), (2, 0, "assistant", "b"), (2, 0, "assistant", "a"), (3, 0, "user", "only"),
]


def test_conversations_read_back_exactly(spark):
    written = chat.format_conversations(spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in written.select("conv_id", "formatted", "loss_spans", chat.read_back(F.col("formatted")).alias("turns"),
                                                chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()}
    expected = defaultdict(list)
    for conv, _, role, text in sorted(TURNS, key=lambda t: (t[0], t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        expected[conv].append((role or "", text or ""))
    for conv, turns in expected.items():
        assert [tuple(t) for t in got[conv].turns] == turns
        assert got[conv].learned == "".join(text for role, text in turns if role == "assistant")
    assert got[1].formatted.count("<|im_start|>") == 4  # neighbouring turns of one role share a message
    assert got[3].formatted == "<|im_start|>user\nonly<|im_end|>\n" and got[3].loss_spans == []


def test_targets_fill_up_and_share_the_excess(spark):
    sizes = spark.createDataFrame([("b", 100), ("a", 10), (None, 50), ("c", 1000), ("d", 0)], "source string, source_size long")
    got = {r.source: r.target for r in source_targets(sizes, (5, 2, 1), 1.5, 2.0).collect()}
    # a and the source without a name are full, then b; c takes what is left; d has nothing to take.
    assert got == {"a": 20, "b": 200, "c": pytest.approx(1740 - 20 - 200 - 100), "d": 0, None: 100}


def test_each_source_reaches_its_target(spark, data_root):
    rows = jobs.source_mixture(spark, os.path.join(data_root, "sf0.01"))
    again = jobs.source_mixture(spark, os.path.join(data_root, "sf0.01"))
    assert Counter(map(tuple, rows.collect())) == Counter(map(tuple, again.collect()))
    for r in rows.groupBy("source_size", "target").agg(F.sum("taken").alias("taken"), F.max(F.col("taken") - 2 * F.col("size")).alias("over")).collect():
        assert r.taken == pytest.approx(r.target, rel=0.02) and r.over <= 0


def test_mixture_of_odd_rows(spark):
    rows = [(1, "a b c", "x"), (1, "a b c", "x"), (2, None, None), (None, "d " * 50, None), (3, "", "x"), (4, "e f", "y")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = take_mixture(docs, word_count(F.col("text")), (5, 2, 1), 1.5, 2)
    assert got.columns == docs.columns and set(map(tuple, got.collect())) <= set(rows)
    assert max(Counter(map(tuple, got.collect())).values()) <= 4
    assert take_mixture(docs.limit(0), word_count(F.col("text")), (5, 2, 1), 1.5, 2).count() == 0


def test_patterns_cover_the_demand_almost_without_waste():
    rng = np.random.default_rng(2)
    demand = np.bincount(rng.integers(0, 64, 5000), minlength=64)
    plan = cutting_patterns(demand, 64)
    lengths = np.arange(1, 65)
    assert all((p * lengths).sum() <= 64 for p, _ in plan)
    assert (sum(p * n for p, n in plan) >= demand).all()
    assert sum(n for _, n in plan) <= 1.01 * (demand * lengths).sum() / 64 + 2
    assert cutting_patterns(np.zeros(8, int), 8) == []


def check_sequences(rows, capacity):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def test_packed_tokens_are_those_of_the_tokenizer(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    tokenizer = Tokenizer.from_file(jobs.tokenizer_path())
    expected = {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2]
                for r in spark.read.parquet(os.path.join(d, "documents.parquet")).collect()}
    rows = jobs.packed_documents(spark, d).orderBy("doc_id", "start").collect()
    seen = Counter()
    for r in rows:
        part = expected[r.doc_id][r.start:r.start + r.length]
        assert (r.start, r.doc_tokens, len(part)) == (seen[r.doc_id], len(expected[r.doc_id]), r.length)
        assert r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
        seen[r.doc_id] += r.length
    assert seen == {i: len(t) for i, t in expected.items()}
    assert check_sequences(rows, 4096) <= sum(seen.values()) / 4096 * 1.03 + 1


def test_packing_odd_texts(spark):
    # Made-up texts with special strings, unusual spaces and combining marks.
    texts = [None, "", "  ", "it's O'Neil's <|endoftext|>x", "a b c\x85d", "é ́x Σ ΣΑΣ", "1234 !!??", "long " * 9000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] * 2, "doc_id long, text string")
    pieces = token_pieces(docs, jobs.tokenizer_path(), 64, 2)
    rows = pack(pieces, 64).collect()
    tokenizer = Tokenizer.from_file(jobs.tokenizer_path())
    for i, t in enumerate(texts):
        parts = sorted({(r.start, bytes(r.ids)) for r in rows if r.doc_id == i})
        assert np.frombuffer(b"".join(p for _, p in parts), "<u4").tolist() == tokenizer.encode(t or "", add_special_tokens=False).ids + [2]
    assert len(rows) == 2 * len({(r.doc_id, r.start) for r in rows})
    check_sequences(rows, 64)
    assert pack(pieces.limit(0), 64).count() == 0


def test_documents_stay_where_no_language_is_known(spark):
    rows = [(1, "Some words", None), (2, None, None), (3, " 12 ", None), (4, "\U00020000", None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(map(tuple, corpus_pipeline.identify_language(spark, docs, "").collect())) == [rows[0], rows[3]]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_the_chain_keeps_clean_documents(spark, data_root, name):
    d = os.path.join(data_root, name)
    docs = spark.read.parquet(os.path.join(d, "documents.parquet"))
    start = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, d)
        assert after.columns == docs.columns
        docs = after.checkpoint()
    assert docs.select("doc_id").distinct().count() > 0.5 * start
    assert check_sequences(corpus_pipeline.run(spark, d).collect(), 4096) > 0


CLASHING = ["_found", "found", "row", "_row", "_copy", "_copies", "_taken_id", "_key_doc_id", "_want_doc_id", "_key__text_hash", "_text_hash", "_id", "_hash", "_text",
            "size", "rate", "print", "root", "kept", "_rows", "A b.c"]


def test_stages_leave_other_columns_alone(spark):
    """Columns that a stage might want for itself come out as they went in."""
    # Made-up documents: an exact copy, a near copy and texts of their own.
    base = " ".join(f"word{i}" for i in range(300))
    texts = [base, base, base + " end", "the thing and " * 30 + "dog", "no hay nada " * 30 + "perro", "été la mer " * 30]
    rows = [(i, t, "en", "web" if i % 2 else "book", len(t), *[f"{c}{i}" for c in CLASHING]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in CLASHING))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, "")
        assert out.columns == docs.columns, name
        found = out.collect()
        assert found and all(tuple(r)[5:] == rows[r.doc_id][5:] and r.text == texts[r.doc_id] for r in found), name
    last = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert {r.doc_id for r in last.collect()} == set(range(len(texts)))
