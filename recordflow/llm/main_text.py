"""Main text of web pages from flat text blocks.

A page is read once, tag by tag, into a flat list of text blocks.  Each block
is described by its number of words and the share of them inside links, by the
same two measures of the blocks before and after it, and by the kind of part
it lies in.  A decision tree trained on a small labelled table decides which
blocks belong to the main text.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.llm.tree import Node, grow, predict
from recordflow.session import ship_package

# Elements that begin and end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
# Elements whose content is no text of the page.
SILENT_TAGS = frozenset("script style noscript template textarea select datalist option button svg annotation annotation-xml iframe object title".split())
RAW_TAGS = frozenset("script style textarea title iframe noscript".split())
NESTING_TAGS = frozenset("template svg object".split())  # silent elements that may hold others of their kind
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements, and words in their class, id or role, that mark parts around the main text.
FRAME_TAGS = frozenset("nav aside footer form menu dialog header".split())
FRAME_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright dialog disqus "
    "footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promoted related "
    "replies reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
# Words that may stand beside them in such a name, as in "site-footer"; with any other word the name is only a hint, as in
# "has-sidebar" or "social-history".
PLAIN_WORDS = frozenset(
    "area articles bar block body bottom box button buttons container content entry form global icons inner item items left links list "
    "main outer page post posts primary right secondary section site slot stories text title top unit widget wrap wrapper".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())  # their names repeat the words of the heading

_TOKEN = re.compile(
    r"<!--.*?(?:--!?>|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)", re.S)
_TEXT = re.compile(r"\s*+[^\s<]")
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=/]|$)|display\s*:\s*none""", re.I)

# Labelled pages without marked parts, each a list of blocks in order.  A number is a text of so many words: above zero if it
# is main text, below if not.  LINKS is a block of links, and a number in brackets a short text that counts as main text
# only where no name hints at a part around it.
LINKS = 0
LABELLED_PAGES = (
    # Site name, menu, heading, text, then links and a copyright line.
    (-2, LINKS, LINKS, 8, 60, 5, 45, LINKS, -7), (LINKS, 4, 26, 18, LINKS, -12, LINKS), (LINKS, 2, 38, 3, 70, LINKS, -8),
    (LINKS, 6, 120, 1, 90, 20, LINKS, -10), (LINKS, 1, 30, 12, 55, 9, LINKS), (LINKS, 10, 27, 40, 2, 33, LINKS, -22),
    (LINKS, 15, 34, LINKS, 22, 80, 23, LINKS, -1, LINKS), (LINKS, 9, 250, LINKS, -16, LINKS, -4),
    (LINKS, [8], 14, 60, 7, LINKS, -9), (LINKS, [11], 21, 60, 12, 60, LINKS), (LINKS, [7], 16, 58, 62, 9, 61, 3),
    # Notices and adverts among links, above the text and below it.
    (-15, LINKS, -24, LINKS, -9, LINKS, 6, 120, LINKS), (-6, LINKS, -20, LINKS, 3, 50, 40, LINKS, -13, LINKS, -18, LINKS, -23),
    # Reader comments: name, comment, link to answer.
    (70, 16, LINKS, -2, -14, LINKS, -3, -8, LINKS, -1, -20, LINKS), (LINKS, -2, -21, LINKS, -1, -5, LINKS, -3, -23, LINKS),
    # Long paragraphs among links.
    (LINKS, 200, LINKS, 40, LINKS, 35, LINKS), (LINKS, 26, LINKS, 30, LINKS, 60, LINKS, 27, LINKS), (33, LINKS, 28, LINKS, 50),
    # Verses and talk: short lines beside short lines.
    (LINKS, [6], [7], [6], [8], [5], [7], LINKS), (LINKS, [5], [5], [6], LINKS), (LINKS, [12], [8], [9], [10], [11], LINKS),
    (LINKS, [9], [6], [14], [7], LINKS), (LINKS, [7], [19], [13], LINKS), (LINKS, [10], [15], [18], LINKS),
    ([3], [2], [9], [1], [4]), ([20], [15], [22], [5]),
    # Pages of a single text.
    (35,), (80,), ([12],), ([3],), ([22],),
)


def block_features(pages: list[list[tuple[int, int, float]]]) -> np.ndarray:
    """Part, words and linked share of each block, then words and linked share of the blocks before and after it on its page."""
    flat = np.array([b for blocks in pages for b in blocks], float)
    own = flat[:, 1:]
    page = np.repeat(np.arange(len(pages)), [len(blocks) for blocks in pages])
    before, after = np.zeros_like(own), np.zeros_like(own)
    same = page[1:] == page[:-1]
    before[1:][same] = own[:-1][same]
    after[:-1][same] = own[1:][same]
    return np.hstack([flat, before, after])


@lru_cache(maxsize=1)
def block_tree() -> Node:
    """Tree over the labelled pages as they stand, and as they would be in parts of each other kind.

    Links enter with few and many words, and with the least share of linked
    words that makes a block one of links, which sets the limits the tree finds.
    """
    pages, labels = [], []
    for part in (-2, -1, 0, 1):
        for link_words in (1, 4, 15, 60):
            for page in LABELLED_PAGES:
                sizes = [b[0] if isinstance(b, list) else b for b in page]
                pages.append([(part, abs(n) or link_words, 0.2 if n else 0.6) for n in sizes])
                labels += [part > 0 or part == 0 and n > 0 or part == -1 and n > 0 and not isinstance(b, list) for n, b in zip(sizes, page)]
    return grow(block_features(pages), np.array(labels, int), depth=12)


@dataclass
class TextBlock:
    text: str
    words: int
    linked: float
    part: int


def _mark(tag: str, attributes: str) -> int:
    """-2 where the element's tag, class, id or role names a part around the main text, -1 where a name hints at one, else 0."""
    if tag in ("html", "body"):
        return 0
    if tag in FRAME_TAGS or _HIDDEN.search(attributes):
        return -2
    if not attributes or tag in HEADINGS:
        return 0
    names = [set(re.findall("[a-z]+", name)) for m in _NAMED.finditer(attributes) for name in m[1].lower().split()]
    return min((-2 if words <= FRAME_WORDS | PLAIN_WORDS else -1 for words in names if words & FRAME_WORDS), default=0)


def _end_of(tag: str, html: str, at: int) -> int:
    """Where the next end tag of ``tag`` ends, or 0 without one."""
    end = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(html, at)
    return end.end() if end else 0


def text_blocks(html: str) -> list[TextBlock]:
    """The page's text as flat blocks in order, character references decoded and white space collapsed.

    Parsing is lenient: unclosed elements, silent ones too, end where an element
    around them ends, unknown declarations are skipped, and the end of the page closes all.
    """
    out: list[TextBlock] = []
    open_tags: list[tuple[str, int, bool]] = []  # block elements, the part they give their content, and if it was marked after an article began
    part, silent, in_link, begun = 0, "", False, False
    places: defaultdict[str, list[int]] = defaultdict(list)  # where in ``open_tags`` the elements of each name stand
    pieces: list[tuple[str, bool]] = []
    held: Counter[str] = Counter()  # elements open inside the silent one
    endless: set[str] = set()  # raw elements and buttons without any further end tag

    def flush() -> None:
        text = " ".join(unescape("".join(p for p, _ in pieces)).split())
        if text:
            words = text.count(" ") + 1
            linked = sum(len(unescape(p).split()) for p, link in pieces if link)
            out.append(TextBlock(text, words, min(1.0, linked / words), part))
        pieces.clear()

    def close(tag: str) -> None:
        """End the innermost open element of this name with all in it."""
        keep = places[tag][-1]
        while len(open_tags) > keep:
            places[open_tags.pop()[0]].pop()

    def in_sentence() -> bool:
        """True where text stands before a button that begins here, or right after it."""
        if any(not p.isspace() for p, _ in pieces):
            return True
        end = 0 if "button" in endless else _end_of("button", html, at)
        if not end:
            endless.add("button")
        return bool(end and _TEXT.match(html, end))

    at = 0
    while at < len(html):
        m = _TOKEN.search(html, at)
        begin = m.start() if m else len(html)
        if begin > at and not silent:
            pieces.append((html[at:begin], in_link))
        if not m:
            break
        at = m.end()
        if not m[2]:
            continue
        tag, closing = m[2].lower(), bool(m[1])
        if silent:
            if closing and held[tag]:
                held[tag] -= 1
                continue
            if closing and tag == silent:
                silent = ""
                continue
            if tag != "body" and not (closing and places[tag]):
                if closing or tag in VOID_TAGS or m[3].endswith("/"):
                    continue
                if tag in RAW_TAGS and tag not in endless:
                    end = _end_of(tag, html, at)
                    if end:
                        at = end
                    else:
                        endless.add(tag)
                elif tag != silent or tag in NESTING_TAGS:
                    held[tag] += 1
                continue
            silent = ""
        if tag in SILENT_TAGS and not closing and not (tag == "button" and in_sentence()):
            if tag in RAW_TAGS:
                at = _end_of(tag, html, at) or len(html)
            elif not m[3].endswith("/"):
                silent = tag
                held.clear()
        elif tag in ("a", "button"):
            in_link = not closing
        elif tag == "br":
            pieces.append((" ", in_link))
        elif tag in BLOCK_TAGS or (not closing and tag not in VOID_TAGS and m[3] and _mark(tag, m[3])):
            flush()
            in_link = in_link and tag not in ("p", "li", "td", "div")
            if closing:
                if places[tag]:
                    close(tag)
            elif tag not in VOID_TAGS:
                if tag == "p" and open_tags and open_tags[-1][0] == "p":
                    close("p")
                around, late = open_tags[-1][1:] if open_tags else (0, False)
                mark = _mark(tag, m[3])
                if tag == "main" or tag == "article" and not (late if around < 0 else begun and mark < 0):
                    inner = 1  # whatever the elements around it are named
                elif tag == "header" and around == 1 or tag == "form" and not out:
                    inner = around  # the heading of an article, not of the site; a form around the whole page
                else:
                    inner = min(around, mark) if min(around, mark) < 0 else around
                places[tag].append(len(open_tags))
                open_tags.append((tag, inner, inner < 0 and (late if around < 0 else begun)))
                begun = begun or tag == "article"
            part = open_tags[-1][1] if open_tags else 0
        elif closing and places[tag]:
            flush()
            close(tag)
            part = open_tags[-1][1] if open_tags else 0
    flush()
    return out


def main_texts(pages: list[str | None], tree: Node) -> list[str]:
    """Main text of each whole page; blocks are joined by an empty line, and pages without any give an empty string."""
    found = [text_blocks(p or "") for p in pages]
    flat = [b for blocks in found for b in blocks]
    if not flat:
        return [""] * len(pages)
    page = np.repeat(np.arange(len(found)), [len(b) for b in found])
    keep = predict(tree, block_features([[(b.part, b.words, b.linked) for b in blocks] for blocks in found])) >= 0.5
    kept: list[list[str]] = [[] for _ in pages]
    for i in np.flatnonzero(keep):
        kept[page[i]].append(flat[i].text)
    return ["\n\n".join(k) for k in kept]


def main_text_of(pages: DataFrame, html: Column) -> Column:
    """Main text of each page as a column; NULL counts as empty."""
    ship_package(pages.sparkSession)
    tree = block_tree()

    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            values = batch.tolist()
            yield pd.Series([t for i in range(0, len(values), 200) for t in main_texts(values[i:i + 200], tree)], dtype=object)

    extract.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(extract, "string")(html)
