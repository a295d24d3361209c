"""Main text of web pages by tag-path ratios.

Every text node lies under a path of open elements. Article text shares a few
paths that hold long, punctuated runs of text, while menus, notices and footers
lie under other paths with short ones. Text length and punctuation are averaged
per path, smoothed along the page, multiplied, and held against a threshold.
What a page marks as its article adds to the ratio, by the share of the text it
holds, so teasers marked as articles don't outweigh the text. Menus and footers
are left out. Lists of links, forms and elements labelled as furniture count
little, but a form or label around most of the page's text says nothing about it.
Reader comments are left out however long they are.

The paths that pass name the elements that hold the article. Headings, lists, tables and
code right inside these belong to it too, however short they are.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that don't begin a new block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose end tags are often left out: each is closed by the next of its kind or by a new block.
SELF_CLOSING = {"p": None, "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]), "option": frozenset(["option"])}
CONTENT = frozenset(["article", "main"])
FURNITURE = frozenset("head nav header footer aside button select menu dialog".split())
FORMS = frozenset(["form", "fieldset"])
WHOLE_PAGE = frozenset(["html", "body", "main", "article"])
# Elements that structure a text, unlike those that lay out a page.
TEXT = frozenset("p h1 h2 h3 h4 h5 h6 pre code ul ol li dl dt dd blockquote table caption thead tbody tfoot tr td th figure figcaption".split())
# Words of class, id and role values that mark furniture of a page.
FURNITURE_LABELS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promoted related replies share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split()
)
# Words that mark reader comments, on any element but those around a whole page or article.
COMMENT_LABELS = frozenset("comment comments commentlist disqus replies".split())

# A quote opens an attribute's value only right after its equals sign.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|iframe|svg|textarea|title)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>"
    r"|<[!?/][^>]*+>"
    r"|<[a-zA-Z/!?][^>]*+\Z",
    re.S | re.I,
)
OWN_PAGE = re.compile(r"\bhref\s*=\s*[\"']?#", re.I)
LABELS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
PUNCTUATION = re.compile(r"[.,;:!?…。、，！？؟،]")

SMOOTHING = 0.25  # weight of each neighbouring node's path ratio
THRESHOLD = 0.5  # of the page's mean weighted ratio, by text length
CONTENT_WEIGHT = 2.0  # mean ratios added to text in articles, if they hold all of the page's text
PENALTY = 0.05  # what is left of the ratio of a list of links, a form or what is labelled as furniture
MARKED = 5  # how much text in articles counts against other text, when a label or form holds most of a page
LINK_LIST = 3  # blocks of a path, mostly links, that make a list


@dataclass
class TextBlock:
    """Text of one block with the path of elements above it."""

    path: tuple[str, ...]
    text: str
    furniture: bool
    content: bool
    linked: int  # characters in links to other pages
    doubtful: bool  # in a form or a labelled element that holds no more than half of the page's text, where articles weigh more


def _labelled(attributes: str) -> tuple[str, bool, bool]:
    """The class, id and role words, and whether one of them marks furniture, and comments."""
    words = [w for m in LABELS.finditer(attributes) for w in re.split(r"[^a-z0-9]+", (m[1] or m[2] or m[3] or "").lower()) if w]
    return ".".join(words), not FURNITURE_LABELS.isdisjoint(words), not COMMENT_LABELS.isdisjoint(words)


def text_blocks(source: str) -> list[TextBlock]:
    """Blocks of text in page order, tolerant of tags that are unclosed or cut off."""
    open_tags: list[tuple[str, str, bool, bool, int]] = []  # name, step of the path, furniture, content, innermost suspect
    above_suspect, held = [0], [0]  # per form or labelled element: the one around it, and its text's weighted length; 0 is the page
    suspects: list[int] = []  # per block
    out: list[TextBlock] = []
    parts: list[str] = []
    at = linked = 0
    in_link = False

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            furniture, content, suspect = open_tags[-1][2:] if open_tags else (False, False, 0)
            out.append(TextBlock(tuple(t[1] for t in open_tags), text, furniture, content, linked, False))
            suspects.append(suspect)
            held[suspect] += 0 if furniture else len(text) * (MARKED if content else 1)
        linked = 0

    for m in TOKEN.finditer(source):
        parts.append(source[at : m.start()])
        if in_link:
            linked += len(parts[-1].strip())
        at = m.end()
        if not m[3]:
            continue
        name = m[3].lower()
        if name == "a":
            in_link = not m[2] and not OWN_PAGE.search(m[4])
        elif name == "br":
            parts.append(" ")
        step, labelled, comments = _labelled(m[4]) if "=" in m[4] else ("", False, False)
        if name in INLINE and not labelled:
            continue
        end_block()
        if m[2]:
            if any(t[0] == name for t in open_tags):
                while open_tags.pop()[0] != name:
                    pass
            continue
        if name in VOID:
            continue
        while open_tags and open_tags[-1][0] in SELF_CLOSING and ((closes := SELF_CLOSING[open_tags[-1][0]]) is None or name in closes):
            open_tags.pop()
        above = open_tags[-1] if open_tags else ("", "", False, False, 0)
        content = above[3] or name in CONTENT
        furniture = above[2] or (name in FURNITURE and not (name == "header" and above[3])) or (comments and name not in WHOLE_PAGE)
        suspect = above[4]
        if labelled or name in FORMS:
            above_suspect.append(suspect)
            held.append(0)
            suspect = len(held) - 1
        open_tags.append((name, f"{name}.{step}" if step else name, furniture, content, suspect))
    parts.append(source[at:])
    end_block()
    for k in range(len(held) - 1, 0, -1):
        held[above_suspect[k]] += held[k]
    for b, k in zip(out, suspects):
        b.doubtful = k > 0 and 2 * held[k] <= held[0]
    return out


def path_ratios(blocks: list[TextBlock]) -> list[float]:
    """Smoothed text length times punctuation of each block's path."""
    length: dict[tuple[str, ...], int] = defaultdict(int)
    marks: dict[tuple[str, ...], int] = defaultdict(int)
    nodes: dict[tuple[str, ...], int] = defaultdict(int)
    for b in blocks:
        length[b.path] += len(b.text)
        marks[b.path] += len(PUNCTUATION.findall(b.text))
        nodes[b.path] += 1

    def smooth(ratio: list[float]) -> list[float]:
        padded = [ratio[0], *ratio, ratio[-1]]
        return [SMOOTHING * (padded[i] + padded[i + 2]) + (1 - 2 * SMOOTHING) * padded[i + 1] for i in range(len(ratio))]

    texts = smooth([length[b.path] / nodes[b.path] for b in blocks])
    punctuation = smooth([1 + marks[b.path] / nodes[b.path] for b in blocks])
    return [t * p for t, p in zip(texts, punctuation)]


def block_weights(blocks: list[TextBlock]) -> list[float]:
    """What is left of each block's ratio: lists of links and doubtful blocks count little."""
    length: dict[tuple[str, ...], int] = defaultdict(int)
    linked: dict[tuple[str, ...], int] = defaultdict(int)
    nodes: dict[tuple[str, ...], int] = defaultdict(int)
    for b in blocks:
        length[b.path] += len(b.text)
        linked[b.path] += b.linked
        nodes[b.path] += 1
    return [PENALTY if b.doubtful or nodes[b.path] >= LINK_LIST and 2 * linked[b.path] > length[b.path] else 1.0 for b in blocks]


def _holder(path: tuple[str, ...]) -> tuple[str, ...]:
    """The element that lays out the part of the page which a text element is in."""
    end = len(path)
    while end and path[end - 1].split(".")[0] in TEXT:
        end -= 1
    return path[:end]


def main_text(source: str) -> str:
    """The article's text: white space in a block as one space, blocks joined by one space."""
    blocks = [b for b in text_blocks(source) if not b.furniture]
    if not blocks:
        return ""
    by_path: dict[tuple[str, ...], float] = defaultdict(float)
    for r, b in zip(path_ratios(blocks), blocks):
        by_path[b.path] = max(by_path[b.path], r)
    weights = block_weights(blocks)
    sizes = [w * len(b.text) for w, b in zip(weights, blocks)]
    mean = sum(by_path[b.path] * n for b, n in zip(blocks, sizes)) / sum(sizes)
    added = CONTENT_WEIGHT * mean * sum(n for b, n in zip(blocks, sizes) if b.content) / sum(sizes)
    ratios = [w * (by_path[b.path] + added * b.content) for w, b in zip(weights, blocks)]
    least = THRESHOLD * sum(r * len(b.text) for r, b in zip(ratios, blocks)) / sum(len(b.text) for b in blocks)
    passed = [r >= least for r in ratios]
    holders = {_holder(b.path) for ok, b in zip(passed, blocks) if ok}
    titles = [b for b in blocks if b.path and b.path[-1].split(".")[0] == "h1"]
    title = titles[0] if len(titles) == 1 else None
    return " ".join(b.text for ok, w, b in zip(passed, weights, blocks) if ok or w == 1 and (b is title or _holder(b.path) in holders and _holder(b.path) != b.path))


def page_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Per input row: id and `text`, the page's main text, empty if it has none or is null."""
    rows = pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html"))

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py() or "") for h in batch.column(1)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), texts], names=["id", "text"])

    return rows.mapInArrow(extracted, f"id {rows.schema['id'].dataType.simpleString()}, text string")
