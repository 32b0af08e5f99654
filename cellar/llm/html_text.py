"""Main text of web pages from parser events and text-to-tag ratios.

The standard parser streams a page's tags and texts.  They are gathered into
one line for each block of the page, with the number of tags that went into it.
Smoothed over neighbouring lines, the ratio of text to tags is high in an
article and low in lists of links, and the parts of the page that are dense are
kept whole.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q
    rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split())
# Parts of a page that hold something else than its article.
OTHER_TAGS = frozenset("""aside button canvas dialog footer form head iframe menu nav noscript object script
    select style svg template textarea""".split())
# Parts that are never text to read, and what else a head may hold.
HIDDEN = frozenset("canvas head iframe noscript object script select style svg template textarea".split())
HEAD_TAGS = frozenset("base basefont bgsound link meta noscript script style template title".split())
# Parts that may stand alone: articles, and the boxes that pages are built of.
BOXES = frozenset("article body div main section table td".split())
# Words in class, id and role names of such parts.
OTHER_NAMES = frozenset("""ad ads advert advertisement adverts alert author banner breadcrumb breadcrumbs comment
    comments complementary contentinfo consent cookie cookies copyright dialog disqus footer masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo promotion related reply replies search share sharing
    sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
NAME_PARTS = re.compile(r"[a-z]+")
# Parts that may hold articles of their own, or more text than the page's article.
READERS = frozenset("comment comments disqus replies reply".split())
LISTS = READERS | frozenset("aside dialog footer menu nav related sidebar".split())
# Width of the smoothing, in lines.
SIGMA = 2.0


@lru_cache(maxsize=100_000)
def other_names(name: str) -> frozenset[str]:
    """The words in a class, id or role name that tell of another part."""
    return OTHER_NAMES.intersection(NAME_PARTS.findall(name.lower()))


def _speak_of(reasons: frozenset[str], parts: frozenset[str]) -> bool:
    return any(reason in parts or not parts.isdisjoint(other_names(reason)) for reason in reasons)


class _Lines(HTMLParser):
    """Gathers ``(pieces, tags, box)`` for each block of a page.

    A piece is a text with the reasons to leave it out: the tags and names of
    other parts that it stands in.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, frozenset[str], int]] = [("", frozenset(), 0)]  # tag, reasons, box
        self.boxes = [("", 0)]  # tag, box around it
        self.lines: list[tuple[list[tuple[str, frozenset[str]]], int, int]] = []
        self.pieces: list[tuple[str, frozenset[str]]] = []
        self.tags = 0

    def end_line(self) -> None:
        if any(text and not text.isspace() for text, _ in self.pieces):
            self.lines.append((self.pieces, self.tags, self.open[-1][2]))
            self.tags = 0
        self.pieces = []

    def end_head(self) -> None:
        """The end tag of a head may be missing; its first foreign content ends it."""
        if self.open[-1][0] == "head":
            self.end_line()
            self.open.pop()

    def handle_starttag(self, tag, attrs):
        if tag not in HEAD_TAGS:
            self.end_head()
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        elif tag == "br":
            self.pieces.append((" ", self.open[-1][1]))
        if tag in VOID:
            return
        _, reasons, box = self.open[-1]
        if HIDDEN.isdisjoint(reasons) and (tag in ("body", "main") or tag == "article" and not _speak_of(reasons, LISTS)):
            reasons = frozenset()
        if tag in OTHER_TAGS or tag == "header" and not any(t in ("article", "main") for t, _, _ in self.open):
            reasons |= {tag}
        if tag not in ("html", "body", "article", "main"):
            reasons |= {part for name, value in attrs if value and name in ("class", "id", "role")
                        for part in value.split() if other_names(part)}
        if tag in BOXES and self.boxes[box][0] != "article":  # an article is one box with all that is in it
            self.boxes.append((tag, box))
            box = len(self.boxes) - 1
        self.open.append((tag, reasons, box))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                break
            if tag in INLINE and self.open[k][0] not in INLINE:
                break  # a stray end of an inline tag closes no block

    def handle_data(self, data):
        if not data.isspace():
            self.end_head()
        if HIDDEN.isdisjoint(self.open[-1][1]):
            self.pieces.append((data, self.open[-1][1]))


def article_lines(lines: list[tuple[list[tuple[str, frozenset[str]]], int, int]]) -> list[tuple[str, int, int]]:
    """``(text, tags, box)`` of the lines outside of other parts.

    A tag or name around most of the page's text is its frame, such as a form
    around everything or boxes that a site builder calls widgets, and no reason
    to leave anything out.  Another name with the same word still is: a frame called
    ``with-sidebar`` doesn't excuse the ``sidebar`` in it.  Comments may be longer than the article, so they
    neither count as text here nor as a frame.
    """
    held, total = Counter(), 0
    for text, reasons in (piece for pieces, _, _ in lines for piece in pieces):
        if not _speak_of(reasons, READERS):
            size = len("".join(text.split()))
            total += size
            held.update(dict.fromkeys(reasons, size))
    frames = {reason for reason, size in held.items() if 2 * size > total}
    found, passed = [], 0
    for pieces, tags, box in lines:
        text = " ".join("".join(t for t, reasons in pieces if reasons <= frames).split())
        passed += tags
        if text:
            found.append((text, passed, box))
            passed = 0
    return found


def dense_lines(lengths: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Lines whose smoothed ratio of text to tags belongs to the upper cluster.

    The ratios are smoothed by a Gaussian and split where two means settle.
    """
    ratio = np.log1p(lengths / np.maximum(tags, 1))
    reach = int(3 * SIGMA)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SIGMA) ** 2)
    smooth = (np.convolve(ratio, weights)[reach:reach + len(ratio)]
              / np.convolve(np.ones(len(ratio)), weights)[reach:reach + len(ratio)])
    low, high = smooth.min(), smooth.max()
    for _ in range(20):
        upper = smooth >= (low + high) / 2
        if upper.all():
            break
        low, high = smooth[~upper].mean(), smooth[upper].mean()
    return smooth >= (low + high) / 2 if high > 2 * low else np.ones(len(ratio), dtype=bool)


def kept_boxes(boxes: list[tuple[str, int]], size: np.ndarray, dense: np.ndarray) -> np.ndarray:
    """Boxes to keep, by the ``size`` of their own text and how much of it is ``dense``.

    One stays if at least half of it is dense, or if it belongs to a region that
    stays: tables go with the text around them, and so do boxes with less text than
    that.  Directly in the body only tables do, as menus stand there too.
    """
    kept = 2 * dense >= size
    # A main part without text of its own is a region as large as what stays in it.
    below = np.zeros(len(boxes))
    for k in range(len(boxes) - 1, 0, -1):
        below[boxes[k][1]] += below[k] + size[k] * kept[k]
    size = np.where([tag == "main" and not own for (tag, _), own in zip(boxes, size)], below, size)
    regions = [-1] * len(boxes)  # nearest kept box with text of its own, from each box outwards
    for k, (tag, around) in enumerate(boxes):
        region = regions[around]
        if region >= 0 and (tag in ("table", "td") or boxes[region][0] not in ("", "body")
                                   and size[k] <= size[region]):
            kept[k] = True
        regions[k] = (k if kept[k] else -1) if size[k] else region
    return kept


def main_text(html: str) -> str:
    """The article of a page, one line for each block.

    Blocks inside menus, forms, notices, comments and the like are left out by
    tag or name, unless that is the frame of the page.  The rest is judged by box:
    a box stays whole if at least half of its text is in dense lines, so short
    paragraphs and tables stay with their article.
    Character references are decoded and white space within a block is one space.
    """
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    lines = article_lines(parser.lines)
    if not lines:
        return ""
    texts, tags, boxes = zip(*lines)
    lengths = np.array([len(t) for t in texts])
    dense = dense_lines(lengths, np.array(tags))
    count = len(parser.boxes)
    kept = kept_boxes(parser.boxes, np.bincount(boxes, lengths, count), np.bincount(boxes, lengths * dense, count))
    return "\n".join(t for t, b in zip(texts, boxes) if kept[b])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py() or "") for page in batch.column(batch.num_columns - 1)]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
            names=[*batch.schema.names[:-1], "text", "n_chars"])


def extract_pages(pages: DataFrame, html: str = "html") -> DataFrame:
    """Replace the ``html`` column of ``pages`` by ``text`` and ``n_chars``.

    A null, empty or textless page gives an empty text.  All other columns are
    kept, except those named like the results; so are repeated rows.
    """
    kept = [c for c in pages.columns if c not in (html, "text", "n_chars")]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.select(*kept).schema.fields)
    return pages.select(*kept, F.col(html)).mapInArrow(
        _extract, f"{fields + ', ' if fields else ''}text string, n_chars long")
