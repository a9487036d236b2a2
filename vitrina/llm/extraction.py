"""Main text of web pages.

A page is read as a flat list of text blocks, what stands between the tags that
start a new line. Each block is described by its number of words and the share
of them in links, by the same for the blocks before and after it, and by the
kind of container it stands in. A decision tree, trained on the small table
``LABELLED`` of described blocks, tells main text from everything around it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose content is never text of the page.
_UNSEEN = "script|style|noscript|template|svg|math|iframe|object|canvas|textarea|select|title"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<unseen>{_UNSEEN})\b(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>.*?(?:</(?P=unseen)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[/!?a-z][^>]*>", re.S | re.I)

# Elements inside a line; every other element starts a new block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

_AROUND = frozenset("nav footer aside header dialog menu button fieldset head".split())
# Words of class names and ids that tell what stands around an article, and words
# that may stand beside them. "site-footer" is a footer; "has-sidebar" and
# "nav-open" tell something else about what may be the whole page.
_ROLES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "masthead menu nav navbar navigation newsletter notice pager pagination popup promo promotion related replies share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split())
_BESIDE = frozenset(
    "a and area bar block body bottom box buttons col column container content form global group header inner item items left links "
    "list main page panel post posts primary right secondary section signup site slot the thread top unit wrap wrapper".split())
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

ARTICLE, NONE, AROUND, FORM = 1, 0, -1, -2


class Block(NamedTuple):
    text: str
    words: int
    linked: int
    container: int


def _tells_around(name: str) -> bool:
    parts = {part.lower() for part in _PARTS.findall(name)}
    return not parts.isdisjoint(_ROLES) and parts <= _ROLES | _BESIDE


def _container(name: str, attributes: str, outer: int) -> int:
    if name == "main":
        return ARTICLE
    if name in _AROUND and not (name == "header" and outer == ARTICLE):
        return AROUND
    if outer != AROUND and name not in ("html", "body") and attributes and any(
            _tells_around(n) for v in _NAMED.findall(attributes) for n in v.strip("\"'").split()):
        return AROUND
    if name == "form":
        return FORM if outer in (NONE, FORM) else AROUND
    return ARTICLE if outer in (NONE, FORM) and name == "article" else outer


def _forms_told(found: list[Block]) -> list[Block]:
    """Some pages are one large form. A form with most of the text is no form around an article."""
    inside = sum(b.words for b in found if b.container == FORM)
    told = NONE if 2 * inside > sum(b.words for b in found if b.container != AROUND) else AROUND
    return [b._replace(container=told) if b.container == FORM else b for b in found]


def blocks(page: str) -> list[Block]:
    """The text blocks of a page, character references decoded, white space joined."""
    found: list[Block] = []
    parts: list[tuple[str, bool]] = []
    stack: list[tuple[str, int]] = []
    links, at = 0, 0

    def close() -> None:
        text = " ".join(html.unescape("".join(p for p, _ in parts)).split())
        if text:
            linked = sum(len(html.unescape(p).split()) for p, is_link in parts if is_link)
            words = len(text.split())
            found.append(Block(text, words, min(linked, words), stack[-1][1] if stack else NONE))
        parts.clear()

    for tag in _TOKEN.finditer(page):
        if tag.start() > at:
            parts.append((page[at:tag.start()], links > 0))
        at = tag.end()
        if not tag["name"]:
            continue
        name = tag["name"].lower()
        if name == "a":
            links = 0 if tag["end"] else 1
        elif name == "br":
            parts.append((" ", False))
        if name in _INLINE:
            continue
        close()
        links = 0
        if tag["end"]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
        elif name not in _VOID and not tag["attributes"].endswith("/"):
            if name in ("p", "li") and stack and stack[-1][0] == name:  # these end without an end tag
                stack.pop()
            stack.append((name, _container(name, tag["attributes"], stack[-1][1] if stack else NONE)))
    if at < len(page):
        parts.append((page[at:], links > 0))
    close()
    return _forms_told(found)


def described(found: list[Block]) -> np.ndarray:
    """Words and link density of each block and its neighbours, and its container."""
    own = np.array([(b.words, b.linked / b.words) for b in found]).reshape(-1, 2)
    around = np.vstack([[0, 0], own, [0, 0]])
    return np.hstack([own, around[:-2], around[2:], np.array([[b.container] for b in found]).reshape(-1, 1)])


# Blocks as a person would label them. Columns: words, share in links, the same
# for the block before and the block after, container (1 article, 0 none, -1
# around the article), and whether the block is main text.
LABELLED = (
    # menus, link lists and breadcrumbs without telling containers
    (1, 1.0, 0, 0.0, 1, 1.0, 0, False), (2, 1.0, 1, 1.0, 3, 1.0, 0, False), (3, 1.0, 2, 1.0, 1, 1.0, 0, False),
    (12, 0.9, 0, 0.0, 40, 0.0, 0, False), (25, 0.8, 3, 1.0, 12, 0.0, 0, False), (6, 0.7, 60, 0.0, 5, 1.0, 0, False),
    (40, 0.6, 10, 0.5, 10, 0.9, 0, False), (2, 1.0, 80, 0.1, 2, 1.0, 0, False), (9, 0.5, 4, 1.0, 4, 1.0, 0, False),
    # short notices between links, copyright lines, dates
    (6, 0.0, 2, 1.0, 2, 1.0, 0, False), (8, 0.0, 5, 1.0, 0, 0.0, 0, False), (4, 0.0, 0, 0.0, 1, 1.0, 0, False),
    (9, 0.1, 3, 0.8, 4, 0.9, 0, False), (3, 0.0, 1, 1.0, 6, 0.5, 0, False), (7, 0.0, 2, 1.0, 3, 1.0, 0, False),
    # paragraphs and headings without telling containers
    (60, 0.0, 8, 0.0, 45, 0.0, 0, True), (120, 0.05, 60, 0.0, 70, 0.0, 0, True), (35, 0.0, 50, 0.0, 3, 1.0, 0, True),
    (7, 0.0, 50, 0.0, 80, 0.0, 0, True), (9, 0.0, 3, 1.0, 60, 0.0, 0, True), (4, 0.0, 30, 0.0, 45, 0.0, 0, True),
    (80, 0.2, 3, 1.0, 0, 0.0, 0, True), (28, 0.1, 2, 1.0, 33, 0.0, 0, True), (12, 0.0, 40, 0.0, 25, 0.1, 0, True),
    (200, 0.0, 0, 0.0, 0, 0.0, 0, True), (18, 0.0, 22, 0.0, 16, 0.0, 0, True), (50, 0.3, 40, 0.0, 60, 0.0, 0, True),
    # inside an article: short lines count, lists of links do not always
    (1, 0.0, 40, 0.0, 2, 0.0, 1, True), (2, 0.0, 1, 0.0, 0, 0.0, 1, True), (5, 0.0, 9, 0.0, 30, 0.0, 1, True),
    (90, 0.0, 5, 0.0, 70, 0.0, 1, True), (12, 0.0, 8, 0.0, 1, 0.0, 1, True), (3, 0.0, 2, 1.0, 12, 0.0, 1, True),
    (25, 0.4, 30, 0.0, 12, 0.0, 1, True), (6, 0.5, 25, 0.0, 45, 0.0, 1, True), (150, 0.1, 90, 0.0, 9, 0.0, 1, True),
    (4, 1.0, 60, 0.0, 50, 0.0, 1, True), (8, 0.0, 70, 0.0, 11, 0.0, 1, True), (40, 0.0, 12, 0.0, 3, 1.0, 1, True),
    # around the article, whatever its length: adverts, footers, comments, forms
    (10, 0.0, 1, 1.0, 9, 0.0, -1, False), (45, 0.0, 60, 0.0, 38, 0.0, -1, False), (120, 0.0, 40, 0.0, 80, 0.0, -1, False),
    (12, 0.0, 50, 0.0, 0, 0.0, -1, False), (3, 1.0, 2, 1.0, 3, 1.0, -1, False), (1, 1.0, 0, 0.0, 1, 1.0, -1, False),
    (20, 0.2, 9, 0.0, 15, 0.0, -1, False), (70, 0.0, 3, 1.0, 90, 0.0, -1, False), (6, 0.0, 100, 0.0, 50, 0.0, -1, False),
    (80, 0.0, 60, 0.0, 0, 0.0, -1, False), (300, 0.0, 90, 0.0, 0, 0.0, -1, False), (75, 0.1, 3, 1.0, 0, 0.0, -1, False),
    (30, 0.1, 25, 0.0, 200, 0.0, -1, False), (8, 0.0, 12, 0.0, 7, 0.0, -1, False), (55, 0.0, 0, 0.0, 60, 0.0, -1, False),
)


class Split(NamedTuple):
    """Rows with ``column`` at most ``limit`` go to ``below``, the others to ``above``."""

    column: int
    limit: float
    below: Split | bool
    above: Split | bool


def trained_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6) -> Split | bool:
    """A decision tree by the greatest fall in Gini impurity."""
    positive = labels.sum()
    if not depth or positive in (0, len(labels)):
        return bool(2 * positive > len(labels))
    best = None
    for column in range(rows.shape[1]):
        order = np.argsort(rows[:, column], kind="stable")
        values, yes = rows[order, column], np.cumsum(labels[order])[:-1]
        n = np.arange(1, len(labels))
        impurity = yes * (n - yes) / n + (positive - yes) * (len(labels) - n - positive + yes) / (len(labels) - n)
        impurity[values[1:] == values[:-1]] = np.inf
        cut = int(np.argmin(impurity))
        if np.isfinite(impurity[cut]) and (best is None or impurity[cut] < best[0]):
            best = impurity[cut], column, (values[cut] + values[cut + 1]) / 2
    if best is None:
        return bool(2 * positive > len(labels))
    _, column, limit = best
    low = rows[:, column] <= limit
    return Split(column, float(limit), trained_tree(rows[low], labels[low], depth - 1),
                 trained_tree(rows[~low], labels[~low], depth - 1))


def decided(tree: Split | bool, rows: np.ndarray) -> np.ndarray:
    """The tree's verdict on each row."""
    if isinstance(tree, bool):
        return np.full(len(rows), tree)
    low = rows[:, tree.column] <= tree.limit
    out = np.empty(len(rows), bool)
    out[low], out[~low] = decided(tree.below, rows[low]), decided(tree.above, rows[~low])
    return out


@cache
def main_text_tree() -> Split | bool:
    """The tree trained on ``LABELLED``."""
    table = np.array(LABELLED, dtype=float)
    return trained_tree(table[:, :-1], table[:, -1].astype(bool))


def main_text(page: str | None) -> str:
    """The blocks of main text, in page order, one to a line."""
    found = blocks(page or "")
    if not found:
        return ""
    verdicts = decided(main_text_tree(), described(found))
    return "\n".join(b.text for b, main in zip(found, verdicts) if main and b.container != AROUND)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py()) for page in batch.column("html")]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())],
                                         [*batch.schema.names[:-1], "text"])


def extract(pages: DataFrame, html_column: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The main text of every page.

    Returns one row per input row: the columns ``keep`` and ``text``. A null or
    empty page, and one without main text, has an empty text. Broken markup is
    read as far as it goes. Repeated rows and null ids are kept as they are, an
    empty table gives an empty result, other columns are ignored.
    """
    source = pages.select(*keep, F.col(html_column).alias("html"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.drop("html").schema)
    return source.mapInArrow(_extract, f"{kept}, text string")
