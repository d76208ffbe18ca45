"""Main text of web pages, chosen among the blocks of the document tree.

Gradient-boosted trees judge every block element by its tag, attribute tokens, depth, siblings,
and the amount and kind of text below it.  Decoding goes over the whole tree: an
element is kept only with all elements around it, and what is dropped takes all
that it holds along, so no judgement contradicts another.
"""

from __future__ import annotations

import random
import re
from dataclasses import dataclass, field
from functools import cache, lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.llm.gradient_boosting import BoostedTrees, fit_trees

# Elements that stand within a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never shown as text of the page.
HIDDEN = frozenset("script style template noscript title head textarea select option svg iframe object".split())
# What may stand in a head; anything else ends it.
IN_HEAD = frozenset("base link meta title script style template noscript head".split())
# Elements that end by themselves when one of the named elements begins.
ENDED_BY = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"},
            "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}

TAG_GROUPS = ("article main", "nav menu", "header", "footer", "aside", "form button fieldset dialog", "p blockquote pre",
              "h1 h2 h3 h4 h5 h6", "ul ol dl", "li dt dd", "table tbody thead tr td th", "section div body html", "figure figcaption")
_TAG_GROUP = {tag: i for i, group in enumerate(TAG_GROUPS) for tag in group.split()}
# Parts of class, id and role names, by what they tell.
TOKEN_GROUPS = (
    r"article|content|post|entry|story|body|main|text|prose",
    r"nav|menu|breadcrumb|pagination|pager|toc|tabs|skip",
    r"header|masthead|banner|logo|topbar",
    r"footer|copyright|colophon|contentinfo",
    r"sidebar|aside|widget|related|recommend|trending|popular|rail|complementary",
    r"\bads?\b|advert|sponsor|promo|outbrain|taboola|dfp",
    r"cookie|notice|consent|gdpr|popup|modal|overlay|alert|banner|newsletter|subscribe|signup|paywall",
    r"comment|disqus|repl(y|ies)|discussion|respond",
    r"share|social|follow|login|search|form|toolbar|button",
)
_TOKENS = [re.compile(group) for group in TOKEN_GROUPS]
_CONTEXT = len(TAG_GROUPS) + len(TOKEN_GROUPS)


@lru_cache(maxsize=4096)
def element_marks(tag: str, words: str) -> np.ndarray:
    """Which tag group and which token groups an element belongs to."""
    marks = np.zeros(_CONTEXT, dtype=np.float32)
    marks[_TAG_GROUP.get(tag, _TAG_GROUP["div"])] = 1
    marks[len(TAG_GROUPS):] = [bool(words and tokens.search(words)) for tokens in _TOKENS]
    return marks


@dataclass
class Element:
    tag: str
    parent: int
    depth: int
    place: int
    marks: np.ndarray
    label: str | None = None
    children: int = 0
    chars: int = 0
    linked: int = 0
    blocks: int = 0
    stops: int = 0
    pieces: int = 0


@dataclass
class Tree(HTMLParser):
    """The block elements of a page in order, and its text blocks with their elements."""

    elements: list[Element] = field(default_factory=list)
    texts: list[tuple[int, str]] = field(default_factory=list)

    def __post_init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int]] = []
        self.hidden: list[str] = []
        self.links = 0
        self.line: list[str] = []
        self.linked = 0
        self._begin("html", [])

    def _begin(self, tag, attributes):
        above = self.open[-1][1] if self.open else -1
        names = dict(attributes)
        words = " ".join(filter(None, (names.get("class"), names.get("id"), names.get("role")))).lower()
        parent = self.elements[above] if above >= 0 else None
        self.elements.append(Element(tag, above, parent.depth + 1 if parent else 0, parent.children if parent else 0,
                                     element_marks(tag, words), names.get("data-label")))
        if parent:
            parent.children += 1
        self.open.append((tag, len(self.elements) - 1))

    def _end_line(self):
        text = " ".join("".join(self.line).split())
        if text and self.open:
            owner = self.open[-1][1]
            self.texts.append((owner, text))
            element = self.elements[owner]
            element.chars += len(text)
            element.linked += min(self.linked, len(text))
            element.blocks += 1
            element.stops += sum(map(text.count, ".,;:!?"))
        self.line, self.linked = [], 0

    def _close(self, at: int):
        self._end_line()
        del self.open[at:]
        self.links = 0

    def _last(self, tag: str) -> int:
        return next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] == tag), 0)

    def updatepos(self, i, j):
        """Line numbers are not needed."""
        return j

    def handle_starttag(self, tag, attrs):
        if self.hidden == ["head"] and tag not in IN_HEAD:
            self.hidden.clear()
        if tag in HIDDEN:
            if tag == "option" and self.hidden[-1:] == ["option"]:
                self.hidden.pop()
            self.hidden.append(tag)
            return
        if self.hidden and tag != "body":
            return
        self.hidden.clear()
        if tag == "a":
            self.links = 1
        if tag == "br" or tag == "hr":
            self.line.append(" ")
        if tag in INLINE or tag in VOID or tag == "html":
            return
        self._end_line()
        while self.open[-1][0] in ENDED_BY and (ENDED_BY[self.open[-1][0]] is None or tag in ENDED_BY[self.open[-1][0]]):
            self._close(len(self.open) - 1)
        self._begin(tag, attrs)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in HIDDEN:
            if tag in self.hidden:
                while self.hidden.pop() != tag:
                    pass
            return
        # An option outside a select list ends with the element around it.
        if self.hidden == ["option"] and self._last(tag):
            self.hidden.clear()
        if self.hidden:
            return
        if tag == "a":
            self.links = 0
        elif tag not in INLINE and (at := self._last(tag)):
            self._close(at)

    def handle_data(self, data):
        if self.hidden == ["head"] and not data.isspace():
            self.hidden.clear()
        if not self.hidden:
            self.line.append(data)
            self.linked += self.links * len(data)

    def finished(self) -> Tree:
        self.close()
        self._end_line()
        for element in reversed(self.elements[1:]):
            above = self.elements[element.parent]
            element.pieces += 1
            for name in ("chars", "linked", "blocks", "stops", "pieces"):
                setattr(above, name, getattr(above, name) + getattr(element, name))
        return self


def parse(html: str) -> Tree:
    """The tree of a page; broken markup gives the tree that a browser would nearly give."""
    tree = Tree()
    tree.feed(html)
    return tree.finished()


def node_features(tree: Tree) -> np.ndarray:
    """One row per element: own marks, marks of the elements around it, and measures of its subtree."""
    nodes = tree.elements
    own = np.stack([n.marks for n in nodes])
    around = np.zeros_like(own)
    for i, node in enumerate(nodes[1:], start=1):
        around[i] = np.maximum(around[node.parent], own[node.parent])
    page = max(1, nodes[0].chars)
    measures = [(n.depth, n.place, nodes[n.parent].children if n.parent >= 0 else 1, n.children, np.log1p(n.chars),
                 n.chars / page, n.linked / max(1, n.chars), n.chars / max(1, n.blocks), n.stops / max(1, n.chars),
                 n.pieces / max(1, n.chars)) for n in nodes]
    return np.column_stack([own, around, np.array(measures, dtype=np.float32)])


def kept_elements(tree: Tree, log_odds: np.ndarray) -> np.ndarray:
    """The subtree around the root with the highest sum of log-odds."""
    worth = np.asarray(log_odds, dtype=float).copy()
    for i in range(len(worth) - 1, 0, -1):
        worth[tree.elements[i].parent] += max(0.0, worth[i])
    kept = np.ones(len(worth), dtype=bool)
    for i, element in enumerate(tree.elements[1:], start=1):
        kept[i] = kept[element.parent] and worth[i] > 0
    return kept


def _sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 9))) for _ in range(words)).capitalize() + "."


def labelled_page(seed: int) -> str:
    """An invented page whose elements say by ``data-label`` whether they hold main text.

    Layouts follow common practice: the main text in an article, a main element or a
    named or bare division, or directly in the body; around it menus, headers, sidebars, adverts, notices, forms, comments and footers.
    """
    rng = random.Random(seed)
    yes, no = ' data-label="1"', ' data-label="0"'

    def text(low, high):
        return " ".join(_sentence(rng, rng.randint(3, 18)) for _ in range(rng.randint(low, high)))

    def paragraphs(label, low, high):
        return "".join(f"<p{label}>{text(1, 6)}</p>" for _ in range(rng.randint(low, high)))

    def links(label):
        return f"<ul{label}>" + "".join(f'<li{label}><a href="/">{_sentence(rng, rng.randint(1, 5))}</a></li>'
                                        for _ in range(rng.randint(2, 9))) + "</ul>"

    def named(tags, names, inside):
        tag, name = rng.choice(tags), rng.choice(names)
        attribute = f' {rng.choice(["class", "id"])}="{name}"' if name else ""
        return f"<{tag}{attribute}{no}>{inside}</{tag}>"

    def short():
        return rng.choice([text(1, 2), f"<p{no}>{text(1, 3)}</p>", f"<h3{no}>{_sentence(rng, 3)}</h3>{links(no)}", links(no)])

    extras = [
        lambda: named(["nav"], ["", "", "menu"], links(no)), lambda: named(["div"], ["menu", "nav-bar", "breadcrumbs"], links(no)),
        lambda: named(["header"], ["", "", "site-header"], short()), lambda: named(["div"], ["header", "masthead"], short()),
        lambda: named(["aside"], ["", "", "sidebar"], short() + short()), lambda: named(["div", "section"], ["sidebar", "widget", "related-posts"], short()),
        lambda: named(["div", "section"], ["ad", "ads", "advert", "sponsored", "promo"], short()),
        lambda: named(["div", "section"], ["cookie-notice", "notice", "consent", "newsletter", "popup"], short()),
        lambda: named(["form"], ["", "", "search", "contact"], f"<p{no}>{text(1, 2)}</p><label>{_sentence(rng, 2)}</label><input>"),
        lambda: named(["div"], ["share", "social-links"], links(no)),
    ]
    comments = lambda: named(["section", "div", "ol"], ["comments", "comment-list", "discussion", "replies"], "".join(
        f'<div{rng.choice(["", " class=" + chr(34) + "comment" + chr(34)])}{no}>{paragraphs(no, 1, 3)}</div>' for _ in range(rng.randint(1, 6))))
    footer = lambda: named(["footer"], ["", "", "site-footer"], short()) if rng.random() < 0.7 else named(["div"], ["footer", "copyright"], short())
    body = f"<h1{yes}>{_sentence(rng, rng.randint(1, 12))}</h1>" * (rng.random() < 0.8)
    for _ in range(rng.choice([1, 1, 2, 4])):
        body += rng.choice([paragraphs(yes, 1, 9), paragraphs(yes, 1, 3), f"<h2{yes}>{_sentence(rng, 4)}</h2>{paragraphs(yes, 1, 4)}",
                            f"<ul{yes}>" + "".join(f"<li{yes}>{text(1, 2)}</li>" for _ in range(4)) + "</ul>",
                            f"<blockquote{yes}>{text(1, 3)}</blockquote>",
                            f"<table{yes}><tr{yes}><td{yes}>{_sentence(rng, 3)}</td><td{yes}>{_sentence(rng, 2)}</td></tr></table>"])
        if rng.random() < 0.25:
            body += rng.choice(extras)()
    if rng.random() < 0.2:
        body += comments()
    tag, name = rng.choice([("article", ""), ("article", ""), ("article", "post"), ("main", ""), ("main", "content"), ("div", "content"),
                            ("div", "article-body"), ("div", "post-text"), ("section", "entry"), ("div", ""), ("", "")])
    if tag:
        body = f'<{tag}{f" class={chr(34)}{name}{chr(34)}" if name else ""}{yes}>{body}</{tag}>'
    if rng.random() < 0.3:
        body = f"<div{yes}>{body}{rng.choice(extras)() if rng.random() < 0.5 else ''}</div>"
    before = "".join(rng.choice(extras)() for _ in range(rng.randint(0, 4)))
    after = "".join(rng.choice(extras)() for _ in range(rng.randint(0, 2))) + (comments() if rng.random() < 0.4 else "")
    return f"<html><body{yes}>{before}{body}{after}{footer() if rng.random() < 0.8 else ''}</body></html>"


@cache
def trained_trees(pages: int = 300) -> BoostedTrees:
    """Trees fitted on ``pages`` invented pages; the same at every call."""
    rows, labels = [], []
    for seed in range(pages):
        tree = parse(labelled_page(seed))
        known = np.array([element.label is not None for element in tree.elements])
        rows.append(node_features(tree)[known])
        labels.append(np.array([element.label == "1" for element in tree.elements])[known])
    return fit_trees(np.concatenate(rows), np.concatenate(labels).astype(float))


def main_texts(pages: list[str | None], trees: BoostedTrees) -> list[str]:
    """The main text of each page, its blocks joined by single spaces."""
    parsed = [parse(html or "") for html in pages]
    if not parsed:
        return []
    odds = trees.log_odds(np.concatenate([node_features(tree) for tree in parsed]))
    ends = np.cumsum([len(tree.elements) for tree in parsed])
    result = []
    for tree, end in zip(parsed, ends):
        kept = kept_elements(tree, odds[end - len(tree.elements):end])
        result.append(" ".join(text for owner, text in tree.texts if kept[owner]))
    return result


def extract_main_text(pages: DataFrame, html_column: str = "html", into: str = "text") -> DataFrame:
    """Add the main text of each page; null, empty and text-free pages give an empty text."""
    trees = trained_trees()

    @F.pandas_udf("string")
    def extracted(html: pd.Series) -> pd.Series:
        return pd.Series([text for at in range(0, len(html), 256)
                          for text in main_texts(html.iloc[at:at + 256].tolist(), trees)], dtype=object)

    return pages.withColumn(into, extracted(F.col(html_column)))
