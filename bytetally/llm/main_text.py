"""The main text of web pages by a vote of each host's pages.

Pages of a host share a template. Every page names the innermost container that
holds all its running text, or its article, as a path of tags and classes with digits generalised. The
hosts' most frequent paths win, and each page is extracted again from the
container on its host's path. A single odd page, such as a short article beside
long adverts, is thus read like its neighbours.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from itertools import accumulate
from zlib import crc32

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bytetally.llm.staging import Workspace

CONTAINERS = {"html", "body", "main", "article", "section", "div", "table", "tbody", "tr", "td", "center"}
#: Elements that never hold running text.
ASIDE = {"nav", "header", "footer", "aside", "form", "dialog", "menu", "head"}
#: Words in a class, id or role that mark what surrounds an article.
ASIDE_WORDS = {
    "ad", "ads", "advert", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "header", "masthead", "menu",
    "modal", "nav", "navbar", "navigation", "newsletter", "notice", "overlay", "popup", "promo", "promoted", "related",
    "replies", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
#: Elements that don't separate words.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
CLOSES_P = HEADINGS | {
    "address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "header", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul"}
#: Start tags that also close an open element of these names.
CLOSES = ({"li": {"li"}, "tr": {"tr"}} | dict.fromkeys(("dt", "dd"), {"dt", "dd"}) | dict.fromkeys(("td", "th"), {"td", "th"})
          | dict.fromkeys(("tbody", "thead", "tfoot"), {"tbody", "thead", "tfoot"}))
CELLS = {"table", "caption", "td", "th"}
#: Elements whose inside a tag can't leave: of table parts, of list entries, and of others.
BOUNDS = (dict.fromkeys(("table", "caption", "tbody", "thead", "tfoot", "tr", "td", "th"), {"table"})
          | dict.fromkeys(("li", "dt", "dd"), CELLS | {"ul", "ol", "dl", "menu"}))
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|template|iframe|svg|math|select|button|object|audio|video)\b[^>]*>"
    r".*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?>[^>"']+|"[^"]*"|'[^']*')*+|[^>]*)>"""
    r"|<[!?/][^>]*>", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")
_COMMENTS = re.compile(r"(?:comments?|replies|disqus)(?:[-_](?:area|body|box|item|list|section|thread|wrapper))?")
SHARE = 0.7     # of a page's text that its articles must hold to be chosen instead of the whole


@dataclass
class Container:
    """A block element, its run of text pieces, and its running text in all and in articles.

    ``key`` is a checksum of its path, so that paths are built only where they are compared.
    """

    name: str
    tag: str
    parent: int
    start: int
    key: int
    end: int = -1
    weight: int = 0
    in_articles: int = 0


@dataclass
class Aside:
    """What looks like a menu, advert or other surroundings by its tag or names."""

    start: int
    comments: bool
    end: int = -1
    holds_article: bool = False


@dataclass
class Page:
    """Text pieces in page order, blank in asides, and the containers around them."""

    pieces: list[str] = field(default_factory=list)
    containers: list[Container] = field(default_factory=list)

    def text(self, container: Container) -> str:
        return " ".join("".join(self.pieces[container.start:container.end]).split())

    def path(self, container: Container) -> str:
        names = []
        while container.parent >= 0:
            names.append(container.name)
            container = self.containers[container.parent]
        return "".join("/" + name for name in reversed(names))


def _looks_aside(tag: str, names: list[str], in_article: bool) -> bool:
    """Whether an element surrounds an article, by its tag and its classes, id and role.

    Of a paragraph or heading a whole name must say so, and an article is one only as a
    reader's comment. The header of an article belongs to it.
    """
    if tag in ("html", "body", "main"):
        return False
    if tag == "article":
        return any(map(_COMMENTS.fullmatch, names))
    if tag == "header" and in_article:
        return False
    if tag in ASIDE:
        return True
    words = set(names) if tag == "p" or tag in HEADINGS else {word for name in names for word in _WORD.findall(name)}
    return not ASIDE_WORDS.isdisjoint(words - {"header"} if in_article else words)


def parse_page(html: str) -> Page:
    """Containers and text of a page; unclosed and stray tags do no harm."""
    page = Page(containers=[Container("", "", -1, 0, 0)])
    pieces, containers = page.pieces, page.containers
    sizes, asides = [], []      # of running text per piece, below 0 in articles; all that looks like an aside
    stack = [("", 0, None)]     # open elements with the container around their text, and the aside that they are
    is_open: Counter = Counter()
    links, at = 0, 0

    def put(text: str, running: bool = False) -> None:
        pieces.append(text)
        sizes.append((-len(text) if is_open["article"] else len(text)) if running else 0)

    def add(raw: str) -> None:
        if raw:
            text = unescape(raw) if "&" in raw else raw
            put(text, (not links or stack[-1][0] in HEADINGS) and any(map(str.isalnum, text)))

    def close(place: int) -> None:
        while len(stack) > place:
            tag, number, aside = stack.pop()
            is_open[tag] -= 1
            if aside:
                aside.end = len(pieces)
                is_open[Aside] -= 1
            if number != stack[-1][1]:
                containers[number].end = len(pieces)

    def close_last(names: set[str], tag: str) -> None:
        """Close the innermost open element of ``names`` that a ``tag`` can reach, and all in it."""
        if not any(is_open[name] for name in names):
            return
        bounds = BOUNDS.get(tag, CELLS)
        for place in range(len(stack) - 1, 0, -1):
            name = stack[place][0]
            if name in names:
                return close(place)
            if name in bounds or tag in INLINE and name not in INLINE:
                return None

    for found in _MARKUP.finditer(html):
        add(html[at:found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            put(" ")
        if tag == "a":
            links = 0 if found[2] else 1
        if found[2]:
            close_last({tag}, tag)
            continue
        if tag in CLOSES_P:
            close_last({"p"}, "p")
        if tag in CLOSES:
            close_last(CLOSES[tag], tag)
        if tag in VOID or found[4].endswith("/") and tag not in CONTAINERS:
            continue
        if stack[-1][0] == "head":
            close(len(stack) - 1)
        given = {k.lower(): a or b or c for k, a, b, c in _NAMES.findall(found[4])} if "=" in found[4] else {}
        names = " ".join(given.values()).lower().split()
        aside = None
        if _looks_aside(tag, names, is_open["article"] > 0):
            aside = Aside(len(pieces), any(map(_COMMENTS.fullmatch, names)))
            asides.append(aside)
        elif tag in ("article", "main"):
            for _, _, around in stack if is_open[Aside] else ():
                if around:
                    around.holds_article = True
        number = stack[-1][1]
        if tag in CONTAINERS:
            name = ".".join([tag, *sorted(re.sub(r"\d+", "#", given.get("class", "")).split())])
            containers.append(Container(name, tag, number, len(pieces), crc32(f"/{name}".encode(), containers[number].key)))
            number = len(containers) - 1
        if tag in CONTAINERS or tag not in INLINE or aside or is_open[Aside]:
            stack.append((tag, number, aside))
            is_open[tag] += 1
            is_open[Aside] += aside is not None
    add(html[at:])
    close(1)
    containers[0].end = len(pieces)
    _weigh(page, sizes, asides)
    return page


def _weigh(page: Page, sizes: list[int], asides: list[Aside]) -> None:
    """Blank what is in asides and add up the running text that is left in each container.

    What looks like an aside is none if an article is in it or, on pages without
    articles, most of the running text. Readers' comments always are.
    """
    before = [0, *accumulate(map(abs, sizes))]
    articles = any(c.tag in ("article", "main") for c in page.containers)
    end = 0
    for aside in asides:    # in page order, so what is in a blank one is blank already
        most = not articles and 2 * (before[aside.end] - before[aside.start]) > before[-1]
        if aside.comments or not (aside.holds_article or most):
            for place in range(max(aside.start, end), aside.end):
                page.pieces[place], sizes[place] = "", 0
            end = max(end, aside.end)
    total = [0, *accumulate(map(abs, sizes))]
    in_articles = [0, *accumulate(-min(size, 0) for size in sizes)]
    for container in page.containers:
        container.weight = total[container.end] - total[container.start]
        container.in_articles = in_articles[container.end] - in_articles[container.start]


def best_container(page: Page) -> Container:
    """The innermost container outside which there are only links and marks between them.

    Where articles hold most of the text, it is the article, or what is around all
    of them. Headings count as text even if they are links.
    """
    best = page.containers[0]
    articles = best.in_articles >= SHARE * best.weight
    text = lambda c: c.in_articles if articles else c.weight
    place = 0
    while best.tag != "article" and text(best):
        inner = next((i for i in range(place + 1, len(page.containers))
                      if page.containers[i].parent == place and text(page.containers[i]) == text(best)), None)
        if inner is None:
            break
        place, best = inner, page.containers[inner]
    return best


def extract(html: str | None, path: str | None) -> str:
    """Text of the containers on ``path``, or of the best container if there is none."""
    page = parse_page(html or "")
    key = crc32((path or "").encode())
    chosen = [c for c in page.containers if path is not None and c.key == key and c.weight and page.path(c) == path]
    return " ".join(filter(None, map(page.text, chosen or [best_container(page)])))


def host_of(url: Column) -> Column:
    """The lower-cased host of a URL; empty without one."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[^:]*://([^/?#]*)", 1), F.lit("")))


def main_text(pages: DataFrame) -> DataFrame:
    """``pages(url, html)`` with ``text``, the main text of each page.

    Other columns stay; ``text``, ``host`` and ``path`` are replaced. Null or
    empty html gives an empty text. Pages without a host vote together.
    """
    work = Workspace(pages.sparkSession, "main-text")
    pages = pages.drop("text", "path").withColumn("host", host_of(F.col("url")))

    @F.pandas_udf("string")
    def vote(html: pd.Series) -> pd.Series:
        pages = map(parse_page, html.fillna(""))
        return pd.Series([page.path(best_container(page)) for page in pages], dtype=object)

    @F.pandas_udf("string")
    def read(html: pd.Series, path: pd.Series) -> pd.Series:
        return pd.Series([extract(*both) for both in zip(html, path)], dtype=object)

    votes = (pages.where("html != ''").select("host", vote("html").alias("path"))
             .groupBy("host", "path").agg(F.count("*").alias("pages")))
    winners = work.keep(votes.groupBy("host").agg(F.max(F.struct("pages", "path")).alias("won"))
                        .select("host", "won.path"), "paths")
    return pages.join(winners, "host", "left").withColumn("text", read("html", "path"))
