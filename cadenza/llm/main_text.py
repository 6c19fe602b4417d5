"""Main-text extraction from web pages by a maximum-scoring subsequence.

A page is read as a sequence of words and tags. Words score by where they stand, tags score
negative, both with weights learned from labelled pages; the contiguous stretch with the
highest sum, found in one linear scan, is the article. Menus, adverts, forms, scripts and reader
comments that lie inside the stretch are left out.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg)\b[^<>]*>.*?(?:</\1\s*>|\Z)"
                    r"|<[!?][^<>]*>|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^<>\"']++|\"[^\"<>]*\"|'[^'<>]*'|\"[^\"]*\"|'[^']*')*+)>|[^<]+|<", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Names of classes, ids and roles that mark page furniture.
FURNITURE = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "contentinfo", "cookie", "cookies", "disqus", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice",
    "popup", "promo", "related", "replies", "share", "sharing", "sidebar", "social", "sponsored", "subscribe"}
# Of these, the names whose elements often hold articles of their own beside the page's.
OTHER_ARTICLES = {"comment", "comments", "disqus", "related", "replies"}
FURNITURE_TAGS = {"nav", "footer", "aside", "form", "button", "select", "head", "header", "dialog", "iframe", "object"}
CONTENT_TAGS = {"article", "main"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
          "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Tags that an opening tag of the same group closes when their end tag is left out.
SELF_CLOSING = {"p", "li", "dt", "dd", "option", "tr", "td", "th"}
DEFAULT_WORD, DEFAULT_TAG, LIMIT = 1.0, -0.5, 6.0
LOWEST_WORD, LOWEST_TAG, DIVIDING = 0.3, -1.0, {"div", "section", "article", "main", "body"}


# What says how a page is laid out, as in "with-sidebar", not what an element is.
LAYOUT = {"with", "without", "has", "no"}


@dataclass
class Open:
    """An open element: where it starts, the block it lies in, and whether it is within furniture or an article."""

    name: str
    start: int
    block: str = "body"
    furniture: bool = False
    article: bool = False


class OpenElements(list):
    """The open elements of a page, outermost first. Work on them stays in proportion to the page however deep they nest."""

    def __init__(self) -> None:
        super().__init__()
        self.count: Counter[str] = Counter()

    def open(self, element: Open) -> None:
        self.append(element)
        self.count[element.name] += 1

    def close_to(self, depth: int) -> None:
        while len(self) > depth:
            self.count[self.pop().name] -= 1

    def end(self, name: str) -> None:
        """Close the innermost open element of that name and all within it."""
        if self.count[name]:
            while self[-1].name != name:
                self.close_to(len(self) - 1)
            self.close_to(len(self) - 1)

    def end_left_out(self, name: str) -> None:
        """Close the element before an opening tag that ends it."""
        if name in SELF_CLOSING and self:
            depth = next((i for i in range(len(self) - 1, max(-1, len(self) - 6), -1) if self[i].name == name), None)
            if depth is not None and all(e.name in INLINE for e in self[depth + 1:]):
                self.close_to(depth)


def around_articles(page: str) -> tuple[set[int], set[int]]:
    """Where the elements start that are or hold an ``article`` or ``main``, and those with the first of each."""
    every, first, seen = set(), set(), set()
    stack = OpenElements()
    for m in _TOKEN.finditer(page):
        name = (m[3] or "").lower()
        if not name:
            continue
        if m[2]:
            stack.end(name)
            continue
        stack.end_left_out(name)
        if name in VOID or (m[4] or "").endswith("/"):
            continue
        furniture = name in FURNITURE_TAGS or bool(stack) and stack[-1].furniture
        stack.open(Open(name, m.start(), furniture=furniture))
        if name in CONTENT_TAGS and not furniture:
            for found in (every, first) if name not in seen else (every,):
                for element in reversed(stack):
                    if element.start in found:  # and so are all around it
                        break
                    found.add(element.start)
            seen.add(name)
    return every, first


def furniture_names(attributes: str) -> tuple[set[str], set[str]]:
    """The names of ``FURNITURE`` among an element's classes, id and role: whole ones, and those that are parts of one."""
    names = " ".join(filter(None, sum(_NAMES.findall(attributes), ()))).lower().split()
    parts = [re.split("[-_]", name) for name in names]
    return FURNITURE.intersection(names), FURNITURE.intersection(p for own in parts if own[0] not in LAYOUT for p in own)


def tokens(page: str) -> Iterator[tuple[str, str, bool]]:
    """(kind, value, inside the article) for each piece of a page.

    Kinds: ``tag`` with the tag's name; ``break`` between blocks; ``text`` with decoded text,
    preceded by a ``where`` piece that names its surroundings whenever these change.
    """
    stack = OpenElements()
    where, articles = "", None
    for m in _TOKEN.finditer(page):
        piece, name = m[0], (m[3] or "").lower()
        if not name:
            if m[1] or len(piece) > 1 and piece[0] == "<":
                continue
            around = stack[-1] if stack else Open("body", 0)
            article = around.article
            link = any(e.name == "a" for e in stack[-4:])
            if (now := f"{'furniture' if around.furniture else around.block}{' link' if link else ''}") != where:
                where = now
                yield "where", where, article
            yield "text", entities.unescape(piece), article
            continue
        article = bool(stack) and stack[-1].article
        if name not in INLINE and name != "br":
            yield "break", "", article
        if name == "br":
            yield "text", " ", article
        if m[2]:
            yield "tag", name, article
            stack.end(name)
            continue
        stack.end_left_out(name)
        around = stack[-1] if stack else Open("body", 0)
        article, furniture = around.article, around.furniture
        marked = name in FURNITURE_TAGS and not (name == "header" and article)
        whole, parts = furniture_names(m[4] or "")
        if parts | whole and not marked and not furniture and name not in {"body", "html"}:
            # A page's article is never furniture, whatever it or an element around it is called. Parts of
            # names count only where a marked article tells it apart from what is beside or within it.
            articles = articles or around_articles(page)
            if whole or articles[0]:
                marked = m.start() not in articles[bool((whole or parts) & OTHER_ARTICLES)]
        if name not in VOID and not (m[4] or "").endswith("/"):
            stack.open(Open(name, m.start(), around.block if name in INLINE else name, furniture or marked,
                            article or name in CONTENT_TAGS and not furniture))
        yield "tag", name, article


def learn_weights(pages: list[str]) -> dict[str, float]:
    """Log odds of each tag and each surrounding of words inside against outside the article.

    The pages label themselves: their authors marked the article by an ``article`` or ``main``
    element. The weights then also find articles that nobody marked. Tags score below zero, words above, so
    that a list or table that no labelled article holds does not end one: only the tags that divide
    a page fall below ``LOWEST_TAG``, and only words in links and furniture below zero.
    """
    inside, outside = Counter(), Counter()
    for page in pages:
        where = "word body"
        for kind, value, article in tokens(page):
            if kind == "where":
                where = f"word {value}"
            elif kind == "text":
                (inside if article else outside)[where] += len(value.split())
            elif kind == "tag":
                (inside if article else outside)[f"tag {value}"] += 1
    n_in, n_out = sum(inside.values()) + 1, sum(outside.values()) + 1
    weights = {}
    for name in inside.keys() | outside.keys():
        odds = float(np.log((inside[name] + 0.5) / n_in) - np.log((outside[name] + 0.5) / n_out))
        if name.startswith("tag"):
            weights[name] = min(-0.01, max(-LIMIT if name[4:] in DIVIDING else LOWEST_TAG, odds))
        elif name.startswith("word furniture"):
            weights[name] = min(-1.0, max(-LIMIT, odds))
        else:
            weights[name] = max(-1.0 if name.endswith(" link") else LOWEST_WORD, min(LIMIT, odds))
    return weights


def extract(page: str, weights: dict[str, float]) -> str:
    """The main text of a page: its blocks joined by newlines, "" without any.

    On a page whose author marked the article, all words outside it score below zero.
    """
    pieces = list(tokens(page))
    marked = any(article for kind, value, article in pieces if kind == "text" and not value.isspace())
    blocks: list[list[str]] = [[]]
    starts_at = total = best = 0.0
    start, span = 0, (0, 0)
    weight, furniture = weights.get("word body", DEFAULT_WORD), False
    for kind, value, article in pieces:
        if kind == "where":
            weight, furniture = weights.get(f"word {value}", DEFAULT_WORD), value.startswith("furniture")
            if furniture:
                weight = min(weight, -1.0)
            continue
        if kind == "break":
            if blocks[-1]:
                blocks.append([])
            continue
        if kind == "text":
            # Nothing within a marked article ends the stretch.
            if article:
                score = 0 if furniture else max(weight, DEFAULT_WORD) * len(value.split())
            else:
                score = (min(weight, -1.0) if marked else weight) * len(value.split())
            if not furniture:
                blocks[-1].append(value)
        else:
            score = 0 if article else weights.get(f"tag {value}", DEFAULT_TAG)
        if total <= 0:
            total, start = 0.0, len(blocks) - 1
        total += score
        if total > best:
            best, span = total, (start, len(blocks))
    lines = (" ".join("".join(b).split()) for b in blocks[span[0]:span[1]])
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame, training_pages: int = 1_000, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of ``html_col`` ("" for null), and its length ``n_chars``.

    Weights come from at most ``training_pages`` pages under 50,000 characters with a marked article,
    chosen by a hash of the page; without any, fixed weights apply. Other columns stay, columns called ``text`` or
    ``n_chars`` are replaced. Pages are read whole and alone: repeated rows give equal results.
    """
    usable = (pages.where(F.col(html_col).rlike("(?i)<(article|main)[ >]") & (F.length(html_col) < 50_000))
              .select(F.xxhash64(html_col).alias("key"), F.col(html_col).alias("page")))
    # Only hashes are sorted; the pages below the last of them are then read where they lie.
    last = usable.select("key").distinct().orderBy("key").limit(training_pages).agg(F.max("key")).first()[0]
    sample = usable.where(F.col("key") <= last).dropDuplicates(["key"]) if last is not None else usable.limit(0)
    weights = learn_weights([row.page for row in sample.select("page").toLocalIterator()])

    @F.pandas_udf("string")
    def main_text(column: pd.Series) -> pd.Series:
        return column.map(lambda page: extract(page, weights) if isinstance(page, str) else "").astype(object)

    return pages.withColumn("text", main_text(html_col)).withColumn("n_chars", F.length("text").cast("long"))


def pages_main_text(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every page of a corpus folder."""
    return extract_main_text(spark.read.parquet(f"{base}/pages.parquet")).select("page_id", "url", "text", "n_chars")
