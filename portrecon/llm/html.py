"""Takes the article out of web pages, by the place where its host's pages keep theirs.

Pages of one host are built alike. Every page votes for the container that looks
most like its article, by a path of tags and classes without numbers, and the path
with most votes is where the text of all the host's pages is read. So a page with
two lines of text and long menus is read as well as a long one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portrecon.llm.common import read, stored

# A comment, a declaration, or a tag with its name and attributes; quotes count behind an equals sign only.
MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+(?:>|\Z)"
    r"""|<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)""", re.S)
NAMES = re.compile(r"""(?:^|[\s"'/])(class|id|role|hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?(?=[\s/"']|$)""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no markup.
PLAIN = frozenset("iframe noembed noframes script style textarea title xmp".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q ruby rp rt s samp small "
                   "span strike strong sub sup time tt u var".split())
CONTAINERS = frozenset("article body center div main section td".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that a new one of the second kind ends.
ENDED_BY = {"a": {"a"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
            "option": {"option"}, "body": {"head"}}
SCOPES = {"a": {"div", "li", "p", "td"}, "li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}}

# What is no part of an article: by tag, by role, and by words in class and id.
ASIDE = frozenset("aside button dialog footer form header head iframe menu nav noscript object script select style svg template "
                  "textarea title".split())
ASIDE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "gdpr header menu modal nav navbar navigation newsletter notice popup promo promotion related respond share sharing sidebar "
    "social sponsor sponsored subscribe subscription toolbar widget".split())
LAYOUT = frozenset("article body html main".split())  # often named for what stands beside them
ARTICLE_WORDS = frozenset("article content entry post story text".split())


class Container(NamedTuple):
    path: str
    above: int  # its container
    first: int  # its blocks
    last: int


class Page(NamedTuple):
    blocks: list[str]
    links: list[int]  # characters of each block inside links
    headings: list[bool]
    containers: list[Container]


def _names(attributes: str) -> tuple[list[str], str | None, bool]:
    """Class and id names, the role, and whether the element is hidden."""
    named: dict[str, str] = {}
    for name, *values in NAMES.findall(attributes):
        named.setdefault(name.lower(), "".join(values))
    return (named.get("class", "").split() + named.get("id", "").split(), named.get("role"), "hidden" in named)


def _is_aside(tag: str, names: list[str], role: str | None, hidden: bool) -> bool:
    if tag in ASIDE or hidden or (role or "").lower() in ASIDE_ROLES:
        return True
    words = {w.lower() for name in names for w in WORD.findall(name)}
    if tag in LAYOUT:
        return tag == "article" and bool(words & {"comment", "comments"})
    return tag not in HEADINGS and not words.isdisjoint(ASIDE_WORDS)


def parse(html: str) -> Page:
    """The text blocks of a page outside menus, notices and the like, and the containers they stand in.

    Tags may be left open or closed in the wrong order, and the page may end anywhere. Text that a missing end tag
    puts inside such a part is lost with it.
    """
    blocks, links, headings, containers = [], [], [], [Container("", 0, 0, 0)]
    text: list[str] = []
    open_: list[tuple[str, int, bool]] = []  # tag, its container or -1, whether the text in it is left out
    counts: Counter[str] = Counter()
    linked, inside, aside, heading = 0, 0, 0, 0

    def end_block() -> None:
        nonlocal linked
        block = " ".join("".join(text).split())
        if block:
            blocks.append(block)
            links.append(min(linked, len(block)))
            headings.append(heading > 0)
        text.clear()
        linked = 0

    def close() -> None:
        nonlocal inside, aside, heading
        tag, container, left_out = open_.pop()
        counts[tag] -= 1
        aside -= left_out
        heading -= tag in HEADINGS
        if container >= 0:
            containers[container] = containers[container]._replace(last=len(blocks))
            inside = containers[container].above

    def close_until(tags: set[str], scope: set[str]) -> None:
        """End the innermost open element of ``tags``, with all in it, unless one of ``scope`` lies between."""
        if not any(counts[t] for t in tags):
            return
        for k in range(len(open_) - 1, -1, -1):
            if open_[k][0] in tags:
                while len(open_) > k:
                    close()
                return
            if open_[k][0] in scope:
                return

    at = 0
    while at < len(html):
        found = MARKUP.search(html, at)
        if not aside:
            piece = unescape(html[at:found.start() if found else len(html)])
            text.append(piece)
            if counts["a"]:
                linked += len(piece.strip())
        if not found:
            break
        at = found.end()
        closing, tag, attributes = found[1], (found[2] or "").lower(), found[3]
        if not tag:
            continue
        if tag not in INLINE:
            end_block()
        if closing:
            close_until({tag}, {"article", "div", "section", "td", "p", "li"} if tag in INLINE else set())
            continue
        if tag in EMPTY:
            continue
        if tag in ENDED_BY:
            close_until(ENDED_BY[tag], SCOPES.get(tag, set()))
        elif tag not in INLINE:
            close_until({"p"}, {"td", "th", "button"})
        names, role, hidden = _names(attributes) if attributes else ([], None, False)
        left_out = _is_aside(tag, names, role, hidden)
        if tag in PLAIN:
            end = re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?", re.I).search(html, at)
            if not left_out and not aside:
                text.append(unescape(html[at:end.start() if end else len(html)]))
                end_block()
            at = end.end() if end else len(html)
            continue
        container = -1
        if tag in CONTAINERS or "-" in tag:
            container = len(containers)
            step = ".".join([tag, *sorted({re.sub(r"\d+", "#", n) for n in names})])
            # Nested very deeply, an element is named without what it stands in, so that paths stay short.
            above = containers[inside].path if len(open_) < 100 else "..."
            containers.append(Container(f"{above}/{step}", inside, len(blocks), len(blocks)))
            inside = container
        open_.append((tag, container, left_out))
        counts[tag] += 1
        aside += left_out
        heading += tag in HEADINGS
    end_block()
    while open_:
        close()
    containers[0] = containers[0]._replace(last=len(blocks))
    return Page(blocks, links, headings, containers)


def _running(values: list[int]) -> list[int]:
    total = [0]
    for v in values:
        total.append(total[-1] + v)
    return total


def best_container(page: Page) -> tuple[int, int]:
    """The container that looks most like the article, and the characters of its text outside links.

    It holds most of the page's text and few links; an element made for articles counts more, the page as a whole
    less, and of those that hold nearly the same the inner one wins. It then grows by a heading that stands right outside.
    """
    plain = _running([len(b) - n for b, n in zip(page.blocks, page.links, strict=True)])
    chars = _running([len(b) for b in page.blocks])
    body = _running([0 if h else len(b) for b, h in zip(page.blocks, page.headings, strict=True)])
    best, most, depth = 0, -1.0, [0] * len(page.containers)
    for i, c in enumerate(page.containers):
        depth[i] = depth[c.above] + 1 if i else 0
        held = chars[c.last] - chars[c.first]
        if not held:
            continue
        step = c.path.rpartition("/")[2]
        tag, words = step.partition(".")[0], {w.lower() for w in WORD.findall(step)}
        kind = 1.6 if tag == "article" else 0.6 if tag in ("", "body") else 1.3 if tag == "main" or words & ARTICLE_WORDS else 1.0
        score = (plain[c.last] - plain[c.first]) ** 2 / held * kind * 1.1 ** min(depth[i], 20)
        if score > most:
            best, most = i, score
    c = page.containers[best]
    while best:
        above = page.containers[c.above]
        grows = chars[above.last] - chars[above.first] > chars[c.last] - chars[c.first]
        if not grows or body[above.last] - body[above.first] > body[c.last] - body[c.first]:
            break
        best, c = c.above, above
    return best, plain[c.last] - plain[c.first]


def article_text(html: str, path: str | None) -> str:
    """The text in the outermost containers at ``path``; where the page has none with text, in its own best container."""
    page = parse(html)
    found, end = [], 0
    for c in page.containers:
        if c.path == path and c.first >= end:
            found += page.blocks[c.first:c.last]
            end = c.last
    if not found:
        c = page.containers[best_container(page)[0]]
        found = page.blocks[c.first:c.last]
    return " ".join(found)


def _votes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        votes = []
        for host, html in zip(batch["host"], batch["html"], strict=True):
            page = parse(html)
            best, size = best_container(page)
            if size:
                votes.append((host, page.containers[best].path, 1 + min(size, 1000)))  # a page without much text says little
        yield pd.DataFrame(votes, columns=["host", "path", "vote"]).groupby(["host", "path"], as_index=False).sum()


def _texts(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for pages, paths in batches:
        yield pd.Series([article_text(h, p) for h, p in zip(pages, paths, strict=True)], dtype=object)


def extract_articles(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of its ``html``; a column of that name gives way.

    Pages without a host in their ``url`` vote together. Null html counts as empty, and a page without text gives an
    empty one. Votes are added up where pages are read, so a host may have any number of pages.
    """
    html = F.coalesce("html", F.lit(""))
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))
    votes = pages.select(host.alias("host"), html.alias("html")).mapInPandas(_votes, "host string, path string, vote long")
    winners = stored(votes.groupBy("host", "path").agg(F.sum("vote").alias("vote")).groupBy("host").agg(
        F.max_by("path", F.struct("vote", "path")).alias("_path")), "html").withColumnRenamed("host", "_host")
    columns = [c for c in pages.columns if c != "text"]
    text = F.pandas_udf(_texts, "string")
    return pages.withColumn("_host", host).join(winners, "_host", "left").select(
        *(pages[c] for c in columns), text(html, F.col("_path")).alias("text"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of the table."""
    return extract_articles(read(spark, folder, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
