"""Main text of web pages, found by comparing the pages of a site.

Pages of one host share a layout. Merging their element trees gives the site's
style tree: each node is a container element with its tag, class and id, seen
from the root, and holds the text that stands in no container within it. A node
whose text takes few forms over many pages (a menu, an advert, a notice) has low
entropy and is no content; one whose text differs on nearly every page is. Copies
of a page count once, so they do not make its text look like a notice. Sites with
few pages are judged by the tree merged over all sites as well.

Forms and containers with a name such as "sidebar" in their class or id go as well,
unless nearly all varying text of the site is in them, as in a wrapper named after
the sidebar beside it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Different pages from which a node's entropy counts.
LEAST_PAGES = 5
#: Different pages from which a node's entropy counts in full.
ENOUGH_PAGES = 200
#: Share of the largest possible entropy below which a container is left out.
LEAST_IMPORTANCE = 0.75
#: Part of a site's varying text from which a container is a wrapper, whatever its name.
WRAPPING = 0.9

#: Elements with raw text, which ends only at their closing tag.
RAW = ("script", "style", "title", "textarea")
#: Other elements whose contents are never running text. They may close themselves or lack an end.
HIDDEN = ("template", "noscript", "svg", "iframe", "object")
#: Elements that HTML defines for something other than the main content. An article's own header is part of it.
APART = {"nav", "header", "footer", "aside", "dialog", "menu", "button", "select", "option", "fieldset", "label"}
#: Words in a class or id that hint at the same.
APART_NAMES = set("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie
cookies disqus footer header menu modal nav navbar navigation newsletter notice popup promo promotion related share
sharing sidebar social sponsor sponsored subscribe widget""".split())
#: Elements that HTML defines for the main content; entropy does not remove them.
MAIN = {"article", "main", "body", "html"}
#: Container elements: the nodes of the style tree.
CONTAINERS = APART | MAIN | {"div", "section", "form", "ul", "ol", "dl", "table", "figure", "figcaption", "details", "center"}
#: Elements that begin and end a block of text.
BLOCKS = CONTAINERS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "pre", "hr",
                       "blockquote", "address", "caption", "thead", "tbody", "tfoot", "summary"}

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>" + "|".join(RAW) + r")\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<hidden>" + "|".join(HIDDEN) + r")\b(?:[^>]*[^>/])?>.*?</(?P=hidden)\s*>|<[!?][^>]*>"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][\w:-]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def blocks(html: str | None) -> Iterator[tuple[tuple[str, ...], str]]:
    """Text blocks of a page in order, each with the containers around it."""
    path: list[str] = []
    text: list[str] = []
    at = 0

    def block() -> list[tuple[tuple[str, ...], str]]:
        whole = " ".join(unescape("".join(text)).split())
        text.clear()
        return [(tuple(path), whole)] if whole else []

    html = html or ""
    for token in _TOKEN.finditer(html):
        text.append(html[at : token.start()])
        at = token.end()
        name = (token["name"] or "").lower()
        if name == "br":
            text.append(" ")
        if name not in BLOCKS:
            continue
        yield from block()
        if name in CONTAINERS:
            if not token["end"]:
                names = " ".join(sorted(" ".join("".join(n) for n in _NAMES.findall(token["rest"])).split()))
                path.append(f"{name} {names}".strip())
            else:
                depth = next((i for i in reversed(range(len(path))) if path[i].split(" ")[0] == name), None)
                if depth is not None:
                    del path[depth:]
    text.append(html[at:])
    yield from block()


def has_apart_name(element: str) -> bool:
    """Whether a path's element is a form, or its class or id hints that it is not main content."""
    name, *names = element.split(" ")
    return name == "form" or name not in MAIN and any(
        not APART_NAMES.isdisjoint(re.split(r"[-_]+|(?<=[a-z])(?=[A-Z])", n)) or n.lower() in APART_NAMES for n in names)


@lru_cache(1 << 14)
def node_of(path: tuple[str, ...]) -> int | None:
    """Number of a path's node in the style tree; None within elements that are never main content."""
    article = False
    for element in path:
        name = element.split(" ")[0]
        if name in APART and not (name == "header" and article):
            return None
        article |= name == "article"
    return hash_text("/".join(path))


@lru_cache(1 << 14)
def named_nodes(path: tuple[str, ...]) -> tuple[int, ...]:
    """The path's containers whose names hint that they are not main content."""
    return tuple(hash_text("/".join(path[: d + 1])) for d, element in enumerate(path) if has_apart_name(element))


def host_of(url: Column) -> Column:
    """Lower-case host of a URL; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/@?#]*@)?([^/:?#]+)", 1)), F.lit(""))


def page_nodes(pages: DataFrame) -> DataFrame:
    """One row for each node with text on each different page, from columns host, page and html.

    ``whole`` stands for all text of the page that may be main content, ``content``
    for the node's, which has ``size`` characters. ``named`` lists the containers
    around it with a hinting name, and ``main`` says that HTML defines it as main content.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, page, html in batch.drop_duplicates(["host", "page"])[["host", "page", "html"]].itertuples(index=False):
                texts: dict[tuple[str, ...], list[str]] = {}
                for path, text in blocks(html):
                    if node_of(path) is not None:
                        texts.setdefault(path, []).append(text)
                found = [(node_of(path), hash_text("\n".join(t)), sum(map(len, t)), named_nodes(path),
                          not path or path[-1].split(" ")[0] in MAIN) for path, t in texts.items()]
                whole = hash_text(" ".join(f"{node} {content}" for node, content, *_ in found))
                rows += [(host, page, whole, *node) for node in found]
            yield pd.DataFrame(rows, columns=["host", "page", "whole", "node", "content", "size", "named", "main"])

    return pages.select("host", "page", "html").mapInPandas(
        read, "host string, page long, whole long, node long, content long, size long, named array<long>, main boolean").distinct()


def hash_text(text: str) -> int:
    """A 64-bit hash that is the same in every Python process."""
    from hashlib import blake2b

    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def entropy_sums(count: str) -> list[Column]:
    """Pages of a node and its importance, from the number of pages with each of its texts."""
    pages, same = F.sum(count), F.sum(F.col(count) * F.log(count))
    # Entropy of n_i / N is log N - sum(n_i log n_i) / N; the largest possible one is log N.
    return [pages.alias("pages"), F.when(pages > 1, 1 - same / pages / F.log(pages)).alias("importance")]


def is_low(importance: str, pages: str) -> Column:
    """Whether a node's text varies too little; the fewer pages, the less it has to vary."""
    least = LEAST_IMPORTANCE * F.least(F.lit(1.0), F.log(pages) / F.log(F.lit(float(ENOUGH_PAGES))))
    return F.coalesce((F.col(pages) >= LEAST_PAGES) & (F.col(importance) < least), F.lit(False))


def unimportant(nodes: DataFrame) -> DataFrame:
    """Rows (host, node) of the nodes that are no main content of a site."""
    from quai.sources.tables import cut_lineage

    once = nodes.drop("page").distinct()
    each = once.groupBy("host", "node", "named", "main", "content").agg(F.count(F.lit(1)).alias("n"), F.max("size").alias("size"))
    # A page that many sites copy counts once in the tree over all sites.
    shared = (once.select("whole", "node", "content").distinct()
              .groupBy("node", "content").agg(F.count(F.lit(1)).alias("n_all")))
    everywhere = shared.groupBy("node").agg(*entropy_sums("n_all")).select(
        "node", F.col("pages").alias("all_pages"), F.col("importance").alias("all_importance"))
    # Text that stands on n pages counts one n-th on each, so what is left is the text that varies.
    sites = cut_lineage(each.join(shared, ["node", "content"]).groupBy("host", "node", "named", "main").agg(
        *entropy_sums("n"), F.sum(F.col("size") * F.col("n") / F.col("n_all")).alias("varying")))

    totals = sites.groupBy("host").agg(F.sum("varying").alias("total"))
    named = sites.select("host", "node", "varying", F.explode("named").alias("name"))
    minor = (named.groupBy("host", "name").agg(F.sum("varying").alias("inside")).join(totals, "host")
             .where(F.col("inside") <= WRAPPING * F.col("total")).select("host", "name"))
    hinted = named.join(minor, ["host", "name"]).select("host", "node").distinct().withColumn("hinted", F.lit(True))

    low = ~F.col("main") & (2 * F.col("varying") <= F.col("total")) & (
        is_low("importance", "pages") | (F.col("pages") < ENOUGH_PAGES) & is_low("all_importance", "all_pages"))
    return (sites.join(everywhere, "node").join(totals, "host").join(hinted, ["host", "node"], "left")
            .where(low | F.col("hinted").isNotNull()).select("host", "node"))


def main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of each page's ``html``, judged with the other pages of its ``url``'s host.

    Blocks of text are joined by a line feed, white space within them is one
    space, and character references are decoded. A null or empty page, or one
    without main text, has an empty text. A null url counts as one more site.
    All other columns stay; repeated rows get equal texts; an empty table stays empty.
    """
    from quai.sources.tables import cut_lineage

    pages = pages.withColumn("_host", host_of(F.col("url"))).withColumn("_page", F.xxhash64("html"))
    nodes = cut_lineage(page_nodes(pages.select(F.col("_host").alias("host"), F.col("_page").alias("page"), "html")))
    left_out = (nodes.select("host", "page", "node").join(unimportant(nodes), ["host", "node"])
                .groupBy(F.col("host").alias("_site"), F.col("page").alias("_of")).agg(F.collect_set("node").alias("_nodes")))

    @F.pandas_udf("string")
    def extract(html: pd.Series, low: pd.Series) -> pd.Series:
        return pd.Series([_kept(h, frozenset() if n is None else frozenset(n)) for h, n in zip(html, low)], dtype=object)

    return (pages.join(left_out, (F.col("_host") == F.col("_site")) & (F.col("_page") == F.col("_of")), "left")
            .withColumn("text", extract("html", "_nodes")).drop("_host", "_page", "_site", "_of", "_nodes"))


def _kept(html: str | None, low: frozenset[int]) -> str:
    return "\n".join(text for path, text in blocks(html) if (node := node_of(path)) is not None and node not in low)
