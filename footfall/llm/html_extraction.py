"""Main text of web pages, by deducing the template that a host's pages share.

A page is a sequence of tokens: its containers, each known by the path of tags, ids and
classes that leads to it.  Tokens of one host that hold text on the same pages have equal occurrence vectors
and form an equivalence class; the vectors are compared by an order-free hash that Spark
aggregates, so a host of any size is no group of its own.

A class describes pages that were filled in from one template, and its tokens can be compared
on exactly those pages.  Tokens whose text changes from page to page are slots; the others are
fixed.  If the slots hold more text than the fixed tokens, the class is valid and its fixed
tokens are template.  If they hold less, its pages are copies of each other, and all of it is
text.  A slot may hold classes of its own: containers that only some of the pages have there.

The main text is what the template leaves, without the parts that are never content: menus,
headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments,
told by tag, id or class.  ``article`` and ``main`` are always content, whatever is wrapped
around them; within them a part is left out only if its whole name says so.

NULL and empty pages have an empty text; pages without a URL count as one host.  Markup that
is cut off or wrongly nested is read as far as it goes.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.storage import stored

#: Up to this many hosts, their templates are sent to every task.
BROADCAST_HOSTS = 200_000

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>", re.S)
_NAMED = re.compile(r"\b(?:id|class)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Tags whose text is never shown, and tags that never hold main text.
_RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg"}
_RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I) for tag in _RAW}
_ASIDE = {"nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu"}
_CONTENT = {"article", "main"}
_CONTAINERS = _ASIDE | _CONTENT | {"body", "div", "section", "ul", "ol", "table"}
_BLOCKS = _CONTAINERS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dl", "dt", "dd", "tr", "td", "th", "pre",
                         "blockquote", "figure", "figcaption", "hr", "address", "caption", "details", "summary"}
#: Words in an id or class that mark a part as no main text.
_SIDE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "sponsor", "sponsored", "promo", "sidebar", "side",
               "aside", "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "header", "masthead", "footer",
               "comment", "comments", "reply", "replies", "discussion", "cookie", "cookies", "consent", "notice", "notices",
               "alert", "popup", "modal", "newsletter", "subscribe", "share", "social", "related", "widget", "login", "search"}

_COMMENTS = {"comment", "comments", "reply", "replies", "discussion"}
#: Words that add nothing to a part's name, and words that begin the name of a layout, not of a part.
_PLAIN_WORDS = {"area", "articles", "bar", "block", "body", "bottom", "box", "container", "form", "inner", "item",
                "items", "left", "links", "list", "page", "posts", "right", "section", "site", "thread", "top", "user", "wrap", "wrapper"}
_LAYOUT_WORDS = {"has", "no", "with", "without"}


def _is_side(tag: str, names: list[list[str]], in_article: bool) -> bool:
    """Whether a container's tag or one of its names marks it as no main text."""
    if tag in _ASIDE and not (in_article and tag == "header"):  # an article's own header holds its title
        return True
    if tag == "body":
        return False
    if in_article or tag in _CONTENT:
        side = _SIDE_WORDS - {"header"}
        return any(not side.isdisjoint(name) and side | _PLAIN_WORDS >= {*name} for name in names)
    return any(name[0] not in _LAYOUT_WORDS and not _SIDE_WORDS.isdisjoint(name) for name in names)


def blocks(page: str) -> Iterator[tuple[str, bool, str]]:
    """``(path, is content or may be, text)`` of every block of text, in page order."""
    # tag, path, outside the main text, inside an article, among reader comments
    stack: list[tuple[str, str, bool, bool, bool]] = []
    pieces: list[str] = []
    at = 0

    def closed() -> Iterator[tuple[str, bool, str]]:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            yield (stack[-1][1] if stack else ""), not (stack and stack[-1][2]), text

    while token := _TOKEN.search(page, at):
        pieces.append(page[at:token.start()])
        at = token.end()
        end, tag = token[1], (token[2] or "").lower()
        if tag in _RAW:
            if not end and not token[3].endswith("/"):
                # what looks like a tag in there is none, such as '<n' in a script
                close = _RAW_END[tag].search(page, at)
                at = close.end() if close else len(page)
            continue
        if tag == "br":
            pieces.append(" ")
        if tag not in _BLOCKS:
            continue
        yield from closed()
        if tag not in _CONTAINERS:
            continue
        if end:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
            continue
        _, path, outside, in_article, comments = stack[-1] if stack else ("", "", False, False, False)
        named = (m[1] or m[2] or m[3] or "" for m in _NAMED.finditer(token[3]))
        names = [words for value in named for name in value.lower().split() if (words := re.findall(r"[a-z]+", name))]
        side = _is_side(tag, names, in_article)
        comments = comments or side and any(not _COMMENTS.isdisjoint(name) for name in names)
        if tag in _CONTENT and not in_article and not comments:
            outside = False
        words = [word for name in names for word in name]
        stack.append((tag, f"{path}>{'.'.join([tag, *words])}", outside or side, in_article or tag in _CONTENT, comments))
    pieces.append(page[at:])
    yield from closed()


def main_text(page: str, template: set[str]) -> str:
    """The blocks outside the template's fixed parts, one to a line."""
    return "\n".join(text for path, content, text in blocks(page) if content and path not in template)


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page and container: a hash of the page, and the length and a hash of all its text."""
    for batch in batches:
        hosts, paths, counts, texts, sizes = [], [], [], [], []
        for host, page_id, page in zip(*(batch.column(k).to_pylist() for k in range(3))):
            own: dict[str, list[str]] = {}
            for path, content, text in blocks(page):
                if content:
                    own.setdefault(path, []).append(text)
            for path, found in own.items():
                hosts.append(host)
                paths.append(path)
                counts.append(xxhash.xxh3_64_intdigest(str(page_id)) - 2**63)
                texts.append(xxhash.xxh3_64_intdigest("\n".join(found)) - 2**63)
                sizes.append(sum(map(len, found)))
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(paths, pa.string()),
                                          pa.array(counts, pa.int64()), pa.array(texts, pa.int64()), pa.array(sizes, pa.int64())],
                                         ["host", "path", "occurs", "content", "size"])


def _host(url: str):
    return F.regexp_extract(F.coalesce(F.lower(F.col(url)), F.lit("")), r"^[a-z]+://([^/?#]*)", 1)


def deduce_templates(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(host, paths)``: the containers whose text belongs to the host's template."""
    rows = pages.select(_host(url_col).alias("host"), F.xxhash64(id_col, url_col).alias("page"),
                        F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html"))
    tokens = rows.mapInArrow(_tokens, "host string, path string, occurs long, content long, size long").groupBy("host", "path").agg(
        F.bit_xor("occurs").alias("vector"), F.sum("size").alias("size"), (F.min("content") == F.max("content")).alias("fixed"))
    fixed = F.when(F.col("fixed") & ~F.col("path").rlike(r">(article|main)\b"), F.col("path"))
    classes = tokens.groupBy("host", "vector").agg(
        F.sum(F.when(F.col("fixed"), -F.col("size")).otherwise(F.col("size"))).alias("excess"), F.collect_list(fixed).alias("paths"))
    return classes.where("excess > 0").groupBy("host").agg(F.flatten(F.collect_list("paths")).alias("paths")).where(F.size("paths") > 0)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with their main text in ``text_col``."""

    @F.arrow_udf("string")
    def extract(contents: pa.Array, templates: pa.Array) -> pa.Array:
        return pa.array([main_text(page or "", set(paths or ())) for page, paths in zip(contents.to_pylist(), templates.to_pylist())], pa.string())

    templates = stored(deduce_templates(pages, id_col, url_col, html_col), "templates").select(
        F.col("host").alias("_host"), F.col("paths").alias("_template"))
    if templates.count() <= BROADCAST_HOSTS:
        templates = F.broadcast(templates)
    joined = pages.join(templates, _host(url_col) == F.col("_host"), "left")
    return joined.withColumn("_text", extract(F.col(html_col).cast("string"), F.col("_template"))).select(
        *[c for c in pages.columns if c != text_col], F.col("_text").alias(text_col))
