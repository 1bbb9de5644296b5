"""Main text of web pages, by a site style tree.

The pages of a host are merged into one tree of element paths.  A path whose text varies
from page to page is content; one that repeats the same text over nearly all pages is template,
inside an article (a request to share it, say) as well as outside.  Its importance is the
entropy of its texts over the pages, on a scale where a text of its own on every page has
entropy one.  Branches of low importance are removed.  Pages with the same longest paragraph
are copies and count once.  One page more, with a text of its own, is added to every path;
so a few equal pages are no evidence of a template.

Some branches need no statistics: elements and labels that never hold the article (menus,
footers, forms, adverts, reader comments, ...) go.  That also serves hosts with too few pages
to compare.  Labels of an article describe it and remove nothing, nor does a label around the
only article of a page, as in ``layout has-sidebar``; and a header inside an article is its headline.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Comments, elements whose content is not markup, and tags.
MARKUP = re.compile(r"<!--.*?(?:-->|$)|<(script|style|template|noscript|iframe|svg|textarea|title)\b[^>]*>.*?(?:</\1\s*>|$)"
                    r"|<[!?][^>]*>|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^\"'>])*)>", re.I | re.S)
LABELS = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var wbr".split())
NEVER_CONTENT = set("nav header footer aside form button select dialog menu head".split())
CONTENT = {"article", "main"}
#: Words in a class, id or role that mark a branch as something other than the article.
NOISE = set("ad ads advert adverts advertisement advertising sponsor sponsored banner promo menu nav navbar navigation breadcrumb "
            "breadcrumbs sidebar header footer masthead cookie cookies consent notice notices popup modal newsletter subscribe signup "
            "comment comments disqus replies share sharing social related recommended widget copyright pagination pager search login "
            "contentinfo complementary".split())
#: Importance that a branch needs.
LEAST_IMPORTANCE = 0.2
#: Tasks that share the pages of one host.
HOST_PARTS = 64


def page_blocks(page: str, wrapped: bool = False) -> list[tuple[str, bool, str]]:
    """Blocks of text in page order as (element path, inside the article, text).

    Branches that never hold content are left out.  White space within a block is one space.
    ``wrapped`` ignores the labels of elements around an article; it is set where no article is found without.
    """
    stack: list[tuple[str, str, bool, bool]] = []  # tag, path, noise, inside the article
    blocks: list[tuple[str, bool, str]] = []
    parts: list[str] = []
    at, hidden = 0, False

    def flush() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            path = next((path for tag, path, *_ in reversed(stack) if tag not in INLINE), "")
            blocks.append((path, bool(stack) and stack[-1][3], text))

    def close(tag: str) -> None:
        for k in range(len(stack) - 1, -1, -1):
            if stack[k][0] == tag:
                del stack[k:]
                return

    for found in MARKUP.finditer(page):
        if not (stack and stack[-1][2]):
            parts.append(page[at : found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            flush()
        elif tag == "br":
            parts.append(" ")
        if found[2]:
            close(tag)
            continue
        if tag not in INLINE and stack and tag not in VOID:
            for k in range(len(stack) - 1, -1, -1):  # a block ends an open paragraph, an item the item before
                if stack[k][0] == "p" or stack[k][0] == tag and tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
                    del stack[k:]
                    break
                if stack[k][0] not in INLINE:
                    break
        if tag in VOID or found[4].endswith("/"):
            continue
        _, path, noise, inside = stack[-1] if stack else ("", "", False, False)
        labels = {w for x in LABELS.findall(found[4]) for w in re.findall("[a-z]+", x.lower())} if found[4] else set()
        named = "." + "-".join(sorted(labels)) if labels else ""
        if noise and tag in CONTENT:
            hidden = True
            noise = not wrapped or any(outer in NEVER_CONTENT for outer, *_ in stack)
        headline = {"header"} if inside else set()
        noise = noise or tag in NEVER_CONTENT - headline or tag not in ("html", "body", *CONTENT) and not (NOISE - headline).isdisjoint(labels)
        stack.append((tag, path if tag in INLINE else f"{path}/{tag}{named}", noise, inside or tag in CONTENT))
    if not (stack and stack[-1][2]):
        parts.append(page[at:])
    flush()
    if hidden and not wrapped and not any(inside for _, inside, _ in blocks):
        return page_blocks(page, wrapped=True)
    return blocks


def _blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    kind = pa.list_(pa.struct([("path", pa.string()), ("article", pa.bool_()), ("text", pa.string())]))
    for column in batches:
        for start in range(0, len(column), 256):
            yield pa.array([[{"path": p, "article": a, "text": t} for p, a, t in page_blocks(x or "")]
                            for x in column.slice(start, 256).to_pylist()], kind)


def template_paths(blocks: DataFrame) -> DataFrame:
    """The style tree's verdict: for each host the paths of low importance, as (host, paths).

    ``blocks`` has host and an array ``blocks`` of (path, article, text).  Copies count as one page.
    """
    longest = F.array_max(F.transform(F.filter("blocks", lambda b: b["article"]), lambda b: F.struct(F.length(b["text"]), F.xxhash64(b["text"]).alias("hash"))))
    branches = F.transform(F.array_distinct(F.col("blocks.path")), lambda path: F.struct(
        path.alias("path"), F.xxhash64(F.filter("blocks", lambda b: b["path"] == path)["text"]).alias("text")))
    texts = (blocks.select("host", F.coalesce(longest["hash"], F.xxhash64("blocks")).alias("page"),
                           F.explode(branches).alias("b"))
             .groupBy("host", "b.path", "page").agg(F.min("b.text").alias("text"))
             .groupBy("host", "path", "text").agg(F.count("*").alias("n")))
    share = (F.sum(F.col("n") * F.log("n")) / (F.sum("n") + 1)).alias("repeated")
    importance = (texts.groupBy("host", "path").agg(share, (F.sum("n") + 1).alias("pages"))
                  .where(1 - F.col("repeated") / F.log("pages") < LEAST_IMPORTANCE))
    return importance.groupBy("host").agg(F.collect_set("path").alias("paths"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` for every row of ``pages``.

    Blocks are joined by newlines.  NULL and empty pages, and pages without an article,
    have an empty text.  Pages without a URL count as one host.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1)), F.lit(""))
    parsed = pages.select("page_id", "url", host.alias("host"),
                          F.arrow_udf(_blocks, "array<struct<path:string,article:boolean,text:string>>")("html").alias("blocks"))
    template = template_paths(parsed.select("host", "blocks")).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
    judged = (parsed.withColumn("part", F.pmod(F.xxhash64("page_id"), F.lit(HOST_PARTS)).cast("int"))
              .join(template, ["host", "part"], "left"))
    kept = F.filter("blocks", lambda b: F.col("paths").isNull() | ~F.array_contains("paths", b["path"]))
    text = F.array_join(F.transform(kept, lambda b: b["text"]), "\n")
    return judged.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
