"""Extract the main text of web pages as their best-scoring contiguous region.

Menus, headers, footers, sidebars, notices, adverts, forms, comments, scripts and
styles are left out first.  In what remains, every word scores one point and every
tag costs points; one linear scan finds the contiguous region with the highest sum.
Tag costs come from labelled pages, those that mark their article: a tag that is
common outside articles and rare inside them costs most.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import stage
from tidewater.sources.tables import read_table

#: Cost of a tag that labelled pages hardly have, and the lowest and highest cost.
UNKNOWN_COST, LEAST_COST, MOST_COST = 0.2, 0.02, 40.0
#: Tags on fewer than one in so many labelled pages have no cost of their own.
RARE_TAG = 1000

# A quote opens a value only after an equals sign, and nothing is read twice.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|"""
                 r"""<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)(?:>|\Z)""", re.S)
#: Elements whose content is not markup.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "math", "object"}
#: Elements that never hold the article's text.
BOILERPLATE = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "audio", "video", "canvas"}
#: Words in class, id or role that mark an element as no part of the article, if the name has no others than these and layout words.
BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice alert "
    "popup modal overlay newsletter subscribe signup login comment comments commentlist disqus reply replies respond side sidebar menu "
    "nav navbar navigation breadcrumb breadcrumbs share sharing social related recommended footer masthead widget complementary "
    "contentinfo search".split())
LAYOUT_WORDS = set(
    "area articles bar block body bottom box buttons col column container content form group header icons inner item items left links list "
    "main module outer page panel posts right row section site slot stories top unit wrap wrapper zone".split())
#: Names of whole page headers.
PAGE_HEADERS = {"site-header", "page-header"}
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Elements that may carry such a name and still hold the whole page, or text whose name comes from its words.
UNNAMED = {"html", "body", "main", "article", "head", "h1", "h2", "h3", "h4", "h5", "h6", "dt", "th", "td", "tr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q",
          "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}


def names_boilerplate(attributes: str) -> bool:
    """Whether a class, id or role speaks of boilerplate and of nothing else.

    ``ad-slot`` and ``comments`` do; ``related-work`` and ``social-history`` are about something.
    """
    for value in NAMES.findall(attributes):
        for name in value.strip("\"'").lower().split():
            words = set(re.split(r"[-_:0-9]+", name)) - {""}
            if name in PAGE_HEADERS or words & BOILERPLATE_WORDS and words <= BOILERPLATE_WORDS | LAYOUT_WORDS:
                return True
    return False


def elements(page: str) -> list[tuple[int, int, bool, str, str, int]]:
    """Tags of a page: start, end, whether it closes, name, attributes, and where its element ends.

    The element of a tag that nothing closes ends with the tag.  Content that is not markup
    belongs to its tag.  The time grows in proportion to the page.
    """
    found, open_tags, at = [], {}, 0
    while match := TAG.search(page, at):
        start, at = match.span()
        closing, name = match[1] == "/", (match[2] or "").lower()
        stop = at
        if name in RAW and not closing:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = stop = end.end() if end else len(page)
        elif closing and open_tags.get(name):
            i = open_tags[name].pop()
            found[i] = (*found[i][:5], at)
        elif name and not closing and name not in VOID:
            open_tags.setdefault(name, []).append(len(found))
        found.append((start, match.end(), closing, name, match[3] or "", stop))
    return found


def parts(page: str) -> list[tuple[str, str]]:
    """Texts and tags of a page in order, as (tag, text) with one of them empty, without boilerplate.

    An element that is left out takes its tags along, so that it costs the text around it nothing.
    """
    found, at, in_article = [], 0, 0
    for start, end, closing, name, attributes, element_end in elements(page):
        if start < at:  # inside an element that was left out
            continue
        if start > at:
            found.append(("", page[at:start]))
        at = end
        if name in ("article", "main"):
            in_article = max(0, in_article + (-1 if closing else 1))
        left_out = name and not closing and (
            name in RAW or name in BOILERPLATE or name == "header" and not in_article or name not in UNNAMED and names_boilerplate(attributes))
        if left_out and element_end > end:
            at = element_end
            found.append(("", "" if name in INLINE else " "))
        elif name:
            found.append(("/" + name if closing else name, ""))
    if at < len(page):
        found.append(("", page[at:]))
    return found


def main_text(page: str | None, costs: dict[str, float]) -> str:
    """The text of the best-scoring region of a page, with single spaces."""
    sequence = parts(page or "")
    best, span, total, start = 0.0, (0, 0), 0.0, 0
    for i, (tag, text) in enumerate(sequence):
        total += -costs.get(tag, UNKNOWN_COST) if tag else len(text.split())
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, span = total, (start, i + 1)
    text = "".join(text if not tag else "" if tag.lstrip("/") in INLINE else " " for tag, text in sequence[slice(*span)])
    return " ".join(unescape(text).split())


def tag_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count every tag of labelled pages inside and outside their articles; the pages themselves count as ``""``."""
    for batch in batches:
        inside, outside = Counter(), Counter({"": batch.num_rows})
        for page in batch.column(0):
            depth = 0
            for tag, _ in parts(page.as_py()):
                if tag == "article":
                    depth += 1
                if tag:
                    (inside if depth and tag not in ("article", "/article") else outside)[tag] += 1
                if tag == "/article":
                    depth = max(0, depth - 1)
        tags = list(inside | outside)
        yield pa.record_batch({"tag": tags, "inside": pa.array([inside[t] for t in tags], pa.int64()),
                               "outside": pa.array([outside[t] for t in tags], pa.int64())})


def tag_costs(pages: DataFrame) -> dict[str, float]:
    """Learn what each tag costs from all pages that mark their article.

    The tags that come to the driver are on a fair share of the pages, so they are few.
    """
    labelled = pages.select(F.col("html").cast("string").alias("html")).where("html like '%<article%</article>%'")
    counts = stage(labelled.mapInArrow(tag_counts, "tag string, inside long, outside long")
                   .groupBy("tag").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")))
    labels = counts.where("tag = ''").first()
    known = counts.where((F.col("tag") != "") & ((F.col("inside") + F.col("outside")) * RARE_TAG >= (labels["outside"] if labels else 0)))
    return {r["tag"]: min(MOST_COST, max(LEAST_COST, 5 * log((r["outside"] + 1) / (r["inside"] + 1)))) for r in known.collect()}


def extract_text(pages: DataFrame, costs: dict[str, float]) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every page.

    A page that is null or has no words outside boilerplate gives an empty text.
    Repeated pages are each extracted; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), costs) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")) \
        .mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of the whole ``pages`` table."""
    pages = read_table(spark, base_dir, "pages")
    return extract_text(pages, tag_costs(pages))
