"""Extract the main text of web pages with wrappers inferred per host.

Pages of one host come from the same few templates.  A page is read as lines,
the texts between starts and ends of blocks, and every line belongs to a part:
the kinds of all blocks around it.  Pages are aligned part by part into the
host's wrapper.  Parts that some pages lack are optional, blocks of one kind
under one parent are a repeated group, and a line that is on every page with
its part is the template's.  All other lines are slots, and slots are the text.

For each part, the wrapper has the lines that all its pages share, so it
shrinks as pages are added.  Partial wrappers are built where the pages are
read, equal ones are merged by the shuffle, and the few left meet per host.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.tables import read

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|[^<]+|<", re.DOTALL)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none", re.IGNORECASE)
_WHITE = re.compile(r"[ \t\n\r\f\v]+")

#: Elements whose content is raw text up to their end tag.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe"}
#: Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements inside a line of text; all others start a new block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that never hold the article's text.
OTHER = {"aside", "button", "dialog", "footer", "form", "head", "header", "menu", "nav", "select", "svg", "template", *RAW}
#: Words in class, id or role that mark menus, notices, adverts and comments.
OTHER_NAMES = {"ad", "ads", "advert", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "discussion", "disqus", "footer", "header", "masthead", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "replies", "respond", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
#: A line must be on this many differing pages to be the template's.
PAGES = 3
#: Pages that share more than this share of their text are versions of one article.
MOST_SHARED = 0.9

#: Per part, hashes of up to `PAGES` differing pages that have it and of the lines that all of them share.
Wrapper = dict[str, tuple[set[str], set[str]]]


def _mark(text: str) -> str:
    return blake2b(text.encode("utf-8", "replace"), digest_size=8).hexdigest()


@lru_cache(1 << 14)
def _kind(tag: str, attributes: str) -> tuple[str, bool]:
    """An element's tag with the words that name it, and whether it never holds the article's text."""
    names = {w for m in _NAMES.findall(attributes) for w in re.findall(r"[a-z]+", "".join(m).lower())}
    named_other = tag not in ("html", "body", "article", "main") and not OTHER_NAMES.isdisjoint(names)
    other = tag in OTHER or named_other or "hidden" in names or bool(_HIDDEN.search(attributes))
    return " ".join([tag, *sorted(names)]), other


@lru_cache(1 << 14)
def _part(parent: str, kind: str) -> str:
    return _mark(f"{parent} {kind}")


def lines(html: str) -> list[tuple[str, str]]:
    """(part, text) of the lines in a page's articles, or in the whole page if it has none.

    Menus, adverts and the like are left out.  Missing and stray end tags are
    tolerated.
    """
    # Of every open element: tag, place of the innermost block, its part, whether it is left out, whether in an article.
    path = [("", 0, "", False, False)]
    opened: Counter[str] = Counter()
    found: list[tuple[str, str, bool]] = []
    line: list[str] = []
    any_article = False
    at = 0

    def end_line(part: str, inside: bool) -> None:
        if text := _WHITE.sub(" ", "".join(line)).strip(" "):
            found.append((part, text, inside))
        line.clear()

    while token := _TOKEN.match(html, at):
        at = token.end()
        tag = token[2]
        _, block, part, other, inside = path[-1]
        if tag is None:
            if not other and not token[0].startswith(("<!", "<?")):
                line.append(unescape(token[0]))
            continue
        tag = tag.lower()
        if token[1]:
            if opened[tag]:
                last = ""
                while last != tag:
                    last = path.pop()[0]
                    opened[last] -= 1
                if path[-1][1] != block:
                    end_line(part, inside)
            continue
        kind, is_other = _kind(tag, token[3])
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
        elif tag in VOID:
            if tag not in INLINE and not other:
                line.append(" ")
        else:
            if tag not in INLINE:
                end_line(part, inside)
                if tag in ("p", "li") and path[block][0] == tag:
                    for last, *_ in path[block:]:
                        opened[last] -= 1
                    del path[block:]
                    _, _, part, other, inside = path[-1]
                block, part = len(path), _part(part, kind)
            other = other or is_other
            inside = inside or (tag in ("article", "main") and not other)
            any_article = any_article or inside
            path.append((tag, block, part, other, inside))
            opened[tag] += 1
    end_line(path[-1][2], path[-1][4])
    return [(part, text) for part, text, inside in found if inside or not any_article]


def align(wrapper: Wrapper, other: Wrapper) -> None:
    """Make `wrapper` that of the pages of both."""
    for part, (pages, shared) in other.items():
        if part in wrapper:
            known = wrapper[part]
            wrapper[part] = set(sorted(known[0] | pages)[:PAGES]), known[1] & shared
        else:
            wrapper[part] = pages, shared


def wrapper_of(found: list[tuple[str, str]]) -> Wrapper:
    """The wrapper of one page from its lines."""
    page = _mark("\n".join(text for _, text in found))
    wrapper: Wrapper = {}
    for part, text in found:
        wrapper.setdefault(part, ({page}, set()))[1].add(_mark(text))
    return wrapper


def main_text(html: str, template: dict[str, list[str]]) -> str:
    """The text of a page without the lines of its host's template, which are given as hashes per part."""
    found = lines(html)
    texts = [text for _, text in found]
    if template:
        own = [text for part, text in found if part not in template or _mark(text) not in template[part]]
        if sum(map(len, own)) >= (1 - MOST_SHARED) * sum(map(len, texts)):
            texts = own
    return " ".join(texts)


def _host(url: str) -> F.Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))


def infer_templates(pages: DataFrame) -> DataFrame:
    """(host, template) from columns `host` and `html`: per part the hashes of the template's lines, as JSON."""
    schema = pa.schema([("host", pa.string()), ("wrapper", pa.string())])

    def packed(found: dict[str, dict]) -> pa.RecordBatch:
        rows = [json.dumps(w, sort_keys=True, separators=(",", ":")) for w in found.values()]
        return pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(rows, pa.string())], schema=schema)

    def flush(found: dict[str, Wrapper]) -> pa.RecordBatch:
        return packed({host: {part: [sorted(x) for x in sets] for part, sets in w.items()} for host, w in found.items()})

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Wrapper] = {}
        for batch in batches:
            for host, html in zip(batch[0], batch[1]):
                align(found.setdefault(host.as_py(), {}), wrapper_of(lines(html.as_py() or "")))
                if len(found) >= 5000:
                    yield flush(found)
                    found = {}
        if found:
            yield flush(found)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Wrapper] = {}
        for batch in batches:
            for host, wrapper in zip(batch["host"], batch["wrapper"]):
                sets = {part: (set(pages), set(shared)) for part, (pages, shared) in json.loads(wrapper.as_py()).items()}
                align(found.setdefault(host.as_py(), {}), sets)
        yield packed({host: {part: sorted(shared) for part, (pages, shared) in w.items() if shared and len(pages) == PAGES} for host, w in found.items()})

    kinds = "host string, wrapper string"
    partials = pages.select("host", "html").mapInArrow(partial, kinds).distinct()
    return partials.groupBy("host").applyInArrow(merge, kinds).withColumnRenamed("wrapper", "template")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """`page_id`, `url`, `text` and `n_chars` of every page.

    Pages without a host share one wrapper.  Null pages and pages without text
    give an empty text.  Character references are decoded as browsers do.
    """
    pages = pages.select("page_id", "url", "html", _host("url").alias("host"))
    kinds = {"page_id": pages.schema["page_id"].dataType, "url": pages.schema["url"].dataType}

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load = lru_cache(256)(json.loads)
        for batch in batches:
            texts = [main_text(html.as_py() or "", load(template.as_py())) for html, template in zip(batch["html"], batch["template"])]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    rows = pages.join(infer_templates(pages), "host").select("page_id", "url", "html", "template")
    schema = ", ".join(f"{name} {kind.simpleString()}" for name, kind in kinds.items())
    return rows.mapInArrow(extract, f"{schema}, text string").withColumn("n_chars", F.char_length("text").cast("long"))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extract_main_text(read(spark, tables_dir, "pages"))
