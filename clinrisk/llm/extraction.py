"""Main text of web pages, by wrappers inferred for every host.

A page is a stream of tags and text. The streams of a host's pages are aligned into one wrapper, a
union-free regular expression (see :mod:`clinrisk.llm.wrappers`): every task merges its own pages, and
Spark merges the tasks' wrappers in three steps, so a host of any size is no burden.

The text of a page is what it has in the wrapper's slots, without menus, adverts and the like.
Fixed text is part of the template, but for headings and whatever stands inside an article.
"""

from __future__ import annotations

import html
import pickle
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clinrisk.llm import wrappers
from clinrisk.llm.rows import column, pack, unpack

#: Elements that start a block of text; others are part of the line they stand in.
BLOCKS = set("""html head body main article section div nav header footer aside form fieldset h1 h2 h3 h4 h5 h6 p ul ol li
dl dt dd table caption thead tbody tfoot tr td th pre blockquote figure figcaption address details summary hr dialog menu
button select iframe object svg canvas audio video center""".split())
#: Elements that end an open one of the same kind.
SINGLE = {"li", "dt", "dd", "tr", "td", "th", "h1", "h2", "h3", "h4", "h5", "h6"}
VOID = {"hr"}
BOILERPLATE = set("head nav footer aside form fieldset dialog menu button select iframe object svg canvas audio video".split())
#: Words in a class, id or role that mark menus, adverts, notices, sidebars and reader comments.
MARKS = set("""ad ads advert adverts advertisement advertising banner promo promotion sponsor sponsored menu nav navbar navigation
breadcrumb breadcrumbs sidebar widget widgets footer header masthead cookie cookies consent gdpr notice notices alert popup modal
newsletter subscribe subscription comment comments respond disqus share sharing social related recommended toolbar pagination
pager login signup search copyright complementary contentinfo""".split())
REGIONS = {"article", "main"}
#: Words that may stand beside a mark in the name of an element inside an article, such as ``ad-box``.
PLAIN = set("area bar block box button buttons container content inner link links list section top bottom wrapper".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6", "th", "dt", "caption"}
DEPTH = 40  # elements on the way to a text that a wrapper tells apart
ENOUGH_PAGES = 5  # different pages of a host that must agree on fixed text
HOSTS_AT_ONCE = 2000
MERGES = (1024, 32, 1)
WRAPPERS_TO_BROADCAST = 32 << 20

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|title|noscript|template|textarea)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>
|<(/?)([a-z][a-z0-9:-]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>""", re.I | re.S | re.X)
NAME = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
HIDDEN = re.compile(r"""\shidden(?=[\s=/]|$)|display\s*:\s*none""", re.I)


class Block(NamedTuple):
    """A block of text: labels and numbers of the elements around it, whether it is boilerplate, and its characters in links."""

    path: tuple[str, ...]
    elements: tuple[int, ...]
    drop: bool
    inside: bool
    text: str
    linked: int

    def place(self) -> tuple[str, int]:
        """The elements around it, written out, and a code of its text."""
        return "/".join(self.path), zlib.crc32(self.text.encode("utf-8", "replace"))


def _is_marked(names: str, inside: bool) -> bool:
    """Whether a class, id or role marks boilerplate. Inside an article the whole name has to say so."""
    for name in names.split():
        words = set(re.split(r"[_-]+", name))
        marks = words & MARKS - ({"header"} if inside else set())
        if marks and (not inside or words <= marks | PLAIN):
            return True
    return False


def text_blocks_of(page: str) -> Iterator[Block]:
    """Blocks of text in page order."""
    stack: list[tuple[str, tuple, tuple, bool, bool]] = [("", (), (), False, False)]
    number = 0
    opened: Counter[str] = Counter()
    line: list[str] = []
    linked, link, end = 0, False, 0

    def block() -> Iterator[Block]:
        text = " ".join(html.unescape("".join(line)).split())
        if text:
            yield Block(*stack[-1][1:], text, min(linked, len(text)))

    for token in TOKEN.finditer(page):
        if token.start() > end:
            line.append(part := page[end:token.start()])
            linked += len(part) if link else 0
        end = token.end()
        closing, tag, attributes = token[2], token[3], token[4]
        if not tag:
            continue
        tag = tag.lower()
        if tag == "a":
            link = not closing
        if tag == "br":
            line.append(" ")
        if tag not in BLOCKS:
            continue
        yield from block()
        line, linked = [], 0
        if closing:
            last = "" if opened[tag] else tag
            while last != tag:
                last = stack.pop()[0]
                opened[last] -= 1
            continue
        if stack[-1][0] == "p" or tag in SINGLE and stack[-1][0] == tag:
            opened[stack.pop()[0]] -= 1
        if tag in VOID:
            continue
        names = " ".join(filter(None, (x for m in NAME.findall(attributes) for x in m))).lower()
        _, path, elements, drop, inside = stack[-1]
        drop = drop or tag in BOILERPLATE or bool(HIDDEN.search(attributes)) or tag == "header" and not inside
        drop = drop or tag not in REGIONS | {"html", "body"} and _is_marked(names, inside)
        region = tag in REGIONS and not inside
        if len(path) < DEPTH:
            number += 1
            path, elements = (*path, ".".join([tag, *sorted(set(re.sub(r"\d+", "0", names).split()))])), (*elements, number)
        stack.append((tag, path, elements, drop, inside or region))
        opened[tag] += 1
    line.append(page[end:])
    yield from block()


def _host(url: str | None) -> str:
    return re.split(r"[/?#]", (url or "").partition("://")[2], maxsplit=1)[0].lower()


def _merged(old: tuple | None, new: tuple) -> tuple:
    """One wrapper for two: pages, codes of some different pages (enough to trust fixed text), and parts."""
    if old is None:
        return new
    return old[0] + new[0], frozenset(sorted(old[1] | new[1])[:ENOUGH_PAGES]), wrappers.align(old[2], new[2])


def _rows(found: dict[str, tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"host": pa.array(list(found), pa.string()), "wrapper": pa.array([pickle.dumps(w) for w in found.values()], pa.binary())})


def _page_wrappers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align the pages of a task, host by host."""
    found: dict[str, tuple] = {}
    for batch in batches:
        for url, page in zip(batch.column("url").to_pylist(), batch.column("html"), strict=True):
            text = page.as_py() or ""
            blocks = [b for b in text_blocks_of(text) if not b.drop]
            # text inside of articles is never part of the template, so its codes are not carried along
            parts = wrappers.of_page((b.path, b.elements, None if b.inside else b.place()[1], len(b.text), b.linked) for b in blocks)
            own = 1, frozenset([zlib.crc32("\n".join(b.text for b in blocks).encode("utf-8", "replace"))]), parts
            host = _host(url)
            found[host] = _merged(found.get(host), own)
        if len(found) >= HOSTS_AT_ONCE:
            yield _rows(found)
            found = {}
    yield _rows(found)


def _merge_wrappers(rows: pa.Table) -> pa.Table:
    whole = None
    for own in rows.column("wrapper"):
        whole = _merged(whole, pickle.loads(own.as_py()))
    return pa.table({"host": rows.column("host")[:1], "wrapper": pa.array([pickle.dumps(whole)], pa.binary())})


def _template(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What a host's wrapper says outside of articles: fixed texts, and lists of links (with code -1)."""
    for batch in batches:
        rows = []
        for host, own in zip(batch.column("host").to_pylist(), batch.column("wrapper"), strict=True):
            pages, different, parts = pickle.loads(own.as_py())
            fixed = set()
            for path, repeated, part in wrappers.texts(parts):
                labels = [x.partition(".")[0] for x in path]
                if REGIONS.isdisjoint(labels):
                    if repeated and 2 * part.linked > part.chars:
                        fixed.add(("/".join(path), -1))
                    elif len(different) >= ENOUGH_PAGES and HEADINGS.isdisjoint(labels):
                        fixed |= {("/".join(path), code) for code in part.texts}
            rows.append({"host": host, "pages": pages, "wrapper": wrappers.write(parts), "fixed": [f"{code} {path}" for path, code in sorted(fixed)]})
        schema = pa.schema([("host", pa.string()), ("pages", pa.int64()), ("wrapper", pa.string()), ("fixed", pa.list_(pa.string()))])
        yield pa.RecordBatch.from_pylist(rows, schema)


def infer_wrappers(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """``host``, number of ``pages``, ``wrapper`` as an expression, and what is ``fixed`` outside of articles."""
    found = pages.select(column(url).alias("url"), column(page).alias("html")).mapInArrow(_page_wrappers, "host string, wrapper binary")
    found = found.withColumn("task", F.spark_partition_id())
    for parts in MERGES:
        # the wrappers of one host from some tasks at a time
        share = F.pmod("task", F.lit(parts)) if parts > 1 else F.lit(0)
        found = found.withColumn("task", share).groupBy("host", "task").applyInArrow(_merge_share, "host string, wrapper binary, task int")
    return found.select("host", "wrapper").mapInArrow(_template, "host string, pages long, wrapper string, fixed array<string>")


def _merge_share(rows: pa.Table) -> pa.Table:
    return _merge_wrappers(rows).append_column("task", rows.column("task")[:1].cast(pa.int32()))


def main_text(page: str, fixed: set[str]) -> str:
    """The text in the slots of a page; within its article or main part, if it has one with text."""
    found = []
    for b in text_blocks_of(page):
        if not b.drop:
            path, code = b.place()
            if b.inside or f"{code} {path}" not in fixed and f"-1 {path}" not in fixed:
                found.append(b)
    return " ".join([b.text for b in found if b.inside] or [b.text for b in found])


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(p.as_py() or "", set(f or ())) for p, f in
                 zip(batch.column("html"), batch.column("fixed").to_pylist(), strict=True)]
        kept = {n: batch.column(n) for n in batch.schema.names if n not in ("html", "fixed")}
        yield pa.RecordBatch.from_pydict(kept | {"text": pa.array(texts, pa.string())})


def extract_text(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """``pages`` with the main ``text`` of each in place of its HTML.

    White space inside a block counts as one space, and blocks are joined by one. Text outside of
    articles that all of a host's pages have in the same place, five different ones at least, is part
    of the template. A null or empty page has an empty text; pages without a host share one wrapper.
    Unclosed and stray tags are allowed for. A column ``text`` of ``pages`` is replaced.
    """
    fixed = infer_wrappers(pages, url, page).select("host", "fixed").where("size(fixed) > 0").checkpoint()
    size = fixed.agg(F.sum(F.length("host") + F.length(F.array_join("fixed", " ")) + 64)).first()[0] or 0
    small = F.broadcast(fixed) if size <= WRAPPERS_TO_BROADCAST else fixed
    host = F.lower(F.regexp_extract(F.coalesce(F.regexp_extract("url", r"(?s)^.*?://(.*)$", 1), F.lit("")), r"^[^/?#]*", 0))
    rows = pack(pages, without=page, url=url, html=page).withColumn("host", host).join(small, "host", "left")
    rows = rows.select("kept", "html", "fixed")
    out = rows.mapInArrow(_extract, StructType([rows.schema["kept"], StructField("text", StringType())]))
    return unpack(out, {"text": F.col("text")})
