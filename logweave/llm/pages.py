"""Main text of web pages by wrappers inferred from the pages of each host.

Pages of one host come from few templates.  Their streams of blocks are aligned
one after another into a wrapper, a regular expression without alternatives: a
block that some pages lack becomes optional, one that recurs becomes a repeated
group, and text that differs becomes a slot.  Each page is then read by the
wrapper: it tells which text of the page belongs to the template and which
container usually holds most of the rest.  Text inside an ``article`` or
``main`` element is always kept.
"""

import json
import os
import re
import zlib
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|textarea|iframe|svg|title|select)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>"']|"[^"]*+"|'[^']*+')*+)>
    |<[a-z/!?][^>]*+(?:>|\Z)
    |(?P<text>[^<]++|<)""",
    re.I | re.S | re.X,
)
_CONTAINERS = set("html body main article section div nav aside header footer form ul ol dl table fieldset figure details dialog".split())
_BLOCKS = set("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote address tr td th caption figcaption hr summary legend center option".split())
_ASIDE = set("nav aside footer form dialog fieldset".split())
#: Words in a class, id or role that mark what is not the article.
_MARKS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments cookie cookies footer menu modal nav navbar navigation newsletter"
    " notice notices popup promo promoted related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: The same for what stands inside an article, where readers answer it.
_ANSWERS = set("discussion discussions disqus replies responses".split())
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_ARTICLE = re.compile(r"(?:^|/)(?:article|main)/")
#: Different pages from which on a text that never changes, in a container of its own, counts as part of the template.
_FIXED_PAGES = 5


def blocks(html: str | None) -> list[tuple[str, str, int]]:
    """Slot, text and length of linked text of each block that has text, in page order.

    A slot is the chain of containers around the block and its own tag; ``!``
    marks containers that by their tag or names are not the article.
    """
    found, chain, own, text, linked, in_link = [], [], "", [], 0, False

    def close() -> None:
        nonlocal linked
        joined = " ".join(unescape("".join(text)).split())
        if joined:
            found.append(("/".join([*chain, own]), joined, linked))
        text.clear()
        linked = 0

    for token in _TOKEN.finditer(html or ""):
        if token["text"] is not None:
            text.append(token["text"])
            linked += len(token["text"]) * in_link
            continue
        tag, ends = (token["tag"] or "").lower(), token["end"] == "/"
        if tag in _CONTAINERS:
            close()
            own = ""
            names = [tag, *chain]
            if not ends:
                words = {w for m in _NAMED.findall(token["rest"]) for w in re.split(r"[\s_-]+", "".join(m).lower())}
                in_article = {"article", "main"} & set(names[1:])
                outside = tag in _ASIDE or words & _MARKS or in_article and words & _ANSWERS
                outside = outside or tag == "header" and not in_article
                chain.append(tag + "!" * bool(outside))
            elif any(c.rstrip("!") == tag for c in chain):
                while chain.pop().rstrip("!") != tag:
                    pass
        elif tag in _BLOCKS:
            close()
            own = "" if ends else tag
        elif tag == "a":
            in_link = not ends
        elif tag == "br":
            text.append(" ")
    close()
    return found


def _fold(stream: list[str]) -> list[tuple[str, int]]:
    """The items of :func:`fold`, each with the number of blocks it stands for."""
    widths = [1] * len(stream)
    for size in range(1, 5):
        out, wide, i = [], [], 0
        while i < len(stream):
            unit, end = stream[i : i + size], i + size
            while len(unit) == size and stream[end : end + size] == unit:
                end += size
            if end > i + size:
                out.append(unit[0] if size == 1 and unit[0].endswith("+") else f"({' '.join(unit)})+")
            else:
                out.append(stream[i])
                end = i + 1
            wide.append(sum(widths[i:end]))
            i = end
        stream, widths = out, wide
    return list(zip(stream, widths))


def fold(stream: list[str]) -> list[str]:
    """Turn each stretch that repeats back to back, up to four blocks long, into one group marked ``+``."""
    return [item for item, _ in _fold(stream)]


def _bare(item: str) -> str:
    item = item.rstrip("?")
    return item[1:-2] if item.endswith(")+") else item


def _align(wrapper: list[str], stream: list[str]) -> Iterator[tuple[str, int | None, int | None]]:
    """The items of :func:`align`, each with its place in ``wrapper`` and in ``stream``."""
    for what, a, b, c, d in SequenceMatcher(None, [*map(_bare, wrapper)], [*map(_bare, stream)], autojunk=False).get_opcodes():
        if what == "equal":
            for i, j in zip(range(a, b), range(c, d)):
                old, new = wrapper[i], stream[j]
                repeated, optional = "+" in (old[-2:] + new[-2:]), "?" in (old[-1:] + new[-1:])
                yield (f"({_bare(old)})+" if repeated else _bare(old)) + "?" * optional, i, j
        else:
            yield from ((wrapper[i].rstrip("?") + "?", i, None) for i in range(a, b))
            yield from ((stream[j].rstrip("?") + "?", None, j) for j in range(c, d))


def align(wrapper: list[str], stream: list[str]) -> list[str]:
    """Generalise ``wrapper`` so that it also covers ``stream``; both are folded."""
    return [item for item, _, _ in _align(wrapper, stream)]


def _merge(wrapper: list[dict], other: list[dict]) -> list[dict]:
    """Align two wrappers; a text stays fixed only if it is the same in both."""
    out = []
    for item, i, j in _align([x["item"] for x in wrapper], [x["item"] for x in other]):
        found = [x for x in (None if i is None else wrapper[i], None if j is None else other[j]) if x]
        text = found[0]["text"] if found[0]["text"] == found[-1]["text"] else None
        out.append({"item": item, "text": text} | {k: sum(x[k] for x in found) for k in ("chars", "pages")})
    return out


def _items(found: list[tuple[str, str, int]]) -> Iterator[tuple[str, list[tuple[str, str, int]], int]]:
    """Each folded item of a page with its blocks that may be article text and a checksum of their text."""
    at = 0
    for item, width in _fold([slot for slot, _, _ in found]):
        own = [block for block in found[at : at + width] if "!" not in block[0]]
        at += width
        yield item, own, zlib.crc32("\n".join(text for _, text, _ in own).encode())


def infer_wrappers(pages: DataFrame, html_col: str = "html", host_col: str = "host") -> DataFrame:
    """``host_col`` and ``wrapper`` of every host that has a page with text.

    A wrapper is an array with, for each ``item``, the checksum of its ``text``
    if that never changes, else NULL, its unlinked ``chars`` and the ``pages``
    that have it.  Pages that differ in nothing but what is never article text
    count once.  Pages of one structure are aligned once, so a large host costs
    no more than its different structures; these are aligned in parts first and
    the parts then with each other.
    """

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct({"text": pa.int64(), "chars": pa.int64()}))
        for batch in batches:
            shapes, texts = [], []
            for html in batch.column(1):
                items = list(_items(blocks(html.as_py())))
                shapes.append("\n".join(item for item, _, _ in items))
                texts.append([{"text": text, "chars": sum(max(0, len(t) - linked) for _, t, linked in own)} for _, own, text in items])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shapes, pa.string()), pa.array(texts, kind)], ["host", "shape", "texts"])

    wrapper_type = "array<struct<item:string,text:bigint,chars:bigint,pages:bigint>>"
    arrow_type = pa.list_(pa.struct({"item": pa.string(), "text": pa.int64(), "chars": pa.int64(), "pages": pa.int64()}))

    def merge(table: pa.Table) -> pa.Table:
        wrapper, *others = sorted(table["wrapper"].to_pylist(), key=lambda w: (len(w), [x["item"] for x in w]))
        for other in others:
            wrapper = _merge(wrapper, other)
        return pa.table({"host": table["host"][:1], "wrapper": pa.array([wrapper], arrow_type)})

    outlined = pages.select(F.col(host_col).alias("host"), F.col(html_col).alias("html")).mapInArrow(
        outline, "host string, shape string, texts array<struct<text:bigint,chars:bigint>>"
    )
    items = outlined.distinct().select("host", "shape", F.posexplode("texts").alias("at", "x")).groupBy("host", "shape", "at").agg(
        F.when(F.min("x.text") == F.max("x.text"), F.min("x.text")).alias("text"), F.sum("x.chars").alias("chars"), F.count("*").alias("pages")
    )
    item = F.element_at(F.split("shape", "\n"), F.col("at") + 1).alias("item")
    in_order = F.array_sort(F.collect_list(F.struct("at", item, "text", "chars", "pages")))
    shapes = items.groupBy("host", "shape").agg(in_order.alias("wrapper")).select(
        "host",
        F.transform("wrapper", lambda x: F.struct(*[x[k].alias(k) for k in ("item", "text", "chars", "pages")])).alias("wrapper"),
        F.pmod(F.xxhash64("shape"), F.lit(64)).alias("part"),
    )
    parts = shapes.groupBy("host", "part").applyInArrow(merge, f"host string, wrapper {wrapper_type}")
    wrappers = parts.groupBy("host").applyInArrow(merge, f"host string, wrapper {wrapper_type}")
    return wrappers.withColumnRenamed("host", host_col)


@lru_cache(maxsize=64)
def _parsed(wrapper: str) -> list[dict]:
    return [x | {"bare": _bare(x["item"])} for x in json.loads(wrapper)]


@lru_cache(maxsize=10_000)
def _reading(wrapper: str, shape: tuple[str, ...]) -> tuple[str, list[int | None]]:
    """How the wrapper reads pages of one structure without an article element.

    Returns the container that usually holds the most unlinked text of those the
    pages have, and for each item the checksum of its text in the template.
    """
    places = iter(_parsed(wrapper))
    chars: dict[str, float] = {}
    fixed = []
    for item in shape:
        # A wrapper covers the items of each of its pages in their order.
        place = next(x for x in places if x["bare"] == _bare(item))
        fixed.append(place["text"] if place["pages"] >= _FIXED_PAGES else None)
        own = [slot.split("/")[:-1] for slot in re.split(r"[\s()+]+", item.strip("()+")) if "!" not in slot]
        if own and fixed[-1] is None:
            home = "/".join(os.path.commonprefix(own))
            chars[home] = chars.get(home, 0) + place["chars"] / place["pages"]
    return max(chars, key=lambda home: (chars[home], home), default=""), fixed


def _article(html: str | None, wrapper: str | None) -> str:
    found = blocks(html)
    marked = [text for slot, text, _ in found if "!" not in slot and _ARTICLE.search(slot)]
    if marked or not found:
        return "\n".join(marked)
    items = list(_items(found))
    home, fixed = _reading(wrapper, tuple(item for item, _, _ in items))
    inside = f"{home}/" if home else ""
    return "\n".join(
        text
        for (_, own, sum_), template in zip(items, fixed)
        for slot, text, _ in own
        if slot.startswith(inside) and (sum_ != template or slot.rpartition("/")[0] == home)
    )


def main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", out: str = "text") -> DataFrame:
    """Add the article text of each page, its blocks joined by line feeds.

    Character references are decoded and white space inside a block becomes one
    space.  The article is all text in ``article`` and ``main`` elements; on a
    page without any, it is the text in the container that usually holds the
    most in pages of that structure, less the containers inside it whose text
    the host's template repeats.
    All rows and other columns stay.  NULL and empty pages and pages without an
    article give an empty text; pages without a host share one wrapper.
    """
    host = F.lower(F.regexp_extract(F.coalesce(url_col, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    kept = [c for c in pages.columns if c not in (out, "_host", "_wrapper")]
    hosted = pages.select(*kept, host.alias("_host"))
    wrappers = infer_wrappers(hosted, html_col, "_host").select("_host", F.to_json("wrapper", {"ignoreNullFields": "false"}).alias("_wrapper"))

    def extract(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for html, wrapper in columns:
            yield pa.array([_article(page.as_py(), own.as_py()) for page, own in zip(html, wrapper)], pa.string())

    joined = hosted.join(wrappers, "_host", "left")
    return joined.select(*kept, F.arrow_udf(extract, "string")(html_col, "_wrapper").alias(out))
