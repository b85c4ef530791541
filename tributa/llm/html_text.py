"""Main text of web pages, by equivalence classes of page elements within a host.

Pages of one host come from a few templates. Every element has a token: its path of
tags, classes and ids. Tokens that occur equally often on the same pages have the
same occurrence vector and form an equivalence class; a class that most pages of the
host share belongs to the host's template, and classes nest as their paths do. What
the template leaves open are slots. The slot that holds the article is the template
element with the article's own markup, or else the smallest one with nearly all of the
host's running text. Everything in the slot belongs to the article, also what recurs on
every page, such as subheadings. Where nothing marks the article, text beside the slot
(a headline, a lead) belongs to it too, unless it is a menu or the same on all pages.

A vector is kept as a sum of hashes, one for each page and count, so tokens are
compared by plain grouped sums and a host with a third of all pages is summed in
parts like any other. Pages that lack their host's slot are read by their own markup.

Defined cases: NULL or empty html gives an empty text; a NULL url counts as a host of
its own; broken or unclosed markup is read as browsers do in simple cases; repeated
rows give repeated results.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributa.llm.common import table

#: Elements that end a paragraph where they begin and end.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold article text.
SKIPPED = set("button canvas datalist footer form head iframe input label nav noscript object option script select style svg template textarea title".split())
#: Words in a class or id that mark what is not the article.
FURNITURE = re.compile(
    r"(?:^|[-_ ])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|byline-social|comments?|commentlist|consent|cookies?|disqus|disclaimer|footer|gdpr|login|masthead|menu|"
    r"modal|nav|navbar|navigation|newsletter|notices?|pager|pagination|popup|promo|promoted|recommended|related|replies|reply|respond|search|share|sharing|sidebar|sidebars|signup|"
    r"site-header|skip-link|social|sponsor|sponsored|subscribe|subscription|teaser|toolbar|topbar|widget|widgets|header|alert)(?:$|[-_ \d])"
)
#: Inside an article only a whole name counts, such as "share-buttons" or "related posts": "market-share" names a subject.
INNER_FURNITURE = re.compile(
    r"(?:^| )(?:(?:article|post|story|box|list|section|links|buttons|bar|block|area|form|wrap|wrapper|container|posts|articles|stories|items|icons|\d+)[-_])*"
    r"(?:ads?|adverts?|advertisement|breadcrumbs?|comments?|commentlist|cookies?|disqus|newsletter|pagination|promo|promoted|recommended|related|replies|reply|respond|share|"
    r"sharing|sidebar|signup|social|sponsor|sponsored|subscribe|subscription|widgets?)"
    r"(?:[-_](?:box|list|section|links|buttons|bar|block|area|form|wrap|wrapper|container|posts|articles|stories|items|icons|signup|media|sharing|\d+))*(?: |$)"
)
ARTICLE_NAMES = re.compile(r"(?:^|[-_ ])(?:article|articlebody|content|entry|post|story)(?:$|[-_ ])")

#: Share of a host's running text that an unmarked slot holds at least.
NEARLY_ALL = 0.9
#: Elements that are parts of an article, never all of it.
_LEAF = re.compile(r"/(?:p|h\d|li|td)(?:\.[^/]*)?$")

# A quote opens a value only right after the equals sign.
_TOKEN = re.compile(r"""<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>|<[!?][^>]*>|[^<]+|<""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_RAW = ("script", "style", "textarea", "title", "noscript", "iframe", "template")


class Element:
    __slots__ = ("tag", "path", "skip", "linked", "rank")

    def __init__(self, tag: str, path: str, skip: bool, linked: bool, rank: int) -> None:
        self.tag, self.path, self.skip, self.linked, self.rank = tag, path, skip, linked, rank


def _opened(parent: Element, tag: str, attributes: str) -> Element:
    names = " ".join(x.strip("\"'") for x in _NAMES.findall(attributes)).lower() if attributes else ""
    skip = parent.skip or tag in SKIPPED or bool(attributes and _HIDDEN.search(attributes))
    if tag in ("aside", "header"):
        skip = skip or tag == "aside" or not parent.rank
    elif names and tag not in ("html", "body", "article", "main", "p"):
        skip = skip or bool((INNER_FURNITURE if parent.rank else FURNITURE).search(names))
    elif names and tag in ("article", "p"):
        skip = skip or bool(INNER_FURNITURE.search(names) or re.search(r"(?:^| )teaser(?: |$)", names))
    own = 3 if tag == "article" else 2 if tag == "main" or "main" in names.split() else 1 if ARTICLE_NAMES.search(names) else 0
    path = f"{parent.path}/{tag}" + ("." + re.sub(r"\d+", "0", names).replace(" ", ".").replace("/", "-") if names else "")
    return Element(tag, path, skip, parent.linked or tag == "a", max(parent.rank, own))


def blocks(html: str) -> Iterator[tuple[list[Element], str, int]]:
    """``(open elements, text, characters of links)`` for each block of text that a page may mean as text, in order."""
    root = Element("", "", False, False, 0)
    stack, text, links = [root], [], 0
    at = 0
    while at < len(html):
        match = _TOKEN.match(html, at)
        at = match.end()
        tag = match[2]
        if tag is None:
            if match[0][0] != "<" or match[0] == "<":
                if not stack[-1].skip:
                    text.append(match[0])
                    links += len(match[0]) if stack[-1].linked else 0
            continue
        tag = tag.lower()
        if tag == "br":
            text.append(" ")
            continue
        if tag in BLOCKS and text:
            if (joined := " ".join(unescape("".join(text)).split())):
                yield stack, joined, links
            text, links = [], 0
        if match[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
                if tag not in BLOCKS and stack[depth].tag in BLOCKS:
                    break
        else:
            if tag in BLOCKS and tag not in ("html", "body"):
                # A new block ends an open paragraph, with any formatting left open in it.
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth].tag == "p" or (tag == "li" and stack[depth].tag == "li"):
                        del stack[depth:]
                        break
                    if stack[depth].tag in BLOCKS:
                        break
            if tag in _RAW:
                end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            elif tag not in VOID:
                stack.append(_opened(stack[-1], tag, match[3]))
    if text and (joined := " ".join(unescape("".join(text)).split())):
        yield stack, joined, links


def element_tokens(pages: DataFrame) -> DataFrame:
    """One row for each page and element token: ``host, page, path, rank, occurs, chars, text_key``.

    ``chars`` is running text, without links, in and below the element; ``text_key`` stands for that text.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                html = html.as_py() or ""
                page = crc32(html.encode())
                found: dict[str, list] = {}
                for stack, text, links in blocks(html):
                    key = crc32(text.encode())
                    for element in stack[1:]:
                        if element.tag in BLOCKS:
                            entry = found.setdefault(element.path, [element.rank, 0, 0, 0])
                            entry[1] += 1
                            entry[2] += len(text) - links
                            entry[3] = (entry[3] * 31 + key) & 0x7FFFFFFF
                rows += [(host, page, path, *entry) for path, entry in found.items()]
            columns = list(zip(*rows, strict=True)) or [[]] * 7
            types = (pa.string(), pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            names = ["host", "page", "path", "rank", "occurs", "chars", "text_key"]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    kinds = "host string, page long, path string, rank int, occurs long, chars long, text_key long"
    return pages.select("host", "html").mapInArrow(read, kinds)


def article_slots(members: list) -> tuple[list[str], list[str]]:
    """The paths of the article's slot, and those of template text, from one host's template elements.

    A member has ``path, rank, chars`` and ``same``, which is true if different pages have the same text there.
    """
    chars = {m["path"]: m["chars"] for m in members}
    most = max(chars.values(), default=0)
    wide = [m for m in members if not _LEAF.search(m["path"])]
    fixed = {m["path"] for m in members if m["same"]}
    left = dict(chars)
    still = 0
    for path in fixed:
        above = _ancestors(path)
        if fixed.isdisjoint(above):
            still += chars[path]
            for outer in (path, *above):
                left[outer] = left.get(outer, 0) - chars[path]
    if still * 2 >= most:
        # Mostly the same text: one article on several pages, not a template around different ones.
        fixed, left, still = set(), chars, 0
    marked = [m for m in wide if m["rank"] and m["chars"] * 2 > most]
    if marked:
        return [max(marked, key=lambda m: (m["rank"], -m["path"].count("/"), m["path"]))["path"]], sorted(fixed)
    full = [m["path"] for m in wide if left[m["path"]] >= NEARLY_ALL * (most - still) > 0]
    if not full:
        return [], sorted(fixed)
    slot = max(full, key=lambda path: (path.count("/"), path))
    inside = [path for path in chars if path.rpartition("/")[0] == slot]
    if any(_LEAF.search(path) and left[path] > 0 for path in inside):
        return [slot], sorted(fixed)
    # The article lies in several blocks; menus and template text may lie between them.
    return [path for path in inside if left[path] > 0 or _LEAF.search(path)] or [slot], sorted(fixed)


def _ancestors(path: str) -> list[str]:
    return [path[:at] for at, c in enumerate(path) if c == "/" and at]


def host_templates(pages: DataFrame) -> DataFrame:
    """``host, slots, fixed``: the paths of the host's article slot, and paths of text that belongs to the template."""
    tokens = element_tokens(pages).groupBy("host", "path").agg(
        F.max("rank").alias("rank"),
        F.count("*").alias("pages"),
        F.sum("chars").alias("chars"),
        F.sum(F.xxhash64("page", "occurs").cast("decimal(20,0)")).alias("vector"),
        ((F.min("page") != F.max("page")) & (F.min("text_key") == F.max("text_key"))).alias("same"),
    )
    # A class is valid if most pages of the host have it; then each of its elements is part of the template.
    classes = tokens.groupBy("host", "vector").agg(F.max("pages").alias("pages"), F.collect_list(F.struct("path", "rank", "chars", "same")).alias("members"))
    valid = classes.withColumn("most", F.max("pages").over(Window.partitionBy("host"))).filter(F.col("pages") * 2 > F.col("most"))
    chosen = F.udf(lambda members: article_slots(members), "slots array<string>, fixed array<string>")
    return valid.groupBy("host").agg(F.flatten(F.collect_list("members")).alias("members")).select("host", chosen("members").alias("t")).select("host", "t.*")


def main_text(html: str | None, slots: set[str], fixed: set[str]) -> str:
    """The blocks of the article, joined by an empty line."""
    by_rank: dict[int, list[str]] = {}
    in_slot: list[str] = []
    with_slot: list[str] = []
    marked = False
    for stack, text, links in blocks(html or ""):
        holder = next((e for e in stack if e.path in slots), None)
        if holder:
            in_slot.append(text)
            marked = marked or holder.rank > 0
        elif not stack[-1].rank and any(e.path in fixed for e in stack):
            continue
        if holder or links * 2 <= len(text) or any(e.tag == "h1" for e in stack):
            with_slot.append(text)
        for rank in range(stack[-1].rank + 1):
            by_rank.setdefault(rank, []).append(text)
    if in_slot:
        return "\n\n".join(in_slot if marked else with_slot)
    return "\n\n".join(by_rank.get(max(by_rank, default=0), []))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (``page_id, url, html``)."""
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    rows = pages.join(host_templates(pages), "host", "left").select("page_id", "url", "html", "slots", "fixed")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots, fixed = batch.column(3).to_pylist(), batch.column(4).to_pylist()
            texts = [main_text(h.as_py(), set(s or ()), set(f or ())) for h, s, f in zip(batch.column(2), slots, fixed, strict=True)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kinds = dict(rows.dtypes)
    return rows.mapInArrow(extract, f"page_id {kinds['page_id']}, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
