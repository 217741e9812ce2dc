"""Extract the main text of web pages.

Page furniture that its markup names is dropped while a page is parsed.  Then
each page is compared with the page of the nearest URL on the same host: lines
that a longest common subsequence aligns belong to the site, not to the page.
A check follows, as articles may share true text: an ``article`` or ``main``
element that isn't small beside the page's own other lines is the text, whole.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mention_analytics.llm.words import map_columns

BLOCKS = set("address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr html li main ol p pre search section summary table tbody td tfoot th thead tr ul".split())
FURNITURE = set("aside button dialog footer form head iframe menu nav noscript object script select style svg template textarea title".split())
MAIN = {"article", "main"}
# Words of a class or id that name furniture wherever they stand, and those that do only alone or beside words of the third kind.
NAMES = re.compile(
    r"ads?|advert\w*|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|modal|nav\w*|newsletter|popup|promo\w*|sidebar|sponsor\w*|subscribe|toolbar|widgets?",
    re.IGNORECASE,
)
VAGUE = re.compile(r"alert|banner|notice|related|replies|respond|share|sharing|social", re.IGNORECASE)
PLAIN = re.compile(
    r"area|articles?|bar|block|bottom|box|buttons?|container|global|group|header|icons?|inner|left|links?|list|main|media|outer|page|panel|posts?|"
    r"right|section|site|stories|top|tools?|wrap|wrapper|\d+",
    re.IGNORECASE,
)
# A name with one of these words tells how a part is laid out or what it is about, not what it is.
LAYOUT = re.compile(r"has|is|no|with|without|category|tag", re.IGNORECASE)
COMMENTS = re.compile("comment|disqus|replies|respond", re.IGNORECASE)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert"}
WRAPPERS = {"div", "form", "section", "span"}
VOID = set("area base br col embed hr img input link meta source track wbr".split())


# Elements that end without an end tag: the start tags that end them, and the elements within which these do not.
CELLS = set("td th tr tbody tfoot thead".split())
LISTS, TABLES = {"menu", "ol", "ul"}, {"table"}
IMPLIED = {
    "p": (BLOCKS | set("aside details dialog footer form menu nav search summary".split()), set()),
    "li": ({"li"}, LISTS), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": (CELLS, TABLES), "th": (CELLS, TABLES), "tr": (CELLS - {"td", "th"}, TABLES),
    "tbody": (CELLS - {"td", "th", "tr"}, TABLES), "thead": (CELLS - {"td", "th", "tr"}, TABLES), "tfoot": (CELLS - {"td", "th", "tr"}, TABLES),
}


class PageParser(HTMLParser):
    """Lists a page's tags and texts, and matches end tags with the start tags of their name."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Start tags with their attributes, end tags with the place of their start or -1, and texts under the tag "".
        self.events: list[tuple[str, dict | int | str]] = []
        self.open: dict[str, list[int]] = {}
        self.ends: dict[int, int] = {}
        # Characters of visible text before each event.
        self.sizes = [0]

    def add(self, tag: str, about: dict | int | str, size: int = 0) -> None:
        self.events.append((tag, about))
        self.sizes.append(self.sizes[-1] + size)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in VOID:
            self.open.setdefault(tag, []).append(len(self.events))
        self.add(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        start = self.open[tag].pop() if self.open.get(tag) else -1
        self.ends[start] = len(self.events)
        self.add(tag, start)

    def handle_data(self, data: str) -> None:
        self.add("", data, 0 if self.open.get("script") or self.open.get("style") else len(data.strip()))

    def holds_page(self, start: int, stop: int) -> bool:
        """Whether an element that looks like furniture is a form or wrapper around the page's text."""
        name, about = self.events[start]
        if name not in WRAPPERS or COMMENTS.search(f"{about.get('class')} {about.get('id')}"):
            return False
        texts = MAIN | {"p"} if name == "form" else MAIN
        inside = any(tag in texts and isinstance(about, dict) for tag, about in self.events[start + 1 : stop])
        return inside and 2 * (self.sizes[stop] - self.sizes[start]) > self.sizes[-1]

    def after(self, start: int, main_found: bool) -> int:
        """The place of the first event after the element that starts at ``start``."""
        name, end = self.events[start][0], self.ends.get(start)
        if name not in IMPLIED and end is not None:
            # Without an end tag around it, this one may be that of an outer element.
            unsure = self.open[name] and self.open[name][0] < start and not main_found
            return next((i for i in range(start + 1, end) if self.events[i][0] in MAIN and isinstance(self.events[i][1], dict)), end + 1) if unsure else end + 1
        closers, holders = IMPLIED.get(name, (set(), set()))
        main, depth = None, 0
        for i in range(start + 1, len(self.events)):
            tag, about = self.events[i]
            if isinstance(about, dict):
                if not depth and tag in closers:
                    return i
                if tag in MAIN:
                    # A page's text never lies in furniture: its end tag is missing.
                    if name not in IMPLIED:
                        return i
                    main = main or i
                depth += tag in holders
            elif tag:
                if tag == name and not depth:
                    return i + 1
                if 0 <= about < start and (tag in BLOCKS or tag in FURNITURE) and tag != name:
                    return i
                depth -= tag in holders and about > start
        return main or len(self.events)


def names_furniture(name: str) -> bool:
    """Whether a class name or id says that its element isn't part of the text."""
    words = WORD.findall(name)
    if any(map(LAYOUT.fullmatch, words)):
        return False
    known = [bool(NAMES.fullmatch(w)) for w in words]
    return any(known) or any(map(VAGUE.fullmatch, words)) and all(VAGUE.fullmatch(w) or PLAIN.fullmatch(w) for w in words)


def is_furniture(tag: str, about: dict, inside: int) -> bool:
    if tag in FURNITURE or "hidden" in about or tag == "header" and not inside:
        return True
    if tag in ("main", "html", "body"):
        return False
    names = f"{about.get('class') or ''} {about.get('id') or ''}".split()
    return any(map(names_furniture, names)) or about.get("role") in ROLES


def marked_lines(html: str | None) -> tuple[list[str], list[bool]]:
    """A page's lines (one per block) without furniture, and which of them stand in its main elements."""
    parser = PageParser()
    parser.feed(html or "")
    parser.close()
    parts: list[str] = []
    lines: list[str] = []
    main: list[bool] = []
    inside = i = 0

    def end_block() -> None:
        line = " ".join("".join(parts).split())
        parts.clear()
        if line:
            lines.append(line)
            main.append(inside > 0)

    while i < len(parser.events):
        tag, about = parser.events[i]
        i += 1
        if not tag:
            parts.append(about)
            continue
        if tag == "br":
            parts.append(" ")
        if tag in BLOCKS or tag in FURNITURE:
            end_block()
        if isinstance(about, int):
            inside -= tag in MAIN and inside > 0
        elif tag not in VOID:
            stop = parser.after(i - 1, any(main)) if is_furniture(tag, about, inside) else i
            # A form or a wrapper around the whole page is no furniture, whatever its name.
            if stop > i and (any(main) or inside or not parser.holds_page(i - 1, parser.ends.get(i - 1, stop))):
                end_block()
                i = stop
            else:
                inside += tag in MAIN
    end_block()
    return lines, main


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """Places in ``a`` of a longest common subsequence with ``b``."""
    places: dict[str, list[int]] = {}
    for j, line in enumerate(b):
        places.setdefault(line, []).append(j)
    ends: list[int] = []
    chains: list[tuple] = []
    for i, line in enumerate(a):
        for j in reversed(places.get(line, ())):
            k = bisect_left(ends, j)
            chain = (i, chains[k - 1] if k else None)
            ends[k : k + 1], chains[k : k + 1] = [j], [chain]
    out, chain = set(), chains[-1] if chains else None
    while chain:
        out.add(chain[0])
        chain = chain[1]
    return out


def own_lines(page: list[str], near: list[str] | None, main: list[bool] | None = None) -> list[str]:
    """The lines of ``page`` that are its text, not its site's.

    Lines shared with ``near`` are the site's, unless they are over four fifths
    of the page: then one page copies the other.  Lines in main elements stay.
    """
    size = lambda places: sum(len(page[i]) for i in places)
    shared = common_lines(page, near) if near else set()
    if 5 * size(shared) > 4 * size(range(len(page))):
        shared = set()
    own = [i for i in range(len(page)) if i not in shared]
    article = [i for i in range(len(page)) if main and main[i]]
    # An article much shorter than what the page alone has around it is a teaser.
    if article and 2 * size(article) >= size(i for i in own if not main[i]):
        own = article
    return [page[i] for i in own]


def page_lines(html: str | None) -> tuple[list[str], bool]:
    """The text lines of a page that has no other to compare with, and whether it has a main element."""
    lines, main = marked_lines(html)
    return own_lines(lines, None, main), any(main)


def nearer(path: str, before: tuple | None, after: tuple | None) -> list[str] | None:
    """The lines of the neighbour (path, lines) that shares the longer start of the path."""
    shared = lambda other: next((i for i, (a, b) in enumerate(zip(path, other[0], strict=False)) if a != b), min(len(path), len(other[0])))
    near = [x for x in (before, after) if x]
    return max(near, key=shared)[1] if near else None


def extract_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text and n_chars (code points).

    Repeated rows all stay, an empty table gives no rows, and pages of any
    length are parsed whole; a page must fit into a task's memory.

    Character references are decoded, white space inside a block is one space,
    and blocks are joined by a blank line.  A null or empty page has an empty
    text; a page alone on its host is compared with none.
    """
    parse = lambda column: dict(zip(("lines", "main"), map(list, zip(*(marked_lines(x.as_py()) for x in column), strict=True)) if len(column) else ([], []), strict=True))
    parsed = map_columns(pages.select("page_id", "url", "html"), "html", "lines array<string>, main array<boolean>", parse, keep_text=False)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, now = None, None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if now:
                    out.append(finish(before, now, row))
                before, now = now, row
            yield pa.RecordBatch.from_pylist(out, schema=schema)
        if now:
            yield pa.RecordBatch.from_pylist([finish(before, now, None)], schema=schema)

    def finish(before: dict | None, row: dict, after: dict | None) -> dict:
        near = [(x["path"], x["lines"]) if x and x["host"] == row["host"] else None for x in (before, after)]
        return {"page_id": row["page_id"], "url": row["url"], "lines": own_lines(row["lines"], nearer(row["path"], *near), row["main"])}

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("lines", pa.list_(pa.string()))])
    part = lambda pattern: F.coalesce(F.regexp_extract("url", pattern, 1), F.lit(""))
    placed = parsed.select("page_id", "url", "lines", "main", part(r"^\w+://([^/?#]*)").alias("host"), part(r"^\w+://[^/?#]*([^?#]*)").alias("path"))
    sorted_pages = placed.repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id")
    lines = sorted_pages.mapInArrow(compare, "page_id long, url string, lines array<string>")
    text = F.array_join("lines", "\n\n")
    return lines.select("page_id", "url", text.alias("text"), F.length(text).cast("long").alias("n_chars"))
