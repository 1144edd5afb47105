"""The main text of web pages."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that hold no article text.
_SKIPPED = {
    "head", "script", "style", "template", "noscript", "nav", "header", "footer", "aside", "menu", "form",
    "button", "select", "textarea", "iframe", "object", "svg", "canvas", "audio", "video", "dialog",
}
# Elements that start and end a block of text.
_BLOCKS = {
    "address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption",
    "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "html", "legend", "li", "main", "ol", "p", "pre", "section", "summary",
    "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
} | _SKIPPED
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Words in a class, id or role that name something other than the article.
_ASIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|complementary|contentinfo|cookies?|consent|footer|gdpr|masthead|"
    r"menu|modal|nav|navbar|navigation|newsletter|notice|notification|pagination|popup|promo\w*|search|share|sharing|"
    r"sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-])",
    re.I,
)
# What these name is never the article, even if it is marked up as one.
_REPLIES = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|related|replies)(?=$|[\s_-])", re.I)
# Where a new element of this kind ends an open one, up to the list or table around it.
_ENDS = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}}
_WHITE = re.compile(r"\s+")


_SHOWN, _ASIDE_ONLY, _NEVER = range(3)
# How surely a block belongs to the article: not marked, marked inside something skipped, marked.
_PLAIN, _WRAPPED, _MARKED = range(3)


class _Page(HTMLParser):
    """Collects blocks of text, each with how surely it is inside the page's article.

    A class such as ``has-sidebar`` can name what an element contains, and a form can span
    the page. So an article inside a skipped element is kept in case the page has no other.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, int]] = []  # name, skipped, article
        self.lines: list[tuple[str, int]] = []
        self.text: list[str] = []

    def _end_block(self) -> None:
        if line := _WHITE.sub(" ", "".join(self.text)).strip():
            self.lines.append((line, self.open[-1][2] if self.open else _PLAIN))
        self.text = []

    def _end_open(self, tag: str) -> None:
        """End the paragraph or list item that a new block ends without saying so."""
        for ended, around in (("p", {"button", "table", "object"}), (tag, _ENDS.get(tag, set()))):
            if ended != "p" and not around:
                continue
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at][0] == ended:
                    del self.open[at:]
                    break
                if self.open[at][0] in around:
                    break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS:
            self._end_block()
            self._end_open(tag)
        elif tag == "br":
            self.text.append(" ")
        if tag in _VOID:
            return
        skipped, article = self.open[-1][1:] if self.open else (_SHOWN, _PLAIN)
        named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        hidden = any(k == "hidden" or (k, v) == ("aria-hidden", "true") for k, v in attrs)
        if tag not in ("html", "body"):
            own = bool(named and _ASIDE.search(named)) or tag in _SKIPPED and not (tag == "header" and article)
            if hidden or _REPLIES.search(named) or tag in _SKIPPED - {"form", "header"} and own:
                skipped = _NEVER
            elif own and skipped == _SHOWN:
                skipped = _ASIDE_ONLY
            if tag in ("article", "main") or "main" in named.split():
                if skipped == _ASIDE_ONLY:
                    skipped, article = _SHOWN, max(article, _WRAPPED)
                elif article == _PLAIN:
                    article = _MARKED
        self.open.append((tag, skipped, article))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self._end_block()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                break

    def handle_data(self, data: str) -> None:
        if not self.open or self.open[-1][1] == _SHOWN:
            self.text.append(data)


def page_lines(html: str | None) -> list[tuple[str, int]]:
    """The blocks of a page outside menus, notices and other furniture, in page order."""
    page = _Page()
    page.feed(html or "")
    page.close()
    page._end_block()
    surest = max((inside for _, inside in page.lines), default=_PLAIN)
    return [line for line in page.lines if line[1] == surest]


def shared_lines(lines: list[str], other: list[str]) -> set[int]:
    """Which of ``lines`` belong to the longest common subsequence with ``other``.

    Equal starts and ends are matched first; between them, only lines that both pages
    have enter the table, one row of bits at a time, so long pages stay cheap.
    """
    start = 0
    while start < min(len(lines), len(other)) and lines[start] == other[start]:
        start += 1
    end = 0
    while end < min(len(lines), len(other)) - start and lines[-1 - end] == other[-1 - end]:
        end += 1
    found = {*range(start), *range(len(lines) - end, len(lines))}
    inner, rest = range(start, len(lines) - end), other[start : len(other) - end]
    common = set(rest)
    mine = [i for i in inner if lines[i] in common]
    ours = {lines[i] for i in mine}
    rest = [line for line in rest if line in ours]
    places: dict[str, int] = {}
    for at, line in enumerate(rest):
        places[line] = places.get(line, 0) | 1 << at
    # Bit-parallel subsequence lengths: a cleared bit is a step up in that row.
    full = (1 << len(rest)) - 1
    rows = [full]
    for i in mine:
        row, hits = rows[-1], rows[-1] & places[lines[i]]
        rows.append(((row + hits) | (row - hits)) & full)
    length = lambda row, upto: upto - (row & ((1 << upto) - 1)).bit_count()
    at = len(rest)
    for step in range(len(mine), 0, -1):
        if length(rows[step], at) > length(rows[step - 1], at):
            found.add(mine[step - 1])
            have = length(rows[step], at)
            while at and length(rows[step], at) == have:
                at -= 1
    return found


def _likeness(one: str, other: str) -> int:
    """How many leading characters two URL paths share."""
    shared = 0
    for a, b in zip(one, other):
        if a != b:
            break
        shared += 1
    return shared


def _difference(page: dict, before: dict | None, after: dict | None) -> str:
    """A page's text without the lines it shares with the nearer of its neighbours.

    Lines inside a marked article stay: pages that carry the same article would otherwise
    delete it from each other. A neighbour whose lines are all the same tells nothing.
    """
    near = [n for n in (before, after) if n and n["host"] == page["host"] and n["lines"] != page["lines"]]
    lines = [line for line, _ in page["lines"]]
    if near and lines:
        other = max(near, key=lambda n: _likeness(n["path"], page["path"]))
        shared = shared_lines(lines, [line for line, _ in other["lines"]])
        lines = [line for i, (line, inside) in enumerate(page["lines"]) if inside or i not in shared]
    return "\n".join(lines)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Main texts of pages sorted by host and path.

    Neighbours with equal lines are compared as one page, with the last page before them
    and the first after them that differ; of all but one only the id and URL are held.
    """
    before = page = None
    same: list[tuple[int, str]] = []

    def finished(after: dict | None) -> pa.RecordBatch:
        text = _difference(page, before, after)
        return _rows([(page_id, url, text) for page_id, url in same])

    for batch in batches:
        for start in range(0, len(batch), 256):
            for row in batch.slice(start, 256).to_pylist():
                new = row | {"lines": page_lines(row.pop("html"))}
                if page and (new["host"], new["lines"]) != (page["host"], page["lines"]):
                    yield finished(new)
                    before, page, same = page, new, []
                page = page or new
                same.append((new["page_id"], new["url"]))
    if page:
        yield finished(None)


def _rows(done: list[tuple]) -> pa.RecordBatch:
    ids, urls, texts = zip(*done) if done else ((), (), ())
    columns = [pa.array(ids, pa.int64()), pa.array(urls, pa.string()), pa.array(texts, pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars``: the main text of every page.

    Pages are sorted by host and URL path, so the nearest page of a site is a neighbour.
    The lines of both are aligned by their longest common subsequence, and shared lines
    go: they belong to the site, not the page. Elements and classes that name menus,
    headers, adverts, forms, comments and the like are left out before that. If a page
    marks its article, only that is taken, and its lines stay even if a neighbour has
    them.

    A block's white space becomes single spaces, and blocks are joined by line ends. Null
    or empty pages have an empty text, pages without a readable host are compared with
    each other, a page alone on its host keeps its lines, and further columns are ignored.
    Where a site spreads over partitions, the pages at a border have one neighbour only.
    """
    place = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    named = pages.select(
        F.col("page_id").cast("long"), "url", "html", F.lower(F.regexp_extract(url, place, 1)).alias("host"), F.regexp_extract(url, place, 2).alias("path")
    )
    order = ["host", "path", "page_id"]
    texts = named.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_extract, "page_id long, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))
