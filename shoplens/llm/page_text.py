"""Main text of web pages: block structure, then differencing of neighbouring pages.

The text of a page is read as lines, one for each block element.  Elements that by
their kind or name hold menus, notices, forms and the like are left out.  Each page is
then compared with the pages next to it by path on its host: their lines are aligned by
a longest common subsequence.  A line that at least two of them share belongs to the
template of the site and is deleted, unless it stands in an explicit article, where a
sentence that other articles repeat is still the author's.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.rows import cut_lineage, map_rows
from shoplens.llm.url_filter import url_parts
from shoplens.operators.ordering import with_position
from shoplens.session import new_work_dir

#: Elements whose content is never main text.
LEFT_OUT = set("nav header footer aside form script style noscript template iframe button select textarea svg head title menu dialog".split())
#: The same, told by a word of an element's class, id or role.
LEFT_OUT_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer header menu "
    "nav navbar navigation newsletter notice popup promo related search share sidebar social sponsor sponsored subscribe widget".split()
)
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
MAIN = {"article", "main"}
SPACE = re.compile(r"\s+")
#: A class of this kind speaks of what an element has beside it, not of what it is.
BESIDE = re.compile(r"(?:has|with|without|no)[-_]")
#: Elements that end when the next of their group begins, unless a list or table in between is still open.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
HOLDERS = {"ul", "ol", "dl", "table"}
#: A page is compared with so many pages before it and after it.
REACH = 2
#: Every so many rows of an alignment are kept, and those between are worked out again.
KEPT_ROWS = 256


class LineReader(HTMLParser):
    """Collects ``lines``, each with a mark whether it stands in an article."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool]] = []
        self.hidden = self.main = 0
        self.parts: list[str] = []
        self.lines: list[tuple[str, bool]] = []

    def end_line(self) -> None:
        line = SPACE.sub(" ", "".join(self.parts)).strip()
        if line:
            self.lines.append((line, self.main > 0))
        self.parts = []

    def end_open(self, tag: str) -> None:
        """End a paragraph, list item or cell that has no end tag of its own before ``tag`` begins."""
        if tag not in VOID and any(name == "p" for name, _ in self.open):
            self.handle_endtag("p")
        for name, _ in reversed(self.open):
            if name in HOLDERS or tag not in ENDED_BY:
                return
            if name in ENDED_BY[tag]:
                self.handle_endtag(name)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_line()
            self.end_open(tag)
        if tag in VOID:
            return
        named = [n for k, v in attrs if k in ("class", "id", "role") for n in (v or "").lower().split() if not BESIDE.match(n)]
        words = {w for n in named for w in re.split(r"[^a-z]+", n)}
        hides = tag in LEFT_OUT or (tag not in ("main", "html", "body") and bool(words & LEFT_OUT_NAMES))
        self.open.append((tag, hides))
        self.hidden += hides
        self.main += tag in MAIN

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        if any(name == tag for name, _ in self.open):
            name = None
            while name != tag:
                name, hides = self.open.pop()
                self.hidden -= hides
                self.main -= name in MAIN

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)


def page_lines(html: str | None) -> list[tuple[str, bool]]:
    """The lines of a page outside of menus and the like, and whether each stands in an article."""
    reader = LineReader()
    reader.feed(html or "")
    reader.close()
    reader.end_line()
    return reader.lines


def shared_lines(lines: list, other: list) -> set[int]:
    """Places in ``lines`` that a longest common subsequence with ``other`` covers.

    A row of the alignment is one number.  Its bit ``i`` is 0 where the subsequence with
    the first rows of ``other`` grows at place ``i``.
    """
    common = set(lines) & set(other)
    a, b = [i for i, x in enumerate(lines) if x in common], [x for x in other if x in common]
    places = defaultdict(list)
    for i, place in enumerate(a):
        places[lines[place]].append(i)
    full = (1 << len(a)) - 1

    @lru_cache(KEPT_ROWS)
    def found_at(line) -> int:
        return sum(1 << i for i in places[line])

    def rows_after(row: int, start: int) -> Iterator[int]:
        for line in b[start : start + KEPT_ROWS]:
            grows = row & found_at(line)
            row = ((row + grows) | (row - grows)) & full
            yield row

    kept = [full]
    for start in range(0, len(b), KEPT_ROWS):
        *_, last = rows_after(kept[-1], start)
        kept.append(last)
    found, i = set(), len(a) - 1
    for part in range(len(kept) - 2, -1, -1):
        rows = [kept[part], *rows_after(kept[part], part * KEPT_ROWS)]
        j = len(rows) - 1
        while i >= 0 and j > 0:
            if rows[j] >> i & 1:
                i -= 1
            elif not rows[j - 1] >> i & 1:
                j -= 1
            else:
                found.add(a[i])
                i, j = i - 1, j - 1
    return found


def template_lines(lines: list, beside: list[list]) -> list[int]:
    """Places of the lines that two of the pages ``beside`` share, or the only one there is.

    One page alone could be an edited copy, which shares the text as well.
    """
    votes = Counter(place for other in beside for place in shared_lines(lines, other))
    return sorted(place for place, n in votes.items() if n >= min(2, len(beside)))


def site_templates(pages: DataFrame) -> DataFrame:
    """Lines to delete from each content: ``host, content, template`` (their places), where there are any.

    ``pages`` holds ``host, path, content`` (a hash of all lines), ``marks`` (one of each
    line) and ``inside`` (which stand in an article, and stay).  Copies count as one page, so none is compared with itself.
    """
    contents = pages.where("host != ''").groupBy("host", "content").agg(
        F.min("path").alias("path"), F.any_value(F.struct("marks", "inside")).alias("lines")
    )
    placed = with_position(contents, [F.col(c).asc() for c in ("host", "path", "content")])
    # Each page goes to the places around it, so that a large host is spread over all tasks.
    steps = F.explode(F.sequence(F.lit(-REACH), F.lit(REACH))).alias("step")
    sent = placed.select("host", "content", "lines.*", "position", steps).withColumn("place", F.col("position") + F.col("step"))
    met = sent.groupBy("place").agg(F.collect_list(F.struct("step", "host", "content", "marks", "inside")).alias("met"))

    def compare(met: list[dict]) -> Iterator[tuple]:
        for own in met:
            if own["step"] == 0:
                beside = [x["marks"] for x in met if x["step"] != 0 and x["host"] == own["host"]]
                template = [place for place in template_lines(own["marks"], beside) if not own["inside"][place]]
                if template:
                    yield own["host"], own["content"], template

    return map_rows(met.select("met"), compare, "host string, content long, template array<int>")


def main_text(lines: list[str], template: list[int] | None) -> str:
    """Join all lines but those of the site's template."""
    left_out = set(template or ())
    return "\n".join(line for i, line in enumerate(lines) if i not in left_out)


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``.

    ``pages`` holds ``page_id, url, html``; other columns are ignored.  Character
    references are decoded, white space within a line becomes one space, and
    lines are joined by ``\\n``.  A null or empty page has an empty text; a page
    alone on its host, or without a host, is compared with none; repeated rows
    get equal texts; no rows give no rows.
    """

    def read(page_id: int, url: str | None, html: str | None) -> list[tuple]:
        lines = page_lines(html)
        return [(page_id, url, [x for x, _ in lines], [inside for _, inside in lines])]

    host, path = url_parts()
    read_pages = map_rows(pages.select("page_id", "url", "html"), read, "page_id long, url string, lines array<string>, inside array<boolean>")
    placed = cut_lineage(read_pages.withColumns({"host": host, "path": path, "content": F.xxhash64("lines")}))
    marks = F.transform("lines", lambda x: F.xxhash64(x)).alias("marks")
    # Written first: with its size known, Spark sends a small table to the pages instead of dealing out all their text.
    written = f"{new_work_dir(pages.sparkSession, 'page-templates')}/templates"
    site_templates(placed.select("host", "path", "content", "inside", marks)).write.parquet(written)
    templates = pages.sparkSession.read.parquet(written)
    return map_rows(
        placed.join(templates, ["host", "content"], "left").select("page_id", "url", "lines", "template"),
        lambda page_id, url, lines, template: [(page_id, url, text := main_text(lines, template), len(text))],
        "page_id long, url string, text string, n_chars long",
    )
