"""Main text of web pages by text-to-tag ratio.

The standard library's parser streams over a page and cuts it into lines, one for
each block. Every line has a ratio of text to tags. The ratios are smoothed with a
Gaussian, and lines above a threshold cluster into content regions. The article element
that holds most of them is the main text; without one, it is all regions and the short
blocks between them.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from paddock.llm.text import table

#: Elements whose content is never part of the article.
SKIPPED = frozenset(
    "script style noscript template svg math iframe object canvas audio video head title button select textarea".split()
)
#: Elements that are page furniture, unless they are wrapped around the article.
ASIDE = frozenset("nav footer aside dialog menu".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Inline elements; every other tag ends a line.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt s samp small "
    "span strike strong sub sup time tt u var wbr br".split()
)
#: Whole names in class, id and role attributes that mark page furniture.
FURNITURE = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent notice alert popup "
    "modal newsletter subscribe nav navbar navigation menu breadcrumb breadcrumbs sidebar footer masthead comment comments "
    "disqus related recommended share sharing social pagination toolbar widget complementary contentinfo search".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that may not stand open when one of the same group starts.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
            "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
WALLS = frozenset("ul ol dl table article section div main body blockquote".split())


class Lines(HTMLParser):
    """Collects (text, tags, path) for each block; path numbers the elements around it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, tuple[int, ...]]] = []
        self.names: list[str] = []  # of every element so far, by number
        self.furniture: dict[int, str] = {}  # numbers of elements that look like it; the id if only that does
        self.open: list[tuple[str, int, bool]] = []  # name, number, whether its content counts
        self.text: list[str] = []
        self.tags = 0

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers aren't needed, so they aren't counted."""
        return j

    def end_line(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.lines.append((text, self.tags, tuple(n for name, n, _ in self.open if name not in INLINE)))
            self.tags = 0
        self.text.clear()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag == "br" or tag in VOID:
            self.text.append(" " if tag in INLINE else "")
            if tag not in INLINE:
                self.end_line()
            return
        if tag not in INLINE:
            self.end_line()
            for at in range(len(self.open) - 1, -1, -1):
                name = self.open[at][0]
                if name in SIBLINGS.get(tag, ()) or name == "p":
                    self.end(at)
                    break
                if name in WALLS:
                    break
        counts = self.open[-1][2] if self.open else True
        if counts:
            marks = {k: (v or "").lower() for k, v in attrs if k in ("class", "id", "role", "hidden")}
            counts = not (tag in SKIPPED or "hidden" in marks)
            inside = any(name in ("article", "main") for name, _, _ in self.open)
            named = not FURNITURE.isdisjoint(f"{marks.get('class', '')} {marks.get('role', '')}".split())
            if tag in ASIDE or tag == "form" or tag == "header" and not inside:
                self.furniture[len(self.names)] = ""
            elif tag not in ("html", "body", "article", "main", *HEADINGS) or tag == "article" and inside:
                if named or marks.get("id") in FURNITURE:
                    self.furniture[len(self.names)] = "" if named else marks["id"]
        self.names.append(tag)
        self.open.append((tag, len(self.names) - 1, counts))

    def finish(self) -> None:
        """End of the page: what is left of an unfinished tag counts as text."""
        super().close()
        self.end_line()

    def end(self, at: int) -> None:
        """End the element at this depth; inline elements inside it stay open, as browsers keep them."""
        self.open[at:] = [x for x in self.open[at + 1 :] if x[0] in INLINE and x[2]]

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self.end(at) if tag not in INLINE else self.open.pop(at)
                break
            if tag in INLINE and self.open[at][0] in WALLS:
                break

    def handle_data(self, data: str) -> None:
        if not self.open or self.open[-1][2]:
            self.text.append(data)


def content(ratios: np.ndarray, spread: float = 1.0) -> np.ndarray:
    """Lines whose smoothed ratio exceeds the threshold, the smoothed ratios' standard deviation."""
    reach = int(np.ceil(3 * spread))
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / spread) ** 2)
    smooth = np.convolve(np.pad(ratios, reach, mode="edge"), weights / weights.sum(), "valid")
    return smooth >= min(smooth.std(), smooth.max())


def without_furniture(parser: Lines) -> list[tuple[str, int, tuple[int, ...]]]:
    """The page's lines but for those in furniture; what is wrapped around the article is none."""
    lines, names, furniture = parser.lines, parser.names, dict(parser.furniture)
    headed: set[int] = set()
    for text, _, path in lines:
        for element in path:
            # A section's id can be made from its heading.
            if element not in headed and furniture.get(element) and names[path[-1]] in HEADINGS and furniture[element] == text.lower():
                if any(names[e] in ("article", "main") for e in path[: path.index(element)]):
                    del furniture[element]
            headed.add(element)
    while furniture:
        kept = [line for line in lines if furniture.keys().isdisjoint(line[2])]
        if any(names[e] in ("article", "main") for _, _, path in kept for e in path):
            return kept
        outside = sum(len(text) for text, _, _ in kept)
        held: dict[int, int] = {}
        articles: dict[tuple[int, int], int] = {}
        for text, _, path in lines:
            outer = next((e for e in path if e in furniture), None)
            if outer is not None:
                held[outer] = held.get(outer, 0) + len(text)
                for e in path:
                    if names[e] in ("article", "main"):
                        articles[outer, e] = articles.get((outer, e), 0) + len(text)
        around = {outer: n for (outer, _), n in sorted(articles.items(), key=lambda x: x[1]) if n > outside}
        around = around or {e: n for e, n in held.items() if n > 9 * outside and names[e] not in ASIDE and names[e] != "header"}
        if not around:
            return kept
        del furniture[max(around, key=around.__getitem__)]
    return lines


def main_text(html: str | None) -> str:
    """The article's blocks joined by blank lines; empty if the page has none."""
    parser = Lines()
    parser.feed(html or "")
    parser.finish()
    lines = without_furniture(parser)
    if not lines:
        return ""
    ratios = np.array([len(text) / max(tags, 1) for text, tags, _ in lines])
    chosen = np.flatnonzero(content(ratios))
    weight = {int(i): len(lines[i][0]) for i in chosen}
    inside: dict[int, int] = {}
    for i, chars in weight.items():
        for element in lines[i][2]:
            inside[element] = inside.get(element, 0) + chars
    articles = {e: n for e, n in inside.items() if parser.names[e] in ("article", "main")}
    most = max(articles.values(), default=0)
    if 2 * most > sum(weight.values()):
        root = max(e for e, n in articles.items() if n == most)
        return "\n\n".join(text for text, _, path in lines if root in path)
    first = min(weight)
    while first and any(parser.names[e] in HEADINGS for e in lines[first - 1][2]):
        first -= 1  # a heading belongs to the text below it
    return "\n\n".join(text for text, _, _ in lines[first : max(weight) + 1])


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    NULL, empty and textless pages have an empty text.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(html) for html in batch["html"]]
            yield batch[["page_id", "url"]].assign(text=texts, n_chars=list(map(len, texts)))

    return pages.select("page_id", "url", "html").mapInPandas(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract(table(spark, tables_dir, "pages"))
