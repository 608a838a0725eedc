"""The article of a web page, by the distribution of text over its lines.

Markup is stripped to lines, one for each block of text.  The lengths of a few
neighbouring lines are added up; where the sum surges the article begins, where it
dives the article ends, and the text between is kept.  A line inside an ``article``
or ``main`` element weighs more, and lines outside weigh nothing, if these elements hold
a fair share of the page's text; where they hold teasers only, lengths alone decide.
Menus, forms and other furniture never become lines, wherever they stand.  An element whose
name speaks of adverts, sidebars and the like is left out too, unless it wraps most of the page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from hedonic.llm.tables import map_arrow

WINDOW = 3       # lines added up
SURGE = 120      # characters in a window that begin the article; fewer than a third end it
_MARKED = 1000   # weight of a line that the page itself marks as article
FAIR_SHARE = 1 / 3  # of the page's text; marked elements with less are not its article

# Elements that end a line, hold no article text, mark it, or have no end tag.
_BLOCKS = frozenset("""address article aside blockquote body caption center dd details div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary
    table tbody td tfoot th thead title tr ul""".split())
_FURNITURE = frozenset("""aside button datalist dialog footer form head iframe menu nav noscript object
    script select style svg template textarea title""".split())
_ARTICLE = frozenset(["article", "main"])
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Words in class, id or role that name furniture, and those that name readers' comments.
_NAMES = re.compile(r"""(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|consent|cookies?|footer|masthead|menu|
    modal|nav\w*|newsletter|notices?|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|
    subscribe|widget)(?:$|[\s_-])""", re.X | re.I)
_COMMENTS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|respond)(?:$|[\s_-])", re.I)
# Names such as "has-sidebar" tell what a page has, not what the element is.
_TRAITS = re.compile(r"(?<!\S)(?:has|no|with|without|show|hide)[_-]\S*", re.I)


class _Open(NamedTuple):
    """An open element: whether its text is hidden or marked as article, and the numbers of
    the elements around it, itself included, that are named like furniture."""
    tag: str
    hidden: bool = False
    marked: bool = False
    named: tuple[int, ...] = ()


class _Line(NamedTuple):
    text: str
    linked: int  # characters inside links
    marked: bool
    named: tuple[int, ...]

    @property
    def size(self) -> int:
        return max(len(self.text) - 2 * self.linked, 0)


class _Lines(HTMLParser):
    """Collects the lines of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[_Open] = []
        self.lines: list[_Line] = []
        self.n_named = 0
        self.text: list[str] = []
        self.linked = 0

    def _end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            around = self.open[-1] if self.open else _Open("")
            self.lines.append(_Line(text, self.linked, around.marked, around.named))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS:
            self._end_line()
        if tag == "br":
            self.text.append(" ")
        if tag in _EMPTY:
            return
        if tag in ("p", "li") and self.open and self.open[-1].tag == tag:
            self.open.pop()
        around = self.open[-1] if self.open else _Open("")
        hidden, named = around.hidden or tag in _FURNITURE or tag == "header" and not around.marked, around.named
        if tag not in ("html", "body", *_ARTICLE):
            names = " ".join(_TRAITS.sub("", v) for k, v in attrs if k in ("class", "id", "role") and v)
            hidden = hidden or bool(_COMMENTS.search(names))
            if not hidden and _NAMES.search(names):
                self.n_named += 1
                named = (*named, self.n_named)
        self.open.append(_Open(tag, hidden, around.marked or tag in _ARTICLE, named))

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self._end_line()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1].hidden):
            self.text.append(data)
            if any(x.tag == "a" for x in self.open[-4:]):
                self.linked += len(data.strip())

    def close(self) -> None:
        super().close()
        self._end_line()


def _without_furniture(lines: list[_Line]) -> list[_Line]:
    """Lines outside elements named like furniture.  An element that holds most of the text
    is a wrapper, whatever its name, unless it has less than an article's or the page marks an
    article outside such elements."""
    if any(x.marked and not x.named for x in lines):
        return [x for x in lines if not x.named]
    sizes: Counter[int] = Counter()
    for line in lines:
        for element in line.named:
            sizes[element] += line.size
    most = max(sum(x.size for x in lines) / 2, SURGE)
    return [x for x in lines if all(sizes[element] > most for element in x.named)]


def main_text(html: str | None) -> str:
    """The article's blocks, joined by empty lines."""
    page = _Lines()
    page.feed(html or "")
    page.close()
    lines = _without_furniture(page.lines)
    in_article = sum(x.size for x in lines if x.marked)
    marked = any(x.marked for x in lines) and in_article >= FAIR_SHARE * sum(x.size for x in lines)
    weight = [x.size if not marked else _MARKED if x.marked else 0 for x in lines]
    sums = [sum(weight[i:i + WINDOW]) for i in range(len(weight))]
    kept: list[str] = []
    inside = False
    for i, line in enumerate(lines):
        if not inside:
            inside = weight[i] > 0 and sums[i] >= min(SURGE, max(sums))
        elif sums[i] < SURGE / 3 and not weight[i] > SURGE / 3:
            inside = False
        if inside and weight[i]:
            kept.append(line.text)
    return "\n\n".join(kept)


def page_texts(pages: DataFrame) -> DataFrame:
    """The article of each page (``page_id``, ``url``, ``html``): these columns without
    ``html``, and ``text``.  Character references are decoded and white space in a block
    becomes one space.  A null or empty page, or one without text, gives an empty text.
    One row comes out per row that went in; other columns are ignored."""
    def rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array([main_text(x.as_py()) for x in batch.column(2)], pa.string())],
            ["page_id", "url", "text"])
    kind = dict(pages.dtypes)
    return map_arrow(pages.select("page_id", "url", "html"), rows,
                     f"page_id {kind['page_id']}, url {kind['url']}, text string")
