"""The main text of web pages.

A streaming parser turns a page into lines, one for each block of text,
and counts the tags in each.  Articles have much text for few tags, and
menus the reverse, so the text-to-tag ratios are smoothed with a Gaussian
and lines above a threshold mark the content region.  The region is the
smallest element that holds all of them and the headings over them, so
short paragraphs of the article stay.
Elements that say what they are (navigation, adverts, forms, reader
comments, ...) are never part of it.  Class names and ids only hint at
that, so they count as whole names, and not against the article itself.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.llm.text import pieces, with_columns
from tallyhouse.session import read_table

#: Elements whose text is never shown as text of the page.
SILENT = frozenset("head title script style noscript template svg math iframe object select button textarea canvas".split())
#: Elements around the main text rather than in it.
AROUND = frozenset("nav header footer aside form dialog menu".split())
#: Words that name reader comments, which may be longer than what they comment on.
COMMENT_NAMES = frozenset("comment comments commentlist disqus replies reply".split())
#: Words that the class, id or role of such elements consists of.
AROUND_NAMES = COMMENT_NAMES | frozenset(
    """ad ads adv advert adverts advertisement advertising alert banner breadcrumb breadcrumbs consent cookie cookies
    disclaimer footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notification pager
    pagination popup promo promotion recommended related search share sharing sidebar signup social sponsor sponsored
    subscribe subscription toolbar widget""".split()
)
#: Words that such names may hold besides, as in ``share-buttons`` or ``site-footer``.
NAME_PARTS = frozenset(
    """area article articles bar block body bottom box button buttons center container content entry form global group
    icons inner item items left link links list main outer page post posts primary right secondary section site thread
    top wrap wrapper""".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that begin and end a line.
BLOCKS = frozenset(
    """address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul caption""".split()
)
#: Elements that a content region may consist of.
CONTAINERS = frozenset("html body article main section div td center".split())
#: Open elements that end where another of their kind begins, up to the list or table around them.
ENDS_OWN_KIND = {
    "li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table"),
}

_CUT_OFF_TAG = re.compile(r"<[/!a-zA-Z][^<>]*\Z")
_GAUSSIAN = np.exp(-np.arange(-2, 3) ** 2 / 2)


def _around_words(name: str) -> set[str]:
    """The words of a class or id for which its element may stand around the content; none if it says anything else."""
    words = {w for w in re.split(r"[\W\d_]+", name.lower()) if w}
    return words & AROUND_NAMES if words <= AROUND_NAMES | NAME_PARTS else set()


@dataclass(frozen=True)
class _Open:
    tag: str
    container: int
    around: bool
    named: int


@dataclass(frozen=True)
class _Named:
    """An element whose name says that it stands around the content, and the ones that it is in."""

    outer: int
    container: int
    comments: bool


@dataclass(frozen=True)
class _Part:
    text: str
    around: bool
    named: int
    linked: bool


@dataclass(frozen=True)
class _Line:
    parts: list[_Part]
    tags: int
    container: int
    heading: str


class _Lines(HTMLParser):
    """Lines of a page: the parts of their text, tags, and container."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parents = [0]
        self.kinds = [""]
        self.open = [_Open("", 0, False, 0)]
        self.names: Counter[str] = Counter()
        self.named = [_Named(0, 0, False)]
        #: The innermost named element around each article, by container.
        self.articles: dict[int, int] = {}
        self.parts: list[_Part] = []
        self.tags = 0
        self.lines: list[_Line] = []
        self.heading = ""
        self.linked = False

    def add(self, text: str) -> None:
        top = self.open[-1]
        self.parts.append(_Part(text, top.around, top.named, self.linked))

    def end_line(self) -> None:
        if any(part.text.strip() for part in self.parts):
            self.lines.append(_Line(self.parts, self.tags, self.open[-1].container, self.heading))
            self.tags = 0
        self.parts = []
        self.heading = ""
        self.linked = False

    def leave(self, tag: str, inside: tuple[str, ...] = ()) -> None:
        """Close the innermost open ``tag`` and all in it, unless one of ``inside`` is open in between."""
        if not self.names[tag]:
            return
        for at in reversed(range(len(self.open))):
            if self.open[at].tag == tag:
                self.names.subtract(x.tag for x in self.open[at:])
                del self.open[at:]
                return
            if self.open[at].tag in inside:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
            self.leave("p", tuple(CONTAINERS))
            self.heading = tag if tag in HEADINGS else ""
        if tag in ENDS_OWN_KIND:
            self.leave(tag, ENDS_OWN_KIND[tag])
        if tag in VOID:
            if tag == "br":
                self.add(" ")
            return
        self.linked |= tag == "a"
        top = self.open[-1]
        around = top.around
        if tag in ("article", "main") and around and not self.names["aside"]:
            # An article in an unclosed menu, or in a form around the whole page, is the article all the same.
            around = not (self.names["nav"] or self.names["form"] or self.names["header"])
        named = top.named
        if tag not in ("html", "body", "main"):
            in_article = bool(self.names["article"] or self.names["main"])
            around |= tag in SILENT or (tag in AROUND and not (tag == "header" and in_article))
            around |= any(k == "hidden" for k, _ in attrs)
            # An article within another is a reader comment if it is named so; other articles and headings are content.
            if tag not in HEADINGS and (tag != "article" or self.names["article"]):
                names = {w for k, v in attrs if k in ("class", "id", "role") and v for x in v.split() for w in _around_words(x)}
                names -= {"header"} if in_article else set()
                if names:
                    named = len(self.named)
                    self.named.append(_Named(top.named, top.container, bool(names & COMMENT_NAMES)))
        if tag in BLOCKS or around or named:
            container = top.container
            if tag in CONTAINERS:
                container = len(self.parents)
                self.parents.append(top.container)
                self.kinds.append(tag)
                if tag in ("article", "main"):
                    self.articles[container] = named
            if (around, named) != (top.around, top.named) and tag not in BLOCKS:
                # Inline text that does not belong is cut out of its line.
                self.add(" ")
            self.open.append(_Open(tag, container, around, named))
            self.names[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
        if tag == "a":
            self.linked = False
        self.leave(tag)

    def handle_data(self, data: str) -> None:
        top = self.open[-1]
        if not top.around or top.tag in BLOCKS:
            self.add(data)


def _outward(values: np.ndarray, outer: list[int]) -> np.ndarray:
    """``values`` of elements with those of all elements inside them added; elements are numbered from the outside in."""
    total = values.copy()
    for k in reversed(range(1, len(total))):
        total[outer[k]] += total[k]
    return total


def _ruled_out(page: _Lines) -> list[bool]:
    """Which named elements stand around the content indeed.

    A name does not count against the element that holds the only article
    or most of the text.  Links are left out of that measure, as menus
    consist of them.  Reader comments are only content where nothing else is.
    """
    held, written = np.zeros(len(page.named)), np.zeros(len(page.parents))
    for line in page.lines:
        for part in line.parts:
            if not part.around and not part.linked:
                size = len("".join(part.text.split()))
                held[part.named] += size
                written[line.container] += size
    outer = [x.outer for x in page.named]
    held, written = _outward(held, outer), _outward(written, page.parents)
    articles = np.zeros(len(page.named))
    for container, named in page.articles.items():
        articles[named] += written[container] > 0
    free, articles = articles[0] > 0, _outward(articles, outer)
    # The innermost article that each container is in, or the page.
    article = [0] * len(page.parents)
    for k in range(1, len(article)):
        article[k] = k if k in page.articles else article[page.parents[k]]
    out = [False] * len(page.named)
    for k, x in enumerate(page.named[1:], 1):
        scope = article[x.container]
        if x.comments:
            content = held[k] == written[0]
        elif free and not scope:
            content = False
        else:
            content = (not free and articles[k] > 0) or 2 * held[k] > written[scope]
        out[k] = out[x.outer] or not (content and held[k] > 0)
    return out


def _region(page: _Lines) -> list[str]:
    lines, out = page.lines, _ruled_out(page)
    texts, own = [], []
    for k, line in enumerate(lines):
        inside = " ".join("".join(x.text for x in line.parts if not x.around and not out[x.named]).split())
        texts.append(inside or " ".join("".join(x.text for x in line.parts).split()))
        if inside:
            own.append(k)
    if not own:
        return []
    ratio = np.array([len(text) / max(1, line.tags) for text, line in zip(texts, lines, strict=True)])
    smooth = np.convolve(ratio, _GAUSSIAN)[2:-2]
    marked = smooth >= smooth.std()
    menu = [2 * sum(len(x.text) for x in line.parts if x.linked) > sum(len(x.text) for x in line.parts) for line in lines]
    weight, headed = np.zeros(len(page.parents)), np.zeros(len(page.parents))
    for k in own:
        weight[lines[k].container] += 1
        headed[lines[k].container] += lines[k].heading == "h1"
    weight, headed = _outward(weight, page.parents), _outward(headed, page.parents)
    needed = [k for k in page.articles if weight[k]]
    if not needed:
        # The heading of a menu is followed by links, any other one by text or a further heading.
        chosen, text_follows = [], False
        for k in reversed(own):
            heading = lines[k].heading
            text_follows = text_follows if heading else not menu[k]
            if heading == "h1" or (text_follows if heading else marked[k] and not menu[k]):
                chosen.append(k)
        needed = [lines[k].container for k in chosen or own]
    held = _outward(np.bincount(needed, minlength=len(page.parents)), page.parents)
    region = int(np.flatnonzero(held == len(needed))[-1])
    outer = region
    while page.articles and not headed[outer] and page.kinds[page.parents[outer]] not in ("", "html", "body"):
        outer = page.parents[outer]
    region = outer if headed[outer] else region
    inside = [k == region for k in range(len(weight))]
    for k in range(1, len(weight)):
        inside[k] |= inside[page.parents[k]]
    return [texts[k] for k in own if inside[lines[k].container]]


def main_text(html: str | None) -> str:
    """The blocks of a page's main text in page order, joined by an empty line; empty if there is none."""
    page = _Lines()
    page.feed(_CUT_OFF_TAG.sub("", html or ""))
    page.close()
    page.end_line()
    return "\n\n".join(_region(page))


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text, in place of ``html``, and its length ``n_chars`` in characters.

    Character references are decoded, white space inside a block becomes
    one blank, and the whole page is read however long it is.  NULL, empty
    and broken pages give what text they have; columns of these names are
    replaced; repeated rows stay; an empty table stays empty.
    """
    rows = pages.select(F.col(html).alias("_html"), *[c for c in pages.columns if c not in (html, "text", "n_chars")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "_html"):
                texts = [main_text(x.as_py()) for x in piece.column("_html")]
                added = {"text": pa.array(texts, pa.string()), "n_chars": pa.array(list(map(len, texts)), pa.int64())}
                yield with_columns(piece.drop_columns(["_html"]), added)

    added = [T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())]
    return rows.mapInArrow(run, T.StructType([*rows.drop("_html").schema.fields, *added]))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
