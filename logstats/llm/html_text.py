"""Main text of web pages, by scores on the tree of their elements.

Every block of text passes points for its length and its commas to the
elements around it.  An element's points count less the more of its text is
links.  The element with most points holds the article; blocks beside it stay
too if they read like its own.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from logstats.llm.arrow_rows import add_columns

#: Elements whose content is never text of the page.
_RAW = "script|style|noscript|template|textarea|iframe|object|svg|canvas|title|select|audio|video"
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>{_RAW})(?=[\s/>])[^>]*+(?:>.*?(?:</(?P=raw)\s*>|\Z)|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?>[^<>\"']|\"[^\"]*\"|'[^']*')*+|[^<>]*+)>"
    r"|<[!?/][^>]*>", re.DOTALL | re.IGNORECASE)
_MARKS = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_HIDDEN = re.compile(r"\shidden(?=[\s/=]|\Z)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.IGNORECASE)

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt s samp "
              "small span strike strong sub sup time tt u var wbr".split())
#: Elements that a start tag of the same kind ends.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
         "option": {"option"}, "thead": {"tr", "td", "th"}, "tbody": {"tr", "td", "th", "thead"}}
_HOLDS_ITEMS = {"ul", "ol", "dl", "table", "menu"}

#: Elements beside the article by their kind, and words of classes, ids and roles that say the same.
_BESIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "fieldset"}
_BESIDE_MARKS = set(
    "ad ads advert adverts advertisement sponsor sponsored promo promotion banner nav navigation navbar menu breadcrumb breadcrumbs "
    "header masthead footer contentinfo sidebar complementary aside widget notice cookie cookies consent gdpr alert popup modal dialog "
    "overlay newsletter subscribe signup login search share sharing social related recommended comment comments disqus reply replies "
    "respond pagination pager toolbar skip".split())
_ARTICLE_MARKS = set("article main content post entry story body text page wrapper container".split())
_HEADINGS = {"h1", "h2", "h3"}
#: Elements nested deeper than this count as parts of the one that holds them, as in browsers.
DEEPEST = 256


class _Element:
    __slots__ = ("above", "beside", "heads", "length", "linked", "points", "tag")

    def __init__(self, tag: str, above: _Element | None, beside: bool):
        self.tag, self.above, self.beside = tag, above, beside
        self.points, self.length, self.linked, self.heads = 0.0, 0, 0, False

    def link_share(self) -> float:
        return self.linked / self.length if self.length else 0.0

    def score(self) -> float:
        return self.points * (1 - self.link_share())

    def around(self):
        """The element and all above it."""
        at = self
        while at is not None:
            yield at
            at = at.above


def _is_beside(tag: str, rest: str) -> bool:
    if tag in _BESIDE:
        return True
    if "=" not in rest and "hidden" not in rest.lower():
        return False
    if _HIDDEN.search(rest):
        return True
    for _, a, b, c in _MARKS.findall(rest):
        for name in (a or b or c).split():
            words = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower()))
            if words & _BESIDE_MARKS and not words & _ARTICLE_MARKS:
                return tag not in ("html", "body", "article", "main")
    return False


class _Page:
    """Elements of a page and its ``blocks``: (element, text, characters in links), in page order."""

    def __init__(self, html: str):
        self.blocks: list[tuple[_Element, str, int]] = []
        self._parts: list[str] = []
        self._linked, self._in_link = 0, 0
        self._deeper = 0
        self._open = [_Element("", None, False)]
        at = 0
        for found in _TOKEN.finditer(html):
            self._text(html[at:found.start()])
            at = found.end()
            if tag := found["tag"]:
                tag = tag.lower()
                self._end(tag) if found["end"] else self._start(tag, found["rest"])
        self._text(html[at:])
        self._flush()

    def _text(self, raw: str) -> None:
        if raw:
            text = unescape(raw) if "&" in raw else raw
            self._parts.append(text)
            if self._in_link:
                self._linked += len(text)

    def _flush(self) -> None:
        """End the block of text that is being read."""
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                holder = next(e for e in reversed(self._open) if e.tag not in _INLINE)
                self.blocks.append((holder, text, min(self._linked, len(text))))
                if any(e.tag == "h1" for e in self._open):
                    for e in self._open:
                        e.heads = True
            self._parts = []
        self._linked = 0

    def _start(self, tag: str, rest: str) -> None:
        if tag == "br":
            self._parts.append(" ")
        if tag not in _INLINE:
            self._flush()
            self._close({"p"}, _HOLDS_ITEMS | {"td", "th", "div", "section", "article", "body"})
            if tag in _ENDS:
                self._close(_ENDS[tag], _HOLDS_ITEMS)
        if tag not in _VOID and not (rest.endswith("/") and tag in _INLINE):
            if len(self._open) > DEEPEST:
                self._deeper += 1
                return
            self._open.append(_Element(tag, self._open[-1], _is_beside(tag, rest)))
            self._in_link += tag == "a"

    def _close(self, tags: set[str], within: set[str]) -> None:
        """Close the outermost open element of ``tags`` that no element of ``within`` holds apart."""
        last = None
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i].tag in within:
                break
            if self._open[i].tag in tags:
                last = i
        if last is not None:
            self._cut(last)

    def _end(self, tag: str) -> None:
        if tag not in _INLINE:
            self._flush()
        if self._deeper:
            self._deeper -= 1
            return
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i].tag == tag:
                self._cut(i)
                break
            if tag in _INLINE and self._open[i].tag not in _INLINE:
                break

    def _cut(self, i: int) -> None:
        self._in_link -= sum(e.tag == "a" for e in self._open[i:])
        del self._open[i:]


def _left_out(block: _Element) -> bool:
    """Whether a block stands in an element beside the article; a wrapper around the page's heading is none."""
    return any(e.beside and (not e.heads or e.tag in ("nav", "header", "footer", "aside")) for e in block.around())


def main_text(html: str) -> str:
    """The article of a page: its blocks in page order with one space between them; empty if there is none."""
    page = _Page(html).blocks
    # All blocks of an element fare alike, so elements are judged, not blocks.
    read: dict[_Element, list[float]] = {e: [0.0, 0, 0] for e in dict.fromkeys(b[0] for b in page) if not _left_out(e)}
    for holder, text, linked in page:
        if own := read.get(holder):
            own[0] += (1 + text.count(",") + min(len(text) / 100, 10)) * (1 - linked / len(text))
            own[1] += len(text)
            own[2] += linked
    for holder, (points, length, linked) in read.items():
        # A paragraph's own element holds nothing else; its points go to those around it.
        first = holder.above if holder.tag in ("p", "li", "pre", "td", "blockquote", *_HEADINGS) and holder.above else holder
        for far, element in enumerate(first.around()):
            element.points += points / (far + 1)
        for element in holder.around():
            element.length += length
            element.linked += linked
    elements = dict.fromkeys(e for holder in read for e in holder.around())
    if not elements:
        return ""
    best = max(elements, key=_Element.score)
    best = next((e for e in best.around() if e.tag in ("article", "main")), best)
    kept = {holder for holder in read
            if any(e is best or (e.above is best.above and _belongs(e, best)) for e in holder.around())}
    return " ".join(text for holder, text, _ in page if holder in kept)


def _belongs(beside: _Element, best: _Element) -> bool:
    """Whether an element next to the best one is part of the article too."""
    if beside.tag in _HEADINGS or beside.tag == "p":
        return beside.link_share() < 0.3
    return beside.score() >= 0.2 * best.score() and beside.link_share() < 0.3


def add_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page, and ``n_chars``, its characters; a null page has an empty text.

    Left out is what stands in a ``header``, one inside the article included.
    """

    def extract(texts: pa.Array) -> list:
        found = [main_text(t) for t in texts.to_pylist()]
        return [found, [len(t) for t in found]]

    return add_columns(pages, html, "text string, n_chars bigint", extract)
