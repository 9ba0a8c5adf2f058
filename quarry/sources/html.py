"""Element extraction from stored HTML pages.

Pages arrive as rows ``(page_id, html, ...)``. One ``mapInPandas`` stage parses
each page once with the standard library's event parser and evaluates every
requested selector in that single pass; everything after it is relational.
Spark's own ``xpath`` needs well-formed XML, which crawled pages are not.

Parsing is lenient in the way browsers are: unclosed elements are closed by
their parent's end tag, a new ``tr``/``td``/``li``/``a`` closes an open one,
block elements close an open ``p``, stray end tags are ignored, script and
style content is text, and character references are decoded.

This module only imports the standard library and pandas, and registers
itself to be pickled by value, so executors need not have the package
installed.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.partitioning import spread

# Elements that never have content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Start tags that close an open <p> (HTML block-level elements).
CLOSES_P = frozenset(
    "address article aside blockquote details dialog div dl fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul li dd dt".split()
)
# Elements that bound the search for an implicitly closed element.
SCOPE_TAGS = frozenset("html table td th caption template button object marquee applet".split())
# For a start tag: (tags it implicitly closes, tags that stop the search).
IMPLIED_CLOSE = {
    "tr": ({"tr"}, {"table", "html"}),
    "td": ({"td", "th"}, {"tr", "table", "html"}),
    "th": ({"td", "th"}, {"tr", "table", "html"}),
    "li": ({"li"}, {"ul", "ol", "html"}),
    "a": ({"a"}, {"html"}),
    "option": ({"option"}, {"select", "html"}),
    "dd": ({"dd", "dt"}, {"dl", "html"}),
    "dt": ({"dd", "dt"}, {"dl", "html"}),
}

# Python refuses to convert numbers of over 4300 digits; eight without leading zeros are beyond Unicode already.
LONG_REFERENCE = re.compile("&#([0-9]{4000,})")

OUTPUT_SCHEMA = (
    "page_id long, selector string, ordinal int, text string, attr string, "
    "child_text string, child_attr string, has_child boolean"
)


@dataclass(frozen=True)
class Selector:
    """Which elements to report, and what to report about them.

    ``tag``: element name, or None for any element. ``attr``/``mode``/``value``:
    an attribute test, where mode 'token' matches one whitespace-separated
    token (class selectors), 'exact' the whole value, 'present' any value.
    ``keep_attr``: attribute returned as ``attr``. ``child_tag`` (with optional
    ``child_attr`` that must be present): the first such descendant is found,
    its text returned as ``child_text`` and ``child_keep_attr`` as
    ``child_attr``; ``child_number`` 1 asks for the second, and so on. ``ordinals``: if set, only these match positions are
    returned (all are still counted).
    """

    name: str
    tag: str | None
    attr: str | None = None
    mode: str = "token"
    value: str | None = None
    keep_attr: str | None = None
    child_tag: str | None = None
    child_attr: str | None = None
    child_keep_attr: str | None = None
    child_number: int = 0
    ordinals: frozenset | None = None

    def matches(self, tag: str, attrs: dict) -> bool:
        if self.tag is not None and tag != self.tag:
            return False
        if self.attr is None:
            return True
        if self.attr not in attrs:
            return False
        if self.mode == "present":
            return True
        got = attrs[self.attr]
        if got is None:
            return False
        if self.mode == "exact":
            return got == self.value
        return self.value in got.split()

    def child_matches(self, tag: str, attrs: dict) -> bool:
        return tag == self.child_tag and (self.child_attr is None or self.child_attr in attrs)


class _Match:
    __slots__ = ("sel", "ordinal", "text", "attr", "child_text", "child_attr", "has_child", "children")

    def __init__(self, sel: int, ordinal: int, attr):
        self.sel, self.ordinal, self.attr = sel, ordinal, attr
        self.text: list[str] = []
        self.child_text: list[str] | None = None
        self.child_attr = None
        self.has_child = False
        self.children = 0


class _Open:
    __slots__ = ("tag", "captures", "waiting")

    def __init__(self, tag: str):
        self.tag = tag
        self.captures: list[list[str]] = []
        self.waiting: list[_Match] = []


class _Extractor(HTMLParser):
    def __init__(self, selectors: Sequence[Selector]):
        super().__init__(convert_charrefs=True)
        self.selectors = selectors
        self.counts = [0] * len(selectors)
        self.found: list[_Match] = []
        self.stack: list[_Open] = []
        self.active: list[list[str]] = []
        self.waiting: list[_Match] = []

    # -- stack handling
    def _close_one(self, index: int) -> None:
        """Close an anchor but not the elements opened inside it."""
        above = self.stack[index + 1:]
        del self.stack[index + 1:]
        self._close_from(index)
        self.stack += above

    def _close_from(self, index: int) -> None:
        while len(self.stack) > index:
            entry = self.stack.pop()
            for cap in entry.captures:
                for i in range(len(self.active) - 1, -1, -1):
                    if self.active[i] is cap:
                        del self.active[i]
                        break
            for m in entry.waiting:
                for i in range(len(self.waiting) - 1, -1, -1):
                    if self.waiting[i] is m:
                        del self.waiting[i]
                        break

    def _find_open(self, tags, stops) -> int:
        for i in range(len(self.stack) - 1, -1, -1):
            t = self.stack[i].tag
            if t in tags:
                return i
            if t in stops:
                return -1
        return -1

    def parse_marked_section(self, i, report=1):
        """As in browsers, ``<![...`` is a comment up to the next ``>``."""
        return self.parse_bogus_comment(i)

    # -- parser events
    def handle_starttag(self, tag, attrs):
        if tag in IMPLIED_CLOSE:
            tags, stops = IMPLIED_CLOSE[tag]
            i = self._find_open(tags, stops)
            if i >= 0 and tag == "a":
                self._close_one(i)
            elif i >= 0:
                self._close_from(i)
        if tag in CLOSES_P:
            i = self._find_open({"p"}, SCOPE_TAGS)
            if i >= 0:
                self._close_from(i)
        amap: dict = {}
        for k, v in attrs:
            amap.setdefault(k, v)
        entry = _Open(tag)
        if self.waiting:
            still = []
            for m in self.waiting:
                fits = self.selectors[m.sel].child_matches(tag, amap)
                m.children += fits
                if fits and m.children > self.selectors[m.sel].child_number:
                    m.has_child = True
                    m.child_text = []
                    keep = self.selectors[m.sel].child_keep_attr
                    m.child_attr = amap.get(keep) if keep else None
                    entry.captures.append(m.child_text)
                    self.active.append(m.child_text)
                else:
                    still.append(m)
            self.waiting = still
        for i, sel in enumerate(self.selectors):
            if sel.matches(tag, amap):
                ordinal = self.counts[i]
                self.counts[i] += 1
                if sel.ordinals is not None and ordinal not in sel.ordinals:
                    continue
                m = _Match(i, ordinal, amap.get(sel.keep_attr) if sel.keep_attr else None)
                self.found.append(m)
                entry.captures.append(m.text)
                self.active.append(m.text)
                if sel.child_tag is not None:
                    entry.waiting.append(m)
                    self.waiting.append(m)
        self.stack.append(entry)
        if tag in VOID_TAGS:
            self._close_from(len(self.stack) - 1)

    def handle_startendtag(self, tag, attrs):
        # As in browsers, the slash of <span/> means nothing.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag == tag:
                if tag == "a":
                    self._close_one(i)
                else:
                    self._close_from(i)
                return

    def handle_data(self, data):
        for parts in self.active:
            parts.append(data)

    def finish(self) -> list[_Match]:
        self.close()
        self._close_from(0)
        return self.found


def parse_page(html: str, selectors: Sequence[Selector]) -> list[tuple]:
    """All matches of ``selectors`` in one page, in document order per selector.

    Returns tuples (selector, ordinal, text, attr, child_text, child_attr, has_child).
    """
    parser = _Extractor(selectors)
    parser.feed(LONG_REFERENCE.sub(lambda m: "&#" + (m[1].lstrip("0")[:8] or "0"), html))
    out = []
    for m in parser.finish():
        out.append((
            selectors[m.sel].name, m.ordinal, "".join(m.text), m.attr,
            "".join(m.child_text) if m.child_text is not None else None, m.child_attr, m.has_child,
        ))
    return out


def _extract_partition(batches: Iterator[pd.DataFrame], selectors, carry) -> Iterator[pd.DataFrame]:
    names = ["page_id", "selector", "ordinal", "text", "attr", "child_text", "child_attr", "has_child", *carry]
    for pdf in batches:
        cols: dict[str, list] = {n: [] for n in names}
        extra = [pdf[c].tolist() for c in carry]
        for i, (page_id, html) in enumerate(zip(pdf["page_id"].tolist(), pdf["html"].tolist())):
            if not html:
                continue
            for row in parse_page(html, selectors):
                cols["page_id"].append(page_id)
                for n, v in zip(names[1:8], row):
                    cols[n].append(v)
                for n, vals in zip(carry, extra):
                    cols[n].append(vals[i])
        if not cols["page_id"]:
            continue  # an empty frame would carry no column types
        out = pd.DataFrame(cols, columns=names)
        yield out.astype({"ordinal": "int32"})


def _count_partition(batches: Iterator[pd.DataFrame], selector) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        if pdf.empty:
            continue
        counts = []
        for html in pdf["html"].tolist():
            if not html:
                counts.append(0)
                continue
            counts.append(len(parse_page(html, [selector])))
        yield pd.DataFrame({"page_id": pdf["page_id"].tolist(), "n": counts}).astype({"n": "int64"})


def _first_partition(batches: Iterator[pd.DataFrame], selector, carry) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        if pdf.empty:
            continue
        texts = []
        for html in pdf["html"].tolist():
            found = parse_page(html, [selector]) if html else []
            texts.append(found[0][2] if found else None)
        out = pd.DataFrame({"page_id": pdf["page_id"].tolist(), "text": texts})
        for c in carry:
            out[c] = pdf[c].to_numpy()
        yield out


def first_match_text(pages: DataFrame, selector: Selector, carry: Sequence[str] = ()) -> DataFrame:
    """(page_id, text, carry...): text of the first match on every page, NULL
    when there is none. One output row per input row, so it also works on
    streams, where a later join back to the pages is not possible."""
    carry = tuple(carry)
    fields = {f.name: f.dataType.simpleString() for f in pages.schema.fields}
    schema = "page_id long, text string" + "".join(f", {c} {fields[c]}" for c in carry)

    def run(batches):
        return _first_partition(batches, selector, carry)

    return pages.select("page_id", "html", *carry).mapInPandas(run, schema)


def _page_partition(batches: Iterator[pd.DataFrame], selectors, carry) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        if pdf.empty:
            continue
        found = [[{"selector": s, "ordinal": n, "text": text} for s, n, text, *_ in parse_page(html, selectors)] if html else []
                 for html in pdf["html"].tolist()]
        yield pd.DataFrame({"page_id": pdf["page_id"].tolist(), "found": found, **{c: pdf[c].to_numpy() for c in carry}})


def texts_per_page(pages: DataFrame, selectors: Sequence[Selector], carry: Sequence[str] = ()) -> DataFrame:
    """(page_id, found, carry...): all matches of every page in one row, for :func:`match_text`.

    Pages without a match keep their row, so several fields of a page need
    no grouping and no join back, and streams can be read the same way.
    """
    selectors, carry = tuple(selectors), tuple(carry)
    fields = {f.name: f.dataType.simpleString() for f in pages.schema.fields}
    schema = "page_id long, found array<struct<selector: string, ordinal: int, text: string>>" \
        + "".join(f", {c} {fields[c]}" for c in carry)

    def run(batches):
        return _page_partition(batches, selectors, carry)

    return _spread(pages.select("page_id", "html", *carry)).mapInPandas(run, schema)


def match_text(selector: str, ordinal: int) -> Column:
    """Text of one match in the ``found`` column, NULL if the page lacks it."""
    wanted = F.filter("found", lambda m: (m["selector"] == selector) & (m["ordinal"] == ordinal))
    return F.get(wanted, F.lit(0))["text"]


def extract_elements(pages: DataFrame, selectors: Sequence[Selector], carry: Sequence[str] = ()) -> DataFrame:
    """One row per selector match of every page, plus ``carry`` columns copied from the page.

    Filter and prune ``pages`` before calling: predicates cannot pass
    through the Python stage.
    """
    selectors = tuple(selectors)
    carry = tuple(carry)
    fields = {f.name: f.dataType.simpleString() for f in pages.schema.fields}
    schema = OUTPUT_SCHEMA + "".join(f", {c} {fields[c]}" for c in carry)
    src = _spread(pages.select("page_id", "html", *carry))

    def run(batches):
        return _extract_partition(batches, selectors, carry)

    return src.mapInPandas(run, schema)


def count_elements(pages: DataFrame, selector: Selector) -> DataFrame:
    """(page_id, n): matches of ``selector`` on every page, 0 for empty pages."""

    def run(batches):
        return _count_partition(batches, selector)

    return _spread(pages.select("page_id", "html")).mapInPandas(run, "page_id long, n long")


def _spread(pages: DataFrame) -> DataFrame:
    """Pages spread over the tasks that parse them; a stream keeps the parts that it arrives in."""
    return pages if pages.isStreaming else spread(pages, "page_id")


def _ship_by_value() -> None:
    try:
        from pyspark import cloudpickle
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except Exception:
        pass


_ship_by_value()
