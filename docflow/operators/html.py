"""HTML fact extraction over Arrow batches.

Spark has no HTML reader, so pages are parsed in Python, one Arrow batch of
rows at a time (pandas UDFs), and only small facts (texts, hrefs, counts)
come back as columns; every rule on those facts is a Spark expression.

The tree follows the usual tolerant parser rules: void elements never open,
an end tag closes the nearest open element of its name and is ignored when
there is none, missing end tags leave elements open to the end, script and
style contents are raw text, comments are kept as their own nodes, entities
are decoded in text and attributes, and a class selector matches one
whitespace-separated token, case-sensitively. A page that cannot be parsed
yields an error value for its row only.
"""

from __future__ import annotations

from collections.abc import Iterator
from html import escape
from html.parser import HTMLParser
from urllib.parse import urljoin, urlsplit

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import (
    ArrayType, BinaryType, BooleanType, IntegerType, StringType, StructField, StructType,
)

#: Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

#: Page chrome removed from a decision's content container: element names and classes.
CHROME_TAGS = frozenset("script style noscript nav header footer form button".split())
CHROME_CLASSES = frozenset(
    "cookie cookie-bar searchbanner return-to-search hidden-print no-print".split()
)

#: Message of the failure when a page has no content container.
NO_CONTAINER = "Could not find the decision content container"


class Comment(str):
    """A comment node (kept in the tree, never counted as text)."""


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str | None, attrs: dict, parent: Element | None):
        self.tag, self.attrs, self.children, self.parent = tag, attrs, [], parent

    def has_class(self, name: str) -> bool:
        return name in (self.attrs.get("class") or "").split()


class _TreeBuilder(HTMLParser):
    def __init__(self, end_items: bool = False):
        super().__init__(convert_charrefs=True)
        self.end_items = end_items
        self.root = Element(None, {}, None)
        self.open = [self.root]

    def handle_starttag(self, tag, attrs):
        a: dict = {}
        for k, v in attrs:
            a.setdefault(k, v)
        if self.end_items and tag == "li":
            self._close_item()
        node = Element(tag, a, self.open[-1])
        self.open[-1].children.append(node)
        if tag not in VOID_ELEMENTS:
            self.open.append(node)

    def _close_item(self):
        """A new list item ends the one before it, also where its end tag is missing."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in ("ul", "ol"):
                return
            if self.open[i].tag == "li":
                del self.open[i:]
                return

    def handle_startendtag(self, tag, attrs):
        a: dict = {}
        for k, v in attrs:
            a.setdefault(k, v)
        self.open[-1].children.append(Element(tag, a, self.open[-1]))

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        kids = self.open[-1].children
        if kids and type(kids[-1]) is str:
            kids[-1] = kids[-1] + data
        else:
            kids.append(data)

    def handle_comment(self, data):
        self.open[-1].children.append(Comment(data))


def parse(markup: str, end_items: bool = False) -> Element:
    """Parse ``markup`` into a tree; the returned root has no tag.

    With ``end_items`` a new list item ends the one before it.
    """
    b = _TreeBuilder(end_items)
    b.feed(markup)
    b.close()
    return b.root


def iter_elements(scope: Element) -> Iterator[Element]:
    """Descendant elements of ``scope`` in document order."""
    stack = [c for c in reversed(scope.children) if isinstance(c, Element)]
    while stack:
        node = stack.pop()
        yield node
        stack.extend(c for c in reversed(node.children) if isinstance(c, Element))


def _step_matches(el: Element, step: tuple[str | None, str | None]) -> bool:
    tag, cls = step
    return (tag is None or el.tag == tag) and (cls is None or el.has_class(cls))


def _compile(selector: str) -> list[tuple[str | None, str | None]]:
    steps = []
    for part in selector.split():
        tag, _, cls = part.partition(".")
        steps.append((tag or None, cls or None))
    return steps


def select(scope: Element, selector: str) -> list[Element]:
    """Elements below ``scope`` matching a descendant selector like ``ul.pager a``."""
    steps = _compile(selector)
    out = []
    for el in iter_elements(scope):
        if not _step_matches(el, steps[-1]):
            continue
        i = len(steps) - 2
        anc = el
        while i >= 0 and anc is not scope:
            anc = anc.parent
            if anc.tag is not None and _step_matches(anc, steps[i]):
                i -= 1
        if i < 0:
            out.append(el)
    return out


def select_one(scope: Element, selector: str) -> Element | None:
    found = select(scope, selector)
    return found[0] if found else None


def own_texts(el: Element) -> list[str]:
    """Direct text children of ``el`` (comments excluded)."""
    return [c for c in el.children if type(c) is str]


def descendant_texts(el: Element, skip=None) -> list[str]:
    """All text below ``el`` in document order; subtrees where ``skip(e)`` holds are left out."""
    out, stack = [], list(reversed(el.children))
    while stack:
        c = stack.pop()
        if isinstance(c, Element):
            if skip is None or not skip(c):
                stack.extend(reversed(c.children))
        elif type(c) is str:
            out.append(c)
    return out


def collapse(text: str) -> str:
    """Whitespace runs to one blank, stripped."""
    return " ".join(text.split())


def is_chrome(el: Element) -> bool:
    return el.tag in CHROME_TAGS or any(el.has_class(c) for c in CHROME_CLASSES)


def _attribute(name: str, value: str | None) -> str:
    """An attribute in double quotes, or in single ones if its value holds double quotes."""
    value = escape(value or "", quote=False)
    if '"' not in value:
        return f' {name}="{value}"'
    return f" {name}='{value}'" if "'" not in value else f' {name}="{value.replace(chr(34), "&quot;")}"'


class _EndTag(str):
    """An end tag waiting for the content before it."""


def serialize(node) -> str:
    """Markup of a node and its subtree, however deeply nested."""
    out, stack = [], [node]
    while stack:
        node = stack.pop()
        if isinstance(node, Comment):
            out.append(f"<!--{node}-->")
        elif isinstance(node, _EndTag):
            out.append(node)
        elif isinstance(node, str):
            out.append(escape(node, quote=False))
        else:
            attrs = "".join(_attribute(k, v) for k, v in node.attrs.items())
            if node.tag in VOID_ELEMENTS:
                out.append(f"<{node.tag}{attrs}/>")
            else:
                out.append(f"<{node.tag}{attrs}>")
                stack.append(_EndTag(f"</{node.tag}>"))
                stack.extend(reversed(node.children))
    return "".join(out)


# --- result pages ---------------------------------------------------------------------


def resolve_link(page_url: str | None, href: str | None) -> tuple[str | None, str | None]:
    """Absolute form of a link found on a page, and its host; a malformed link has no host."""
    absolute = None
    if href is not None and page_url is not None:
        try:
            absolute = urljoin(page_url, href)
            return absolute, urlsplit(absolute).hostname
        except ValueError:
            pass
    return absolute, None


def result_page_facts(html: str, page_url: str | None) -> dict:
    """Facts of one search result page: header text, pager links and listed results."""
    root = parse(html or "", end_items=True)
    head = " ".join(t for el in select(root, "div.searchhead") for t in own_texts(el))
    pager = [a.attrs["href"] for a in select(root, "ul.pager a") if a.attrs.get("href") is not None]
    items = []
    for pos, li in enumerate(select(root, "li.each-item"), start=1):
        link = select_one(li, "h2.title a")
        raw_id = href = None
        if link is not None:
            raw_id = link.attrs.get("title") or None
            if raw_id is None:
                texts = own_texts(link)
                raw_id = texts[0] if texts and texts[0] else None
            href = link.attrs.get("href") or None
        if href is None:
            btn = [a for a in select(li, "a.btn") if a.attrs.get("href") is not None]
            href = btn[0].attrs["href"] if btn and btn[0].attrs["href"] else None
        desc_el = select_one(li, "p.description")
        if desc_el is None:
            description = None
        elif desc_el.attrs.get("title") is not None:
            description = desc_el.attrs["title"].strip() or None
        else:
            description = " ".join(p.strip() for p in descendant_texts(desc_el) if p.strip()) or None
        date_el = select_one(li, "span.date")
        date_texts = own_texts(date_el) if date_el is not None else []
        absolute, host = resolve_link(page_url, href)
        items.append(
            {
                "position": pos,
                "raw_identifier": raw_id,
                "href": href,
                "absolute": absolute,
                "host": host,
                "description": description,
                "date_text": date_texts[0] if date_texts else None,
            }
        )
    return {"searchhead": head, "listed": len(items), "pager_hrefs": pager, "items": items}


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


_S = StringType()

#: One listed result of a result page.
RESULT_ITEM = _struct(
    ("position", IntegerType()), ("raw_identifier", _S), ("href", _S), ("absolute", _S), ("host", _S),
    ("description", _S), ("date_text", _S),
)

#: Facts of one result page.
RESULT_PAGE_FACTS = _struct(
    ("parse_error", _S), ("searchhead", _S), ("listed", IntegerType()), ("pager_hrefs", ArrayType(_S)),
    ("items", ArrayType(RESULT_ITEM)),
)


@pandas_udf(RESULT_PAGE_FACTS)
def result_page_facts_udf(url: pd.Series, html: pd.Series) -> pd.DataFrame:
    """Arrow-batched :func:`result_page_facts` over (page url, html) columns."""
    rows = []
    for u, h in zip(url, html):
        try:
            rows.append({"parse_error": None, **result_page_facts(h, u)})
        except Exception as exc:  # one bad page must not stop the batch
            rows.append({"parse_error": repr(exc), "searchhead": None, "listed": None,
                         "pager_hrefs": None, "items": None})
    return pd.DataFrame(rows, columns=["parse_error", "searchhead", "listed", "pager_hrefs", "items"])


LINK = _struct(("absolute", _S), ("host", _S))


@pandas_udf(LINK)
def resolve_link_udf(page_url: pd.Series, href: pd.Series) -> pd.DataFrame:
    """Arrow-batched :func:`resolve_link` over (page url, link) columns."""
    return pd.DataFrame([resolve_link(u, h) for u, h in zip(page_url, href)], columns=["absolute", "host"])


# --- decision pages -------------------------------------------------------------------


def detail_facts(markup: str) -> dict:
    """Title and document link of a decision detail page."""
    root = parse(markup)
    container = select_one(root, "div.content")
    title = None
    if container is not None:
        h1 = select_one(container, "h1")
        if h1 is not None:
            texts = own_texts(h1)
            title = collapse(texts[0]) if texts else None
    link = select_one(root, "a.download")
    return {
        "page_title": title or None,
        "download_href": link.attrs.get("href") if link is not None else None,
        "has_container": container is not None,
    }


DETAIL_FACTS = _struct(("page_title", _S), ("download_href", _S), ("has_container", BooleanType()), ("parse_error", _S))


@pandas_udf(DETAIL_FACTS)
def detail_facts_udf(raw: pd.Series) -> pd.DataFrame:
    """Arrow-batched :func:`detail_facts` over page bytes decoded as UTF-8."""
    rows = []
    for b in raw:
        try:
            rows.append({**detail_facts(bytes(b).decode("utf-8", "replace")), "parse_error": None})
        except Exception as exc:
            rows.append({"page_title": None, "download_href": None, "has_container": None, "parse_error": repr(exc)})
    return pd.DataFrame(rows, columns=["page_title", "download_href", "has_container", "parse_error"])


def extract_content(markup: str) -> tuple[str | None, bytes | None, str | None]:
    """Visible text and cleaned document of a decision page, or a failure reason.

    The cleaned document holds only the first ``div.content`` without page
    chrome, inside a minimal UTF-8 HTML document.
    """
    root = parse(markup)
    container = select_one(root, "div.content")
    if container is None:
        return None, None, NO_CONTAINER
    _drop_chrome(container)
    text = collapse("".join(descendant_texts(container)))
    doc = (
        '<!DOCTYPE html><html><head><meta charset="utf-8"/></head><body>'
        + serialize(container)
        + "</body></html>"
    )
    return text, doc.encode("utf-8"), None


def _drop_chrome(el: Element) -> None:
    stack = [el]
    while stack:
        node = stack.pop()
        node.children = [c for c in node.children if not (isinstance(c, Element) and is_chrome(c))]
        stack.extend(c for c in node.children if isinstance(c, Element))


EXTRACTED = _struct(("text", _S), ("output", BinaryType()), ("error", _S))


@pandas_udf(EXTRACTED)
def extract_content_udf(raw: pd.Series) -> pd.DataFrame:
    """Arrow-batched :func:`extract_content` over page bytes decoded as UTF-8."""
    rows = []
    for b in raw:
        if b is None:
            rows.append({"text": None, "output": None, "error": None})
            continue
        try:
            text, out, err = extract_content(bytes(b).decode("utf-8", "replace"))
        except Exception as exc:
            text, out, err = None, None, repr(exc)
        rows.append({"text": text, "output": out, "error": err})
    return pd.DataFrame(rows, columns=["text", "output", "error"])


# Python workers may not have this package installed: ship this module's
# functions and classes by value inside the task closures.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
