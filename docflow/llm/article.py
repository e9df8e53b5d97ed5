"""Main text of a web page by composite text density.

A page's elements form a tree. The density of an element is its characters for
each tag, adjusted for the share of text and tags that belong to links: prose
scores high, lists of links low. Adding up the densities of an element's
children marks the one that holds most of the prose, the core. All text of the
article element around it belongs to the article. So does all that stands
beside it in the main element, or in the whole page if nothing marks the
article, except lists of links. For those, and for parts outside of what is
marked, the lowest density on the path from the core up to the body is the
threshold by which they still count as article text.

Parts that name themselves as something else (navigation, forms, adverts,
reader comments and the like) are taken out of the tree once it is whole, unless
they turn out to be wrapped around the article: the name of a wrapper may speak
of a sidebar that it has, or hasn't.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser
from itertools import groupby

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that begin a new block of text.
BLOCK = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that can hold several blocks, one of which is the core of the article.
CONTAINERS = frozenset("article blockquote body center details div dl fieldset html li main ol section table tbody td tr ul".split())
#: Elements that never hold article text.
LEFT_OUT = frozenset(
    "head script style noscript template nav aside button select textarea input iframe object svg canvas menu dialog title".split()
)
#: Elements that stand in the head of a page; any other one ends it.
HEAD = frozenset("base link meta noscript script style template title".split())
#: Elements that mark an article.
ARTICLES = frozenset(("article", "main"))
#: Left out unless they stand inside an article.
PAGE_ENDS = frozenset(("header", "footer"))
#: Words in a class, id or role that name a part as something other than the article.
NAMED = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus footer gdpr masthead menu menubar modal nav navbar navigation newsletter notice notices outbrain pagination "
    "popup promo promoted promotion recommended related replies respond search share sharing sidebar sidenav skip social sponsor "
    "sponsored subscribe taboola toolbar widget widgets".split()
)
#: Words that may stand beside those in a name without changing what it says: "ad-slot" is an advert, "ad-hoc" isn't.
FILLERS = frozenset(
    "area articles bar block bottom box button buttons col column container content desktop footer form global google header icons inline "
    "inner item items js left link links list main message mobile module outer page panel post posts primary reader region right row "
    "secondary section signup site slot sticky stories text thread title top unit user wrap wrapper".split()
)
#: Elements that no name makes anything but article text.
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: Words of :data:`NAMED` whose parts often hold more text than the article.
WORDY = frozenset("comment comments consent contentinfo cookie cookies disqus footer gdpr replies respond".split())
#: Shares of the page's text that a part must exceed to count as a wrapper of the article; no part exceeds the last.
MOST, NEARLY_ALL, NEVER = 0.5, 0.95, 1.0
#: Start tags that end an open element, and the elements within which they do so.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
    "option": ({"option"}, {"select"}), **dict.fromkeys(("thead", "tbody", "tfoot"), ({"caption", "thead", "tbody", "tfoot"}, {"table"})),
}
_WORDS = re.compile(r"[a-z]+")


class Element:
    """A node of the tree with what its density needs, its own children included.

    ``left_out`` is zero, or the share of the page's text above which the element stays all the same.
    """

    __slots__ = ("chars", "children", "density", "left_out", "link_chars", "link_tags", "links", "parent", "sum", "tag", "tags")

    def __init__(self, tag: str, parent: Element | None, left_out: float = 0.0):
        self.tag, self.parent, self.children, self.left_out = tag, parent, [], left_out
        self.chars = self.link_chars = self.tags = self.link_tags = self.links = 0
        self.density = self.sum = 0.0


class Tree(HTMLParser):
    """Builds the tree of a page; ``children`` holds elements and texts in page order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", None)
        self.articles = 0
        self.open: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or self.at.tag == "head" and tag not in HEAD:
            self._close({"head"}, set())
        if tag in ENDS:
            self._close(*ENDS[tag])
        if tag in BLOCK:
            self._close({"p"}, {"table", "td", "th", "button"})
        if tag in VOID:
            if tag not in LEFT_OUT:
                self.at.children.append(Element(tag, self.at))
            return
        element = Element(tag, self.at, self._left_out(tag, attrs))
        self.articles += tag in ARTICLES
        self.at.children.append(element)
        self.at = element
        self.open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("body", "html"):
            self._close({tag}, {"table"} - {tag} if tag not in BLOCK else set())

    def handle_data(self, data: str) -> None:
        if self.at.tag == "head" and data.strip():
            self._close({"head"}, set())
        self.at.children.append(data)

    def _left_out(self, tag: str, attrs: list[tuple[str, str | None]]) -> float:
        if tag in ("html", "body"):
            return 0.0
        if tag in LEFT_OUT or any(name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attrs):
            return NEVER
        names = [set(_WORDS.findall(name)) for key, value in attrs if key in ("class", "id", "role") for name in (value or "").lower().split()]
        words = set() if tag in HEADINGS else set().union(*(name for name in names if name <= NAMED | FILLERS))
        if tag in PAGE_ENDS and not self.articles or not WORDY.isdisjoint(words):
            return NEARLY_ALL
        return MOST if tag == "form" or not NAMED.isdisjoint(words) else 0.0

    def _close(self, tags: set[str], within: set[str]) -> None:
        """End the innermost open element of ``tags``, unless one of ``within`` comes first."""
        if not any(self.open[tag] for tag in tags):
            return
        element = self.at
        while element.parent and element.tag not in tags:
            if element.tag in within:
                return
            element = element.parent
        if element.parent:
            while self.at is not element.parent:
                self.articles -= self.at.tag in ARTICLES
                self.open[self.at.tag] -= 1
                self.at = self.at.parent


def _elements(root: Element) -> list[Element]:
    """All elements, each before those inside it."""
    found = [root]
    for element in found:
        found += [child for child in element.children if isinstance(child, Element)]
    return found


def wrappers(found: list[Element], named: set[Element], share: float) -> set[Element]:
    """Those of the ``named`` elements that are wrapped around the article.

    They hold an article element or over ``share`` of the page's text outside
    links; both, if an article element stands outside them and all other named
    ones. Articles named as reader comments don't count.
    """
    text, articles, free = (dict.fromkeys(found, 0) for _ in range(3))  # free: articles outside named elements
    for element in reversed(found):
        text[element] = 0 if element.tag == "a" else text[element] + sum(len(child.strip()) for child in element.children if isinstance(child, str))
        if element.tag in ARTICLES and element.left_out < NEARLY_ALL:
            articles[element] += 1
            free[element] += 1
        if element.parent:
            text[element.parent] += text[element]
            articles[element.parent] += articles[element]
            free[element.parent] += 0 if element in named else free[element]
    page = found[0]
    kept, others = set(), {page: free[page]}
    for element in found[1:]:
        others[element] = others[element.parent]
        if element in named:
            signs = (articles[element] > 0, text[element] > share * text[page])
            if all(signs) if others[element] else any(signs):
                kept.add(element)
                others[element] += free[element]
    return kept


def leave_out(root: Element) -> None:
    """Take the parts that aren't the article out of the tree; the words around a block stay apart."""
    for share in (NEVER, NEARLY_ALL, MOST):
        found = _elements(root)
        gone = {element for element in found if element.left_out == share and element.tag not in ARTICLES}
        if gone and share < NEVER:
            gone -= wrappers(found, gone, share)
        for outer in {element.parent for element in gone}:
            outer.children = [(" " if child.tag in BLOCK else "") if child in gone else child for child in outer.children]


def measure(root: Element) -> list[Element]:
    """Fill in the densities of all elements, which are returned, outer before inner."""
    found = _elements(root)
    for element in reversed(found):
        element.chars += sum(len(" ".join(child.split())) for child in element.children if isinstance(child, str))
        if element.tag == "a":
            element.link_chars, element.link_tags, element.links = element.chars, element.tags + 1, 1
        if element.parent:
            for count in ("chars", "link_chars", "link_tags", "links"):
                setattr(element.parent, count, getattr(element.parent, count) + getattr(element, count))
            element.parent.tags += element.tags + 1
    body_chars, body_links = max(1, root.chars), root.link_chars
    for element in found:
        if not element.chars:
            continue
        plain = max(1, element.chars - element.link_chars)
        base = math.log(element.chars * element.link_chars / plain + body_links * element.chars / body_chars + math.e)
        links = (element.chars / max(1, element.link_chars)) * (max(1, element.tags) / max(1, element.link_tags))
        element.density = element.chars / max(1, element.tags) * max(0.0, math.log(max(1.0, links))) / base
    for element in found:
        if element.parent:
            element.parent.sum += element.density
    return found


def link_lists(nodes: list[Element | str]) -> list[bool]:
    """For each of some neighbours, whether it is or belongs to a list of links: three or more with over half of the text.

    Texts and inline elements that follow each other are judged together.
    """
    found: list[bool] = []
    for _, run in groupby(nodes, lambda node: isinstance(node, Element) and node.tag in BLOCK and node):
        run = list(run)
        elements = [node for node in run if isinstance(node, Element)]
        chars = sum(len(" ".join(node.split())) if isinstance(node, str) else node.chars for node in run)
        found += [sum(node.links for node in elements) > 2 and 2 * sum(node.link_chars for node in elements) > chars] * len(run)
    return found


def keep_article(root: Element) -> None:
    """Take everything but the article out of the tree."""
    found = measure(root)
    core = max((element for element in found if element.tag in CONTAINERS), key=lambda element: element.sum)
    path = [core]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(element.density for element in path)
    whole = max((place for place, element in enumerate(path) if element.tag == "article"), default=0)
    marked = max((place for place, element in enumerate(path) if element.tag in ARTICLES), default=len(path))
    for place in range(whole + 1, len(path)):
        inner, children = path[place - 1], path[place].children
        doubtful = link_lists(children) if place <= marked else [True] * len(children)
        path[place].children = [
            child if child is inner or not doubt or isinstance(child, Element) and (child.density >= threshold or child.tag in ("h1", "h2"))
            else " " if isinstance(child, str) or child.tag in BLOCK else ""
            for child, doubt in zip(children, doubtful, strict=True)
        ]


def blocks(root: Element) -> list[str]:
    """Texts of the blocks inside ``root``, white space turned into single spaces, without empty ones."""
    found: list[str] = []
    run: list[str] = []

    def end() -> None:
        if text := " ".join("".join(run).split()):
            found.append(text)
        run.clear()

    waiting: list[Element | str | None] = [root]
    while waiting:
        node = waiting.pop()
        if node is None:
            end()
        elif isinstance(node, str):
            run.append(node)
        elif node.tag == "br":
            run.append(" ")
        else:
            if node.tag in BLOCK:
                end()
                waiting.append(None)
            waiting += reversed(node.children)
    end()
    return found


def main_text(html: str | None) -> str:
    """The article of a page, one line for each block; empty if there is none."""
    tree = Tree()
    tree.feed(html or "")
    tree.close()
    leave_out(tree.root)
    keep_article(tree.root)
    return "\n".join(blocks(tree.root))


@F.pandas_udf(T.StringType())
def _main_texts(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def extract(html: Column) -> Column:
    """:func:`main_text` of a column; null gives an empty text."""
    return _main_texts(F.coalesce(html, F.lit("")))
