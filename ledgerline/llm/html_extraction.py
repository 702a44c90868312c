"""The main text of web pages by the distribution of text over their lines.

A page without its markup is a column of lines, one for each block of text.  Menus, adverts and footers are stretches
with little running text; the article is where text surges.  The text lengths are summed over a sliding window of
lines; between the point where the sums surge and the point where they dive lies a stretch of running text, and the
heaviest stretch marks the article.  The article's own short lines (headings, one-word paragraphs) belong to it, so
the cut is made at the borders of the element that encloses the stretch.

Lines inside elements that cannot hold article text, by their tag, role or class, count as empty.  An element around
the article itself is no such part, whatever its name: layout wrappers are often named after the sidebar beside the text.

End tags that HTML lets a page omit are understood: a paragraph ends where the next block begins, a list item or table
cell where the next one does.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements that hold other blocks.
CONTAINERS = frozenset("html body main article section div table tbody tr td center".split())
#: Elements that begin and end a line of their own.
BLOCKS = CONTAINERS | frozenset(
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr legend li menu nav ol option p pre summary tfoot th thead ul".split()
)
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript iframe xmp".split())
#: Elements that never hold article text.
ASIDE = frozenset("head nav aside footer form button select menu dialog template svg canvas object".split())
#: Elements that end where one of the same kind begins, unless an element of the second kind was opened since.
ENDED_BY_NEXT = {
    name: (kind.split(), within.split())
    for kind, within in (("li", "ul ol menu"), ("dt dd", "dl"), ("option", "select"), ("td th", "tr table"), ("tr", "table"), ("thead tbody tfoot", "table"))
    for name in kind.split()
}
#: Elements that an end tag or a new block inside them does not reach out of, but for those of tables.
CELLS = ["td", "th", "caption", "table"]
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Roles of page parts around the article.
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu menubar toolbar".split())
#: Words in a class or id that name such parts.
NAMES = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus
    footer gdpr masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo related replies
    share sharing sidebar skip social sponsor sponsored subscribe toolbar widget""".split()
)
#: Words that may stand beside these in a name inside the article, where "share-buttons" is a page part and "social-history" a section.
FORMS = frozenset("area bar block box button buttons container inner item items link links list outer section signup slot top unit wrap wrapper".split())
#: Those of them that name what readers wrote, which can be longer than the article.
COMMENTS = frozenset("comment comments disqus replies".split())
#: Characters from which a block counts as running text; shorter ones do if they end like a sentence.
RUNNING = 40

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
_ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
_WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")


@dataclass
class Line:
    text: str
    linked: int  # characters inside links
    element: int  # the innermost one of the page's tree

    @property
    def weight(self) -> int:
        return 0 if 2 * self.linked > len(self.text) else len(self.text)


class Tree:
    """The containers of a page and its elements set aside, numbered as they open; 0 is the page itself."""

    def __init__(self) -> None:
        self.parent, self.name, self.reason = [0], [""], [""]

    def add(self, parent: int, name: str, reason: str) -> int:
        self.parent.append(parent)
        self.name.append(name)
        self.reason.append(reason)
        return len(self.parent) - 1

    def sums(self, values: Iterable[tuple[int, int]]) -> list[int]:
        """For each element, the sum of the values in it and all elements inside."""
        total = [0] * len(self.parent)
        for element, value in values:
            total[element] += value
        for element in range(len(total) - 1, 0, -1):
            total[self.parent[element]] += total[element]
        return total

    def inside(self, chosen: Callable[[int], bool]) -> list[bool]:
        """For each element, whether it or one around it is chosen."""
        found = [False] * len(self.parent)
        for element in range(1, len(found)):
            found[element] = found[self.parent[element]] or chosen(element)
        return found

    def around(self, element: int) -> Iterator[int]:
        """The element and those around it, from the inside out."""
        while element:
            yield element
            element = self.parent[element]


def _sets_aside(name: str, attributes: str, in_article: bool) -> str:
    """Why an element is set aside: its "tag", its "name", or a name for "comments"; empty if it is not."""
    if name in ASIDE or name == "header" and not in_article:
        return "name" if name == "form" else "tag"
    if name in ("html", "body", "main", "article") or not attributes:
        return ""
    for key, value in _ATTRIBUTE.findall(attributes):
        key, value = key.lower(), value.strip("\"'")
        if key == "hidden" or key == "aria-hidden" and value == "true" or key == "role" and value.lower() in ROLES:
            return "name" if key == "role" else "tag"
        if key in ("class", "id"):
            for one in value.split():
                words = {w.lower() for w in _WORD.findall(one)}
                found = words & NAMES
                if found and (not in_article or words <= NAMES | FORMS):
                    return "comments" if found & COMMENTS else "name"
    return ""


def _wrappers(tree: Tree, lines: list[Line]) -> set[int]:
    """The elements set aside that hold the main or article element, or most of the running text of a page without one."""
    held = tree.sums((x.element, x.weight) for x in lines)
    aside = tree.inside(lambda e: bool(tree.reason[e]))
    for kind in ("main", "article"):
        first = next((e for e, name in enumerate(tree.name) if name == kind and held[e]), None)
        if first is not None:
            wrappers = {e for e in tree.around(first) if tree.reason[e]}
            others = tree.inside(lambda e: bool(tree.reason[e]) and e not in wrappers)
            within = sum(x.weight for x in lines if aside[x.element] and not others[x.element])
            # Cards and comments are articles too; they do not outweigh a text outside.
            return wrappers if kind == "main" or within >= sum(x.weight for x in lines if not aside[x.element]) else set()
    never = tree.inside(lambda e: tree.reason[e] == "tag")
    running = [x for x in lines if not never[x.element]]
    total, within = sum(x.weight for x in running), tree.sums((x.element, x.weight) for x in running)
    return {e for e, why in enumerate(tree.reason) if why and 2 * within[e] > total and (why != "comments" or within[e] == total)}


class _Open:
    """The open elements of a page."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, int, bool]] = []  # name, innermost element of the tree, whether in an article
        self.places: dict[str, list[int]] = {}

    def top(self) -> tuple[str, int, bool]:
        return self.stack[-1] if self.stack else ("", 0, False)

    def push(self, name: str, element: int, in_article: bool) -> None:
        self.places.setdefault(name, []).append(len(self.stack))
        self.stack.append((name, element, in_article))

    def last(self, names: Iterable[str]) -> int:
        return max((places[-1] for n in names if (places := self.places.get(n))), default=-1)

    def close(self, names: Iterable[str], within: Iterable[str]) -> None:
        """Close the last open element of ``names`` and all in it, if none of ``within`` was opened since."""
        at = self.last(names)
        if at >= 0 and at >= self.last(within):
            while len(self.stack) > at:
                self.places[self.stack.pop()[0]].pop()


def split_lines(page: str) -> tuple[list[Line], Tree]:
    """The page's non-empty blocks of text in order, and the tree of elements they lie in."""
    lines: list[Line] = []
    tree, opened = Tree(), _Open()
    pieces: list[str] = []
    linked = in_link = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            lines.append(Line(text, linked, opened.top()[1]))
        pieces.clear()
        linked = 0

    at, end = 0, len(page)
    while at < end:
        tag = page.find("<", at)
        tag = end if tag < 0 else tag
        if tag > at:
            text = html.unescape(page[at:tag])
            pieces.append(text)
            linked += len(text) if in_link else 0
        if tag == end:
            break
        if page.startswith("<!--", tag):
            close = page.find("-->", tag + 4)
            at = end if close < 0 else close + 3
            continue
        found = _TAG.match(page, tag)
        if not found:
            if page[tag + 1 : tag + 2] in ("!", "?", "/") or page[tag + 1 : tag + 2].isalpha():
                close = page.find(">", tag)
                at = end if close < 0 else close + 1
            else:  # a plain less-than sign
                pieces.append("<")
                at = tag + 1
            continue
        at = found.end()
        closing, name, attributes = found[1], found[2].lower(), found[3]
        if name in RAW:
            if not closing and not attributes.endswith("/"):
                close = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
                at = close.end() if close else end
            continue
        if name in BLOCKS:
            flush()
        elif name in ("br", "wbr"):
            pieces.append(" " if name == "br" else "")
        if name == "a":
            in_link = 0 if closing else 1
        if closing:
            if opened.places.get(name):
                opened.close((name,), () if name in CONTAINERS - {"div", "section"} else CELLS)
            continue
        if name in BLOCKS:
            if opened.places.get("p"):
                opened.close(("p",), CELLS)
            if name in ENDED_BY_NEXT:
                opened.close(*ENDED_BY_NEXT[name])
        # Elements without attributes matter only as containers, and where an end tag could be taken for another's.
        if name not in VOID and not attributes.endswith("/") and (attributes or name in CONTAINERS or name in ASIDE or name == "header" or opened.places.get(name)):
            _, element, in_article = opened.top()
            reason = _sets_aside(name, attributes, in_article)
            if reason or name in CONTAINERS:
                element = tree.add(element, name, reason)
            opened.push(name, element, in_article or name in ("article", "main"))
    flush()
    return lines, tree


def running_text(weights: list[int], window: int = 3) -> tuple[int, int]:
    """The stretch of lines with the most text between a surge and a dive of the window sums; empty if there is no text."""
    sums = [sum(weights[i : i + window]) for i in range(len(weights))]
    best, best_weight, surge, held = (0, 0), 0, None, 0
    for i in range(len(weights) + 1):
        if i < len(weights) and sums[i]:
            surge = i if surge is None else surge
            held += weights[i]
        elif surge is not None:
            if held > best_weight:
                best, best_weight = (surge, i), held
            surge, held = None, 0
    return best


def _home(tree: Tree, running: list[Line]) -> int:
    """The element whose lines are the article, given the running text of its stretch."""
    count = tree.sums((x.element, 1) for x in running)
    home = max(e for e in range(len(count)) if count[e] == len(running) and (not e or tree.name[e] in CONTAINERS))
    article = next((e for e in tree.around(home) if tree.name[e] in ("article", "main")), 0)
    if article:
        return article
    weight = tree.sums((x.element, x.weight) for x in running)
    in_article = tree.inside(lambda e: tree.name[e] in ("article", "main"))
    outermost = [e for e in range(1, len(count)) if in_article[e] and not in_article[tree.parent[e]]]
    heaviest = max(outermost, key=weight.__getitem__, default=0)
    if heaviest and 2 * weight[heaviest] > weight[0]:
        return heaviest
    if len(running) == 1:
        around = [e for e in tree.around(home) if tree.name[e] in CONTAINERS][1:2]
        return around[0] if around and tree.name[around[0]] not in ("html", "body") else home
    return home


def main_text(page: str | None, window: int = 3) -> str:
    """The article of a page: its blocks in order, one a line, white space folded; empty for a page without one."""
    lines, tree = split_lines(page or "")
    wrappers = _wrappers(tree, lines) if any(tree.reason) else set()
    aside = tree.inside(lambda e: bool(tree.reason[e]) and e not in wrappers)
    begin, end = running_text([0 if aside[x.element] else x.weight for x in lines], window)
    stretch = [x for x in lines[begin:end] if not aside[x.element]]
    if not stretch:
        return ""
    running = [x for x in stretch if x.weight and (len(x.text) >= RUNNING or x.text.endswith((".", "!", "?", "…", "。", "！", "？")))] or stretch
    home = _home(tree, running)
    inside = tree.inside(lambda e: e == home)
    return "\n".join(x.text for x in lines if not aside[x.element] and (not home or inside[x.element]))


def extract(page: Column, window: int = 3) -> Column:
    """The main text of a column of HTML pages; a null page counts as empty and gives an empty text."""

    @F.arrow_udf("string")
    def of_batch(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in pages:
            yield pa.array([main_text(p.as_py(), window) for p in batch], pa.string())

    return of_batch(page)
