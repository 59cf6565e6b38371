"""Main text of web pages by scoring the element tree.

Each paragraph earns points for its length and commas and passes them to its
ancestors, less with each step.  An element's points are cut by its share of
link text.  The element with the most points holds the article.  Inside an
article or main element all that stands beside it belongs to it, except asides
and lists of links; elsewhere siblings that score well, or read like its
paragraphs, do.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from itertools import chain, groupby, islice, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import prepare


_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""", re.S)
#: Where a quote is never closed, tags end at the next ``>``.
_PLAIN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++)))?""")

#: Characters of text from which a neighbour of the best element belongs to it if it has few links.
SENTENCE = 60
#: How far up the tree a tag closes elements, and a paragraph passes points.
REACH = 100
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Their content is no markup.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
DROPPED = frozenset("nav aside footer header form script style textarea title iframe noscript template button select "
                    "menu dialog svg math object canvas audio video head noembed noframes".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var".split())
#: A start tag ends an open element of these kinds.
ENDS = {t: frozenset({t}) for t in ("li", "option", "tr")} | {t: frozenset({"dd", "dt"}) for t in ("dd", "dt")} \
    | {t: frozenset({"td", "th"}) for t in ("td", "th")}
#: Such elements keep what is open around them open.
SCOPES = frozenset("table ul ol dl select td th body html".split())
#: Words in a class, id or role of parts that are not the article.
ASIDE = frozenset("ad ads adv advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments "
                  "consent cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter "
                  "notice notices notification outbrain pager pagination popup promo promotion promoted recommended "
                  "related reply replies respond share sharing shoutbox sidebar signup skyscraper social sponsor "
                  "sponsored subscribe taboola toolbar widget complementary contentinfo search alert".split())
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: Elements that hold text of the article itself; only names made of such words alone tell that they don't.
TEXTS = HEADINGS | {"p", "pre", "blockquote", "li", "td", "th", "dd", "dt"}
#: What follows these in a name is not what the element is.
BESIDE = frozenset("has with no without".split())


class Element:
    """An element with its texts and child elements in page order."""

    __slots__ = ("tag", "parent", "parts", "points", "length", "links", "dropped")

    def __init__(self, tag: str, parent: Element | None, dropped: bool = False):
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.parts: list[str | Element] = []
        self.points = 0.0
        self.length = self.links = 0


def _aside(tag: str, attributes: str) -> bool:
    if tag in DROPPED:
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    for key, *values in _ATTRIBUTE.findall(attributes):
        key, value = key.lower(), "".join(values)
        if key == "hidden" or key == "aria-hidden" and value.lower() == "true" \
                or key == "style" and re.search(r"display\s*:\s*none", value, re.I):
            return True
        for name in value.split() if key in ("class", "id", "role") else ():
            words = re.sub(r"([a-z])([A-Z])", r"\1-\2", name).lower().replace("_", "-").split("-")
            words = [*takewhile(lambda w: w not in BESIDE, words)]
            if words and (ASIDE.issuperset(words) if tag in TEXTS else not ASIDE.isdisjoint(words)):
                return True
    return False


def _up(node: Element) -> Iterator[Element]:
    """The node and those around it, without the root, as far as tags reach."""
    return takewhile(lambda n: n.parent is not None, islice(_line(node), REACH))


def _line(node: Element | None) -> Iterator[Element]:
    while node:
        yield node
        node = node.parent


def _next(markup: Iterator[re.Match], skip: int | None) -> re.Match | None:
    try:
        return markup.send(skip)
    except StopIteration:
        return None


def _markup(page: str) -> Iterator[re.Match]:
    """Tags and comments, in time that grows with the page whatever is in it; goes on from a place that is sent."""
    pattern, at, last = _MARKUP, 0, page.rfind(">")
    while (at := page.find("<", at)) >= 0 and (at < last or page.startswith("<!--", at)):
        found = pattern.match(page, at)
        if not found and pattern is _MARKUP and page[at + 1: at + 3].lstrip("/")[:1].isalpha():
            pattern = _PLAIN
            continue
        at = (yield found) or found.end() if found else at + 1


def parse(page: str) -> Element:
    """The element tree of a page; missing end tags are made up as browsers do, roughly."""
    root = node = Element("html", None)
    at, found_markup, skip = 0, _markup(page), None
    while m := _next(found_markup, skip):
        skip = None
        if m.start() > at:
            node.parts.append(page[at: m.start()])
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if m[1]:
            for found in _up(node):
                if found.tag == tag:
                    node = found.parent
                if found.tag == tag or tag in INLINE and found.tag not in INLINE:
                    break
            continue
        if tag in VOID:
            if tag in ("br", "hr"):
                node.parts.append(" ")
            continue
        ends = ENDS.get(tag, frozenset()) if tag in ENDS or tag in INLINE else frozenset({"p"})
        if tag in ENDS:
            ends |= {"p"}
        if ends:
            last = None
            for found in _up(node):
                if found.tag in ends:
                    last = found
                elif found.tag in SCOPES or found.tag == "div":
                    break
            node = last.parent if last else node
        child = Element(tag, node, _aside(tag, m[3]))
        node.parts.append(child)
        if tag in RAW:
            end = re.compile(rf"</{tag}[\s/>]", re.I).search(page, at)
            at = skip = page.find(">", end.start()) + 1 or len(page) if end else len(page)
        elif not m[3].endswith("/") or tag not in ("svg", "path"):
            node = child
    if at < len(page):
        node.parts.append(page[at:])
    return root


def _kept(root: Element) -> list[Element]:
    """Elements outside dropped parts, parents before children."""
    out, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        out.append(node)
        waiting += [p for p in reversed(node.parts) if isinstance(p, Element) and not p.dropped]
    return out


def text_of(nodes: list[str | Element]) -> str:
    """The text of elements in page order: blocks, and runs of white space in them, part by one space."""
    out: list[str] = []
    waiting: list[str | Element] = list(reversed(nodes))
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            out.append(part)
        elif not part.dropped:
            if part.tag in INLINE:
                waiting += reversed(part.parts)
            else:
                waiting += [" ", *reversed(part.parts), " "]
    return " ".join(html.unescape("".join(out)).split())


def _score(nodes: list[Element]) -> None:
    for node in reversed(nodes):  # children first
        own = "".join(p for p in node.parts if isinstance(p, str))
        node.length += len(own.strip())
        if node.tag == "a":
            node.links = node.length
        if node.parent:
            node.parent.length += node.length
            node.parent.links += node.links
    for node in nodes:
        if node.tag in INLINE or node.tag in HEADINGS:
            continue
        # text right inside a block, with its inline parts, is a paragraph
        runs = [p if isinstance(p, str) else p for p in node.parts if isinstance(p, str) or p.tag in INLINE]
        length = sum(len(p.strip()) if isinstance(p, str) else p.length - p.links for p in runs)
        if not length:
            continue
        commas = sum(p.count(",") for p in runs if isinstance(p, str))
        points = min(1.0, length / 25) + commas + min(length / 100, 3.0)
        first, share = (node.parent if node.tag in ("p", "pre", "blockquote", "td", "li") else node), 1.0
        for step, above in enumerate(islice(_line(first), REACH), 1):
            above.points += points * share
            share = 1 / (2 * step)


def _one_link(part: str | Element) -> bool:
    """Whether a part is a paragraph with a single link."""
    return isinstance(part, Element) and part.tag == "p" and sum(
        isinstance(p, Element) and p.links > 0 for p in part.parts) == 1


def _link_heavy(parts: list[str | Element]) -> bool:
    """Whether most of the text of these neighbours is links."""
    length = sum(len(p.strip()) if isinstance(p, str) else p.length for p in parts if isinstance(p, str) or not p.dropped)
    return 2 * sum(p.links for p in parts if isinstance(p, Element) and not p.dropped) > length


def _within(home: Element, best: Element) -> list[str | Element]:
    """``best`` and what stands beside it and its ancestors inside ``home``, in page order."""
    before: list[list[str | Element]] = []
    after: list[str | Element] = []
    node = best
    while node is not home:
        sides: tuple[list[str | Element], list[str | Element]] = [], []
        side = 0
        # loose text and the inline elements in it are one paragraph
        for loose, run in groupby(node.parent.parts, lambda p: isinstance(p, str) or p.tag in INLINE and p is not node):
            parts = list(run)
            for group in [parts] if loose else [[p] for p in parts]:
                if group[0] is node:
                    side = 1
                elif not loose and group[0].tag in HEADINGS or _one_link(group[0]) or not _link_heavy(group):
                    sides[side].extend(group)
        before.append([*sides[0], " "])
        after += [" ", *sides[1]]
        node = node.parent
    return [*chain.from_iterable(reversed(before)), best, *after]


def main_text(page: str | None) -> str:
    """The article of a page as plain text; empty if there is none."""
    if not page or not page.strip():
        return ""
    root = parse(page)
    nodes = _kept(root)
    _score(nodes)

    def merit(node: Element) -> float:
        return node.points * (1 - node.links / node.length) if node.length else 0.0

    blocks = [n for n in nodes if n.tag not in INLINE and n.tag not in HEADINGS]
    best = max(blocks, key=merit)
    if not merit(best):
        return text_of([best]) if best.length > best.links else ""
    if best is root or best.tag == "body":
        return text_of([best])
    home = best.parent
    while home and home.tag not in ("article", "main"):
        home = home.parent
    if home:
        return text_of(_within(home, best))
    enough, chosen, headings = max(1.0, merit(best) / 5), [], []
    before_best = True
    for part in best.parent.parts:
        if part is best:
            chosen += [*headings, part]
            before_best, headings = False, []
        elif isinstance(part, Element) and not part.dropped and part.length:
            density = part.links / part.length
            if part.tag in HEADINGS:
                headings.append(part)
            elif merit(part) >= enough or density < 0.25 and (part.tag == "p" or part.length >= SENTENCE):
                chosen += [*headings, part]
                headings = []
            elif not before_best:
                headings = []
    return text_of(chosen)


def extract_pages(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars (code points).

    Reads page_id, url and html; other columns are ignored.  A null or blank
    page, and one of links or dropped parts only, has an empty text.  Repeated
    rows are read each by itself.
    """
    prepare(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(list(map(len, texts)), pa.int64())], ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")
