"""Extract the main text of web pages by a minimum cut between content and boilerplate.

A page becomes its text blocks.  A small linear classifier looks at a block's
length, links and surrounding elements; what it says is the capacity of the
block's edge to the content or to the boilerplate terminal.  Blocks that follow
each other, and neighbouring blocks of one element, are tied by smoothness
edges that weaken with their distance in the document tree.  The cheapest cut
labels all blocks at once.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: A tag ends at the first ">" outside a quoted value; quotes elsewhere are part of a name.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
#: Every part takes in whatever it has read, so a page is read once however it is broken.
#: A head needs no end tag, so it is no part of its own: only its title has text.  A title without an end stops before the body.
_PART = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<svg(?=[\s/>]){_ATTRIBUTES}(?<=/)>"""
    rf"""|<title(?=[\s/>]){_ATTRIBUTES}>.*?(?:</title\s*>|(?=</head|<body)|\Z)"""
    rf"""|<(script|style|noscript|template|svg|iframe)(?=[\s/>]){_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"""
    rf"""|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(>|\Z)|<[/!?][^>]*+(?:>|\Z)|([^<]+|<)""", re.I | re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"']\S*+)))?+""")

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new one of the same kind ends.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())

#: What an element says about the text in it: above 0 for content.
ELEMENTS = {"article": 4.0, "main": 3.0, "nav": -8.0, "footer": -8.0, "aside": -8.0, "menu": -8.0, "dialog": -8.0,
            "button": -8.0, "select": -8.0, "textarea": -8.0, "header": -8.0}
#: A form that holds one of these goes around a page, not around fields.
STRUCTURE = frozenset("article main nav header footer aside section h1".split())
FIELDS = frozenset("input select textarea button".split())
#: A form with more text for each of its fields holds other things too.
FIELD_TEXT = 200

#: Names of elements are read as words: "readerComments", "side-bar" and "sub_menu" are "reader comments", "side bar" and "sub menu".
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
#: These say how a page is laid out, or what an article is about.
LAYOUT = re.compile(r"\b(?:has|hide|layout|no|not|template|with|without)\b|^(?:category|content side ?bar|format|tag|topic|type)\b")
#: Around these articles are comments, teasers or advertisements; in other boilerplate an article is the page's own.
OTHERS = re.compile(r"\b(?:ads?|ad ?sense|adsby\w+|advert\w*|comments?(?:area|box|form|list|section|wrap)?|disqus|footer|"
                    r"(?:foot|main|side|sub|top)?nav(?:bar|igation|menu)?|promos?|promoted|promotions?|related|replies|respond|"
                    r"side ?bars?|sponsor\w*)\b")
BOILERPLATE = re.compile(OTHERS.pattern + r"|\b(?:banners?|bread ?crumbs?|complementary|consent|contentinfo|cookies?(?:bar|banner|bot|consent|law|"
                         r"notice|policy)?|gdpr|mast ?head|(?:drop ?down|main|mega|side|sub|top)?menus?|modal|news ?letters?|notices?|pager|pagination|"
                         r"pop ?ups?|shar(?:e|ing)|sign ?up|social|subscribe|subscription|tool ?bar)\b|^widgets?\b")
CONTENT = re.compile(r"\b(?:article|content|entry|main|post|story)\b")
#: More than all ties of a block can weigh: no cut takes plain text that nothing marks as boilerplate.
CERTAIN = 1e6
TIE = 1.5


class _Form:
    __slots__ = ("chars", "fields", "structure")

    def __init__(self):
        self.fields, self.chars, self.structure = 0, 0, False

    def holds_fields_only(self, page_chars: int) -> bool:
        """Whether its text belongs to its fields; some sites write a form around each whole page."""
        return not self.structure and self.chars <= FIELD_TEXT * max(1, self.fields) and self.chars < page_chars


class _Element:
    __slots__ = ("depth", "field", "form", "good", "bad", "others", "tag", "up")

    def __init__(self, tag: str, up: _Element | None, attributes: str = ""):
        self.tag, self.up, self.depth, self.field = tag, up, up.depth + 1 if up else 0, False
        self.good, self.bad, self.others, self.form = (up.good, up.bad, up.others, up.form) if up else (0.0, 0.0, False, None)
        if tag in ("article", "main") and not self.others:
            self.bad = 0.0
        if tag == "form":
            self.form = _Form()
        elif self.form and tag in STRUCTURE:
            self.form.structure = True
        value = ELEMENTS.get(tag, 0.0)
        if tag == "header" and self.good >= ELEMENTS["article"]:
            value = 0.0  # an article's own header holds its headline
        self.others |= tag in ("nav", "footer", "aside")
        for name in _names(attributes) if attributes and tag not in ("html", "body") else ():
            if LAYOUT.search(name):
                continue
            if BOILERPLATE.search(name):
                value = min(value, -8.0)
                self.others |= bool(OTHERS.search(name))
            elif CONTENT.search(name) and value >= 0:
                value = max(value, 2.0)
        self.good, self.bad = max(self.good, value), min(self.bad, value)


def _names(attributes: str) -> Iterator[str]:
    """The words of each class, id and role that an element has."""
    for key, *values in _ATTRIBUTE.findall(attributes):
        if key.lower() in ("class", "id", "role"):
            for name in "".join(values).split():
                yield " ".join(_NAME_WORD.findall(name)).lower()


def blocks(page: str) -> list[tuple[str, float, _Element]]:
    """Text, share of linked characters and element of each text block in page order."""
    found, at, text, linked, in_link = [], _Element("", None), [], 0, 0
    is_open: Counter[str] = Counter()

    def end() -> None:
        nonlocal text, linked
        if text:
            joined = " ".join(html.unescape("".join(text)).split())
            if joined:
                found.append((joined, min(1.0, linked / len(joined)), at))
                if at.form:
                    at.form.chars += len(joined)
        text, linked = [], 0

    for part in _PART.finditer(page):
        written = part[6]
        if part[5] == "" and "=" not in part[4]:
            written = part[0]  # no tag, as no ">" follows
        if written:
            text.append(written)
            linked += len(written) if in_link else 0
            continue
        tag = (part[3] or "").lower()
        if not tag or part[5] == "":
            continue
        if tag in FIELDS and not part[2] and not re.search(r"type\s*=\s*[\"']?hidden", part[4], re.I):
            at.field = True
            if at.form:
                at.form.fields += 1
        if tag == "br":
            text.append(" ")
        elif tag == "a":
            in_link = 0 if part[2] else 1
        elif tag in INLINE:
            continue
        else:
            end()
            if part[2]:
                in_link = 0
                while is_open[tag]:
                    is_open[at.tag] -= 1
                    at, closed = at.up, at.tag
                    if closed == tag:
                        break
            elif tag not in VOID:
                if tag in SELF_CLOSING and at.tag == tag:
                    is_open[tag] -= 1
                    at = at.up
                at = _Element(tag, at, part[4])
                is_open[tag] += 1
    end()
    return found


def _leaning(text: str, linked: float, element: _Element, page_chars: int) -> float:
    """What the classifier says of a block: above 0 for content."""
    heading = 1.0 if element.tag in ("h1", "h2", "h3") else 0.0
    form = -8.0 if element.form and (element.field or element.form.holds_fields_only(page_chars)) else 0.0
    if not linked and not element.bad and not form:
        return CERTAIN
    return element.good + min(element.bad, form) + heading + min(2.0, math.log2(1 + len(text) / 80)) - 2.5 * linked


def _distance(one: _Element, two: _Element) -> int:
    steps = 0
    while one is not two:
        if one.depth >= two.depth:
            one = one.up
        else:
            two = two.up
        steps += 1
    return steps


def minimum_cut(leanings: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """True for each node on the source's side of the cheapest cut.

    A leaning above 0 is a capacity from the source, one below 0 a capacity to
    the sink; ties have their capacity both ways.  The flow grows along
    shortest paths, a whole level graph at a time.
    """
    n = len(leanings)
    source, sink = n, n + 1
    edges: list[list[int]] = [[] for _ in range(n + 2)]
    to, room = [], []

    def join(a: int, b: int, forth: float, back: float) -> None:
        edges[a].append(len(to))
        edges[b].append(len(to) + 1)
        to.extend((b, a))
        room.extend((forth, back))

    for i, x in enumerate(leanings):
        join(source, i, x, 0.0) if x > 0 else join(i, sink, -x, 0.0)
    for a, b, capacity in ties:
        join(a, b, capacity, capacity)
    while True:
        level = [-1] * (n + 2)
        level[source], queue = 0, deque([source])
        while queue:
            a = queue.popleft()
            for e in edges[a]:
                if room[e] > 1e-9 and level[to[e]] < 0:
                    level[to[e]] = level[a] + 1
                    queue.append(to[e])
        if level[sink] < 0:
            return [x >= 0 for x in level[:n]]
        turn, path, a = [0] * (n + 2), [], source
        while True:
            if a == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                cut = next(i for i, e in enumerate(path) if room[e] <= 1e-9)
                a = to[path[cut] ^ 1]
                del path[cut:]
            elif turn[a] < len(edges[a]):
                e = edges[a][turn[a]]
                if room[e] > 1e-9 and level[to[e]] == level[a] + 1:
                    path.append(e)
                    a = to[e]
                else:
                    turn[a] += 1
            elif path:
                a = to[path.pop() ^ 1]
                turn[a] += 1
            else:
                break


def main_text(page: str | None) -> str:
    """The content blocks of a page, one a line; empty for a null page or one without content."""
    found = blocks(page or "")
    page_chars = sum(len(b[0]) for b in found)
    leanings = [_leaning(*b, page_chars) for b in found]
    if all(x > 0 for x in leanings):
        return "\n".join(b[0] for b in found)
    ties, last = [], {}
    for i, (_, _, element) in enumerate(found):
        if i:
            ties.append((i - 1, i, TIE / (1 + _distance(found[i - 1][2], element))))
        near = last.get(id(element.up))
        if near is not None:
            ties.append((near, i, TIE / 2))
        last[id(element.up)] = i
    return "\n".join(b[0] for b, content in zip(found, minimum_cut(leanings, ties), strict=True) if content)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id, url, html``).

    Null and empty pages and those without content have an empty text.  Repeated
    rows stay, an empty table has no rows, and extra columns are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(p) for p in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    rows = pages.select("page_id", "url", "html")
    return rows.mapInArrow(run, T.StructType([rows.schema["page_id"], rows.schema["url"], T.StructField("text", T.StringType()),
                                              T.StructField("n_chars", T.LongType())]))
