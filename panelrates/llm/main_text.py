"""Extract the main text of web pages with a minimum cut.

A page becomes a row of text blocks.  What the elements around a block say, and
how it looks by its length and its share of links, tell how likely it is content
or boilerplate; these costs are the block's capacities to the two terminals of a
graph.  The weights of the looks are learnt from pages whose elements leave no
doubt, and then serve for blocks that stand in plain elements.  Blocks that follow one another, and blocks that
share a parent element, are joined by edges, so that one of them is rarely
labelled against the others.  The minimum cut is the cheapest labelling.

Elements that never hold article text (scripts, styles, menus and the like)
don't become blocks at all.  Neither do forms, unless the article stands in one,
as on pages with a form around everything; such a form loses only its controls
and their labels.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements without text of their own, by their content model in HTML.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Their content is text up to the end tag, whatever it looks like.
RAW = frozenset("script style textarea title noscript iframe template xmp".split())
# Elements that are never part of an article's text.
DROPPED = frozenset("head script style noscript iframe template button select textarea svg canvas object nav".split())
# Within a form these name or extend its controls.
OF_CONTROLS = frozenset("label legend datalist output".split())
# What can stand in a page's head. Anything else ends the head, whose end tag may be left out.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
# Elements that stand within a line; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
# An element that an opening tag closes when it is still open, as the HTML standard has it.
CLOSED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
}
CLOSES_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()
)

# What elements say about the blocks in them. Positive values speak for content.
ELEMENT = {"article": 4.0, "main": 3.0, "p": 1.0, "h1": 1.5, "blockquote": 0.5, "footer": -6.0, "header": -4.0, "aside": -6.0, "menu": -6.0}
# Words in class, id and role attributes that name boilerplate or content.
BOILERPLATE = re.compile(
    r"(^|[\s_-])(ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|disqus|footer|header|menu|modal|nav\w*|newsletter|notice|"
    r"popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget|complementary|contentinfo)([\s_-]|$)",
    re.I,
)
# Names that only tell what else the page has, such as "with-sidebar", and the heads of articles, such as "entry-header".
HAS_OTHER = re.compile(r"(?<![\w-])(?:with|without|has|have|no)[_-][\w-]+", re.I)
ARTICLE_HEAD = re.compile(r"(?<![\w-])(article|content|entry|main|page|post|story)[_-]+header(?![\w-])", re.I)
CONTENT = re.compile(r"(^|[\s_-])(article|body|content|entry|main|post|story|text)([\s_-]|$)", re.I)
NAMED_BOILERPLATE, NAMED_CONTENT = -6.0, 2.0
NO_DOUBT = 4.0  # elements that say this much label a block for training
# Log odds of content by looks: for any block, for 100 characters of text (500 at most), and for text that is all links.
LOOKS = (-0.5, 0.8, -4.0)
TRUST = 0.2  # how strongly the learnt weights are held to the general ones
NEXT_BLOCK, SAME_PARENT = 0.6, 0.4
LEAST_FLOW = 1e-9  # less counts as nothing

_TAG = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*(?:>|$)", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SPACE = re.compile(r"\s+")


@dataclass
class Block:
    text: str
    linked: int  # characters within links
    parent: int
    weight: float  # what the surrounding elements say
    form: int = 0  # the innermost form around it


@dataclass
class _Reader:
    """Collects the text between block tags, with the elements that are open there."""

    blocks: list[Block] = field(default_factory=list)
    open: list[tuple[str, float, int, bool]] = field(default_factory=list)  # name, weight, number, whether it is dropped
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    dropped: int = 0
    count: int = 0
    form: int = 0
    forms: dict[int, int] = field(default_factory=dict)  # each form with the one around it
    holding: set[int] = field(default_factory=set)  # forms in which an article or main element stands

    def text(self, text: str) -> None:
        if self.open and self.open[-1][0] == "head" and text.strip():
            self.close({"head"})
        if self.dropped or not text:
            return
        text = html.unescape(text) if "&" in text else text
        self.parts.append(text)
        if any(e[0] == "a" for e in self.open):
            self.linked += len(text.strip())

    def finish(self) -> None:
        text = _SPACE.sub(" ", "".join(self.parts)).strip()
        if text:
            around = [e for e in self.open if e[0] not in INLINE]
            parent = around[-2][2] if len(around) > 1 else 0
            self.blocks.append(Block(text, self.linked, parent, sum(e[1] for e in self.open), self.form))
        self.parts, self.linked = [], 0

    def close(self, names: frozenset | set, within: frozenset | set = frozenset()) -> None:
        """Close the nearest open element of these names, and all that it holds."""
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] in names:
                gone = self.open[at:]
                if any(e[0] not in INLINE for e in gone):
                    self.finish()
                self.dropped -= sum(e[3] for e in gone)
                self.form = next((self.forms[e[2]] for e in gone if e[0] == "form"), self.form)
                del self.open[at:]
                return
            if self.open[at][0] in within:
                return

    def start(self, name: str, attributes: str) -> None:
        if self.open and self.open[-1][0] == "head" and name not in IN_HEAD:
            if name == "head":
                return
            self.close({"head"})
        if name in CLOSES_PARAGRAPH:
            self.close({"p"}, {"article", "aside", "blockquote", "div", "footer", "header", "li", "main", "nav", "section", "td", "th"})
        if name in CLOSED_BY:
            self.close(CLOSED_BY[name], {"ul", "ol", "dl", "table", "select"})
        if name == "br":
            self.text(" ")
            return
        if name not in INLINE:
            self.finish()
        if name in VOID:
            return
        weight = ELEMENT.get(name, 0.0)
        if attributes and name not in ("html", "body"):
            named = ARTICLE_HEAD.sub(r"\1", HAS_OTHER.sub("", " ".join(a or b or c for a, b, c in _NAMES.findall(attributes))))
            weight += NAMED_BOILERPLATE * bool(BOILERPLATE.search(named)) or NAMED_CONTENT * bool(CONTENT.search(named))
        self.count += 1
        dropped = name in DROPPED or (self.form > 0 and name in OF_CONTROLS)
        self.open.append((name, weight, self.count, dropped))
        self.dropped += dropped
        if name == "form":
            self.forms[self.count] = self.form
            self.form = self.count
        elif name in ("article", "main"):
            self.holding.add(self.form)

    def article_blocks(self, looks: tuple[float, ...]) -> list[Block]:
        """The blocks outside forms, and those in forms that hold an article element or most of the text that looks like content."""
        size = dict.fromkeys([0, *self.forms], 0)
        for block in self.blocks if self.forms else []:
            size[block.form] += len(block.text) * (leaning(block, looks) > 0)
        for form, around in reversed(self.forms.items()):
            size[around] += size[form]
            if form in self.holding:
                self.holding.add(around)
        kept = {0: True}
        for form, around in self.forms.items():
            kept[form] = kept[around] and (form in self.holding or 2 * size[form] > size[0])
        return [block for block in self.blocks if kept[block.form]]


def read_blocks(page: str, looks: tuple[float, ...] = LOOKS) -> list[Block]:
    reader, at = _Reader(), 0
    while tag := _TAG.search(page, at):
        reader.text(page[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if tag[1]:
            reader.close({name}, {"td", "th"} if name in INLINE else frozenset())
            continue
        reader.start(name, tag[3])
        if name in RAW:
            end = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
            if name not in DROPPED and name != "title":
                reader.text(page[at : end.start() if end else len(page)])
            at = end.end() if end else len(page)
            reader.close({name})
    reader.text(page[at:])
    reader.finish()
    return reader.article_blocks(looks)


def leaning(block: Block, looks: tuple[float, ...] = LOOKS) -> float:
    """How much a block looks like content; negative for boilerplate."""
    size = len(block.text)
    return block.weight + looks[0] + looks[1] * min(size, 500) / 100 + looks[2] * min(1.0, block.linked / size)


def fit_looks(length: np.ndarray, linked: np.ndarray, content: np.ndarray, blocks: np.ndarray) -> tuple[float, ...]:
    """Logistic regression of content on looks, from numbers of blocks that look alike.

    Both kinds of blocks count the same in sum.  The weights start from
    ``LOOKS`` and are held to them, so a few odd pages don't turn them; without
    blocks of both kinds they stay as they are.
    """
    general = weights = np.array(LOOKS)
    of_kind = np.array([blocks[~content].sum(), blocks[content].sum()])
    if not of_kind.all():
        return LOOKS
    share = blocks / of_kind[content.astype(int)] / 2
    seen = np.stack([np.ones(len(length)), length, linked], 1)
    for _ in range(50):
        likely = 1 / (1 + np.exp(-seen @ weights))
        slope = seen.T @ (share * (likely - content)) + TRUST * (weights - general)
        bend = (seen * (share * likely * (1 - likely))[:, None]).T @ seen + TRUST * np.eye(3)
        step = np.linalg.solve(bend, slope)
        weights = weights - step / max(1.0, np.abs(step).max())
    return tuple(weights.tolist())


def learn_looks(pages: DataFrame, html_column: str = "html", most_pages: int = 20_000) -> tuple[float, ...]:
    """Weights of a block's looks, learnt from blocks whose elements say clearly what they are.

    About ``most_pages`` pages are read, chosen by a hash of their columns.
    Only numbers of blocks by rounded looks leave the tasks, a few thousand at
    most.  Without such blocks, as in an empty table, the result is ``LOOKS``.
    """
    plain = [F.col(f"`{c}`") for c, kind in pages.dtypes if "map" not in kind and "variant" not in kind]
    every = max(1, pages.count() // most_pages)
    sample = pages.where(F.pmod(F.xxhash64(*plain), F.lit(every)) == 0).select(F.col(html_column).alias("html"))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clear = [b for page in batch.column("html") for b in read_blocks(page.as_py() or "") if abs(b.weight) >= NO_DOUBT]
            yield pa.record_batch(
                [
                    pa.array([min(len(b.text), 500) // 5 for b in clear], pa.int32()),
                    pa.array([round(10 * min(1.0, b.linked / len(b.text))) for b in clear], pa.int32()),
                    pa.array([b.weight > 0 for b in clear], pa.bool_()),
                ],
                ["length", "linked", "content"],
            )

    alike = sample.mapInArrow(look, "length int, linked int, content boolean").groupBy("length", "linked", "content")
    found = alike.agg(F.count("*").alias("blocks")).orderBy("length", "linked", "content").toPandas()
    return fit_looks(found["length"].to_numpy(float) / 20, found["linked"].to_numpy(float) / 10, found["content"].to_numpy(bool), found["blocks"].to_numpy(float))


def edges_between(blocks: list[Block]) -> list[tuple[int, int, float]]:
    """Neighbours on the page, and each block with the previous one of the same parent."""
    edges, last = [], {}
    for k, block in enumerate(blocks):
        if k:
            edges.append((k - 1, k, NEXT_BLOCK))
        if block.parent in last:
            edges.append((last[block.parent], k, SAME_PARENT))
        last[block.parent] = k
    return edges


def minimum_cut(leanings: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay on the content side of the cheapest cut.

    A node that leans to content pays its leaning if it is cut off, any other
    pays for staying; an edge costs its weight if its ends part.  Flow is sent
    in phases: one search sets every node's distance from the content side,
    then all paths along growing distances are filled.  The work of a phase
    follows the number of blocks, and few phases are needed.
    """
    n = len(leanings)
    supply = [max(x, 0.0) for x in leanings]
    demand = [max(-x, 0.0) for x in leanings]
    room: list[dict[int, float]] = [{} for _ in range(n)]
    for a, b, weight in edges:
        room[a][b] = room[a].get(b, 0.0) + weight
        room[b][a] = room[b].get(a, 0.0) + weight
    near = [list(r) for r in room]
    while True:
        reached = [k for k in range(n) if supply[k] > LEAST_FLOW]
        distance = [-1] * n
        for a in reached:
            distance[a] = 0
        sources = reached.copy()
        for a in reached:  # grows while it is read
            for b, left in room[a].items():
                if left > LEAST_FLOW and distance[b] < 0:
                    distance[b] = distance[a] + 1
                    reached.append(b)
        if not any(demand[a] > LEAST_FLOW for a in reached):
            return [d >= 0 for d in distance]
        tried = [0] * n  # neighbours of each node that lead nowhere in this phase
        for source in sources:
            path = [source]
            while path and supply[source] > LEAST_FLOW:
                a = path[-1]
                if demand[a] > LEAST_FLOW:
                    steps = list(zip(path, path[1:]))
                    flow = min(supply[source], demand[a], *(room[x][y] for x, y in steps))
                    supply[source] -= flow
                    demand[a] -= flow
                    for x, y in steps:
                        room[x][y] -= flow
                        room[y][x] += flow
                    path = [source]
                elif tried[a] == len(near[a]):
                    path.pop()
                    if path:
                        tried[path[-1]] += 1
                else:
                    b = near[a][tried[a]]
                    if room[a][b] > LEAST_FLOW and distance[b] == distance[a] + 1:
                        path.append(b)
                    else:
                        tried[a] += 1


def main_text(page: str | None, looks: tuple[float, ...] = LOOKS) -> str:
    """The text blocks of a page's article, one per line; empty if it has none."""
    blocks = read_blocks(page or "", looks)
    kept = minimum_cut([leaning(b, looks) for b in blocks], edges_between(blocks))
    return "\n".join(b.text for b, stays in zip(blocks, kept) if stays)


def extract(pages: DataFrame, html_column: str = "html", looks: tuple[float, ...] = LOOKS) -> DataFrame:
    """All rows without their HTML, with the main ``text`` instead; ``looks`` are weights from ``learn_looks``.

    A missing or empty page has an empty text.  A column named ``text`` is replaced.
    """
    kept = [c for c in pages.columns if c not in (html_column, "text")]
    rows = pages.select(*[F.col(f"`{c}`") for c in kept], F.col(html_column).alias("_html"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py(), looks) for page in batch.column("_html")], pa.string())
            yield pa.record_batch([*[batch.column(c) for c in kept], texts], [*kept, "text"])

    schema = rows.drop("_html").schema.add("text", "string")
    return rows.mapInArrow(read, schema)
