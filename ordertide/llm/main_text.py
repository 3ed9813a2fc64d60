"""Main text of web pages by minimum cut.

A page becomes a row of text blocks.  A classifier gives each block a cost for
being called boilerplate and one for being called content; blocks that are close to
each other on the page and in its element tree pay for different labels.  The
minimum cut of that graph is the cheapest labelling.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
# Elements without content, and elements whose content is never text of the page.
_DIGITS = re.compile(r"[0-9]+")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SILENT = frozenset(
    "script style title noscript template iframe object svg math canvas audio video select button textarea".split()
)
# Elements and words in class or id that mark boilerplate, and those that mark the article.
BOILERPLATE_TAGS = frozenset("nav footer aside form menu dialog".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "promoted related respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
BOILERPLATE_ROLES = frozenset("navigation banner contentinfo complementary search".split())
CONTENT_TAGS = frozenset(("article", "main"))

# Words that make a class describe the page's layout and not the element: "has-sidebar", "no-comments".
LAYOUT_WORDS = frozenset("has no with without not show hide hidden enable enabled disable disabled".split())

# What markup counts for, as costs of calling a block boilerplate (positive) or content (negative).
ARTICLE_LEAN, NAMED_ARTICLE_LEAN = 8.0, 4.0
BOILERPLATE_TAG_LEAN, BOILERPLATE_NAME_LEAN = -8.0, -6.0
# A word in a class of three and more words, like "share-price-news", says little.
LONG_NAME_LEAN = -1.0
# On a page without an article element, what holds this share of its text is hardly boilerplate, whatever its name.
MOST_OF_PAGE = 0.6
# Most that the fitted classifier of a block's text can add or take.
MAX_TEXT_COST = 3.0
# Markup that is certain enough to learn from.
CERTAIN = 6.0
# Cost of different labels for two blocks with the same parent element; less when further apart.
SMOOTHNESS = 1.0
# Pages from which the block classifier is fitted.
TRAINING_PAGES = 1000


def _name_lean(names: str) -> float:
    """What the class and id of an element say about it."""
    lean = 0.0
    for name in names.lower().split():
        words = re.findall(r"[a-z]+", name)
        if words and words[0] not in LAYOUT_WORDS and not BOILERPLATE_WORDS.isdisjoint(words):
            lean = min(lean, BOILERPLATE_NAME_LEAN if len(words) < 3 else LONG_NAME_LEAN)
    return lean


class _Element:
    """An open element; ``text`` and ``articles`` count what it holds once the page is read."""

    __slots__ = ("tag", "parent", "depth", "names", "role", "silent", "text", "articles", "lean")

    def __init__(self, tag: str, parent: _Element | None, names: str, role: str):
        self.tag, self.parent, self.names, self.role = tag, parent, names, role
        self.depth = parent.depth + 1 if parent else 0
        self.silent = tag in SILENT or bool(parent and parent.silent)
        self.text = self.articles = 0
        self.lean = 0.0

    def weigh(self, most: float) -> None:
        """Set ``lean``: how much the markup speaks for content here; the innermost element that says something decides.

        Elements with more than ``most`` characters of text are not boilerplate.
        """
        self.lean = self._own_lean(self.parent.lean, most)

    def _own_lean(self, above: float, most: float) -> float:
        if self.tag in ("html", "body"):
            return above
        named = _name_lean(self.names) if self.names else 0.0
        if self.tag in CONTENT_TAGS or self.role == "main":
            # Reader comments and teasers are articles too, by their names and surroundings.
            if above < 0 and (named < 0 or self.parent.articles > 1):
                return above
            return NAMED_ARTICLE_LEAN if named < 0 or above < 0 else ARTICLE_LEAN
        tagged = self.tag in BOILERPLATE_TAGS or (self.tag == "header" and above <= 0) or self.role in BOILERPLATE_ROLES
        own = min(BOILERPLATE_TAG_LEAN if tagged else 0.0, named)
        if self.text > most:
            own = 0.0
        return min(above, own) if own < 0 and above <= 0 else own or above


class _Blocks(HTMLParser):
    """Collects (element, text, characters inside links) of every block."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.at = self.root = _Element("", None, "", "")
        self.elements: list[_Element] = []
        self.blocks: list[tuple[_Element, str, int]] = []
        self._text: list[str] = []
        self._linked = self._links = 0

    def end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append((self.at, text, self._linked))
        self._text, self._linked = [], 0

    def _close(self, element: _Element) -> None:
        while self.at is not element.parent:
            self._links -= self.at.tag == "a"
            self.at = self.at.parent

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS:
            self.end_block()
            # A block element ends an open paragraph; a list item or cell ends the one before it.
            ends = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"),
                    "tr": ("tr",)}.get(tag, ())
            open_ = self.at
            while open_.parent and (open_.tag not in BLOCKS or open_.tag == "p"):
                if open_.tag == "p":
                    self._close(open_)
                    break
                open_ = open_.parent
            if ends and self.at.tag in ends:
                self._close(self.at)
        elif tag == "br":
            self._text.append(" ")
        if tag not in VOID:
            named = {k: v or "" for k, v in attrs if k in ("class", "id", "role")}
            self.at = _Element(tag, self.at, f"{named.get('class', '')} {named.get('id', '')}" if named else "", named.get("role", ""))
            self.elements.append(self.at)
            self._links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)  # outside SVG, a slash does not close an element

    def handle_endtag(self, tag: str) -> None:
        open_ = self.at
        while open_.parent and open_.tag != tag:
            if open_.tag in BLOCKS and tag not in BLOCKS:
                return  # an inline end tag does not close blocks
            open_ = open_.parent
        if open_.parent:
            if tag in BLOCKS:
                self.end_block()
            self._close(open_)

    def handle_data(self, data: str) -> None:
        if not self.at.silent:
            self._text.append(data)
            if self._links:
                self._linked += len(data.strip())


def page_blocks(html: str) -> list[tuple[_Element, str, int, float]]:
    """The page's blocks: element, text, characters inside links, and what the markup says about them."""
    parser = _Blocks()
    cut = html.rfind("<")
    # A page cut off inside a tag or comment ends before it.
    if cut >= 0 and ">" not in html[cut:] and re.match(r"<[a-zA-Z/!?]", html[cut:]):
        html = html[:cut]
    parser.feed(html)
    parser.close()
    parser.end_block()
    for element, text, linked in parser.blocks:
        element.text += max(len(text) - linked, 0)
    for element in reversed(parser.elements):  # elements come after those around them
        element.parent.text += element.text
        element.parent.articles += element.articles + (element.tag in CONTENT_TAGS and element.text > 0)
    page = parser.root
    for element in parser.elements:
        element.weigh(float("inf") if page.articles else MOST_OF_PAGE * page.text)
    return [(element, text, linked, element.lean) for element, text, linked in parser.blocks]


def _features(blocks: list[tuple[_Element, str, int, float]]) -> np.ndarray:
    return np.array([
        (1.0, np.log1p(len(text)) / 4, linked / len(text), text[-1] in ".!?:;\"'", 4 * sum(map(len, _DIGITS.findall(text))) / len(text))
        for _, text, linked, _ in blocks
    ]).reshape(-1, 5)


def fit_block_classifier(pages: list[str], steps: int = 300) -> np.ndarray:
    """Logistic weights of a block's text, learnt from blocks that the markup labels with certainty.

    Without labelled blocks of both kinds, all weights are zero.
    """
    blocks = [b for html in pages for b in page_blocks(html) if abs(b[3]) >= CERTAIN]
    x, y = _features(blocks), np.array([b[3] > 0 for b in blocks], float)
    weights = np.zeros(5)
    if 0 < y.sum() < len(y):
        share = np.where(y > 0, 0.5 / y.sum(), 0.5 / (len(y) - y.sum()))
        for _ in range(steps):
            weights -= 2.0 * (x.T @ (share * (1 / (1 + np.exp(-x @ weights)) - y)) + 1e-4 * weights)
    return weights


def _distance(a: _Element, b: _Element) -> int:
    steps = 0
    while a is not b:
        if a.depth >= b.depth:
            a = a.parent
        else:
            b = b.parent
        steps += 1
    return steps


def minimum_cut(excess: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay on the source side of a minimum cut.

    A node's excess is its capacity from the source, or to the sink if negative.
    Edges carry the same capacity both ways.  Flow runs in phases along shortest
    paths.  Nodes that could be on either side stay with the source.
    """
    excess = list(excess)
    near: list[list[int]] = [[] for _ in excess]
    head, room = [], []
    for a, b, capacity in edges:
        near[a].append(len(head))
        near[b].append(len(head) + 1)
        head += (b, a)
        room += (capacity, capacity)
    tiny = 1e-9
    while True:
        # Distance of every node to the nearest node with capacity left to the sink.
        level = [0 if e < -tiny else -1 for e in excess]
        queue = deque(i for i, e in enumerate(excess) if e < -tiny)
        while queue:
            i = queue.popleft()
            for k in near[i]:
                j = head[k]
                if level[j] < 0 and room[k ^ 1] > tiny:
                    level[j] = level[i] + 1
                    queue.append(j)
        sources = [i for i, e in enumerate(excess) if e > tiny and level[i] > 0]
        if not sources:
            return [x < 0 for x in level]
        tried = [0] * len(excess)
        for source in sources:
            path, i = [], source
            while excess[source] > tiny:
                if excess[i] < -tiny and path:
                    flow = min(excess[source], -excess[i], *(room[k] for k in path))
                    excess[source] -= flow
                    excess[i] += flow
                    for k in path:
                        room[k] -= flow
                        room[k ^ 1] += flow
                    path, i = [], source
                    continue
                while tried[i] < len(near[i]):
                    k = near[i][tried[i]]
                    if room[k] > tiny and level[head[k]] == level[i] - 1:
                        break
                    tried[i] += 1
                if tried[i] < len(near[i]):
                    path.append(k)
                    i = head[k]
                elif path:
                    i = head[path.pop() ^ 1]
                    tried[i] += 1
                else:
                    break


def main_text(html: str, weights: np.ndarray) -> str:
    """Blocks on the content side of the cut, in page order, separated by blank lines."""
    blocks = page_blocks(html)
    if not blocks:
        return ""
    scores = np.clip(_features(blocks) @ weights, -MAX_TEXT_COST, MAX_TEXT_COST)
    excess = [lean + score for (_, _, _, lean), score in zip(blocks, scores.tolist())]
    edges, last_child = [], {}
    for i, (element, _, _, _) in enumerate(blocks):
        if i:
            edges.append((i - 1, i, SMOOTHNESS / (1 + _distance(blocks[i - 1][0], element))))
        sibling = last_child.get(element.parent)
        if sibling is not None and sibling != i - 1:
            edges.append((sibling, i, SMOOTHNESS / 3))
        last_child[element.parent] = i
    content = minimum_cut(excess, edges)
    return "\n\n".join(text for (_, text, _, _), keep in zip(blocks, content) if keep)


def extract_main_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    training_pages: int = TRAINING_PAGES,
) -> DataFrame:
    """The article text of every page, as ``page_id, url, text``, one row per input row.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    reader comments are left out.  A null or empty page gives an empty text.

    Elements, classes and ids speak for or against a block, and so do its length,
    links and digits; the cut weighs both against the labels of its neighbours.  The text
    classifier is fitted on at most ``training_pages`` pages, picked by a hash of their id.
    Only those pages reach the driver.
    """
    source = pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html")
    )
    picked = source.select("page_id").na.drop().distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(training_pages)
    training = source.join(F.broadcast(picked), "page_id").select("html").limit(training_pages).collect()
    weights = fit_block_classifier([row.html for row in training])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 200) for i in range(0, batch.num_rows, 200)):
                texts = [main_text(html, weights) for html in part.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())],
                                                 names=["page_id", "url", "text"])

    kinds = dict(source.dtypes)
    return source.mapInArrow(extract, f"page_id {kinds['page_id']}, url string, text string")
