"""The main text of web pages, by inference on their element trees.

Each block element and each run of text is a node that belongs to the article,
to its surroundings, or holds both. What a node looks like (tag, names in its
attributes, amount of text, share of links) is evidence for its own state, and
potentials between parent and child tie the states together. Messages are
passed from the leaves up and from the root down, which gives every node's
exact marginal; the text runs that are more likely article than not are kept.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.page_layouts import labelled_pages
from paddock.llm.words import chunks

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose text is not shown as text.
HIDDEN = frozenset("script style template noscript title textarea select svg annotation annotation-xml iframe object".split())
#: What an opening tag closes if it is still open.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("td", "th", "tr")}
ARTICLE, AROUND, BOTH = range(3)
_NAME = re.compile(r"[a-z]+")
_LINK = re.compile(r"(?:\A|[\s\"'/])href\s*=", re.IGNORECASE)
#: A comment, a declaration, a tag, or text. Every alternative also ends with the page, so nothing is read twice.
_TOKEN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    |<(?:[!?]|/(?![a-z]))[^>]*>?
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:=\s*+(?:"[^"]*"?|'[^']*'?)|[^>])*+)>?
    |(?P<text><?[^<]+|<)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*+=\s*+(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")
#: A slash that ends a tag and no attribute value.
_CLOSED = re.compile(r"""(?:\A|[\s"'/])/\Z""")
_HIDDEN_ENDS = {tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?", re.IGNORECASE) for tag in HIDDEN}
_SMOOTHING = 0.5


class Tree:
    """Block elements and text runs of a page in page order, parents first.

    Markup that is broken or never ends is read as browsers do, in one pass.
    """

    def __init__(self, html: str) -> None:
        self.parents, self.evidence, self.texts, self.marks = [-1], [["tag=root"]], [None], [None]
        self._open, self._open_tags = [("", 0)], Counter()
        self._links, self._run, self._linked = False, [], 0
        at = 0
        while token := _TOKEN.match(html, at):
            at = token.end()
            if token["text"]:
                self._add_text(unescape(token["text"]))
            elif token["tag"]:
                tag, closed = token["tag"].lower(), _CLOSED.search(token["attributes"])
                if token["end"]:
                    self._end(tag)
                elif tag not in HIDDEN:
                    self._start(tag, token["attributes"])
                    if closed:
                        self._end(tag)
                elif not closed:
                    end = _HIDDEN_ENDS[tag].search(html, at)
                    at = end.end() if end else len(html)
        self._end_run()

    def _add(self, evidence: list[str], text: str | None, mark: str | None) -> int:
        self.parents.append(self._open[-1][1])
        self.evidence.append(evidence)
        self.texts.append(text)
        self.marks.append(mark)
        return len(self.parents) - 1

    def _add_text(self, text: str) -> None:
        self._run.append(text)
        self._linked += len(text) if self._links else 0

    def _end_run(self) -> None:
        if self._run:
            text = " ".join("".join(self._run).split())
            if text:
                size, links = text.count(" ") + 1, int(3.99 * min(1, self._linked / len(text)))
                self._add([f"links={links}", f"words={min(size, 100).bit_length()}"], text, None)
            self._run, self._linked = [], 0

    def _close(self) -> str:
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        return tag

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "a":  # links do not nest, and a mere anchor is none
            self._links = bool(_LINK.search(attributes))
        elif tag == "br":
            self._run.append(" ")
        elif tag in BLOCKS:
            self._end_run()
            while self._open[-1][0] == "p" or self._open[-1][0] in CLOSES.get(tag, ()):
                self._close()
            found = {m[1].lower(): unescape(m[2] or m[3] or m[4] or "").lower() for m in _ATTRIBUTE.finditer(attributes)}
            names = {n for a in ("class", "id", "role") for n in _NAME.findall(found.get(a, ""))}
            mark = "main" if "data-main" in found else "around" if "data-around" in found else None
            node = self._add([f"tag={tag}", *(f"name={n}" for n in sorted(names))], None, mark)
            if tag != "hr":
                self._open.append((tag, node))
                self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._links = False
        elif tag in BLOCKS:
            self._end_run()
            self._links = False  # one that was never closed ends with its block
            if self._open_tags[tag]:
                while self._close() != tag:
                    pass

    def states(self) -> list[int]:
        """The states that the marks ``data-main`` and ``data-around`` give."""
        found = [AROUND] * len(self.parents)
        for k, (parent, mark) in enumerate(zip(self.parents, self.marks)):
            found[k] = {"main": ARTICLE, "around": AROUND}.get(mark, found[parent] if k else AROUND)
            if mark == "main":
                while parent >= 0 and found[parent] == AROUND:
                    found[parent], parent = BOTH, self.parents[parent]
            elif found[k] == BOTH:
                found[k] = AROUND
        return found


@dataclass(frozen=True)
class TreeModel:
    """Logarithms of potentials: ``evidence`` by feature, ``edge`` by parent and child state."""

    evidence: dict[str, np.ndarray]
    edge: np.ndarray
    root: np.ndarray


def train(pages: Iterable[str]) -> TreeModel:
    """Estimate the potentials from pages with ``data-main`` and ``data-around`` marks."""
    seen, edge, states = Counter(), np.full((3, 3), _SMOOTHING), np.zeros(3)
    root = np.full(3, _SMOOTHING)
    for page in pages:
        tree = Tree(page)
        found = tree.states()
        root[found[0]] += 1
        for parent, state, evidence in zip(tree.parents, found, tree.evidence):
            states[state] += 1
            seen.update((e, state) for e in evidence)
            if parent >= 0:
                edge[found[parent], state] += 1
    evidence = {e: np.log([(seen[e, s] + _SMOOTHING) / (states[s] + 1) for s in range(3)]) for e in {e for e, _ in seen}}
    return TreeModel(evidence, np.log(edge / edge.sum(axis=1, keepdims=True)), np.log(root / root.sum()))


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


def marginals(model: TreeModel, trees: list[Tree]) -> list[np.ndarray]:
    """For each tree the probabilities of the three states of its nodes."""
    sizes = [len(t.parents) for t in trees]
    first = np.concatenate(([0], np.cumsum(sizes)))
    parent = np.concatenate([np.array(t.parents) + f for t, f in zip(trees, first)])
    neutral = np.zeros(3)
    belief = np.array([sum((model.evidence.get(e, neutral) for e in evidence), neutral) for t in trees for evidence in t.evidence])
    depth = np.zeros(len(parent), int)
    roots = first[:-1]
    inner = np.ones(len(parent), bool)
    inner[roots] = False
    for t, f in zip(trees, first):
        own: list[int] = []
        for p in t.parents:
            own.append(own[p] + 1 if p >= 0 else 0)
        depth[f : f + len(own)] = own
    levels = np.split(np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1])[1:]
    up = np.zeros_like(belief)
    for nodes in reversed(levels):
        up[nodes] = _log_sum(model.edge[None] + belief[nodes][:, None, :], 2)
        np.add.at(belief, parent[nodes], up[nodes])
    down = np.zeros_like(belief)
    down[roots] = model.root
    for nodes in levels:
        rest = (down + belief)[parent[nodes]] - up[nodes]
        message = _log_sum(rest[:, :, None] + model.edge[None], 1)
        down[nodes] = message - message.max(axis=1, keepdims=True)
    total = down + belief
    chance = np.exp(total - _log_sum(total, 1)[:, None])
    return [chance[a:b] for a, b in zip(first, first[1:])]


def extract(model: TreeModel, pages: list[str]) -> list[str]:
    """The main text of each page, one line per block."""
    trees = [Tree(p) for p in pages]
    if not trees:
        return []
    return ["\n".join(t for t, c in zip(tree.texts, chance) if t and c[ARTICLE] > 0.5) for tree, chance in zip(trees, marginals(model, trees))]


def main_texts(pages: DataFrame, training: Iterable[str] | None = None) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages``.

    ``text`` is the article without what stands around it: character
    references are decoded, white space within a block is one space, and blocks
    are joined by line feeds in page order. A page without an article, an empty
    or a null page has an empty text. Repeated rows each come back; other
    columns are ignored. ``training`` are labelled pages, by default those of
    ``page_layouts``.
    """
    model = pages.sparkSession.sparkContext.broadcast(train(labelled_pages() if training is None else training))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "html"):
            texts = extract(model.value, [h or "" for h in batch.column("html").to_pylist()])
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), "url", "html")
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")
