"""Extract the main text of web pages with a graphical model on their element trees.

Every block element is content or not. What speaks for one or the other is its tag, its class
and id words, and its text; and elements mostly are what their parent is. Messages passed up
the tree from the leaves and down again from the root (sum-product) weigh all of it together
and give each element's probability. The weights are learned from labelled pages.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.page_examples import labelled_pages

#: Elements that start a new block of text. All others stand within a line.
BLOCKS = frozenset("address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
                   "header hr html label legend li main menu nav ol option p pre search section select summary table tbody td tfoot th thead tr ul".split())
#: Elements whose contents are no text of the page.
UNSEEN = frozenset("script style title noscript template textarea iframe object svg math".split())
#: Blocks that may stand in a paragraph; all others end it.
IN_PARAGRAPH = frozenset(["button", "label", "option", "select"])
#: A new element of the first kind ends an open one of the second, but not beyond one of the third.
ENDS = {"li": (("li",), ("ul", "ol", "menu", "dir")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)), "option": (("option",), ("select",)),
        "tr": (("tr",), ("table",)), "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table"))}
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^"'>]|"[^"]*"|'[^']*')*+(?=>)|[^>]*)>""", re.S)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
LABEL = re.compile(r'data-content="(yes|no)"')
PAGES_AT_ONCE = 256


@dataclass
class Tree:
    """Block elements of one or more pages: each one's parent (-1 for a root), depth and features, and their texts in order."""

    parents: list[int] = field(default_factory=list)
    depths: list[int] = field(default_factory=list)
    features: list[list[str]] = field(default_factory=list)
    labels: list[bool] = field(default_factory=list)
    texts: list[tuple[int, str]] = field(default_factory=list)
    linked: dict[int, int] = field(default_factory=dict)  # characters in links, by element

    def add(self, page: str) -> None:
        """Read one page, however broken its markup."""
        tags, open_ = ["html"], [self._element(-1, "html", "")]
        held: list[str] = []
        link, at = False, 0

        def end_block() -> None:
            text = " ".join("".join(held).split())
            held.clear()
            if text:
                self.texts.append((open_[-1], text))

        def close(index: int) -> None:
            if index > 0:
                del tags[index:], open_[index:]

        while at < len(page):
            found = MARKUP.search(page, at)
            text = page[at:found.start() if found else None]
            if text:
                held.append(html.unescape(text) if "&" in text else text)
                if link:
                    self.linked[open_[-1]] = self.linked.get(open_[-1], 0) + len(text)
            if not found:
                break
            at = found.end()
            if not found[2]:
                continue
            ends, tag = bool(found[1]), found[2].lower()
            if tag in UNSEEN and not ends:
                last = re.compile(rf"</{tag}[^>]*(?:>|\Z)", re.I).search(page, at)
                at = last.end() if last else len(page)
            elif tag == "a":
                link = not ends
            elif tag == "br":
                held.append(" ")
            elif tag in BLOCKS:
                end_block()
                link = False
                if ends:
                    if tag in tags:
                        close(len(tags) - 1 - tags[::-1].index(tag))
                    continue
                if tag not in IN_PARAGRAPH and tags[-1] == "p":
                    close(len(tags) - 1)
                if tag in ENDS:
                    same, beyond = ENDS[tag]
                    for i in range(len(tags) - 1, 0, -1):
                        if tags[i] in beyond:
                            break
                        if tags[i] in same:
                            close(i)
                            break
                if tag not in ("html", "body", "hr"):
                    plain = tag == "div" and "=" not in found[3]  # says nothing of its own
                    open_.append(open_[-1] if plain else self._element(open_[-1], tag, found[3]))
                    tags.append(tag)
        end_block()

    def _element(self, parent: int, tag: str, attributes: str) -> int:
        names = " ".join(NAMES.findall(attributes)) if "=" in attributes else ""
        words = re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", names).lower())
        label = LABEL.search(attributes) if "data-content" in attributes else None
        self.parents.append(parent)
        self.depths.append(self.depths[parent] + 1 if parent >= 0 else 0)
        self.features.append([f"<{tag}>", *dict.fromkeys(words)])
        self.labels.append(label[1] == "yes" if label else self.labels[parent] if parent >= 0 else True)
        return len(self.parents) - 1


def _log_sum(a: np.ndarray, axis: int) -> np.ndarray:
    return np.logaddexp(*np.moveaxis(a, axis, 0))


@dataclass
class PageModel:
    """Weights of features for content, and how well each state of a parent (row) goes with each of its child (column)."""

    names: dict[str, int]
    weights: np.ndarray
    edges: np.ndarray

    def inputs(self, tree: Tree) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Element, feature and value of everything known about the elements."""
        size = np.zeros(len(tree.parents))
        for node, text in tree.texts:
            size[node] += len(text)
        linked = np.zeros(len(size))
        linked[list(tree.linked)] = list(tree.linked.values())
        known = [(i, self.names[name]) for i, own in enumerate(tree.features) for name in own if name in self.names]
        nodes, features = np.array(known, np.int64).reshape(-1, 2).T
        every = np.arange(len(size))
        return (np.concatenate([nodes, every, every]), np.concatenate([features, np.full(len(size), self.names["length"]), np.full(len(size), self.names["links"])]),
                np.concatenate([np.ones(len(nodes)), np.log1p(size) / 5, np.minimum(1, linked / np.maximum(size, 1))]))

    def marginals(self, tree: Tree, inputs: tuple) -> tuple[np.ndarray, np.ndarray]:
        """Each element's probability to be content, and the expected number of edges between states."""
        parents, depths = np.array(tree.parents), np.array(tree.depths)
        nodes, features, values = inputs
        up = np.zeros((len(parents), 2))
        up[:, 1] = np.bincount(nodes, self.weights[features] * values, len(parents))
        message = np.zeros_like(up)
        order = np.argsort(depths, kind="stable")
        levels = np.split(order, np.flatnonzero(np.diff(depths[order])) + 1)
        for level in levels[:0:-1]:
            message[level] = _log_sum(up[level][:, None] + self.edges, 2)
            np.add.at(up, parents[level], message[level])
        whole, pairs = up.copy(), np.zeros((2, 2))
        for level in levels[1:]:
            rest = (whole[parents[level]] - message[level])[:, :, None] + self.edges
            both = rest + up[level][:, None]
            pairs += np.exp(both - _log_sum(_log_sum(both, 2), 1)[:, None, None]).sum(axis=0)
            whole[level] = up[level] + _log_sum(rest, 1)
        return 1 / (1 + np.exp(np.clip(whole[:, 0] - whole[:, 1], -500, 500))), pairs


def train(pages: list[str], steps: int = 300, rate: float = 0.1, decay: float = 0.02) -> PageModel:
    """Learn from labelled pages (see :mod:`tillroll.llm.page_examples`) by the likelihood of their labels."""
    tree = Tree()
    for page in pages:
        tree.add(page)
    names = {name: i for i, name in enumerate(dict.fromkeys(["length", "links", *(n for own in tree.features for n in own)]))}
    model = PageModel(names, np.zeros(len(names)), np.zeros((2, 2)))
    label, inputs = np.array(tree.labels, float), model.inputs(tree)
    parents = np.array(tree.parents)
    own = np.flatnonzero(parents >= 0)
    seen = np.zeros((2, 2))
    np.add.at(seen, (label[parents[own]].astype(int), label[own].astype(int)), 1)
    parts = [model.weights, model.edges]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
    for step in range(1, steps + 1):
        content, pairs = model.marginals(tree, inputs)
        nodes, features, values = inputs
        slopes = [np.bincount(features, (label - content)[nodes] * values, len(names)), seen - pairs]
        for part, slope, (first, second) in zip(parts, slopes, moments):
            slope = slope - decay * len(pages) / 100 * part
            first += 0.1 * (slope - first)
            second += 0.01 * (slope * slope - second)
            part += rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-9)
    return model


def main_texts(pages: list[str | None], model: PageModel) -> list[str]:
    """The text blocks of each page's content, joined by spaces."""
    tree, ends = Tree(), []
    for page in pages:
        tree.add(page or "")
        ends.append(len(tree.texts))
    content = model.marginals(tree, model.inputs(tree))[0] > 0.5
    return [" ".join(text for node, text in tree.texts[start:end] if content[node]) for start, end in zip([0, *ends], ends)]


def extract_text(pages: DataFrame, model: PageModel | None = None, html_col: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page, and ``n_chars``, its length; they replace columns of those names.

    Character references are decoded, white space within a block becomes one space, and blocks
    are joined by one space in page order. Null and empty pages, and pages without content, give
    an empty text; a page without markup is all content. Whole pages are read. Without a
    ``model``, one is trained on example layouts.
    """
    model = model or train(labelled_pages())

    @F.arrow_udf("string")
    def extracted(column: pa.Array) -> pa.Array:
        parts = [column.slice(at, PAGES_AT_ONCE).to_pylist() for at in range(0, len(column), PAGES_AT_ONCE)]
        return pa.array([text for part in parts for text in main_texts(part, model)], pa.string())

    others = pages.drop(*{"text", "n_chars"} - {html_col})
    return others.withColumn("text", extracted(html_col)).withColumn("n_chars", F.length("text").cast("long"))
