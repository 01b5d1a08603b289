"""The main text of web pages, told from menus, notices and adverts block by block."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>|<[!?][^>]*>""", re.S)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements whose text is never shown as part of a page's text.
HIDDEN = {"script", "style", "title", "textarea", "template", "noscript", "svg", "iframe", "select", "button", "object"}
#: Elements that stand within a line of text.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements that hold the main text, and those that hold something else.
MAIN, OTHER = {"article", "main"}, {"nav", "aside", "footer", "form", "menu", "dialog"}
#: Words in class, id and role that name something other than the main text.
OTHER_NAMES = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer form gdpr login masthead menu nav navbar navigation newsletter notice notices notification popup promo "
    "promotion related replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar".split()
)
#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())


@dataclass
class Block:
    """A run of text between block tags."""

    text: str
    words: int
    linked: float  # share of the words that are in links
    main: bool  # within an element for main text
    other: bool  # within an element for something else


def blocks_of(page: str) -> list[Block]:
    """The flat text blocks of a page in order, each with what its surroundings say about it."""
    found: list[Block] = []
    parts: list[str] = []
    links: list[str] = []
    stack: list[tuple[str, bool, bool]] = []
    at, in_link = 0, False

    def add(piece: str) -> None:
        parts.append(piece)
        if in_link:
            links.append(piece)

    def end_block() -> None:
        words = html.unescape("".join(parts)).split()
        if words:
            linked = len(html.unescape(" ".join(links)).split()) / len(words)
            _, main, other = stack[-1] if stack else ("", False, False)
            found.append(Block(" ".join(words), len(words), min(linked, 1.0), main, other))
        parts.clear()
        links.clear()

    while tag := TAG.search(page, at):
        add(page[at : tag.start()])
        at = tag.end()
        closing, name, rest = tag[1], (tag[2] or "").lower(), tag[3] or ""
        if not name:
            continue
        if name in HIDDEN:
            if not closing and not rest.endswith("/"):
                end = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page)
        elif name in INLINE:
            if name == "a":
                in_link = not closing
            elif name == "br":
                add(" ")
        else:
            end_block()
            in_link = False
            if closing:
                opened = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
                if opened is not None:
                    del stack[opened:]
            elif name not in VOID and name not in ("p", "li", "dt", "dd", "tr", "td", "th", "html"):
                _, main, other = stack[-1] if stack else ("", False, False)
                names = {w for x in NAMED.findall(rest) for w in re.split(r"[^a-z]+", "".join(x).lower())}
                other |= name in OTHER or (name == "header" and not main) or bool(names & OTHER_NAMES)
                stack.append((name, main or name in MAIN, other))
    add(page[at:])
    end_block()
    return found


def features_of(blocks: list[Block]) -> list[list[float]]:
    """Words and link density of each block and its neighbours, and what it lies in."""
    none = Block("", 0, 0.0, False, False)
    return [
        [x for b in (before, block, after) for x in (b.words, b.linked)] + [float(block.main), float(block.other)]
        for before, block, after in zip([none, *blocks], blocks, [*blocks[1:], none], strict=False)
    ]


#: Labelled blocks, invented for training: words and link density of the block before, the block, and
#: the block after; whether it lies in an element for main text, or for something else; whether it is main text.
LABELLED = [
    # menus
    (0, 0.0, 1, 1.0, 1, 1.0, 0, 1, 0),
    (1, 1.0, 1, 1.0, 2, 1.0, 0, 1, 0),
    (2, 1.0, 3, 1.0, 12, 0.0, 0, 1, 0),
    (0, 0.0, 2, 1.0, 2, 1.0, 0, 0, 0),
    (2, 1.0, 4, 1.0, 3, 1.0, 0, 0, 0),
    (6, 1.0, 7, 0.9, 40, 0.0, 0, 0, 0),
    (3, 1.0, 9, 0.8, 5, 1.0, 0, 0, 0),
    (60, 0.0, 12, 0.9, 8, 1.0, 0, 0, 0),
    (8, 1.0, 14, 1.0, 9, 1.0, 0, 0, 0),
    # adverts, notices, forms and comments
    (1, 1.0, 14, 0.0, 9, 0.0, 0, 1, 0),
    (3, 1.0, 45, 0.0, 11, 0.0, 0, 1, 0),
    (90, 0.0, 30, 0.1, 25, 0.0, 1, 1, 0),
    (70, 0.0, 12, 0.0, 80, 0.0, 1, 1, 0),
    (30, 0.0, 60, 0.0, 4, 0.0, 1, 1, 0),
    (40, 0.0, 3, 0.0, 2, 0.0, 1, 1, 0),
    # footers and short remains outside any article
    (80, 0.0, 16, 0.0, 0, 0.0, 0, 1, 0),
    (55, 0.0, 8, 0.4, 0, 0.0, 0, 1, 0),
    (50, 0.0, 4, 0.0, 0, 0.0, 0, 0, 0),
    (4, 0.5, 3, 0.0, 2, 1.0, 0, 0, 0),
    (2, 1.0, 3, 0.0, 3, 1.0, 0, 0, 0),
    (5, 0.8, 2, 0.0, 0, 0.0, 0, 0, 0),
    # articles: headings, short and long paragraphs, some with links
    (14, 0.0, 8, 0.0, 60, 0.0, 1, 0, 1),
    (2, 1.0, 2, 0.0, 45, 0.0, 1, 0, 1),
    (8, 0.0, 60, 0.0, 1, 0.0, 1, 0, 1),
    (60, 0.0, 1, 0.0, 90, 0.1, 1, 0, 1),
    (1, 0.0, 90, 0.1, 3, 0.0, 1, 0, 1),
    (90, 0.1, 3, 0.0, 16, 0.0, 1, 0, 1),
    (40, 0.0, 12, 0.9, 30, 0.0, 1, 0, 1),
    (30, 0.0, 5, 1.0, 70, 0.0, 1, 0, 1),
    (0, 0.0, 4, 0.0, 0, 0.0, 1, 0, 1),
    # running text on pages that mark no article
    (3, 1.0, 40, 0.0, 50, 0.1, 0, 0, 1),
    (40, 0.0, 50, 0.1, 25, 0.0, 0, 0, 1),
    (50, 0.1, 25, 0.0, 4, 0.0, 0, 0, 1),
    (0, 0.0, 20, 0.0, 0, 0.0, 0, 0, 1),
    (9, 1.0, 18, 0.2, 33, 0.0, 0, 0, 1),
    (33, 0.0, 80, 0.3, 2, 1.0, 0, 0, 1),
]


def train_block_tree(spark: SparkSession, labelled: list[tuple] = LABELLED, depth: int = 5) -> tuple | bool:
    """A decision tree over block features: (feature, threshold, tree up to it, tree above it) or a verdict."""
    names = [f"f{i}" for i in range(len(labelled[0]) - 1)]
    rows = spark.createDataFrame([tuple(map(float, row)) for row in labelled], [*names, "label"])
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    model = DecisionTreeClassifier(maxDepth=depth, seed=1).fit(rows)

    def plain(node) -> tuple | bool:
        if node.subtreeDepth() == 0:
            return node.prediction() > 0.5
        return node.split().featureIndex(), node.split().threshold(), plain(node.leftChild()), plain(node.rightChild())

    return plain(model._java_obj.rootNode())


def main_text(page: Column, tree: tuple | bool) -> Column:
    """The main text of an HTML column: the blocks that ``tree`` accepts, parted by empty lines.

    Character references are decoded and white space within a block becomes one
    space.  Null and empty pages, and pages without main text, give an empty text.
    """

    def accepts(features: list[float]) -> bool:
        node = tree
        while isinstance(node, tuple):
            feature, threshold, low, high = node
            node = low if features[feature] <= threshold else high
        return node

    def text(page: str | None) -> str:
        blocks = blocks_of(page or "")
        return "\n\n".join(b.text for b, f in zip(blocks, features_of(blocks), strict=True) if accepts(f))

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(text)

    return extract(F.coalesce(page, F.lit("")))
