"""Main text of web pages, by boosted trees over the nodes of their element trees.

The trees say for each block element how likely it belongs to the article. A
decoding pass over the whole page then picks the best set of elements in which
everything inside a rejected element is rejected as well.
"""

from __future__ import annotations

import html
import re
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from cartwheel.llm.boosting import Boosted, fit_boosted
from cartwheel.llm.texts import draw_rows, with_text_columns

#: Pages that the model is fitted on at most, and the longest page among them, in characters.
TRAIN_PAGES = 300
TRAIN_CHARS = 60_000

#: Elements that start a block of text.
BLOCKS = (
    "html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tr td th blockquote pre figure figcaption "
    "nav header footer aside form fieldset details address hr"
).split()
#: Elements whose content is never text of the page. Those of the first kind hold no other elements, so only their end tag or
#: the page's end ends them; without an end tag, those of the second kind end where a block does or begins.
RAW = "script style title textarea iframe".split()
HIDDEN = "noscript template svg select button object".split()
#: A paragraph ends where one of these begins.
CLOSES_P = frozenset(BLOCKS) - {"html", "body", "td", "th", "tr"}
KIND = {tag: i for i, tag in enumerate(BLOCKS)}
GROUPS = {
    "root": "html body main article section div",
    "article": "main article",
    "prose": "p blockquote pre",
    "heading": "h1 h2 h3 h4 h5 h6",
    "list": "ul ol li dl dt dd",
    "table": "table tr td th",
    "edge": "nav header footer aside",
    "form": "form fieldset",
}
GROUP_OF = {tag: [tag in names.split() for names in GROUPS.values()] for tag in BLOCKS}
#: Words in class, id and role attributes that speak for and against the article.
FOR = frozenset("article content main post entry story text body prose".split())
AGAINST = frozenset(
    "nav navigation menu ad ads advert advertisement banner sidebar side footer header comment comments reply replies disqus notice "
    "cookie consent popup modal related share social promo sponsor sponsored subscribe newsletter signup login search widget breadcrumb".split()
)

ATTRIBUTES = r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg\b{ATTRIBUTES}(?<=/)>|<({'|'.join(RAW)})\b{ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<({'|'.join(HIDDEN)})\b{ATTRIBUTES}>(?:.*?</\2\s*>|.*?(?=</?(?:{'|'.join(BLOCKS)})\b|\Z))"
    rf"|<(/?)([a-z][a-z0-9:-]*)({ATTRIBUTES})>|<[!?][^>]*>|([^<]+|<)",
    re.I | re.S,
)
MARKS = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
WORDS = re.compile(r"[a-z]+")
SPACE = re.compile(r"\s+")
KEEP = re.compile(r"data-keep=\"([01])\"")


@dataclass
class Node:
    """A block element: its parent's number, features of its tag and attributes, and what it holds."""

    parent: int
    tag: str
    depth: int
    speaks_for: int = 0
    speaks_against: int = 0
    keep: int | None = None
    chars: int = 0
    linked: int = 0
    stops: int = 0
    children: list[int] = field(default_factory=list)


def parse(page: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """The page's block elements in order, and its blocks of text as (element, text).

    White space inside a block is one space, and character references are decoded.
    """
    nodes, blocks = [Node(-1, "html", 0)], []
    stack, piece, in_link = [0], [], False

    def finish() -> None:
        if piece:
            text = SPACE.sub(" ", html.unescape("".join(piece))).strip()
            piece.clear()
            if text:
                node = nodes[stack[-1]]
                node.chars += len(text)
                node.stops += text.count(".") + text.count(",")
                blocks.append((stack[-1], text))

    for _, _, closing, name, attributes, text in TOKEN.findall(page):
        if text:
            piece.append(text)
            if in_link:
                nodes[stack[-1]].linked += len(text)
        elif name:
            tag = name.lower()
            if tag == "a":
                in_link = not closing
            elif tag == "br":
                piece.append(" ")
            elif tag in KIND:
                finish()
                in_link = False
                if closing:
                    for i in range(len(stack) - 1, 0, -1):
                        if nodes[stack[i]].tag == tag:
                            del stack[i:]
                            break
                    continue
                if nodes[stack[-1]].tag == "p" and tag in CLOSES_P or tag == nodes[stack[-1]].tag in ("li", "dt", "dd", "tr", "td"):
                    stack.pop()
                parent = stack[-1]
                node = Node(parent, tag, nodes[parent].depth + 1)
                if attributes:
                    for found in MARKS.findall(attributes):
                        words = WORDS.findall("".join(found).lower())
                        node.speaks_for += sum(w in FOR for w in words)
                        node.speaks_against += sum(w in AGAINST for w in words)
                    if kept := KEEP.search(attributes):
                        node.keep = int(kept[1])
                nodes[parent].children.append(len(nodes))
                stack.append(len(nodes))
                nodes.append(node)
                if tag == "hr":
                    stack.pop()
    finish()
    return nodes, blocks


def features_of(nodes: Sequence[Node]) -> np.ndarray:
    """A row for each node: its tag, attributes, depth, own and whole subtree's text density, parents and siblings."""
    n = len(nodes)
    chars, linked, stops, size = (np.array([getattr(x, c) for x in nodes], float) for c in ("chars", "linked", "stops", "depth"))
    own, depth, size = chars.copy(), size, np.ones(n)
    parent = [x.parent for x in nodes]
    for i in range(n - 1, 0, -1):
        for total in (chars, linked, stops, size):
            total[parent[i]] += total[i]
    above = np.zeros((n, 5))
    place = np.zeros((n, 4))
    for i, node in enumerate(nodes):
        group = GROUP_OF[node.tag]
        mine = (group[1], group[6], group[7], node.speaks_for, node.speaks_against)
        above[i] = above[node.parent] + mine if i else mine
        alike = sum(nodes[c].tag == "p" for c in node.children)
        for k, c in enumerate(node.children):
            beside = [node.children[j] for j in (k - 1, k + 1) if 0 <= j < len(node.children)]
            place[c] = k, len(node.children), alike, max((chars[j] for j in beside), default=0)
    page = max(chars[0], 1)
    return np.column_stack(
        [
            np.array([GROUP_OF[x.tag] for x in nodes], float),
            [x.speaks_for for x in nodes],
            [x.speaks_against for x in nodes],
            above, depth, place, own, chars, chars / page, chars / size, linked / np.maximum(chars, 1), stops / np.maximum(chars, 1), size,
        ]
    )


def choose(nodes: Sequence[Node], odds: np.ndarray) -> np.ndarray:
    """The set of nodes with the highest sum of log-odds that has no node without its parent."""
    odds = np.clip(odds, -8, 8) * np.log1p([min(x.chars, 400) + 10 * (not x.chars and i > 0) for i, x in enumerate(nodes)])
    best = odds.copy()
    for i in range(len(nodes) - 1, 0, -1):
        if best[i] > 0:
            best[nodes[i].parent] += best[i]
    kept = np.zeros(len(nodes), bool)
    for i, node in enumerate(nodes):
        kept[i] = best[i] > 0 and (i == 0 or kept[node.parent])
    return kept


def teach(nodes: Sequence[Node]) -> np.ndarray:
    """Labels of a page's nodes: data-keep where it says so, else by article and navigation elements; children follow parents.

    An element around the article belongs to it.
    """
    label = np.zeros(len(nodes))
    for i, node in enumerate(nodes):
        inherited = label[node.parent] if i else 0
        own = 1 if node.tag in ("article", "main") else 0 if GROUP_OF[node.tag][6] or GROUP_OF[node.tag][7] or node.speaks_against else inherited
        label[i] = own if node.keep is None else node.keep
    for i in range(len(nodes) - 1, 0, -1):
        label[nodes[i].parent] = max(label[nodes[i].parent], label[i])
    return label


#: Layouts without an article element that the model learns besides the pages' own; {main} and {other} stand for paragraphs.
LAYOUTS = (
    '<body><header data-keep="0"><div>{other}</div></header><div id="content" data-keep="1"><h1>{other}</h1>{main}</div><div class="sidebar" data-keep="0"><p>{other}</p><ul><li><a>{other}</a></li><li><a>{other}</a></li></ul></div></body>',
    '<body><div class="notice" data-keep="0"><p>{other}</p></div><main data-keep="1"><h2>{other}</h2>{main}<aside data-keep="0"><p>{other}</p></aside>{main}</main><section id="comments" data-keep="0"><div class="comment"><p>{other}</p></div><div class="comment"><p>{other}</p></div></section></body>',
    '<body><ul class="menu" data-keep="0"><li><a>{other}</a></li><li><a>{other}</a></li></ul><article data-keep="1"><h1>{other}</h1>{main}<form data-keep="0"><p>{other}</p></form><div class="comments" data-keep="0"><p>{other}</p><p>{other}</p></div></article><footer data-keep="0"><p>{other}</p></footer></body>',
    '<body><div data-keep="0"><a>{other}</a> <a>{other}</a></div><div data-keep="1"><div>{main}</div><ul><li>{other}</li><li>{other}</li></ul>{main}</div><div class="cookie" data-keep="0">{other}</div></body>',
)


def relayout(blocks: Sequence[str], layout: str) -> str:
    """The page's longer blocks as the article of another layout, its shorter ones as the rest."""
    blocks = [html.escape(b) for b in blocks] or ["-"]
    middle = sorted(map(len, blocks))[len(blocks) // 2]
    main, other = [b for b in blocks if len(b) >= middle], [b for b in blocks if len(b) < middle] or blocks[-1:]
    count = layout.count("{main}")
    for k in range(count):
        layout = layout.replace("{main}", "".join(f"<p>{b}</p>" for b in main[k::count]), 1)
    parts = layout.split("{other}")
    return "".join(p + (other[i % len(other)][:120] if i < len(parts) - 1 else "") for i, p in enumerate(parts))


def shorten(page: str) -> str:
    """The page without its plain paragraphs and with little text in the rest, as very short articles are."""
    return re.sub(r">([^<]{12})[^<]+", r">\1", re.sub(r"<p>[^<]*</p>", "", page))


def fit_pages(pages: Sequence[str]) -> Boosted:
    """Fits the trees to the pages as they are, shortened, and in other layouts."""
    x, y = [], []
    for i, page in enumerate(pages):
        nodes, blocks = parse(page)
        other = relayout([t for _, t in blocks], LAYOUTS[i % len(LAYOUTS)])
        for nodes in (nodes, parse(shorten(page))[0], parse(other)[0]):
            x.append(features_of(nodes))
            y.append(teach(nodes))
    x, y = np.concatenate(x), np.concatenate(y)
    return fit_boosted(x, y, np.ones(len(y)))


def train_page_model(pages: DataFrame, *, train_pages: int = TRAIN_PAGES, train_chars: int = TRAIN_CHARS) -> Boosted:
    """Fits the model to at most train_pages pages of at most train_chars characters, drawn by a hash of the address.

    Null pages are left out. Without a page, the model has the layouts alone to learn from.
    """
    drawn = draw_rows(pages.select("page_id", "url", "html").filter(F.length("html") <= train_chars), train_pages, "page_id", "url")
    return fit_pages([r.html for r in drawn.collect()] or ["<p>A page.</p>"] * len(LAYOUTS))


def main_texts(pages: Sequence[str | None], model: Boosted) -> list[str]:
    """Each page's article."""
    parsed = [parse(p or "") for p in pages]
    odds = model.log_odds(np.concatenate([features_of(nodes) for nodes, _ in parsed]))
    out, at = [], 0
    for nodes, blocks in parsed:
        kept = choose(nodes, odds[at : at + len(nodes)])
        at += len(nodes)
        out.append("\n\n".join(t for i, t in blocks if kept[i]))
    return out


def extract_text(pages: DataFrame, model: Boosted, *, carry: Sequence[str] = ("page_id", "url")) -> DataFrame:
    r"""The columns `carry` and `text`, the article in each page's html.

    Blocks of text are joined by two \n, in page order. Null and empty pages, and
    pages without an article, get an empty text. Rows are read one by one.
    """

    def run(column: pa.Array) -> list[pa.Array]:
        return [pa.array(main_texts(column.to_pylist(), model), pa.string())]

    return with_text_columns(pages, [StructField("text", StringType())], run, carry=carry, text="html")
