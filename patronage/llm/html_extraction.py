"""The main text of web pages.

A page is read into a tree of its elements and text blocks. Gradient-boosted trees
judge every node by its tag, attribute words, depth, text and link density and
siblings: does it hold main text? The answers are then made consistent. A node can
only be kept if its parent is, and among all such choices the most likely one is
taken, so a menu inside an article goes and an odd paragraph of it stays.

The trees learn from example pages composed of typical page parts, whose main text
is known by construction.
"""

from __future__ import annotations

import html
import random
import re
from collections import Counter
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.boosted_trees import BoostedTrees
from patronage.llm.texts import map_texts

_markup = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[A-Za-z/!?][^>]*>""", re.S)
_names = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_parts = re.compile(r"[a-z]+")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is not text of the page.
UNSEEN = frozenset("script style template noscript svg iframe object select textarea button title".split())
RAW = frozenset("script style textarea title".split())
_unseen_end = re.compile(rf"</({'|'.join(sorted(UNSEEN))})\b", re.I)
#: Elements that flow within a block of text; all others begin a block.
INLINE = frozenset("""a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small
    span strike strong sub sup time tt u var wbr br""".split())
#: A start tag of the key closes an open element of the value.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table body html article section div nav aside main header footer form".split())
#: Words in class, id and role that speak against and for main text.
AGAINST = frozenset("""ad ads advert advertisement banner sponsor promo sidebar menu nav navigation navbar breadcrumb
    breadcrumbs footer header masthead comment comments reply replies cookie consent notice notices alert popup modal
    share sharing social related recommended newsletter subscribe signup widget toolbar pagination search login form
    copyright legal disclaimer tags meta""".split())
FOR = frozenset("article content main post entry story text body page blog news chapter".split())
TAG_GROUPS = [{"nav", "menu"}, {"header"}, {"footer"}, {"aside"}, {"form", "fieldset"}, {"article", "main"},
              {"h1", "h2", "h3", "h4", "h5", "h6"}, {"p", "blockquote", "pre"}, {"li", "ul", "ol"}, {"table", "tr", "td", "th"}]


class Node:
    """An element, or (with ``text``) a block of text inside one."""

    __slots__ = ("children", "depth", "links", "names", "parent", "size", "tag", "text")

    def __init__(self, tag: str, names: frozenset, parent: Node | None, text: str = ""):
        self.tag, self.names, self.parent, self.text = tag, names, parent, text
        self.depth = parent.depth + 1 if parent else 0
        self.children: list[Node] = []
        self.size = self.links = 0


def parse_page(source: str) -> list[Node]:
    """The nodes of a page in order, parents before children; the root comes first.

    Unclosed and stray tags are tolerated: a block element ends an open paragraph,
    and an end tag closes up to its start tag or, without one, nothing. An unseen
    element ends with the element around it at the latest; one that is never closed
    hides nothing. The time taken grows in proportion to the page.
    """
    root = Node("html", frozenset(), None)
    nodes, block, opened = [root], root, []  # opened: (tag, block that the tag began, or None)
    places: dict[str, list[int]] = {}  # where each tag stands in ``opened``
    run: list[str] = []
    links = in_link = 0

    def flush() -> None:
        nonlocal links
        text = " ".join(html.unescape("".join(run)).split())
        if text:
            leaf = Node("#text", frozenset(), block, text)
            leaf.size, leaf.links = len(text), min(links, len(text))
            block.children.append(leaf)
            nodes.append(leaf)
        run.clear()
        links = 0

    def start(tag: str, began: Node | None) -> None:
        places.setdefault(tag, []).append(len(opened))
        opened.append((tag, began))

    def close(position: int) -> None:
        nonlocal block, in_link
        while len(opened) > position:
            tag, began = opened.pop()
            places[tag].pop()
            in_link -= tag == "a"
            if began is not None:
                flush()
                block = began.parent

    def latest(tags: Iterable[str]) -> int:
        return max((places[tag][-1] for tag in tags if places.get(tag)), default=-1)

    last_end = {match[1].lower(): match.start() for match in _unseen_end.finditer(source)}
    hidden: str | None = None
    within: Counter[str] = Counter()  # elements open inside the hidden one
    at, limit = 0, source.rfind(">") + 1  # no markup ends behind the last bracket
    while at < len(source):
        match = _markup.search(source, at, limit) if at < limit else None
        end = match.start() if match else len(source)
        if end > at and hidden is None:
            text = source[at:end] if match else source[at:end].partition("<!--")[0]
            run.append(text)
            links += len(text) * (in_link > 0)
        if match is None or (match[0].startswith("<!--") and not match[0].endswith("-->")):
            break
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        if match[1]:
            if hidden is not None:
                if within[tag]:
                    within[tag] -= 1
                    continue
                if tag != hidden and not places.get(tag):
                    continue
                ended, hidden = hidden, None
                if tag == ended:
                    continue
            if (tag not in INLINE or tag == "a") and places.get(tag):
                close(places[tag][-1])
            continue
        if tag in RAW:
            stop = re.compile(rf"</{tag}\s*>", re.I).search(source, at) if last_end.get(tag, -1) >= at else None
            if stop:
                at = stop.end()
            elif tag in ("script", "style"):
                break
            continue
        if hidden is not None:
            if tag not in VOID and not match[3].endswith("/") and tag != hidden:
                within[tag] += 1
            continue
        if tag in UNSEEN:
            if not match[3].endswith("/") and last_end.get(tag, -1) >= at:
                hidden = tag
                within.clear()
            continue
        if tag == "br":
            run.append(" ")
        if tag == "head" or (tag in VOID and tag != "hr"):
            continue
        if tag in INLINE:
            if tag == "a":
                start(tag, None)
                in_link += 1
            continue
        ending = latest(("p", *CLOSES.get(tag, ())))  # implied end tags
        if ending >= 0 and ending >= latest(SCOPES):
            close(ending)
        flush()
        if tag == "hr":
            continue
        names = frozenset(part for found in _names.findall(match[3]) for part in _parts.findall("".join(found).lower()))
        node = Node(tag, names, block)
        block.children.append(node)
        nodes.append(node)
        start(tag, node)
        block = node
    flush()
    return nodes


def node_features(nodes: list[Node]) -> np.ndarray:
    """A row of numbers for each node of a page."""
    for node in reversed(nodes):
        if node.parent is not None:
            node.parent.size += node.size
            node.parent.links += node.links
    whole = max(1, nodes[0].size)
    rows, inherited, position = [], {}, 0
    for node in nodes:
        above = inherited.get(id(node.parent), (0,) * (len(TAG_GROUPS) + 2))
        own = (*(node.tag in group for group in TAG_GROUPS), bool(node.names & AGAINST), bool(node.names & FOR))
        inherited[id(node)] = tuple(max(a, b) for a, b in zip(above, own, strict=True))
        siblings = node.parent.children if node.parent is not None else [node]
        around = node.parent.size if node.parent is not None else node.size
        words = node.text.count(" ") + 1 if node.text else 0
        rows.append((*own, *above, node.depth, np.log1p(node.size), node.links / max(1, node.size), node.size / whole,
                     len(node.children), len(siblings), np.log1p(around / len(siblings)), node.size / max(1, around),
                     position / whole, words, node.text.count(".") + node.text.count(",")))
        position += len(node.text)
    return np.array(rows, dtype=np.float32)


def decode_tree(nodes: list[Node], odds: np.ndarray) -> list[bool]:
    """The most likely choice of kept nodes in which every kept node's parent is kept."""
    gain = dict(zip(map(id, nodes), odds.tolist(), strict=True))
    for node in reversed(nodes):  # what keeping a node brings, with the best choice below it
        gain[id(node)] += sum(max(0.0, gain[id(child)]) for child in node.children)
    kept: dict[int, bool] = {}
    for node in nodes:
        kept[id(node)] = gain[id(node)] > 0 and (node.parent is None or kept[id(node.parent)])
    return [kept[id(node)] for node in nodes]


_EXAMPLE_WORDS = [word + end for word in "a in of to are the and that with from light stone river winter garden morning".split()
                  for end in ("", "", "", "", ",", ".")]
_MAIN = "⁠"  # marks main text in example pages; never part of a real page's judgement


def example_page(rng: random.Random) -> str:
    """A made-up page of typical parts, with a mark at the start of each block of main text."""
    def prose(low: int, high: int, mark: str = "") -> str:
        return mark + " ".join(rng.choices(_EXAMPLE_WORDS, k=rng.randint(low, high))) + "."

    def links(count: int) -> str:
        return "".join(f'<li><a href="/{k}">{prose(1, 3)}</a></li>' for k in range(count))

    def part(tag: str, names: list[str], inner: str) -> str:
        name = rng.choice(names)
        if rng.random() < 0.5:
            tag = "div"
        elif rng.random() < 0.5:
            return f"<{tag}>{inner}</{tag}>" if tag != "div" else f'<div class="{name}">{inner}</div>'
        return f'<{tag} {rng.choice(["class", "id"])}="{name}">{inner}</{tag}>'

    def extras() -> str:
        return rng.choice([
            lambda: part("aside", ["sidebar", "related", "widget"], f"<h3>{prose(1, 3)}</h3><ul>{links(rng.randint(2, 8))}</ul>"),
            lambda: part("aside", ["sidebar", "widget"], f"<h3>{prose(1, 3)}</h3><p>{prose(5, 60)}</p>"),
            lambda: part("div", ["ad", "ads", "advert", "banner", "promo", "sponsor"], prose(3, 40)),
            lambda: part("div", ["cookie-notice", "consent", "notice", "alert"], f"<p>{prose(5, 40)}</p><button>Ok</button>"),
            lambda: part("form", ["newsletter", "subscribe", "search", "login"], f"<label>{prose(2, 9)}</label><input>"),
            lambda: part("section", ["comments", "replies", "comment-list"], "".join(
                f'<div class="comment"><b>{prose(1, 2)}</b><p>{prose(4, 60)}</p></div>' for _ in range(rng.randint(1, 6)))),
            lambda: part("div", ["share", "social", "tags"], f"<ul>{links(rng.randint(2, 5))}</ul>"),
        ])()

    blocks = [f"<h1>{prose(2, 9, _MAIN)}</h1>"] if rng.random() < 0.9 else []
    for _ in range(rng.randint(1, 14)):
        blocks.append(rng.choices([
            f"<p>{prose(1, 120, _MAIN)}</p>", f"<p><b>{prose(3, 60, _MAIN)}<br>", f"<h2>{prose(1, 6, _MAIN)}</h2>",
            f"<ul><li>{prose(2, 20, _MAIN)}</li><li>{prose(2, 20, _MAIN)}</li></ul>",
            f"<blockquote>{prose(5, 40, _MAIN)}</blockquote>", f'<p>{prose(5, 50, _MAIN)} <a href="/x">{prose(1, 4)}</a></p>',
            f"<table><tr><td>{prose(1, 4, _MAIN)}</td><td>{prose(1, 4, _MAIN)}</td></tr></table>",
            extras()], [10, 2, 2, 1, 1, 2, 0.5, 1])[0])
    main = "".join(blocks)
    name = rng.choice(["content", "main", "post", "entry-content", "article-body", "story", "text"])
    main = rng.choice([f"<article>{main}</article>", f"<main><article>{main}</article></main>", f"<main>{main}</main>",
                       f'<div class="{name}">{main}</div>', f'<div id="{name}"><div>{main}</div></div>',
                       f'<article class="{name}">{main}</article>'])
    before = [part("header", ["header", "masthead"], f"<p>{prose(1, 6)}</p>")] * (rng.random() < 0.4)
    before += [part("nav", ["menu", "navbar", "navigation", "breadcrumbs"], f"<ul>{links(rng.randint(3, 12))}</ul>")]
    before += [extras() for _ in range(rng.randint(0, 2))]
    after = [extras() for _ in range(rng.randint(0, 3))]
    after += [part("footer", ["footer", "copyright", "legal"], rng.choice([f"&copy; {prose(3, 20)}", f"<p>{prose(3, 20)}</p>"]))]
    whole = "".join([*before, main, *after])
    return f"<html><head><title>{prose(2, 8)}</title></head><body>{whole if rng.random() < 0.6 else f'<div>{whole}</div>'}</body></html>"


@lru_cache(maxsize=1)
def fit_page_model(pages: int = 400, seed: int = 5) -> BoostedTrees:
    """Trees fitted on example pages; a node is positive if it holds marked text."""
    rng, rows, labels = random.Random(seed), [], []
    for _ in range(pages):
        nodes = parse_page(example_page(rng))
        holds = {id(node): node.text.startswith(_MAIN) for node in nodes}
        for node in reversed(nodes):
            if node.parent is not None and holds[id(node)]:
                holds[id(node.parent)] = True
        rows.append(node_features(nodes))
        labels += [holds[id(node)] for node in nodes]
    return BoostedTrees(np.concatenate(rows), np.array(labels, dtype=float))


def main_texts(model: BoostedTrees, pages: list[str | None]) -> list[str]:
    """The main text of each page: its kept blocks, one to a line."""
    trees = [parse_page(page or "") for page in pages]
    odds = model.predict(np.concatenate([node_features(nodes) for nodes in trees]))
    texts, first = [], 0
    for nodes in trees:
        kept = decode_tree(nodes, odds[first:first + len(nodes)])
        first += len(nodes)
        texts.append("\n".join(node.text for node, keep in zip(nodes, kept, strict=True) if keep and node.text))
    return texts


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html",
                      keep: list[str] | None = None) -> DataFrame:
    """``text``, the main text of every whole page, next to its id and the columns in ``keep``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    reader comments are left out. Character references are decoded, white space
    inside a block becomes one space, and blocks are joined by line ends. NULL and
    empty pages give an empty text.
    """
    keep = keep or []
    model = pages.sparkSession.sparkContext.broadcast(fit_page_model())
    packed = pages.select(F.struct(id_col, *keep).alias("row"), html_col)
    texts = map_texts(packed, lambda: lambda found: {"text": main_texts(model.value, found)}, "text string",
                      "row", html_col)
    return texts.select("row.*", "text")
