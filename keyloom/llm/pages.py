"""Extracts the main text of web pages with a tree-shaped graphical model.

Every block element of a page is a node that is either content or not. What the element looks
like (tag, class words, amount of text, share of links) is evidence for its own label, and
potentials between parent and child connect the labels. Sum-product messages, first from the
leaves to the root and then back, give each node's probability of being content. The potentials
are counted on labelled pages, which labelled_pages() builds from common layouts.
"""

from __future__ import annotations

import html
import random
import re
from collections import Counter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from keyloom.llm.batches import computed

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>""", re.S
)
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|data-main|data-skip)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+")
#: Elements that are part of a line of text; all others start and end a block.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup, and is never text of the page.
RAW = frozenset("script style textarea".split())
#: A start tag ends the open element of these names, up to the element that bounds the search.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
    "body": ({"head"}, {"html"}),
}
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)


class Tree(NamedTuple):
    """A page's nodes in page order, parents first, and its text as (node, raw text) pieces.
    A piece whose node is -1 ends a block."""

    parents: list[int]
    features: list[list[str]]
    labels: list[bool | None]
    pieces: list[tuple[int, str]]


def parse(page: str) -> Tree:
    """Reads a page as browsers do: end tags may be missing or left over."""
    parents, features, labels, pieces = [-1], [["<root"]], [False], []
    stack: list[tuple[str, int]] = [("", 0)]  # open elements other than plain inline ones
    text_size, link_size = Counter(), Counter()
    in_link, at, raw_end = False, 0, ""
    for match in MARKUP.finditer(page):
        if match.start() < at:
            continue
        closing, tag, attributes = match.groups()
        tag = (tag or "").lower()
        if raw_end:
            if not (closing and tag == raw_end):
                continue
            raw_end = ""
        elif match.start() > at:
            node, text = stack[-1][1], page[at : match.start()]
            pieces.append((node, text))
            text_size[node] += len(text)
            link_size[node] += len(text) * in_link
        at = match.end()
        if not tag:
            continue
        if tag == "a":
            in_link = not closing
        if tag == "br":
            pieces.append((stack[-1][1], " "))
            continue
        inline = tag in INLINE
        if closing:
            if not inline:
                pieces.append((-1, ""))
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
            continue
        if not inline:
            pieces.append((-1, ""))
            ended, bound = ({"p"}, frozenset()) if tag in ENDS_PARAGRAPH else ENDS.get(tag, (frozenset(), frozenset()))
            for i in range(len(stack) - 1, 0, -1) if ended else ():
                if stack[i][0] in ended:
                    del stack[i:]
                    break
                if stack[i][0] in bound:
                    break
        found = ATTRIBUTE.findall(attributes) if attributes and not attributes.isspace() else ()
        if tag in VOID or inline and not found:
            continue
        parent = stack[-1][1]
        names = ["<" + tag]
        label = labels[parent]
        for name, value in found:
            if name.startswith("data-"):
                label = name == "data-main"
            else:
                names += {"." + w.lower().rstrip("s") for w in NAME_PART.findall(value or name)}
        stack.append((tag, len(parents)))
        parents.append(parent)
        features.append(names)
        labels.append(label)
        if tag in RAW and not attributes.endswith("/"):
            raw_end = tag
    if at < len(page) and not raw_end:
        pieces.append((stack[-1][1], page[at:]))
        text_size[stack[-1][1]] += len(page) - at
    for node, size in text_size.items():
        features[node].append(f"text {min(size.bit_length() // 2, 5)}")
        features[node].append(f"links {round(3 * link_size[node] / size)}")
    return Tree(parents, features, labels, pieces)


class ContentModel:
    """Evidence as log-odds of content by feature, and P(child is content | parent's label)."""

    def __init__(self, pages: list[str]):
        seen = [Counter(), Counter()]
        nodes, pairs = [0, 0], np.ones((2, 2))
        for tree in map(parse, pages):
            for parent, features, label in zip(tree.parents, tree.features, tree.labels):
                seen[label].update(set(features))
                nodes[label] += 1
                if parent >= 0:
                    pairs[int(tree.labels[parent]), int(label)] += 1
        self.evidence = {
            f: float(np.log((seen[1][f] + 0.5) / (nodes[1] + 1)) - np.log((seen[0][f] + 0.5) / (nodes[0] + 1)))
            for f in seen[0] | seen[1]
        }
        self.child = pairs / pairs.sum(axis=1, keepdims=True)

    def content(self, trees: list[Tree]) -> np.ndarray:
        """The probability of being content for the nodes of all trees, one after the other. The
        messages are log-odds, and those of one depth are passed at once for all pages."""
        sizes = [len(t.parents) for t in trees]
        offsets = np.repeat(np.cumsum([0, *sizes[:-1]]), sizes)
        parents = np.fromiter((p for t in trees for p in t.parents), np.int64, sum(sizes))
        parents = np.where(parents >= 0, parents + offsets, -1)
        get = self.evidence.get
        odds = np.fromiter((sum(get(f, 0.0) for f in fs) for t in trees for fs in t.features), float, sum(sizes))
        depths = []
        level = np.flatnonzero(parents < 0)
        odds[level] = -20.0  # the root is not content
        depth = np.where(parents < 0, 0, -1)
        while (unset := np.flatnonzero(depth < 0)).size:
            level = unset[depth[parents[unset]] >= 0]
            depth[level] = len(depths) + 1
            depths.append(level)
        (stay_out, enter), (leave, stay_in) = self.child
        upward = np.zeros_like(odds)
        for level in reversed(depths):
            e = np.exp(np.clip(odds[level], -30, 30))
            upward[level] = np.log((leave + stay_in * e) / (stay_out + enter * e))
            np.add.at(odds, parents[level], upward[level])
        for level in depths:
            e = np.exp(np.clip(odds[parents[level]] - upward[level], -30, 30))
            odds[level] += np.log((enter + stay_in * e) / (stay_out + leave * e))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))

    def texts(self, pages: list[str]) -> list[str]:
        """The main text of every page: blocks in page order, one to a line."""
        trees = [parse(p) for p in pages]
        content = (self.content(trees) > 0.5).tolist()
        out, offset = [], 0
        for tree in trees:
            blocks, block = [], []
            for node, piece in [*tree.pieces, (-1, "")]:
                if node >= 0:
                    if content[offset + node]:
                        block.append(piece)
                elif block:
                    if line := " ".join(html.unescape("".join(block)).split()):
                        blocks.append(line)
                    block = []
            out.append("\n".join(blocks))
            offset += len(tree.parents)
        return out


#: Layouts for the labelled pages. {t} is a long text, {s} a short one, {l} a list of links, {a} the
#: article's parts and {b} what stands beside it.
ARTICLES = [
    "<article data-main>{a}</article>",
    "<main><article data-main>{a}</article>{b}</main>",
    '<main><div class="post" data-main>{a}</div>{b}</main>',
    '<main id="content" data-main>{a}</main>',
    '<div class="page wrapper"><div class="post-content entry" data-main>{a}</div>{b}</div>',
    '<div id="main"><div class="article-body story" data-main>{a}</div>{b}</div>',
    '<section class="content text" data-main>{a}</section>',
]
PARTS = [
    "<p>{t}</p>", "<p>{t}</p>", "<p>{t}</p>", "<p>{s}</p>", "<p>{s}</p>", "<h2>{s}</h2>", "<h3>{s}</h3>", "<ul><li>{s}</li><li>{t}</li></ul>",
    "<ol><li>{s}</li><li>{s}</li></ol>", "<blockquote><p>{t}</p></blockquote>", "<pre>{s}</pre>", "<div>{t}</div>", "<section><h2>{s}</h2><p>{t}</p></section>",
    "<table><tr><th>{s}</th><td>{s}</td></tr></table>", "<figure><figcaption>{s}</figcaption></figure>", '<p class="lead intro">{t}</p>', '<p>{t} <a href="#">{s}</a> {t}</p>', "<dl><dt>{s}</dt><dd>{t}</dd></dl>",
]
BOILERPLATE = [
    "<header><h1>{s}</h1><nav>{l}</nav></header>", '<header class="site-header"><h1>{s}</h1><h2>{s}</h2></header>', "<nav><ul>{l}</ul></nav>", "<ul>{l}</ul>", '<div class="menu navbar"><ul>{l}</ul></div>', '<header><div class="logo">{s}</div><p>{s}</p></header>', '<div id="header" class="masthead banner top">{s}</div>',
    "<footer>{s}</footer>", "<footer><p>{t}</p></footer>", '<div id="footer" class="copyright legal"><p>{s}</p></div>', "<aside><h3>{s}</h3><p>{t}</p></aside>", '<div class="sidebar widget"><h3>{s}</h3><ul>{l}</ul><p>{s}</p></div>',
    '<div class="ad">{s}</div>', '<div class="ad">{t}</div>', '<div class="ads advert advertisement sponsored sponsor promo promotion"><p>{t}</p></div>', '<div class="cookie-notice consent gdpr privacy"><p>{t}</p></div>', '<div id="notice" class="alert popup modal overlay message" role="alert dialog"><p>{s}</p></div>',
    "<form><label class=\"field\">{s}</label><button>{s}</button><p>{s}</p></form>", '<form class="search subscribe signup login"><select><option>{s}</option></select></form>', '<div class="newsletter subscribe signup"><p>{t}</p></div>', '<section class="comments" id="comments"><h3>{s}</h3><div class="comment"><p>{t}</p></div><div class="comment reply"><p>{t}</p></div></section>',
    '<section id="comments"><h2>{s}</h2><p>{t}</p><p>{t}</p><p>{t}</p></section>', '<div class="comments discussion responses"><h2>{s}</h2><div><p>{t}</p></div><div><p>{t}</p><p>{s}</p></div></div>',
    '<ol class="comment-list"><li class="comment"><p>{t}</p></li></ol>', '<div class="related recommended more popular"><ul>{l}</ul></div>', '<div class="share social buttons follow">{l}</div>', '<div class="breadcrumbs breadcrumb pagination pager">{l}</div>', '<div class="tags meta author byline">{s}</div>',
    "<noscript>{s}</noscript>", '<div hidden class="hidden">{t}</div>', "<dialog><p>{s}</p></dialog>", '<div role="navigation"><ul>{l}</ul></div>', '<div role="complementary contentinfo banner">{s}</div>', "<template><p>{t}</p></template>", "<svg><text>{s}</text></svg>",
]


def labelled_pages(n: int = 600, seed: int = 0) -> list[str]:
    """Made-up pages for training. Elements marked data-main are content, those marked data-skip
    are not, and all others are as their parent."""
    rng = random.Random(seed)

    def filled(layout: str) -> str:
        words = lambda least, most: " ".join("word" for _ in range(rng.randint(least, most)))
        layout = re.sub(r"\{l\}", lambda _: "".join(f'<li><a href="#">{words(1, 3)}</a></li>' for _ in range(rng.randint(2, 8))), layout)
        return re.sub(r"\{(.)\}", lambda m: words(1, 8) if m[1] == "s" else words(12, 120), layout)

    def skipped() -> str:
        return filled(re.sub(r"^<(\w+)", r"<\1 data-skip", rng.choice(BOILERPLATE)))

    pages = []
    for _ in range(n):
        parts = ["<h1>{s}</h1>"] * (rng.random() < 0.8) + rng.choices(PARTS, k=rng.randint(1, 14))
        inside = [skipped() if rng.random() < 0.08 else filled(p) for p in parts]
        around = [[skipped() for _ in range(rng.randint(0, 6))] for _ in range(3)]
        article = rng.choice(ARTICLES).replace("{a}", "".join(inside)).replace("{b}", "".join(around[2]))
        body = "".join([*around[0], article, *around[1]])
        pages.append(f"<!DOCTYPE html><html><head><title>word word</title><style>p</style></head><body>{body}</body></html>")
    return pages


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per row of `pages` (page_id, url, html): page_id, url, text, n_chars.

    `text` is the article without menus, headers, footers, sidebars, notices, adverts, forms,
    scripts, styles and comments, with character references decoded. White space inside a block
    becomes one space; blocks are joined by a line feed. A page without main text, with null or
    with empty html gives an empty text. Repeated rows are read one by one; other columns are
    ignored.
    """
    model = ContentModel(labelled_pages())

    def extract(found: list[str | None]) -> tuple:
        texts = model.texts([page or "" for page in found])
        return texts, np.array([len(t) for t in texts], np.int64)

    return computed(pages, "html", ["page_id", "url"], "text string, n_chars long", lambda: extract)
