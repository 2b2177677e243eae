"""Block tree of a web page, with a few measures of every node."""

from __future__ import annotations

import html
import math
import re
from dataclasses import dataclass, field

#: Elements whose content is never text of the page. Annotations repeat a formula in another notation.
UNSEEN = "script|style|template|iframe|svg|title|textarea|select|annotation-xml|annotation"
#: The rest of a tag. Quotes count only where a value begins; a stray one is part of a name.
ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
PARTS = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:svg|annotation(?:-xml)?)\b{ATTRIBUTES}(?<=/)>|<({UNSEEN})\b{ATTRIBUTES}>.*?(?:</\1\s*>|(?=<body\b)|\Z)|"
    rf"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)({ATTRIBUTES})>|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meta link q ruby rt rp s "
                   "samp small source span strike strong sub sup time tt u var wbr object param "
                   "math maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle "
                   "msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: What an opening tag closes if it is still open in the same block.
CLOSES = {t: frozenset({"p"}) for t in "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()}
CLOSES |= {"li": frozenset({"li", "p"}), "dt": frozenset({"dt", "dd", "p"}), "dd": frozenset({"dt", "dd", "p"}), "option": frozenset({"option"}),
           "tr": frozenset({"tr", "td", "th", "p"}), "td": frozenset({"td", "th", "p"}), "th": frozenset({"td", "th", "p"})}
CONTENT_TAGS = frozenset("article main p h1 h2 h3 h4 blockquote pre".split())
OTHER_TAGS = frozenset("nav footer aside form header button menu dialog fieldset noscript".split())
CONTENT_NAMES = re.compile(r"article|content|post|entry|story|main|body|text|page", re.IGNORECASE)
OTHER_NAMES = re.compile(r"(?:^|[\s_-])ads?(?:$|[\s_-])|advert|sponsor|promo|banner|nav|menu|foot|head(?:er)?(?:$|[\s_-])|side|comment|reply|respon|cookie|consent|notice|"
                         r"alert|popup|modal|related|recommend|share|social|subscri|newsletter|login|form|widget|breadcrumb|copyright|meta|tags", re.IGNORECASE)
FEATURES = ["content_tag", "other_tag", "content_name", "other_name", "other_above", "content_above", "is_text", "depth", "chars", "density",
            "link_share", "siblings", "place", "stops"]


@dataclass
class Node:
    """A block element, or a run of text directly inside one."""

    tag: str
    names: str
    parent: int
    depth: int
    text: str = ""
    chars: int = 0
    linked: int = 0
    stops: int = 0
    nodes: int = 1
    children: list[int] = field(default_factory=list)


def parse(page: str) -> list[Node]:
    """Nodes in page order, the root first. Tags that are never closed end where their block does."""
    nodes = [Node("body", "", -1, 0)]
    here, links, run, linked, at = 0, 0, [], 0, 0

    def close_run() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(run)).split())
        run.clear()
        if text:
            nodes[here].children.append(len(nodes))
            nodes.append(Node("#text", "", here, nodes[here].depth + 1, text, len(text), min(linked, len(text)), sum(map(text.count, ".,;!?"))))
        linked = 0

    for part in PARTS.finditer(page):
        if part.start() > at:
            piece = page[at:part.start()]
            run.append(piece)
            linked += len(piece) * (links > 0)
        at = part.end()
        tag = part.group(3)
        if tag is None:
            continue
        tag, closing = tag.lower(), part.group(2)
        if tag in INLINE:
            if tag == "a":
                links = 0 if closing else 1
            elif tag == "br":
                run.append(" ")
            continue
        close_run()
        if closing:
            up = here
            while up > 0 and nodes[up].tag != tag:
                up = nodes[up].parent
            here = nodes[up].parent if up > 0 else here
            links = 0
            continue
        if tag in ("html", "head", "body"):
            continue
        while here > 0 and nodes[here].tag in CLOSES.get(tag, ()):
            here = nodes[here].parent
        if tag in VOID:
            continue
        names = " ".join(x for found in NAMES.findall(part.group(4)) for x in found if x) if part.group(4) else ""
        nodes[here].children.append(len(nodes))
        nodes.append(Node(tag, names, here, nodes[here].depth + 1))
        here = len(nodes) - 1
    run.append(page[at:])
    close_run()
    for node in reversed(nodes[1:]):
        above = nodes[node.parent]
        above.chars += node.chars
        above.linked += node.linked
        above.stops += node.stops
        above.nodes += node.nodes
    return nodes


def measure(nodes: list[Node]) -> list[list[float]]:
    """The values of ``FEATURES`` for every node."""
    out: list[list[float]] = []
    place = {c: i / max(1, len(n.children) - 1) for n in nodes for i, c in enumerate(n.children)}
    for i, n in enumerate(nodes):
        above = out[n.parent] if n.parent >= 0 else [0.0] * len(FEATURES)
        content_name, other_name = bool(n.names and CONTENT_NAMES.search(n.names)), bool(n.names and OTHER_NAMES.search(n.names))
        out.append([
            n.tag in CONTENT_TAGS, n.tag in OTHER_TAGS, content_name, other_name,
            max(above[4], above[1], above[3]), max(above[5], above[2], above[0]), n.tag == "#text", min(n.depth, 20),
            math.log1p(n.chars), n.chars / n.nodes / 100, n.linked / max(1, n.chars),
            math.log1p(len(nodes[n.parent].children) if n.parent >= 0 else 1), place.get(i, 0.0), n.stops / (1 + n.chars / 100)])
    return [[float(v) for v in row] for row in out]
