"""Read the blocks of a web page: its runs of text between block-level tags, with their place in the page's tree."""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import lru_cache
from hashlib import blake2b
from typing import NamedTuple

#: Comments, declarations and tags. A quoted attribute may hold any character.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>""", re.S
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
CLASS = re.compile(r"""\bclass\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements that start a block, those that have no end tag, and those whose content is no markup.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 "
    "h5 h6 header html legend li main menu nav ol optgroup option p pre search section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())

#: Elements that can be cut out for repeating from page to page. Single headings and paragraphs of an article may do so too.
BRANCHES = frozenset("address center details div dl figure footer header nav ol section table ul".split())

#: Elements that are no part of an article by what they are, and words that say so in the names of others.
OUTSIDE = frozenset(
    "aside audio button canvas datalist dialog fieldset footer form head iframe menu nav noembed noframes noscript object script search "
    "select style svg template textarea title video xmp".split()
)
OUTSIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disclaimer discussion disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices "
    "pager pagination popup promo promoted promotion related replies respond search share sharing sidebar signup social sponsor "
    "sponsored subscribe subscription teaser teasers toolbar topbar widget widgets".split()
)
#: Names such as "has-sidebar" or "sidebar-layout" speak of what is inside or beside an element.
ABOUT_OTHERS = frozenset("has with without no container layout page wrap wrapper".split())

#: Elements whose start ends an open one of the second kind, up to one of the third.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dd": ({"dd", "dt"}, {"dl"}), "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
}


#: Elements nested deeper than this count as a part of the one at this depth.
DEEPEST = 64


class Node(NamedTuple):
    tag: str
    key: int  # the node's place in the tree of its site
    outside: bool
    children: list[str]


class Page(NamedTuple):
    """Texts of the blocks in page order, each with its node and those around it; and every node with its children's kinds."""

    blocks: list[tuple[tuple[int, ...], str]]
    nodes: list[tuple[tuple[int, ...], list[str]]]


@lru_cache(1 << 16)
def digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


@lru_cache(1 << 16)
def kind_of(tag: str, attributes: str) -> tuple[str, bool]:
    """An element's kind, by its tag and classes (digits aside), and whether its markup says that it is no part of an article."""
    found = CLASS.search(attributes)
    classes = " ".join(sorted(re.sub(r"\d+", "", next(filter(None, found.groups()), "")).split())) if found else ""
    outside = tag in OUTSIDE
    if not outside and tag not in ("html", "body", "main"):
        for names in NAMES.findall(attributes):
            for name in re.sub(r"([a-z])([A-Z])", r"\1-\2", "".join(names)).split():
                words = set(re.split(r"[^a-z]+", name.lower()))
                outside |= bool(words & OUTSIDE_NAMES) and not words & ABOUT_OTHERS
    return f"{tag}.{classes}", outside


def read_page(source: str, low: frozenset[int] = frozenset(), everything: bool = False) -> Page:
    """The blocks of a page that can belong to its article, whose white space is one space each.

    Left out are elements that say they are something else, and nodes in ``low``;
    with ``everything``, only what is never shown. Missing and stray end tags are put up with, as browsers do.
    """
    page, stack, text = Page([], []), [Node("", 0, False, [])], []
    still_open: Counter[str] = Counter()

    def end_block() -> None:
        words = " ".join("".join(text).split())
        text.clear()
        if words:
            page.blocks.append((tuple(n.key for n in stack[1 : DEEPEST + 1]), words))

    def close(count: int) -> None:
        if count and any(n.tag in BLOCKS for n in stack[-count:]):
            end_block()
        for _ in range(count):
            if everything and len(stack) <= DEEPEST + 1:
                page.nodes.append((tuple(n.key for n in stack[1:]), stack[-1].children))
            still_open[stack.pop().tag] -= 1

    def open_above(tags: set[str], stop: set[str] = frozenset()) -> int:
        """How many nodes to close so that the innermost of ``tags`` is; 0 if there is none."""
        if not any(still_open[tag] for tag in tags):
            return 0
        for count, node in enumerate(reversed(stack), 1):
            if node.tag in tags:
                return count
            if node.tag in stop:
                return 0
        return 0

    at, last = 0, source.rfind(">") + 1  # no tag can end after that
    while at < len(source):
        mark = MARKUP.search(source, at, last)
        end = mark.start() if mark else len(source)
        if end > at and not stack[-1].outside:
            piece = source[at:end]
            text.append(html.unescape(piece) if "&" in piece else piece)
        if not mark:
            break
        at = mark.end()
        if source.startswith("<!--", mark.start()) and not source.endswith("-->", mark.start(), at):
            break  # a comment without an end
        ending, tag, attributes = mark.group(1, 2, 3) if mark.group(2) else mark.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if ending:
            close(open_above({tag}))
        elif tag in RAW:
            stop = re.compile(rf"</{re.escape(tag)}(?=[\s/>])", re.I).search(source, at)
            at = stop.start() if stop else len(source)
        elif tag in VOID:
            if tag == "hr":
                end_block()
            elif tag == "br":
                text.append(" ")
        else:
            kind, outside = kind_of(tag, attributes if NAMES.search(attributes) else "")
            if tag not in BLOCKS and not outside:
                continue
            if tag in BLOCKS:
                close(open_above({"p"}, {"button", "table"}))
                close(open_above(*ENDS[tag]) if tag in ENDS else 0)
                end_block()
            if tag == "header":  # one in an article holds its headline
                outside |= not still_open["article"] + still_open["main"]
            around = stack[-1]
            around.children.append(kind)
            key = digest(f"{around.key} {kind}")
            if everything:
                outside = tag in ("noscript", "template", "head")
            outside |= around.outside or (tag in BRANCHES and key in low)
            stack.append(Node(tag, key, outside, []))
            still_open[tag] += 1
    close(len(stack) - 1)
    end_block()
    return page
