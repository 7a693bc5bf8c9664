"""Nodes of HTML pages with their features.

A page becomes a list of elements and texts in page order. A text goes on
through inline elements such as links, which leave no nodes unless their
attributes tell that they may be no part of it. Scripts, styles, comments, the
head and form controls leave none either. Any page is read once from left to
right, however broken its markup is."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np

_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/<>]*)")
# The rest of a tag up to its end. Quotes count right after an equals sign only.
_IN_TAG = re.compile(r"""(?:[^<>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+""")
_IN_TAG_UNQUOTED = re.compile(r"[^<>]*+")
_ATTRIBUTE = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")

# Elements whose content is text up to their own end tag, whatever it looks like.
# A title that was left open ends at the body.
_RAW_END = {name: re.compile(rf"</{name}(?=[\s/>]){also}", re.I) for name, also in
            (("script", ""), ("style", ""), ("title", r"|(?=<body[\s>])"))}
IN_HEAD = frozenset("title base basefont bgsound link meta script style noscript template".split())
# Elements that are left out up to their end tag. If there is none before the next
# one starts, they end with the block that holds them or where another begins.
UNREAD = frozenset("noscript template iframe textarea select button".split())
_SAME = {name: re.compile(rf"<(/?){name}(?=[\s/>])", re.I) for name in UNREAD}
VOID = frozenset("area base basefont bgsound br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark math object q s samp small "
                   "span strike strong sub sup svg time tt u var wbr".split())
# Elements that end when another of the same group starts.
ENDED_BY_SIBLING = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"),
                    "th": ("td", "th"), "option": ("option",)}
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 "
                           "header hr main menu nav ol p pre section table ul".split())
HTML = UNREAD | _RAW_END.keys() | VOID | INLINE | ENDS_PARAGRAPH | ENDED_BY_SIBLING.keys() | {"body", "html"}

TAGS = ("article", "main", "section", "div", "p", "h1", "h2", "ul", "li", "nav", "header", "footer", "aside",
        "form", "table", "blockquote", "pre", "figure", "#text")
# Words in class, id, role and itemprop that tell what an element is for.
MAIN_WORDS = frozenset("article articlebody blog body content copy entry main post prose story text".split())
SIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising alert author banner bar breadcrumb breadcrumbs byline comment comments "
    "complementary consent contentinfo cookie cookies discussion disclaimer disqus feedback footer form gdpr header "
    "login masthead menu meta modal nav navbar navigation newsletter notice notification pager pagination popular "
    "popup promo promotion rail reader recommended related replies reply respond search share sharing shoutbox sidebar "
    "signup social sponsor sponsored subscribe tags teaser toc toolbar widget".split())

FEATURES = ("tag", "side_words", "main_words", "side_above", "main_above", "depth", "chars", "link_share", "density",
            "stops", "position", "siblings", "share_of_parent", "longest_sibling", "paragraphs", "inside_side_tag",
            "inside_main_tag")
_SIDE_TAGS = np.isin(TAGS, ("nav", "header", "footer", "aside", "form"))
_MAIN_TAGS = np.isin(TAGS, ("article", "main"))


@dataclass
class Page:
    """Nodes in page order; end is one past a node's last descendant."""

    tag: list[int] = field(default_factory=list)
    parent: list[int] = field(default_factory=list)
    end: list[int] = field(default_factory=list)
    depth: list[int] = field(default_factory=list)
    words: list[tuple[int, int]] = field(default_factory=list)
    text: list[str | None] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)
    new_block: list[bool] = field(default_factory=list)
    inline: list[bool] = field(default_factory=list)

    def add(self, tag: int, parent: int, words: tuple[int, int], text: str | None, block: bool, inline: bool = False) -> int:
        at = len(self.tag)
        self.tag.append(tag)
        self.parent.append(parent)
        self.end.append(at + 1)
        self.depth.append(self.depth[parent] + 1 if at else 0)
        self.words.append(words)
        self.text.append(text)
        self.link_chars.append(0)
        self.new_block.append(block)
        self.inline.append(inline or self.inline[parent] and tag == TEXT if at else False)
        return at


def _words(attributes: str) -> tuple[int, int]:
    """Whether the attributes hold words of side and of main elements."""
    found = {word.lower() for value in _ATTRIBUTE.findall(attributes) for word in _WORD.findall(value)}
    return int(bool(found & SIDE_WORDS)), int(bool(found & MAIN_WORDS))


def _tags(html: str) -> Iterator[tuple[int, int, re.Match | None, str]]:
    """(start, end, tag, attributes) of all markup; tag is None for comments and
    declarations. The reader may send the place to go on from. A < that begins
    nothing, or a tag that another < cuts off, is text."""
    at, last_end, wasted = html.find("<"), html.rfind(">"), 0
    while at >= 0:
        tag, attributes = _TAG.match(html, at), ""
        if tag:
            # Quotes that never match could make tags overlap again and again.
            inside = (_IN_TAG if wasted <= len(html) else _IN_TAG_UNQUOTED).match(html, tag.end())
            attributes, end = inside[0], inside.end() + 1
            if not html.startswith(">", end - 1):
                wasted += end - at
                end = 0
        elif html.startswith("<!--", at):
            end = html.find("-->", at + 4) + 3
            end = len(html) if end < 3 else end
        else:
            end = html.find(">", at) + 1 if html.startswith(("<!", "<?"), at) and at < last_end else 0
        if end:
            end = (yield at, end, tag, attributes) or end
        at = html.find("<", end or at + 1)


def read_page(html: str) -> Page:
    """Nodes of a page; node 0 is the page itself. Open elements end with it."""
    page = Page()
    page.add(-1, 0, (0, 0), None, True)
    # Open elements with their nodes; which of them are blocks; how many of each name.
    stack, blocks, opened = [("", 0)], [0], Counter()
    pieces: dict[int, list[str]] = {}
    block, skip, head = True, "", False

    def close(down_to: int) -> None:
        for (_, above), (name, at) in zip(stack[down_to - 1:], stack[down_to:], strict=False):
            if at != above:
                page.end[at] = len(page.tag)
            opened[name] -= 1
        del stack[down_to:]
        while blocks[-1] >= down_to:
            blocks.pop()

    def start(name: str, at: int) -> None:
        if name not in INLINE:
            blocks.append(len(stack))
        opened[name] += 1
        stack.append((name, at))

    def start_body() -> None:
        nonlocal head
        head = False
        start("body", page.add(-1, stack[-1][1], (0, 0), None, True))

    def text(begin: int, stop: int) -> None:
        nonlocal block
        if begin < stop and not skip:
            own = html[begin:stop]
            if head:
                if own.isspace():
                    return
                start_body()
            own = unescape(own) if "&" in own else own
            last = len(page.tag) - 1
            if block or last not in pieces or page.parent[last] != stack[-1][1]:
                last = page.add(TEXT, stack[-1][1], (0, 0), "", block)
                pieces[last] = []
                block = False
            pieces[last].append(own)
            page.link_chars[last] += len(own) if opened["a"] else 0

    def read(name: str, closing: bool, attributes: str, done: int) -> int:
        """Take in a tag that ends at done; where to go on."""
        nonlocal block, skip, head
        if name in _RAW_END and not closing:
            block = True
            end = _RAW_END[name].search(html, done)
            return len(html) if not end else html.find(">", end.end()) + 1 or len(html) if end[0] else end.start()
        if skip:
            ends = name in ("head", "body") or (name not in INLINE and opened[name] if closing else name in ENDS_PARAGRAPH)
            if not ends and not (closing and name == skip):
                return done
            skip = ""
        if name == "head":
            head, block = not closing, True
            return done
        if head and not closing and name not in IN_HEAD:
            # The head's end tag and the body's start tag may be missing.
            if name != "body":
                start_body()
            head = False
        if (opened["math"] or opened["svg"]) and name not in HTML:  # parts of a drawing leave only their text
            block |= name == "text"
            return done
        block |= name not in INLINE
        if closing:
            if opened[name]:
                close(next(k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == name))
        elif name in UNREAD:
            end = _SAME[name].search(html, done)
            if end and end[1]:
                return html.find(">", end.end()) + 1 or len(html)
            skip = name
        elif name not in VOID and not (name == "svg" and attributes.endswith("/")):
            ended = ("p",) if name in ENDS_PARAGRAPH else ENDED_BY_SIBLING.get(name, ())
            if stack[blocks[-1]][0] in ended:
                close(blocks[-1])
            words = _words(attributes) if attributes else (0, 0)
            at = stack[-1][1]
            if name not in INLINE or words[0]:
                at = page.add(_NUMBER.get(name, -1), at, words, None, block, name in INLINE)
            start(name, at)
        return done

    done, tags = 0, _tags(html)
    token = next(tags, None)
    while token:
        at, end, tag, attributes = token
        text(done, at)
        done = read(tag[2].lower(), bool(tag[1]), attributes, end) if tag else end
        try:
            token = tags.send(done)
        except StopIteration:
            token = None
    text(done, len(html))
    close(1)
    page.end[0] = len(page.tag)
    for at, own in pieces.items():
        page.text[at] = "".join(own)
    return page


_NUMBER = {tag: k for k, tag in enumerate(TAGS)}
TEXT = _NUMBER["#text"]


def node_features(page: Page) -> np.ndarray:
    """(nodes, FEATURES)."""
    tag, parent, end, depth = (np.array(x) for x in (page.tag, page.parent, page.end, page.depth))
    n = len(tag)
    at = np.arange(n)
    chars = np.array([len(t) if t else 0 for t in page.text])
    stops = np.array([t.count(". ") + t.count(", ") if t else 0 for t in page.text])

    def below(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values)])
        return total[end] - total[at]

    all_chars, elements = below(chars), below(tag != TEXT)
    own = np.array(page.words)
    marks = np.column_stack([own, (tag >= 0) & _SIDE_TAGS[tag], (tag >= 0) & _MAIN_TAGS[tag]]).astype(np.int64)
    above = np.zeros_like(marks)
    for k in range(1, n):
        above[k] = above[parent[k]] | marks[parent[k]]
    children = np.bincount(parent[1:], minlength=n)
    longest = np.zeros(n)
    np.maximum.at(longest, parent[1:], all_chars[1:])
    before = np.cumsum(chars) - chars
    return np.column_stack([
        tag, own, above[:, :2], depth, np.log1p(all_chars), below(np.array(page.link_chars)) / (all_chars + 1),
        np.log1p(all_chars / (elements + 1)), below(stops) / (all_chars + 1) * 100, before / (chars.sum() + 1),
        children[parent], all_chars / (all_chars[parent] + 1), np.log1p(longest[parent]), below(tag == _NUMBER["p"]),
        above[:, 2], above[:, 3]])


def joined_text(page: Page, kept: np.ndarray) -> str:
    """Text of the kept nodes: blocks joined by a space, white space as one.

    A block isn't cut inside: what is marked as something else within a sentence
    shares the fate of the text around it.
    """
    parts, fate, number = [], {}, np.cumsum(page.new_block).tolist()
    for text, keep, inline, block in zip(page.text, kept, page.inline, number, strict=True):
        if text and not inline and not text.isspace():
            fate[block] = fate.get(block, False) or keep
    for text, keep, new, block in zip(page.text, kept, page.new_block, number, strict=True):
        if new:
            parts.append(" ")
        if text and fate.get(block, keep):
            parts.append(text)
    return " ".join("".join(parts).split())
