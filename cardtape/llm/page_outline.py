"""Lenient single-pass HTML parser that extracts a page's block elements and text blocks."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML tag names, grouped by function.
_CONTAINER_TAGS = frozenset("article center div main section td".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = HEADING_TAGS.union("blockquote p pre".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_CONTROL_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("body head html".split())
_BLOCK_TAGS = (_CONTAINER_TAGS | _PROSE_TAGS | _BOILERPLATE_TAGS).union(
    "address caption dd details dl dt fieldset figcaption figure hgroup li ol".split(),
    "summary table tbody tfoot th thead tr ul".split(),
)
# Open elements that each start tag implicitly closes, in addition to `<p>`.
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"td", "th", "tr"}} | {
    tag: set(siblings) for siblings in (("dd", "dt"), ("td", "th")) for tag in siblings
}

# Keywords in a class, id or role that indicate boilerplate. Ambiguous ones can also be article
# topics, as in `share-price`, so they are conclusive only if any remaining words are layout words.
_BOILERPLATE_WORDS = re.compile(
    r"ads?|adsense|advert\w*|breadcrumbs?|comments?|commentlist|complementary|consent|contentinfo"
    r"|footer|masthead|nav|navbar|navigation|newsletter|pager|pagination|popup|promo|replies"
    r"|sidebar|signup|sponsor\w*|subscribe|toolbar|topbar"
)
_AMBIGUOUS_WORDS = frozenset(
    "alert banner cookie cookies copyright dialog menu modal notice related reply share sharing "
    "social widget".split()
)
_LAYOUT_WORDS = frozenset(
    "area article articles bar block bottom box button buttons container content entry form icons "
    "inner item items link links list main page panel post posts section site stories tools top "
    "wrap wrapper".split()
)
# These can also name sections of an article, so they imply at most DOUBTFUL.
_PART_WORDS = frozenset(("discussion", "header"))
# A keyword after one of these describes the content, as in `has-sidebar`, and is ignored.
_QUALIFIERS = frozenset("category has no tag with".split())

# Confidence that an element is boilerplate based on its markup, from lowest to highest.
CONTENT, DOUBTFUL, FURNITURE = range(3)

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|<!--.*?(?:-->|\Z)|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
# These are not valid code points, and the longest exceed Python's integer string conversion limit.
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """A block element. Elements with the same path of tags and names have the same `role`.

    After parsing, `mark` is the highest boilerplate level of the element and its ancestors.
    """

    tag: str
    role: int
    parent: "Element | None" = None
    mark: int = CONTENT

    @property
    def is_container(self) -> bool:
        return self.parent is None or self.tag in _CONTAINER_TAGS

    def lineage(self) -> list["Element"]:
        """Return this element and its ancestors, innermost first."""
        path = [self]
        while path[-1].parent:
            path.append(path[-1].parent)
        return path


class Block(NamedTuple):
    """Text between two block tags. `token` is a hash of the text and its element's role."""

    element: Element
    text: str
    token: int
    is_links: bool

    @property
    def is_content(self) -> bool:
        return self.element.mark == CONTENT and not self.is_links


class Outline(NamedTuple):
    """A page's elements (root first) and text blocks, in document order."""

    elements: list[Element]
    blocks: list[Block]


def outline(html: str, host: str) -> Outline:
    """Parse HTML, inferring missing end tags and ignoring unmatched ones. Roles and tokens are per host."""
    parser = _OutlineParser([Element("body", _hash(host, 0))])
    position = 0
    while markup := _MARKUP.search(html, position):
        parser.add_text(html[position : markup.start()])
        position = markup.end()
        is_end_tag, tag, attributes = markup.groups("")
        tag = tag.lower()
        if is_end_tag:
            parser.close(tag)
        elif tag in _RAW_TEXT_ENDS:
            position = _RAW_TEXT_ENDS[tag].search(html, position).end()
        elif tag in ("br", "hr"):
            parser.add_text(" ")
        elif tag and tag not in _VOID_TAGS and tag not in _DOCUMENT_TAGS:
            parser.open(tag, attributes)
    parser.add_text(html[position:])
    parser.end_block()
    _mark_boilerplate(parser.elements)
    return Outline(parser.elements, parser.blocks)


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    is_muted: bool


@dataclass
class _OutlineParser:
    elements: list[Element]
    blocks: list[Block] = field(default_factory=list)
    open_tags: Counter = field(default_factory=Counter)
    pieces: list[str] = field(default_factory=list)
    linked: int = 0

    def __post_init__(self) -> None:
        self.stack = [_OpenElement("", self.elements[0], False)]

    def add_text(self, text: str) -> None:
        if text and not self.stack[-1].is_muted:
            self.pieces.append(unescape(_OVERSIZED_CHAR_REFERENCE.sub("\ufffd", text)))
            self.linked += len(self.pieces[-1].strip()) if self.open_tags["a"] else 0

    def end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            element = self.stack[-1].element
            is_link_dense = (
                element.tag not in _PROSE_TAGS and 3 * self.linked > 2 * len(text)
            )
            self.blocks.append(
                Block(element, text, _hash(f" {text}", element.role), is_link_dense)
            )
        self.pieces, self.linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            self.close("p")
            while self.stack[-1].element.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(self.stack[-1].element.tag)
        elif tag == "a":
            self.close("a")
        if tag in _CONTROL_TAGS and attributes.endswith("/"):
            return
        name, level, is_hidden = _parse_attributes(attributes)
        _, element, skip_text = self.stack[-1]
        if tag in _BLOCK_TAGS:
            path_hash = _hash(f"{tag}.{name}", element.role)
            element = Element(
                tag,
                path_hash,
                element,
                FURNITURE if tag in _BOILERPLATE_TAGS else level,
            )
            self.elements.append(element)
        elif tag in _CONTROL_TAGS or (level == FURNITURE and not self.open_tags["pre"]):
            skip_text = True
        self.stack.append(_OpenElement(tag, element, skip_text or is_hidden))
        self.open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        while self.open_tags[tag]:
            if self.stack[-1].tag in _BLOCK_TAGS:
                if tag not in _BLOCK_TAGS and tag not in _CONTROL_TAGS:
                    return
                self.end_block()
            closed_tag = self.stack.pop().tag
            self.open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return


def _parse_attributes(attributes: str) -> tuple[str, int, bool]:
    """Return an element's name with digits removed, its boilerplate level and whether it is hidden."""
    if not attributes:
        return "", CONTENT, False
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    names = " ".join(
        values[key] for key in ("class", "id", "role") if key in values
    ).split()
    if not names:
        return "", CONTENT, is_hidden
    return re.sub(r"\d+", "", names[0]), max(map(_classify_name, names)), is_hidden


def _classify_name(name: str) -> int:
    words = re.findall("[a-z]+", re.sub("(?<=[a-z])(?=[A-Z])", "-", name).lower())
    keywords = {
        word
        for previous, word in zip(["", *words], words)
        if previous not in _QUALIFIERS
    }
    if any(map(_BOILERPLATE_WORDS.fullmatch, keywords)):
        return FURNITURE
    if keywords & _AMBIGUOUS_WORDS:
        return DOUBTFUL if keywords - _AMBIGUOUS_WORDS - _LAYOUT_WORDS else FURNITURE
    return DOUBTFUL if keywords & _PART_WORDS else CONTENT


def _mark_boilerplate(elements: list[Element]) -> None:
    """Propagate boilerplate levels to descendants, except from elements wrapping the main content."""
    for tag in ("main", "h1"):
        first_match = next(
            (element for element in elements if element.tag == tag), None
        )
        lineage = first_match.lineage() if first_match else []
        tags = {element.tag for element in lineage}
        if tags & {"article", "main"} or not tags & (_BOILERPLATE_TAGS - {"form"}):
            for element in lineage:
                element.mark = CONTENT
    for heading_parent in (
        element.parent for element in elements if element.tag in HEADING_TAGS
    ):
        # An article's header contains its title, even if the page's first heading is the site name.
        if heading_parent.tag == "header" and heading_parent.parent.tag == "article":
            heading_parent.mark = CONTENT
    for element in elements[1:]:
        element.mark = max(element.mark, element.parent.mark)


def _hash(text: str, seed: int) -> int:
    return xxh3_64_intdigest(text.encode(errors="replace"), seed) >> 1
