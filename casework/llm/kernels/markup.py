"""Parse an HTML page into an outline: its visible text blocks and the elements containing them.

Parsing runs in linear time and handles malformed markup much like a browser does.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from enum import Enum, auto
from functools import cache
from html import unescape

from xxhash import xxh3_64_intdigest

# HTML element categories: block-level (starts a new text block), void (has no content), raw text
# (content is not markup) and ignored (displays none of the page's own text).
_BLOCK_TAGS = set(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table td th tr ul""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_IGNORED_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)

# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ["li"],
    "dd": ["dd", "dt"],
    "dt": ["dd", "dt"],
    "td": ["td", "th"],
    "th": ["td", "th"],
    "tr": ["td", "th", "tr"],
}

# Tags, roles and class name keywords that mark the boilerplate around the main content.
_ADVERT_WORDS = set(
    "ad ads advert advertisement adverts promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | set(
    """alert aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
    cookie cookies dialog footer form masthead menu menubar modal nav navbar navigation newsletter
    notice pagination popup related replies share sharing sidebar social subscribe
    toolbar""".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?: !-- (?: -?> | .*? (?: --!?> | \Z ) )
           | (/?) ([a-zA-Z] [^\s/>]*+) ((?: [^>=]++ | =\s*+ (?:"[^"]*+"|'[^']*+')? )*+) >?
           | [!?/] [^>]*+ >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile("class|hidden|id|itemprop|role|style")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class Role(Enum):
    """An element's role, inferred from its tag and attributes. ``FURNITURE`` is boilerplate."""

    PLAIN = auto()
    HIDDEN = auto()
    HEADER = auto()
    FURNITURE = auto()
    ARTICLE = auto()


@dataclass(slots=True)
class Element:
    """A block-level element that contains the text blocks in ``[first, end)``.

    ``slot`` is a hash of its DOM path (tags and classes). ``digest`` is a hash of its subtree,
    covering the text and block-level tags but not the attributes.
    """

    tag: str
    role: Role
    slot: int
    first: int
    end: int = 0
    digest: int = 0


class Outline:
    """A page's text ``blocks`` and its non-empty ``elements``, in post-order (children first).

    Every block is also an element with an empty tag. ``links`` holds the number of links in each
    block, and ``link_chars`` the number of characters in those links.
    """

    def __init__(self, html: str, describe: Callable | None = None) -> None:
        self._describe = describe or _describe
        self.blocks = []
        self.links = []
        self.link_chars = []
        self.elements = []
        self._stack = [Element("body", Role.PLAIN, 0, 0)]
        self._open = defaultdict(int)
        self._pieces, self._linked = [], []
        # Stack depth at which an inline element opened. It closes with that block at the latest.
        self._link_depth = self._hidden_depth = 0
        self._hidden_tags = []
        pos = 0
        while match := _MARKUP_PATTERN.search(html, pos):
            if text := html[pos : match.start()]:
                self._add_text(text)
            pos, (closing, tag, attributes) = match.end(), match.groups("")
            tag = tag.lower()
            if closing:
                self._end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS and not attributes.endswith("/"):
                pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
            elif tag not in ("", "html", "body"):
                self._start(tag, attributes)
        self._add_text(html[pos:])
        self._end_block()
        while self._stack:
            self._pop()

    def _start(self, tag: str, attributes: str) -> None:
        lower_attrs = attributes.lower()
        relevant_attrs = (
            attributes
            if attributes and _RELEVANT_ATTRIBUTE_PATTERN.search(lower_attrs)
            else ""
        )
        if tag in _BLOCK_TAGS:
            self._end_block()
            tags_to_close = ["p", *_IMPLIED_END_TAGS.get(tag, ())]
            while self._stack[-1].tag in tags_to_close:
                self._pop()
            role, classes = self._describe(tag, relevant_attrs)
            path_hash = xxh3_64_intdigest(f"{tag} {classes}", self._stack[-1].slot)
            self._stack.append(Element(tag, role, path_hash, len(self.blocks)))
            self._open[tag] += 1
            if role is Role.HIDDEN and not self._hidden_depth:
                self._hidden_depth = len(self._stack)
        elif tag in ("br", "hr") and not self._hidden_depth:
            self._end_block()
        elif tag not in _VOID_TAGS and (tag == "a" or not attributes.endswith("/")):
            if tag == "a" and "href" in lower_attrs:
                self._link_depth = len(self._stack)
            if tag in self._hidden_tags:
                self._hidden_tags.append(tag)
            elif (
                not self._hidden_depth
                and self._describe(tag, relevant_attrs)[0] is Role.HIDDEN
            ):
                self._hidden_depth, self._hidden_tags = len(self._stack), [tag]

    def _end(self, tag: str) -> None:
        if self._open[tag]:
            self._end_block()
            while self._pop() != tag:
                pass
        elif tag in self._hidden_tags:
            self._hidden_tags.pop()
            self._hidden_depth *= bool(self._hidden_tags)
        if tag == "a":
            self._link_depth = 0

    def _add_text(self, text: str) -> None:
        if text and not self._hidden_depth:
            if "&" in text:
                text = unescape(
                    _OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
                )
            self._pieces.append(text)
            if self._link_depth and not text.isspace():
                self._linked.append(len(text.strip()))

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            block = Element("", Role.PLAIN, self._stack[-1].slot ^ 1, len(self.blocks))
            block.digest = xxh3_64_intdigest(text)
            self.blocks.append(text)
            self.links.append(len(self._linked))
            self.link_chars.append(min(sum(self._linked), len(text)))
            self._finish(block)
        self._pieces, self._linked = [], []

    def _pop(self) -> str:
        element = self._stack.pop()
        self._open[element.tag] -= 1
        if len(self._stack) < self._link_depth:
            self._link_depth = 0
        if len(self._stack) < self._hidden_depth:
            self._hidden_depth, self._hidden_tags = 0, []
        if element.first < len(self.blocks):
            self._finish(element)
        return element.tag

    def _finish(self, element: Element) -> None:
        element.end = len(self.blocks)
        element.digest = xxh3_64_intdigest(element.tag, element.digest)
        self.elements.append(element)
        for parent in self._stack[-1:]:
            parent.digest = xxh3_64_intdigest(element.digest.to_bytes(8), parent.digest)


def parse_outlines(pages: Iterable[str]) -> Iterator[Outline]:
    """Parse each page into an outline, caching start tag classification across pages."""
    describe = cache(_describe)
    return (Outline(html, describe) for html in pages)


def get_outermost_elements(elements: Iterable[Element]) -> list[Element]:
    """Keep only the outermost of nested elements that span the same text, preserving post-order."""
    return list(
        {(element.first, element.end): element for element in elements}.values()
    )


def _describe(tag: str, attributes: str) -> tuple[Role, str]:
    """Return an element's role and its class name words, excluding those that contain digits."""
    attrs = {
        name.lower(): value
        for name, value in reversed(_ATTRIBUTE_PATTERN.findall(attributes))
    }
    if (
        tag in _IGNORED_TAGS
        or "hidden" in attrs
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    ):
        return Role.HIDDEN, ""
    classes = [
        word.lower() for word in _NAME_WORD_PATTERN.findall(attrs.get("class", ""))
    ]
    # Ignore heading ids, which are derived from the heading's own text.
    element_id = "" if tag[1:].isdigit() else attrs.get("id", "")
    words = {
        *classes,
        *(word.lower() for word in _NAME_WORD_PATTERN.findall(element_id)),
    }
    declared_roles = {
        tag,
        *(attrs.get(name, "").strip("\"'").lower() for name in ("role", "itemprop")),
    }
    if tag not in _BLOCK_TAGS:
        role = Role.HIDDEN if words & _ADVERT_WORDS else Role.PLAIN
    elif declared_roles & {"article", "articlebody", "main"} and "comment" not in words:
        role = Role.ARTICLE
    elif (words | declared_roles) & _BOILERPLATE_WORDS:
        role = Role.FURNITURE
    elif "header" in words | declared_roles and not words & {
        "article",
        "entry",
        "post",
        "story",
    }:
        role = Role.HEADER
    else:
        role = Role.PLAIN
    return role, " ".join(filter(str.isalpha, classes))
