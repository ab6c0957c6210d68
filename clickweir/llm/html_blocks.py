"""Split an HTML page into text blocks, tolerating the malformed markup common in web crawls."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from clickweir.llm.html_names import BOILERPLATE_WORDS, extract_name_words

# HTML tags, grouped by how they affect the text around and inside them.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section
    summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset(["", *"article body center div html main section".split()])
# Open elements that each start tag implicitly closes. Any block-level tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    |<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#0*+([0-9]{0,8})[0-9]*+(?<=[0-9])")


@dataclass(slots=True, eq=False)
class Element:
    """A DOM node; ``names`` holds its classes, role, itemprop, aria-label and custom tag name."""

    tag: str
    parent: "Element | None" = field(default=None, repr=False)
    depth: int = 0
    is_hidden: bool = False
    is_link: bool = False
    id: str = ""
    names: str = ""


@dataclass(slots=True)
class Block:
    """The text between two block boundaries; ``distance`` is the tree distance from the previous block."""

    text: str
    link_share: float
    element: Element
    distance: int


class Page:
    """A parsed page: its block-level elements (parents first), visible text blocks in document order, and title.

    An inline element is treated as block-level if it has a boilerplate name and appears outside running text.
    """

    def __init__(self, html: str) -> None:
        root = Element("")
        self.elements = [root]
        self.blocks = []
        self.title = ""
        self._open = [root]
        self._open_blocks = [root]
        self._open_tags = Counter()
        self._pieces = []
        self._link_chars = 0
        self._shallowest = 0
        position = 0
        while match := _MARKUP.search(html, position):
            if match.start() > position:
                self._add_text(html[position : match.start()])
            position = match.end()
            is_end_tag, tag, attributes = match.groups()
            if not tag:
                continue
            tag = tag.lower()
            if tag == "br":
                self._add_text(" ")
            elif is_end_tag:
                self._end(tag)
            elif tag not in _RAW_TEXT_END:
                self._start(tag, attributes)
            elif not attributes.endswith("/"):
                end_match = _RAW_TEXT_END[tag].search(html, position)
                if tag == "title" and not self.title:
                    self.title = " ".join(
                        _decode_char_refs(html[position : end_match.start()]).split()
                    )
                position = end_match.end()
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if not self._open[-1].is_hidden:
            text = _decode_char_refs(text)
            if self._pieces or text.strip():
                self._pieces.append(text)
            if self._open[-1].is_link:
                self._link_chars += len(text.strip())

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block and not self._open[-1].is_hidden:
            self._end_block()
        while is_block and (
            (top := self._open_blocks[-1].tag) == "p"
            or top in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._end(top)
        if tag in _VOID_TAGS or (
            not is_block and attributes.endswith("/") and tag != "a"
        ):
            return
        enclosing = self._open[-1]
        parent = self._open_blocks[-1]
        element = Element(
            tag,
            parent,
            parent.depth + 1,
            enclosing.is_hidden or tag in _IGNORED_TAGS,
            enclosing.is_link,
        )
        if attributes or "-" in tag:
            attr_values = {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE.findall(attributes)
            }
            element.is_link |= tag == "a" and "href" in attr_values
            element.is_hidden |= "hidden" in attr_values or bool(
                _HIDING_STYLE.search(attr_values.get("style", ""))
            )
            if is_block or (parent.tag in _CONTAINER_TAGS and not self._pieces):
                element.id, element.names = attr_values.get(
                    "id", ""
                ), _get_element_names(tag, attr_values)
                is_block = is_block or bool(
                    extract_name_words(f"{element.id} {element.names}")
                    & BOILERPLATE_WORDS
                )
        self._open.append(element)
        self._open_tags[tag] += 1
        if is_block:
            self._open_blocks.append(element)
            self.elements.append(element)

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].is_hidden:
            self._end_block()
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self._open[-1].tag
            if self._open[-1] is self._open_blocks[-1]:
                if not self._open[-1].is_hidden:
                    self._end_block()
                self._shallowest = min(
                    self._shallowest, self._open_blocks.pop().depth - 1
                )
            self._open_tags[self._open.pop().tag] -= 1

    def _end_block(self) -> None:
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            element = self._open_blocks[-1]
            previous_depth = self.blocks[-1].element.depth if self.blocks else 0
            distance = previous_depth + element.depth - 2 * self._shallowest
            self.blocks.append(
                Block(text, min(1.0, self._link_chars / len(text)), element, distance)
            )
            self._shallowest = element.depth
        self._pieces, self._link_chars = [], 0


def _get_element_names(tag: str, attributes: dict[str, str]) -> str:
    """Join an element's class, role, itemprop, aria-label and custom tag. Multi-word labels are skipped as titles."""
    label = attributes.get("aria-label", "")
    names = [attributes.get(name, "") for name in ("class", "role", "itemprop")]
    return " ".join(
        filter(None, [*names, "" if " " in label else label, tag if "-" in tag else ""])
    )


def _decode_char_refs(text: str) -> str:
    """Decode character references. Numbers too long for Python to parse are truncated but remain invalid."""
    return unescape(_OVERLONG_CHAR_REF.sub(r"&#0\1", text)) if "&" in text else text
