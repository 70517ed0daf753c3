"""Fault-tolerant HTML parser that extracts the layout elements and text blocks used to build a style tree."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Hints derived from markup: definite boilerplate, likely boilerplate based on its name, main content, or hidden.
FURNITURE = "furniture"
SUSPECT = "suspect"
CONTENT = "content"
HIDDEN = "hidden"

# Block-level tags. A prose element without a class or id is merged into its enclosing layout element.
_PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption summary address hr".split()
)
_LAYOUT_TAGS = frozenset(
    "html body div section article main header footer nav aside form fieldset dialog menu details figure center "
    "hgroup ul ol dl table thead tbody tfoot tr td th".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Hints based on tag names, ARIA roles, and keywords in classes and ids.
_TAG_HINTS = {
    **dict.fromkeys("nav aside footer dialog menu".split(), FURNITURE),
    **dict.fromkeys(
        "button select datalist template svg canvas object video audio".split(), HIDDEN
    ),
    **dict.fromkeys(("article", "main"), CONTENT),
    "form": SUSPECT,
}
_ROLE_HINTS = {
    **dict.fromkeys(
        "navigation banner contentinfo complementary search menu menubar dialog alert".split(),
        FURNITURE,
    ),
    **dict.fromkeys(("article", "main"), CONTENT),
}
_BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager masthead topbar toolbar footer copyright "
    "sidebar aside widget related recommended share sharing social cookie cookies consent notice popup modal "
    "newsletter subscribe signup login ad ads advert adverts advertisement advertising banner sponsor sponsored promo "
    "comment comments replies".split()
)

_TOKEN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Numbers in ids and long numbers in classes are usually post ids. Short numbers in classes usually identify columns.
_ID_NUMBER = re.compile(r"\d+")
_CLASS_NUMBER = re.compile(r"\d{3,}")


@dataclass(slots=True, eq=False)
class Element:
    """A layout element whose `label` combines its tag, class and id.

    `place` is its index among siblings with the same label, counted from the nearer end (0 upward or -1 downward).
    This aligns the first and last siblings across pages regardless of how many lie between them.
    """

    parent: Element | None
    label: str
    hint: str | None = None
    named: bool = False
    in_content: bool = False
    has_headline: bool = False
    place: int = 0
    style: list[str] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    own_chars: int = 0
    link_chars: int = 0
    chars: int = 0


def parse(html: str) -> tuple[list[Element], list[tuple[Element, str]]]:
    """Parse a page into its layout elements (parents first) and its (element, text) blocks in document order."""
    builder = _TreeBuilder()
    tokens = iter(_TOKEN.split(html))
    builder.add_text(next(tokens))
    for _, closing, tag, attributes, text in zip(*[tokens] * 5):
        if closing:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    builder.end_block()
    for element in reversed(builder.elements):
        element.chars += element.own_chars
        if element.parent:
            element.parent.chars += element.chars
            element.parent.has_headline |= element.has_headline
            if 2 * element.place >= (
                n_siblings := builder.siblings[element.parent, element.label]
            ):
                element.place -= n_siblings
    return builder.elements, builder.blocks


class _TreeBuilder:
    def __init__(self) -> None:
        self.elements = [Element(None, "")]
        self.blocks: list[tuple[Element, str]] = []
        # Stack of open tags, each paired with the element that receives its text, or None if the text is hidden.
        self._open: list[tuple[str, Element | None]] = [("", self.elements[0])]
        self._open_counts: Counter[str] = Counter()
        self.siblings: Counter[tuple[Element, str]] = Counter()
        self._holder = self.elements[0]
        self._pieces = []
        self._in_link = False

    def add_text(self, text: str) -> None:
        if element := self._open[-1][1]:
            self._holder = element
            self._pieces.append(text := unescape(text))
            if self._in_link:
                element.link_chars += len(text.strip())

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append((self._holder, text))
                self._holder.texts.append(text)
                self._holder.own_chars += len(text)
            self._pieces.clear()

    def start(self, tag: str, attributes: str) -> None:
        if tag in _PROSE_TAGS or tag in _LAYOUT_TAGS:
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
            self._push(
                tag,
                self._open[-1][1]
                and self._start_block(self._open[-1][1], tag, attributes),
            )
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag == "br":
            self.add_text(" ")
        elif not attributes.endswith("/") and (
            not self._open[-1][1] or _describe_element(tag, attributes)[2] == HIDDEN
        ):
            self._push(tag, None)

    def end(self, tag: str) -> None:
        if tag == "a" or tag in _LAYOUT_TAGS:
            self._in_link = False
        if self._open[-1][1] and (tag in _PROSE_TAGS or tag in _LAYOUT_TAGS):
            self.end_block()
        if self._open_counts[tag]:
            while self._pop() != tag:
                pass

    def _start_block(
        self, parent: Element, tag: str, attributes: str
    ) -> Element | None:
        name, words, hint = _describe_element(tag, attributes)
        if hint == HIDDEN:
            return None
        self.end_block()
        label = f"{tag}.{name}" if name else tag
        parent.style.append(label)
        element = parent
        if name or hint or tag in _LAYOUT_TAGS:
            # A header inside the main content belongs to the article, so it is not boilerplate.
            if not parent.in_content and not hint:
                hint = (
                    FURNITURE
                    if tag == "header"
                    else SUSPECT if "header" in words else None
                )
            element = Element(
                parent, label, hint, bool(name), parent.in_content or hint == CONTENT
            )
            element.place = self.siblings[parent, label]
            self.siblings[parent, label] += 1
            self.elements.append(element)
        element.has_headline |= tag in ("h1", "main")
        return element

    def _push(self, tag: str, element: Element | None) -> None:
        if tag not in _VOID_TAGS:
            self._open.append((tag, element))
            self._open_counts[tag] += 1

    def _pop(self) -> str:
        tag, _ = self._open.pop()
        self._open_counts[tag] -= 1
        return tag


def _describe_element(tag: str, attributes: str) -> tuple[str, list[str], str | None]:
    """Return an element's name (built from its class and id), the words in that name, and its markup hint."""
    if not attributes:
        return "", [], _TAG_HINTS.get(tag)
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    style = values.get("style", "").replace(" ", "").lower()
    if tag in ("html", "body"):
        return "", [], None
    if "hidden" in values or "display:none" in style or "visibility:hidden" in style:
        return "", [], HIDDEN
    name = f"{_CLASS_NUMBER.sub('0', values.get('class', ''))} {_ID_NUMBER.sub('0', values.get('id', ''))}".strip()
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    hint = _ROLE_HINTS.get(values.get("role")) or _TAG_HINTS.get(tag)
    return (
        name,
        words,
        (
            SUSPECT
            if hint in (None, CONTENT) and not _BOILERPLATE_WORDS.isdisjoint(words)
            else hint
        ),
    )
