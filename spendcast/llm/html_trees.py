"""Parse possibly malformed HTML into a tree of block elements and their text."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Elements that make up an article body and may appear in any number and order.
FLOW_TAGS = frozenset(
    "blockquote dd dl dt figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)

# Tags, and words in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies share sidebar social sponsor sponsored subscribe".split()
)

# Words that identify an article header, and prefixes of modifier classes, which do not indicate an element's role.
_ARTICLE_WORDS = frozenset(("article", "entry", "post", "story"))
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

_BLOCK_TAGS = FLOW_TAGS | BOILERPLATE_TAGS
_BLOCK_TAGS |= set(
    "address article caption center details div fieldset figcaption hgroup main section summary".split()
)
_BLOCK_TAGS |= set("table tbody td tfoot th thead tr".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_PAGE_TAGS = frozenset(("html", "head", "body"))
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in ("iframe", "noscript", "script", "style", "textarea", "title")
}

# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_DISPLAY_NONE = re.compile(r"display\s*:\s*none", re.IGNORECASE)

# Used to truncate long references: eight digits already exceed the Unicode range, and int() rejects thousands of them.
_DECIMAL_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """A block element. `content` holds its text blocks and child elements in document order.

    `label` is the tag plus the words of its first class or its id. `link_chars` is the length of its direct link text.
    """

    tag: str
    label: str
    furniture_marks: frozenset[str] = frozenset()
    content: list[Element | str] = field(default_factory=list)
    link_chars: int = 0

    def descendants(self) -> list[Element]:
        """Return this element and all its descendants in breadth-first order."""
        elements = [self]
        for element in elements:
            elements += [
                child for child in element.content if not isinstance(child, str)
            ]
        return elements


def parse(html: str) -> Element:
    """Parse HTML into a tree of visible text blocks, removing elements marked up as boilerplate."""
    builder, pos = _TreeBuilder(), 0
    while match := _MARKUP.search(html, pos):
        if match.start() > pos:
            builder.add_text(html[pos : match.start()])
        pos = match.end()
        is_end_tag, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if is_end_tag:
            builder.close(tag)
        elif tag not in _RAW_TEXT_END:
            builder.open(tag, attributes)
        elif not attributes.endswith("/"):
            pos = _RAW_TEXT_END[tag].search(html, pos).end()
    builder.add_text(html[pos:])
    builder.end_block()
    _remove_boilerplate(builder.root)
    return builder.root


class _TreeBuilder:
    """Tracks open block elements and open elements whose text is ignored. Other inline tags do not split text."""

    def __init__(self) -> None:
        self.root = Element("", "")
        self._stack: list[tuple[str, Element | None]] = [("", self.root)]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._owner = self.root
        self._link_depth = 0

    def add_text(self, text: str) -> None:
        if (element := self._stack[-1][1]) is not None:
            self._owner = element
            self._parts.append(unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text)))
            if self._link_depth:
                element.link_chars += len(" ".join(self._parts[-1].split()))

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self._owner.content.append(text)
            self._parts.clear()

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._open_block(tag, attributes)
        elif tag in ("br", "hr"):
            self.end_block()
        elif tag == "a":
            self._link_depth = len(self._stack) if "href" in attributes.lower() else 0
        elif (
            tag not in _VOID_TAGS
            and tag not in _PAGE_TAGS
            and not attributes.endswith("/")
        ):
            _, markers, is_hidden = _classify_element(tag, attributes)
            if (
                markers
                or is_hidden
                or tag in _NON_TEXT_TAGS
                or self._stack[-1][1] is None
            ):
                self._push(tag, None)

    def close(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        elif self._open[tag]:
            while self._pop() != tag:
                pass
        elif tag in ("p", "br"):
            self.end_block()

    def _open_block(self, tag: str, attributes: str) -> None:
        while self._stack[-1][0] in ("p", *_IMPLICITLY_CLOSED_TAGS.get(tag, ())):
            self._pop()
        label, markers, is_hidden = _classify_element(tag, attributes)
        element = None if is_hidden else self._stack[-1][1]
        if element is not None:
            self.end_block()
            parent = element
            element = Element(tag, label, markers)
            parent.content.append(element)
        self._push(tag, element)

    def _push(self, tag: str, element: Element | None) -> None:
        self._stack.append((tag, element))
        self._open[tag] += 1

    def _pop(self) -> str:
        tag, element = self._stack.pop()
        self._open[tag] -= 1
        if element is not None:
            self.end_block()
        if self._link_depth > len(self._stack):
            self._link_depth = 0
        return tag


def _classify_element(tag: str, attributes: str) -> tuple[str, frozenset[str], bool]:
    """Return an element's label, its boilerplate markers and whether it is hidden."""
    markers = BOILERPLATE_TAGS & {tag}
    if not attributes:
        return tag, markers, False
    attr_values = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE.findall(attributes)
    }
    names = [*attr_values.get("class", "").split(), *attr_values.get("id", "").split()]
    label = " ".join([tag, *_NAME_WORD.findall(names[0] if names else "")])
    semantic_names = (
        name
        for name in (*names, attr_values.get("role", ""))
        if not name.startswith(_MODIFIER_PREFIXES)
    )
    words = {
        word.lower() for name in semantic_names for word in _NAME_WORD.findall(name)
    }
    markers |= BOILERPLATE_WORDS & words
    is_hidden = "hidden" in attr_values or bool(
        _DISPLAY_NONE.search(attr_values.get("style", ""))
    )
    return label, markers - {"header"} if words & _ARTICLE_WORDS else markers, is_hidden


def _remove_boilerplate(root: Element) -> None:
    text_lengths, subtree_tags = _compute_subtree_stats(root)

    def is_false_positive(element: Element, in_article: bool) -> bool:
        """Check for an article header with a headline, or a container (such as a form) around the whole article."""
        tags = subtree_tags[element]
        if in_article and element.furniture_marks == {"header"}:
            return not tags.isdisjoint(("h1", "h2", "h3"))
        return "main" in tags or (
            "h1" in tags
            and element.tag != "header"
            and 2 * text_lengths[element] > text_lengths[root]
        )

    queue = [(root, False)]
    for element, in_article in queue:
        filtered_content = []
        for child in element.content:
            if isinstance(child, str):
                filtered_content.append(child)
            elif not child.furniture_marks or is_false_positive(child, in_article):
                queue.append((child, in_article or child.tag in ("article", "main")))
                filtered_content.append(child)
        element.content = filtered_content


def _compute_subtree_stats(
    root: Element,
) -> tuple[dict[Element, int], dict[Element, set[str]]]:
    """Return the total text length and the set of tags in each element's subtree."""
    text_lengths, subtree_tags = {}, {}
    for element in reversed(root.descendants()):
        length, tags = 0, {element.tag}
        for child in element.content:
            if isinstance(child, str):
                length += len(child)
            else:
                length += text_lengths[child]
                tags |= subtree_tags[child]
        text_lengths[element], subtree_tags[element] = length, tags
    return text_lengths, subtree_tags
