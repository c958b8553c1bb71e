"""Wrapper induction: align a site's DOM trees by simple tree matching (Yang, 1991) and merge them into one tree.

Each wrapper node, or *slot*, tracks how many pages contain it and which of its texts are identical across those
pages. Constant texts form the site template, and slots with variable text hold the content. The article is the
subtree that contains most of the variable text.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import xxhash

from spendcast.llm.html_trees import FLOW_TAGS, Element
from spendcast.llm.tree_matching import match_trees

# Minimum number of distinct pages that must agree for a node to count as boilerplate. Paragraphs need more, since
# articles often share one by chance.
_MIN_CONTAINER_PAGES = 2
_MIN_PARAGRAPH_PAGES = 5

# Minimum fraction of the variable text for a container to count as the article, without and with the headline.
_ARTICLE_SHARE = 0.6
_TITLED_SHARE = 1 / 3


@dataclass(eq=False)
class Slot:
    """A node in a wrapper tree.

    `chars` and `link_chars` count the slot's own text, summed over its pages. `constants` maps the hash of each
    constant text to its length.
    """

    label: str
    pages: int
    chars: int
    link_chars: int
    constants: dict[str, int]
    children: list[Slot]
    elements: Sequence[Element] = ()
    size: int = field(init=False)
    shape: bytes = field(init=False)

    def __post_init__(self) -> None:
        self.size, hasher = 1, xxhash.xxh3_128(f"{self.label}/".encode())
        for child in self.children:
            self.size += child.size
            hasher.update(child.shape)
        self.shape = hasher.digest()

    @property
    def tag(self) -> str:
        """The HTML tag of the slot's elements."""
        return self.label.partition(" ")[0]

    def slots(self) -> list[Slot]:
        """Return this slot and its descendants in breadth-first order."""
        slots = [self]
        for slot in slots:
            slots += slot.children
        return slots

    def paths(self) -> list[str]:
        """Return a hash of the label path to each slot in `slots()`. Only slots with equal paths can be aligned."""
        paths = [_digest(self.label)]
        for idx, slot in enumerate(self.slots()):
            paths += [_digest(paths[idx] + child.label) for child in slot.children]
        return paths

    def records(self) -> list[list]:
        """Return one record per slot in `slots()`: its index, its parent's index and its fields."""
        slots = self.slots()
        parents = {
            child: idx for idx, slot in enumerate(slots) for child in slot.children
        }
        return [
            [
                idx,
                parents.get(slot),
                slot.label,
                slot.pages,
                slot.chars,
                slot.link_chars,
                slot.constants,
            ]
            for idx, slot in enumerate(slots)
        ]

    def dumps(self) -> str:
        """Serialize the wrapper as a JSON list of records."""
        return json.dumps(self.records(), separators=(",", ":"))

    @classmethod
    def loads(cls, text: str) -> Slot:
        """Deserialize the output of `dumps`. Records for entire subtrees may be omitted."""
        children: dict[int | None, list[Slot]] = {}
        for idx, parent_idx, *fields in reversed(json.loads(text)):
            children.setdefault(parent_idx, []).append(
                cls(*fields, children.pop(idx, [])[::-1])
            )
        return children[None][0]


def build_outline(page: Element) -> Slot:
    """Build the wrapper of a single page. Sibling paragraphs, list items and the like share one slot per label."""
    groups, contents = [[page]], []
    for elements in groups:
        texts, child_groups = _group_contents(elements)
        contents.append((texts, range(len(groups), len(groups) + len(child_groups))))
        groups += child_groups
    slots = {}
    for idx in reversed(range(len(groups))):
        elements, (texts, child_groups) = groups[idx], contents[idx]
        link_chars = sum(element.link_chars for element in elements)
        constants = {_digest(text): len(text) for text in texts}
        children = [slots.pop(child_idx) for child_idx in child_groups]
        slots[idx] = Slot(
            elements[0].label,
            1,
            sum(map(len, texts)),
            link_chars,
            constants,
            children,
            elements,
        )
    return slots[0]


def merge(left: Slot, right: Slot) -> Slot:
    """Merge two wrappers into one that covers both sets of pages. Unmatched slots are kept as optional nodes."""
    matched = match_trees(left, right) or {left: right}
    merged = {}
    for slot in reversed(matched):
        merged[slot] = _merge(slot, matched, merged)
    return merged[left]


def extract_main_blocks(page: Element, wrapper: Slot | None) -> list[str]:
    """Extract the article's text blocks in document order.

    Fall back to the page's own outline if there is no wrapper or it yields no blocks.
    """
    outline = build_outline(page)
    blocks = (
        _AlignedOutline(outline, match_trees(outline, wrapper)).blocks(page)
        if wrapper
        else []
    )
    return blocks or _AlignedOutline(outline, {}).blocks(page)


class _AlignedOutline:
    """A page outline that uses site-level statistics for aligned slots and page-level statistics for the rest."""

    def __init__(self, outline: Slot, alignment: dict[Slot, Slot]) -> None:
        slots = outline.slots()
        self._site = {slot: alignment.get(slot, slot) for slot in slots}
        self._slot_of = {element: slot for slot in slots for element in slot.elements}
        self._varying: dict[Slot, float] = {}
        self._linked: dict[Slot, float] = {}
        self._headlines: dict[Slot, float] = {}
        self._is_tagged: dict[Slot, bool] = {}
        for slot in reversed(slots):
            site = self._site[slot]
            constant_chars = sum(site.constants.values()) if site.pages > 1 else 0
            self._varying[slot] = (
                site.chars / site.pages
                - constant_chars
                + sum(map(self._varying.get, slot.children))
            )
            self._linked[slot] = site.link_chars / site.pages + sum(
                map(self._linked.get, slot.children)
            )
            headline_chars = self._varying[slot] if self._is_headline(slot) else 0.0
            self._headlines[slot] = headline_chars + sum(
                map(self._headlines.get, slot.children)
            )
            has_article_tag = slot.tag in ("article", "main") and self._prose(slot) > 0
            self._is_tagged[slot] = has_article_tag or any(
                map(self._is_tagged.get, slot.children)
            )
        self._region = outline
        while child := self._towards_article(self._region):
            self._region = child
        self._lacks_headline = not self._headlines[self._region]

    def blocks(self, page: Element) -> list[str]:
        blocks, stack = [], [(page, False)]
        while stack:
            item, in_article = stack.pop()
            if isinstance(item, str):
                blocks.append(item)
            else:
                stack += reversed(list(self._read(item, in_article)))
        return blocks

    def _prose(self, slot: Slot) -> float:
        return max(self._varying[slot] - self._linked[slot], 0.0)

    def _is_headline(self, slot: Slot) -> bool:
        return slot.tag == "h1" and self._varying[slot] > 0

    def _under_headline(self, slot: Slot) -> float:
        """Return a container's prose length excluding its headline, or 0 if it has no headline."""
        headline_chars = self._headlines[slot]
        return self._prose(slot) - headline_chars if headline_chars else 0.0

    def _claim(self, slot: Slot, total_chars: float) -> tuple[bool, bool, float]:
        """Score a container by, in priority order: an article tag, a headline with enough text, and prose length."""
        return (
            self._is_tagged[slot],
            self._under_headline(slot) >= _TITLED_SHARE * total_chars,
            self._prose(slot),
        )

    def _towards_article(self, slot: Slot) -> Slot | None:
        """Return the dominant child container, or None on reaching the article's own paragraphs or sections."""
        scores = {
            child: self._claim(child, self._prose(slot))
            for child in slot.children
            if self._prose(child) > 0
        }
        if slot.tag == "article" or not scores:
            return None
        best = max(scores, key=scores.get)
        has_article_tag, is_titled, prose_chars = scores[best]
        has_repeated_label = sum(child.label == best.label for child in scores) > 1
        if has_repeated_label and (
            best.label not in ("div", "td", "tr") or not best.children
        ):
            return None
        if not has_article_tag:
            has_paragraphs = any(
                child.label in FLOW_TAGS and child.label != "h1" for child in scores
            )
            has_lead = any(
                self._under_headline(child) > 0 for child in scores if child is not best
            )
            is_dominant = best.tag != "h1" and (
                is_titled or prose_chars >= _ARTICLE_SHARE * self._prose(slot)
            )
            if has_paragraphs or has_lead or not is_dominant:
                return None
        return best

    def _read(
        self, element: Element, in_article: bool
    ) -> Iterator[tuple[Element | str, bool]]:
        """Yield an element's children and article text blocks as `(item, in_article)` pairs."""
        slot, constants = self._slot_of.get(element), {}
        if slot is not None:
            if in_article and self._is_template(slot):
                return
            in_article = (
                in_article
                or slot is self._region
                or (self._lacks_headline and self._is_headline(slot))
            )
            if self._site[slot].pages >= _MIN_PARAGRAPH_PAGES:
                constants = self._site[slot].constants
        for item in element.content:
            if not isinstance(item, str) or (
                in_article and not (constants and _digest(item) in constants)
            ):
                yield item, in_article

    def _is_template(self, slot: Slot) -> bool:
        """Return whether a slot is boilerplate.

        This covers containers with no variable text, and link lists when no `<article>` tag delimits the article.
        """
        is_list = slot.tag not in FLOW_TAGS or slot.tag in ("ul", "ol")
        if (
            is_list
            and self._region.tag != "article"
            and self._linked[slot] > 2 * self._prose(slot)
        ):
            return True
        is_container = slot.label not in FLOW_TAGS and slot.tag not in (
            "td",
            "th",
            "tr",
            "thead",
        )
        return (
            is_container
            and self._site[slot].pages >= _MIN_CONTAINER_PAGES
            and self._varying[slot] == 0
        )


def _group_contents(
    elements: Sequence[Element],
) -> tuple[list[str], list[list[Element]]]:
    """Return the elements' direct text blocks, and their child elements grouped by slot."""
    texts, groups = [], {}
    for element in elements:
        for item in element.content:
            if isinstance(item, str):
                texts.append(item)
            else:
                group_by_label = item.tag in FLOW_TAGS or len(elements) > 1
                groups.setdefault(item.label if group_by_label else item, []).append(
                    item
                )
    return texts, list(groups.values())


def _merge(left: Slot, matched: dict[Slot, Slot], merged: dict[Slot, Slot]) -> Slot:
    """Merge a slot with its match. Its matched children must already be in `merged`."""
    right = matched[left]
    children = []
    unmatched = []
    right_start = 0
    for child in left.children:
        if child in matched:
            match_idx = right.children.index(matched[child], right_start)
            children += [
                *_interleave_slots(unmatched, right.children[right_start:match_idx]),
                merged[child],
            ]
            unmatched, right_start = [], match_idx + 1
        else:
            unmatched.append(child)
    constants = {
        digest: length
        for digest, length in left.constants.items()
        if digest in right.constants
    }
    totals = (
        left.pages + right.pages,
        left.chars + right.chars,
        left.link_chars + right.link_chars,
    )
    return Slot(
        left.label,
        *totals,
        constants,
        children + _interleave_slots(unmatched, right.children[right_start:]),
    )


def _interleave_slots(left: list[Slot], right: list[Slot]) -> list[Slot]:
    """Interleave two lists of unmatched slots by label.

    No page defines their relative order, and ordering by label keeps independently merged wrappers alignable.
    """
    return (
        list(heapq.merge(left, right, key=lambda slot: slot.label))
        if left and right
        else left + right
    )


def _digest(text: str) -> str:
    return xxhash.xxh3_64_hexdigest(text.encode())
