"""Locate a page's article, headline and boilerplate from its markup."""

import re
from collections import Counter
from collections.abc import Sequence

from clickweir.llm.html_blocks import HEADING_TAGS, Block, Element, Page
from clickweir.llm.html_names import (
    BOILERPLATE_CAPTION,
    BOILERPLATE_TAGS,
    BOILERPLATE_WORDS,
    CONTENT_WORDS,
    LAYOUT_MARKERS,
    STORY_WORDS,
    extract_name_words,
    spelled_words,
)

# Log-odds added to blocks inside (or subtracted from blocks outside) each type of article container.
CONTAINER_LOG_ODDS = {"article": 5.0, "main": 3.0}
_NAMED_CONTAINER_LOG_ODDS = 2.0
# Minimum text fraction for a flagged element to count as a wrapper of the page, or of an article with its headline.
_PAGE_WRAPPER_SHARE = 0.6
_STORY_WRAPPER_SHARE = 0.25
_LEAD_CHARS, _LEAD_FACTOR = 80, 4
_TITLE_SEPARATOR = re.compile(" [-|:·–—»]+ ")


class Outline:
    """Structural analysis of a page's DOM tree, used to locate its article."""

    def __init__(self, page: Page) -> None:
        self._page = page
        self._articles, self._mains = (
            {e for e in page.elements if e.tag == tag} for tag in ("article", "main")
        )
        self._in_story = self.within(self._articles | self._mains)
        self._captions = _captions(page)
        self._words = {
            element: self._words_of(element)
            for element in page.elements
            if element.id or element.names
        }
        headline_indices = _find_headline_candidates(page)
        self.with_headline = self._holding(
            {page.blocks[index].element for index in headline_indices}
        )
        self.boilerplate = self._boilerplate()
        self._free_blocks = [
            block for block in page.blocks if block.element not in self.boilerplate
        ]
        self.headline_place = next(
            (
                i
                for i in headline_indices
                if page.blocks[i].element not in self.boilerplate
            ),
            -1,
        )

    def within(self, elements: set[Element]) -> set[Element]:
        """Return the given elements and all their descendants."""
        descendants = set(elements)
        for element in self._page.elements:
            if element.parent in descendants:
                descendants.add(element)
        return descendants

    def containers(self) -> tuple[set[Element], float]:
        """Return the article containers, excluding small ones such as teasers, and their log-odds."""
        sizes = self._text_sizes(self._free_blocks)
        candidates_by_tag = {
            tag: {element for element in sizes if element.tag == tag}
            for tag in CONTAINER_LOG_ODDS
        }
        candidates_by_tag[None] = {
            element for element, words in self._words.items() if words & CONTENT_WORDS
        }
        for tag, elements in candidates_by_tag.items():
            headlined = {
                element for element in elements & self.with_headline if sizes[element]
            }
            max_size = max((sizes[element] for element in elements), default=0)
            is_only_signal = tag and len(elements) == 1 and self.headline_place < 0
            if (
                headlined
                or is_only_signal
                or 4 * max_size > sizes[self._page.elements[0]]
            ):
                large = {
                    element for element in elements if 3 * sizes[element] >= max_size
                }
                return (
                    headlined if tag and headlined else headlined | large
                ), CONTAINER_LOG_ODDS.get(tag, _NAMED_CONTAINER_LOG_ODDS)
        return set(), 0.0

    def densest_part(self) -> set[Element]:
        """Return the element with the highest non-link text score, plus matching siblings with substantial text.

        Text has full weight for its parent and half weight for its grandparent. The first long block after
        the headline boosts its parent's score, so that a short article is not outscored by its comments.
        """
        child_sizes, scores = Counter(), Counter()
        for block in self._free_blocks:
            child_sizes[_parent_or_self(block.element)] += _non_link_text_length(block)
        for parent, size in child_sizes.items():
            scores[parent] += size
            scores[_parent_or_self(parent)] += size / 2
        following = (
            self._page.blocks[self.headline_place + 1 :]
            if self.headline_place >= 0
            else []
        )
        leads = (
            b
            for b in following
            if _non_link_text_length(b) >= _LEAD_CHARS
            and b.element not in self.boilerplate
        )
        if lead_block := next(leads, None):
            scores[_parent_or_self(lead_block.element)] *= _LEAD_FACTOR
        if not +scores:
            return set()
        best = max(scores, key=scores.get)
        matching_siblings = (
            e for e in child_sizes if _element_signature(e) == _element_signature(best)
        )
        return {
            best,
            *(
                element
                for element in matching_siblings
                if 2 * child_sizes[element] >= child_sizes[best]
            ),
        }

    def _words_of(self, element: Element) -> frozenset[str]:
        """Return the words in an element's names and id, ignoring ids that are heading anchors in the article."""
        words = extract_name_words(element.names)
        id_words = extract_name_words(element.id)
        id_matches_heading = spelled_words(element.id) == spelled_words(
            self._captions.get(element, "")
        )
        is_anchor = (
            id_matches_heading
            and element in self._in_story
            and not id_words <= BOILERPLATE_WORDS
        )
        return words if is_anchor else words | id_words

    def _boilerplate(self) -> set[Element]:
        """Return flagged elements and their descendants, exempting article wrappers and the article's headings."""
        markers = self._marks()
        article_ancestors = self._holding(self._articles & self.with_headline)
        headers = {
            element for element in markers if markers[element] == {"header"}
        } - article_ancestors
        story_headers = {
            e
            for e in headers
            if e in self._in_story or STORY_WORDS.intersection(self._words.get(e, ()))
        }
        flagged = markers.keys() - story_headers
        flagged -= (
            self._story_wrappers(flagged) | self._page_wrappers(markers)
        ) - headers
        return self.within(flagged) | {
            e for e in self.within(story_headers) if e.tag not in HEADING_TAGS
        }

    def _marks(self) -> dict[Element, set[str]]:
        """Map elements to their boilerplate markers (tag, keywords, caption), skipping <main> and its ancestors."""
        in_article = self.within(self._articles)
        main_ancestors = self._holding(self._mains)
        markers = {}
        for element in self._page.elements[1:]:
            element_markers = set(self._words.get(element, ())) & BOILERPLATE_WORDS
            if element.tag in BOILERPLATE_TAGS or (
                element in self._articles and element.parent in in_article
            ):
                element_markers.add(element.tag)
            if element not in self.with_headline and BOILERPLATE_CAPTION.fullmatch(
                self._captions.get(element, "")
            ):
                element_markers.add("caption")
            if (
                element_markers
                and element.tag not in ("html", "body")
                and element not in main_ancestors
            ):
                markers[element] = element_markers
        return markers

    def _story_wrappers(self, flagged: set[Element]) -> set[Element]:
        """Return the wrappers of headlined articles if all are in flagged subtrees and little other text remains."""
        articles = self._articles & self.with_headline
        excluded = self.within(flagged)
        if not articles or not articles <= excluded:
            return set()
        sizes = self._text_sizes(self._page.blocks)
        unflagged_size = sum(
            _non_link_text_length(b)
            for b in self._page.blocks
            if b.element not in excluded
        )
        return {
            e
            for e in self._holding(articles)
            if sizes[e] >= _STORY_WRAPPER_SHARE * (sizes[e] + unflagged_size)
        }

    def _page_wrappers(self, markers: dict[Element, set[str]]) -> set[Element]:
        """Return flagged elements that contain most of the text and the headline, or both content and boilerplate."""
        containers = self._articles | {
            element for element, words in self._words.items() if words & CONTENT_WORDS
        }
        common_ancestors = self._holding(containers - markers.keys()) & self._holding(
            {e.parent for e in markers}
        )
        layouts = {
            element
            for element in markers.keys() & common_ancestors
            if markers[element] <= LAYOUT_MARKERS
        }
        candidates = (
            (markers.keys() & self.with_headline) if self.with_headline else layouts
        )
        if not candidates:
            return set()
        sizes = self._text_sizes(self._page.blocks)
        return {
            e
            for e in candidates
            if sizes[e] >= _PAGE_WRAPPER_SHARE * max(1, sizes[self._page.elements[0]])
        }

    def _holding(self, elements: set[Element]) -> set[Element]:
        """Return the given elements and all their ancestors."""
        ancestors = set()
        for element in elements:
            while element and element not in ancestors:
                ancestors.add(element)
                element = element.parent
        return ancestors

    def _text_sizes(self, blocks: Sequence[Block]) -> Counter:
        """Sum the non-link text length of the given blocks over each element's subtree."""
        sizes = Counter()
        for block in blocks:
            sizes[block.element] += _non_link_text_length(block)
        for element in reversed(self._page.elements[1:]):
            if element in sizes:
                sizes[element.parent] += sizes[element]
        return sizes


def _find_headline_candidates(page: Page) -> list[int]:
    """Return block indices of candidate headlines: headings matching the title (longest first), then every h1."""
    title_parts = {page.title, *_TITLE_SEPARATOR.split(page.title)}
    headings = {
        index: block
        for index, block in enumerate(page.blocks)
        if block.element.tag in HEADING_TAGS
    }
    title_matches = [
        index for index, block in headings.items() if block.text in title_parts
    ]
    title_matches.sort(key=lambda index: -len(headings[index].text))
    return title_matches + [
        index for index, block in headings.items() if block.element.tag == "h1"
    ]


def _captions(page: Page) -> dict[Element, str]:
    """Map each heading, and any parent that starts with it, to the heading text."""
    captions, seen = {}, set()
    for block in page.blocks:
        element = block.element
        if element.tag in HEADING_TAGS:
            captions |= dict.fromkeys({element, element.parent} - seen, block.text)
        while element and element not in seen:
            seen.add(element)
            element = element.parent
    return captions


def _element_signature(element: Element) -> tuple:
    return element.parent, element.tag, element.id, element.names


def _parent_or_self(element: Element) -> Element:
    return element.parent or element


def _non_link_text_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)
