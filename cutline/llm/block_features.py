"""Feature extraction for classifying text blocks as content or boilerplate."""

from collections import Counter
from itertools import accumulate

import numpy as np

from cutline.llm.html_blocks import ARTICLE_RANK, Block, Element

# A section is the container of a block, and the main section has the most non-link words. A menu
# entry is a block that consists mostly of link text.
FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "heading_level",
    "article_side",  # 1 in the marked article, -1 outside it or in boilerplate, 0 if unmarked.
    "section_share",  # Word count of the block's section relative to the main section.
    "menus_around",  # Share of all menu entries in the lowest ancestor shared with the main section.
    "menus_since_headline",  # Menu entries since the last <h1>; -1 before the first.
    "last_heading_level",
    "opening_words",  # Words in the block after the last heading. Comments start with a short name.
    "is_with_headline",  # In a container that starts with a major heading and has a large section.
    "is_flat",  # The main section also contains most of the menu entries.
)

_MENU_LINK_DENSITY = 0.5
_CANDIDATE_SECTIONS = 5
_NEVER_WRAPPERS = ("aside", "footer", "header", "nav")


class _BlockSums:
    """Prefix sums of a per-block value, for summing over the blocks of any element."""

    def __init__(self, values: list[float]) -> None:
        self.values = values
        self._before = [0, *accumulate(values)]
        self.page = self._before[-1]

    def within(self, element: Element) -> float:
        return self._before[element.end] - self._before[element.first]


def block_features(blocks: list[Block]) -> np.ndarray:
    """Build the feature matrix for a page, with one row of ``FEATURES`` per block."""
    word_sums = _BlockSums([block.words * (1 - block.link_density) for block in blocks])
    headline_sums = _BlockSums([block.element.heading_level == 1 for block in blocks])
    candidate_indices = [
        i
        for i, b in enumerate(blocks)
        if not _is_boilerplate(b.element, word_sums, headline_sums)
    ]
    sections = {i: _nearest_container(blocks[i].element) for i in candidate_indices}
    section_words: Counter[Element] = Counter()
    region_words: Counter[Element | None] = Counter()
    for i in candidate_indices:
        section_words[sections[i]] += word_sums.values[i]
        region_words[blocks[i].element.region] += word_sums.values[i]

    articles = _find_articles(region_words, headline_sums)
    outside_value = -1 if articles else 0
    article_sides = {
        i: 1 if blocks[i].element.region in articles else outside_value
        for i in candidate_indices
    }
    main_section = max(section_words, key=section_words.get, default=None)
    menu_sums = _BlockSums(
        [block.link_density > _MENU_LINK_DENSITY for block in blocks]
    )
    menu_shares = _count_menus_outward(menu_sums, main_section)
    outline = _outline_features(blocks, menu_sums)
    heading_range = _best_heading_range(blocks, section_words)
    is_flat = min(menu_shares, default=1) > 0.5
    text_features = [
        (0, 0.0),
        *[(block.words, block.link_density) for block in blocks],
        (0, 0.0),
    ]
    rows = [
        (
            *text_features[i + 1],
            *text_features[i],
            *text_features[i + 2],
            block.element.heading_level,
            article_sides.get(i, -1),
            section_words[sections.get(i)] / max(section_words[main_section], 1),
            menu_shares[i],
            *outline[i],
            i in heading_range,
            is_flat,
        )
        for i, block in enumerate(blocks)
    ]
    return np.array(rows, float).reshape(len(blocks), len(FEATURES))


def _is_boilerplate(
    element: Element, word_sums: _BlockSums, headline_sums: _BlockSums
) -> bool:
    """Return whether the markup identifies ``element`` as boilerplate.

    A marked element that contains a headline and most of the page's words is treated as a layout
    wrapper instead, unless its tag is in ``_NEVER_WRAPPERS``.
    """
    marked_element = element.mark
    if marked_element is None or marked_element.tag in _NEVER_WRAPPERS:
        return marked_element is not None
    return not (
        headline_sums.within(marked_element)
        and 2 * word_sums.within(marked_element) > word_sums.page
    )


def _nearest_container(element: Element) -> Element:
    """Return the nearest container, treating one that directly wraps one block as a paragraph."""
    is_multi_block = element.is_container and element.end - element.first > 1
    return element if is_multi_block else element.container or element


def _find_articles(
    region_words: Counter[Element | None], headline_sums: _BlockSums
) -> set[Element]:
    """Return the top-ranked regions, excluding ``<article>`` elements that are only teasers."""
    ranks = {
        region: region.rank
        + (region.rank == ARTICLE_RANK and headline_sums.within(region) > 0)
        for region in region_words
        if region
    }
    best_rank, max_words = max(
        [(0, 0), *[(rank, region_words[region]) for region, rank in ranks.items()]]
    )
    min_words = max_words / 2 if best_rank >= ARTICLE_RANK else 0
    return {
        region
        for region, rank in ranks.items()
        if rank == best_rank and region_words[region] >= min_words
    }


def _count_menus_outward(
    menu_sums: _BlockSums, main_section: Element | None
) -> list[float]:
    """Compute ``menus_around`` for each block by walking up from the main section.

    The page itself counts as one extra menu entry.
    """
    shares = [1.0] * len(menu_sums.values)
    container = main_section
    visited = range(main_section.first, main_section.first) if main_section else None
    while container and container.end - container.first < len(shares):
        for i in (
            *range(container.first, visited.start),
            *range(visited.stop, container.end),
        ):
            shares[i] = menu_sums.within(container) / (menu_sums.page + 1)
        container, visited = container.container, range(container.first, container.end)
    return shares


def _outline_features(
    blocks: list[Block], menu_sums: _BlockSums
) -> list[tuple[int, int, int]]:
    """Compute ``menus_since_headline``, ``last_heading_level`` and ``opening_words`` per block."""
    outline = []
    n_menus = -1
    level = 0
    opening_words = 0
    for block, next_block, is_menu in zip(
        blocks, blocks[1:] + blocks[-1:], menu_sums.values
    ):
        if block.element.heading_level:
            level = block.element.heading_level
            opening_words = next_block.words
        n_menus = (
            0
            if block.element.heading_level == 1
            else n_menus + (is_menu and n_menus >= 0)
        )
        outline.append((n_menus, level, opening_words))
    return outline


def _best_heading_range(blocks: list[Block], section_words: Counter[Element]) -> range:
    """Return the block range of the highest-scoring container that starts with a heading.

    The score is the section's word count divided by the squared heading level.
    """
    best_range, best_score = range(0), 0.0
    for container, n_words in section_words.most_common(_CANDIDATE_SECTIONS):
        while container and container.first < container.end < container.first + len(
            blocks
        ):
            level = blocks[container.first].element.heading_level
            if level and n_words / level**2 > best_score:
                best_range = range(container.first, container.end)
                best_score = n_words / level**2
            container = container.container
    return best_range
