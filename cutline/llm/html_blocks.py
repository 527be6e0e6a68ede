"""Parse HTML into a flat list of text blocks, each annotated with its structural context.

Malformed and unclosed markup is tolerated. Time and memory are linear in the length of the page.
"""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import Self

# Standard HTML elements by category: block-level, paragraph containers, void (no content), raw text
# (content is not markup), boilerplate around an article, and hidden (not rendered as text).
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br button caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main
    menu nav ol p pre section select summary table tbody td tfoot th thead tr ul""".split()
)
CONTAINER_TAGS = frozenset("article div main section td".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
RAW_TAGS = "iframe noscript script style textarea title".split()
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
HIDDEN_TAGS = frozenset("audio canvas object svg template video".split())
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "a": ("a",),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords commonly used in class names, ids and roles.
ARTICLE_NAMES = frozenset("article content entry main post story".split())
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright discussion foot footer masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo related replies
    reply share side sidebar signup social sponsor sponsored subscribe teaser topbar widget
    header""".split()
)

HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
ARTICLE_RANK = 3

_MARKUP_PATTERN = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>{"|".join(RAW_TAGS)})(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
      | (?P<end>/)?(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | [!?][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Classes like "has-sidebar" describe an element's context or topic, not the element itself.
_INDIRECT_CLASS_PATTERN = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")


@dataclass(slots=True, eq=False, repr=False)
class Element:
    """An HTML element spanning the blocks from ``first`` (inclusive) to ``end`` (exclusive).

    Attributes:
        rank: 3 for ``<article>``, 2 for ``<main>``, 1 if a class name suggests an article.
        container: the nearest ancestor in ``CONTAINER_TAGS``, or the page root.
        region: the outermost highest-ranked element among this element and its ancestors.
        mark: the nearest element marked as boilerplate among this element and its ancestors.
    """

    tag: str = ""
    first: int = 0
    end: int = 0
    rank: int = 0
    heading_level: int = 0
    is_container: bool = True
    is_link: bool = False
    is_unseen: bool = False
    container: Self | None = None
    region: Self | None = None
    mark: Self | None = None


@dataclass(slots=True)
class Block:
    """A run of text between two block-level tags, and the element that it starts in."""

    text: str
    words: int
    link_density: float
    element: Element


@lru_cache(maxsize=4096)
def _classify_tag(tag: str, attributes: str) -> tuple[bool, bool, int]:
    """Return ``(is_boilerplate, is_hidden, article_rank)`` for a start tag."""
    attrs = dict(_ATTRIBUTE_PATTERN.findall(attributes.lower()))
    descriptors = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    names = set(re.findall("[a-z]+", _INDIRECT_CLASS_PATTERN.sub("", descriptors)))
    if tag in ("html", "body"):
        return False, False, 0
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    rank = {"article": ARTICLE_RANK, "main": 2}.get(
        tag, int(not names.isdisjoint(ARTICLE_NAMES))
    )
    is_boilerplate = tag in BOILERPLATE_TAGS or not names.isdisjoint(BOILERPLATE_NAMES)
    return is_boilerplate, is_hidden or tag in HIDDEN_TAGS, rank


class _BlockParser:
    """Builds a page's text blocks from a stream of tags and text."""

    def __init__(self) -> None:
        self._blocks: list[Block] = []
        self._pieces: list[tuple[str, Element]] = []
        self._open = [Element()]
        self._n_open = Counter([""])

    def add_text(self, raw_text: str) -> None:
        element = self._open[-1]
        if (
            raw_text
            and (self._pieces or not raw_text.isspace())
            and not element.is_unseen
        ):
            self._pieces.append((unescape(raw_text), element))

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        if tag in VOID_TAGS or (
            tag not in BLOCK_TAGS and attributes.endswith("/") and tag != "a"
        ):
            return
        if tag in BLOCK_TAGS:
            self.close("p")
        while self._open[-1].tag in IMPLIED_END_TAGS.get(tag, ()):
            self.close(self._open[-1].tag)

        parent = self._open[-1]
        is_boilerplate, is_hidden, rank = _classify_tag(tag, attributes)
        element = Element(
            tag,
            first=len(self._blocks),
            rank=rank,
            heading_level=HEADING_LEVELS.get(tag, parent.heading_level),
            is_container=tag in CONTAINER_TAGS,
            is_link=parent.is_link or tag == "a",
            is_unseen=parent.is_unseen or is_hidden,
            container=parent if parent.is_container else parent.container,
        )
        element.region = (
            element if rank > (parent.region or parent).rank else parent.region
        )
        # Don't inherit the boilerplate mark for <main>, which layouts may nest in any element, or
        # for an article's headline, which is often inside a <header>.
        is_content = tag == "main" or (
            tag == "h1" and parent.tag == "header" and parent.region
        )
        element.mark = (
            element if is_boilerplate else None if is_content else parent.mark
        )
        self._open.append(element)
        self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element, if any, along with its unclosed descendants."""
        if tag in BLOCK_TAGS:
            self._end_block()
        while self._n_open[tag]:
            element = self._open.pop()
            element.end = len(self._blocks)
            self._n_open[element.tag] -= 1
            if element.tag == tag:
                return

    def finish(self) -> list[Block]:
        self._end_block()
        self.close("")
        return self._blocks

    def _end_block(self) -> None:
        if not self._pieces:
            return
        fragments, self._pieces = self._pieces, []
        text = "".join([fragment for fragment, _ in fragments])
        if words := text.split():
            link_chars = sum(
                [len(fragment) for fragment, element in fragments if element.is_link]
            )
            block = Block(
                " ".join(words), len(words), link_chars / len(text), fragments[0][1]
            )
            self._blocks.append(block)


def extract_text_blocks(html: str) -> list[Block]:
    """Return the visible text blocks in order, with entities decoded and whitespace collapsed."""
    parser, position = _BlockParser(), 0
    for markup in _MARKUP_PATTERN.finditer(html):
        parser.add_text(html[position : markup.start()])
        position = markup.end()
        if markup["end"]:
            parser.close(markup["tag"].lower())
        elif markup["tag"]:
            parser.open(markup["tag"].lower(), markup["attributes"])
    parser.add_text(html[position:])
    return parser.finish()
