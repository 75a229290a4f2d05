"""Parse an HTML page into text blocks and hashes of the DOM subtrees that contain them."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import xxhash

# HTML tags, grouped by how they affect text extraction.
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
LINE_BREAK_TAGS = frozenset({"br", "hr"})
INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
CLOSED_BY_SIBLING = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th tr",
    "th": "td th tr",
    "tr": "tr",
}
MIN_MENU_ENTRIES = 3

# Keywords in class, id or role attributes that commonly indicate boilerplate.
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sidebar social sponsor sponsored
    subscribe""".split()
)
_STATE_CLASS_PATTERN = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class _Element:
    tag: str
    first: int
    unseen: bool = False
    furniture: bool = False
    main: bool = False
    place: int = 0
    in_article: bool = False
    in_furniture: bool = False
    end: int = 0
    parts: list[int] = field(default_factory=list)


class _BlockReader(HTMLParser):
    """HTML parser with a stack of open block elements. Inline elements are tracked only if their text is excluded."""

    def __init__(self):
        super().__init__()
        self.blocks: list[str] = []
        self.subtrees: list[tuple[int, int, int]] = []
        self.closed: list[_Element] = []
        self._open = [_Element("", 0)]
        self._n_open = Counter()
        self._text = []
        self._in_link = False
        self._text_begun = False
        self._last_prose_block = -1

    def read(self, html: str) -> "_BlockReader":
        # Treat marked sections as comments, as browsers do. HTMLParser rejects the ones it does not recognize.
        self.feed(html.replace("<![", "<!"))
        self.close()
        while len(self._open) > 1:
            self._close_innermost()
        self._end_block()
        return self

    def handle_starttag(self, tag, attrs):
        self._in_link |= tag == "a" and "href" in dict(attrs)
        if tag in LINE_BREAK_TAGS:
            self._end_block()
        if tag in LINE_BREAK_TAGS or tag in IGNORED_TAGS:
            return
        is_block = tag in BLOCK_TAGS
        while is_block and (
            self._open[-1].tag == "p"
            or tag in CLOSED_BY_SIBLING.get(self._open[-1].tag, "").split()
        ):
            self._close_innermost()
        is_hidden, is_boilerplate, is_main = (
            _classify_element(tag, dict(attrs)) if attrs else (False, False, False)
        )
        # Inside <pre>, classes such as "comment" are syntax highlighting, not boilerplate.
        is_boilerplate = is_boilerplate and not self._n_open["pre"]
        is_excluded = (
            self._open[-1].unseen
            or is_hidden
            or tag in INVISIBLE_TAGS
            or (is_boilerplate and not is_block)
        )
        if is_block and not is_excluded:
            self._end_block()
        if is_block or is_excluded:
            self._enter(
                _Element(
                    tag,
                    len(self.blocks),
                    is_excluded,
                    is_boilerplate or tag in BOILERPLATE_TAGS,
                    is_main,
                )
            )

    def handle_endtag(self, tag):
        self._in_link &= tag != "a"
        if self._n_open[tag]:
            while self._close_innermost().tag != tag:
                pass

    def handle_data(self, data):
        if not self._open[-1].unseen:
            self._text.append(data)
            # Link text inside an article counts as body text.
            if (self._open[-1].in_article or not self._in_link) and not data.isspace():
                self._last_prose_block = len(self.blocks)
                self._text_begun |= (
                    self._open[-1].in_article or not self._open[-1].in_furniture
                )

    def _enter(self, element: _Element):
        parent = self._open[-1]
        element.place = xxhash.xxh3_64_intdigest(element.tag.encode(), parent.place)
        element.in_article = (
            parent.in_article or element.main or element.tag in ("article", "main")
        )
        element.in_furniture = parent.in_furniture or element.furniture
        self._open.append(element)
        self._n_open[element.tag] += 1

    def _end_block(self):
        if self._text and not self._open[-1].unseen:
            if block := " ".join("".join(self._text).split()):
                self.blocks.append(block)
                self._add_subtree(block, len(self.blocks) - 1)
            self._text.clear()

    def _close_innermost(self) -> _Element:
        self._end_block()
        element = self._open.pop()
        self._n_open[element.tag] -= 1
        if self._is_menu(element):
            self._add_subtree(
                f"<{element.tag}> of links at {element.place}", element.first
            )
        elif len(element.parts) > 1:
            self._add_subtree(f"<{element.tag}>{element.parts}", element.first)
        else:
            self._open[-1].parts += element.parts
        if element.parts:
            element.end = len(self.blocks)
            self.closed.append(element)
        return element

    def _is_menu(self, element: _Element) -> bool:
        is_link_list = (
            len(element.parts) >= MIN_MENU_ENTRIES
            and self._last_prose_block < element.first
        )
        # After the body text starts, a link list outside boilerplate may be references or a table of contents.
        return is_link_list and (element.in_furniture or not self._text_begun)

    def _add_subtree(self, content: str, first_block: int):
        digest = xxhash.xxh3_64_intdigest(content.encode()) - 2**63
        self.subtrees.append((digest, first_block, len(self.blocks) - 1))
        self._open[-1].parts.append(digest)


def _classify_element(
    tag: str, attributes: dict[str, str | None]
) -> tuple[bool, bool, bool]:
    """Return ``(is_hidden, is_boilerplate, is_main)`` based on an element's attributes."""
    is_hidden = (
        "hidden" in attributes
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "") is not None
    )
    # Ignore heading ids, which just repeat the heading text.
    attr_names = ("class", "role") if tag[1:].isdigit() else ("class", "id", "role")
    attr_text = " ".join(attributes.get(name) or "" for name in attr_names)
    is_boilerplate = any(
        word.lower() in BOILERPLATE_NAMES
        for word in _NAME_WORD_PATTERN.findall(_STATE_CLASS_PATTERN.sub("", attr_text))
    )
    return is_hidden, is_boilerplate, attributes.get("role") == "main"


def parse_outline(html: str) -> dict:
    """Parse a page into ordered visible text ``blocks`` and ``subtrees`` of (hash, first block, last block).

    A subtree hash covers tags and text, but not attributes. An element with a single child inherits that
    child's hash. Menus are hashed by their tag path, so the hash is stable when their entries change. A menu
    is a link-only list outside any article or main element that is either marked as boilerplate or precedes
    the body text. ``content`` holds the indices of the blocks that the markup does not exclude from the
    article, and ``declared`` indicates whether the markup explicitly identifies the article.
    """
    page = _BlockReader().read(html)

    def build_block_mask(elements) -> np.ndarray:
        mask = np.zeros(len(page.blocks), bool)
        for element in elements:
            mask[element.first : element.end] = True
        return mask

    articles = [element for element in page.closed if element.tag == "article"]
    main_elements = [
        element for element in page.closed if element.tag == "main" or element.main
    ]
    declared_mask = build_block_mask(articles + main_elements)
    headline_idx = next(
        (h.first for h in page.closed if h.tag == "h1" and declared_mask[h.first]), -1
    )
    content_root = next(
        (
            element
            for element in articles + main_elements
            if element.first <= headline_idx < element.end
        ),
        None,
    )
    content_root = content_root or next(iter(main_elements), None)

    def contains_content_root(element: _Element) -> bool:
        return (
            content_root is not None
            and element.first <= content_root.first
            and content_root.end <= element.end
        )

    content_mask = ~build_block_mask(
        element
        for element in page.closed
        if element.furniture and not contains_content_root(element)
    )
    if headline_idx >= 0:
        content_mask[headline_idx] = True
    lengths = np.array([len(block) for block in page.blocks]) * content_mask
    for scope_mask in map(build_block_mask, (articles, main_elements)):
        if (headline_idx >= 0 and scope_mask[headline_idx]) or 2 * lengths[
            scope_mask
        ].sum() > lengths.sum():
            scope_mask[headline_idx] |= headline_idx >= 0
            return _build_outline(page, content_mask & scope_mask, declared=True)
    return _build_outline(page, content_mask, declared=False)


def _build_outline(
    page: _BlockReader, content_mask: np.ndarray, declared: bool
) -> dict:
    content_indices = np.flatnonzero(content_mask).tolist()
    return {
        "blocks": page.blocks,
        "subtrees": page.subtrees,
        "content": content_indices,
        "declared": declared,
    }
