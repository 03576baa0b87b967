"""Split an HTML page into text blocks and hash the element subtrees that contain them."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from html import unescape

import xxhash

# Block zones: unclassified, article content, or page chrome (elements whose markup identifies them as boilerplate).
PLAIN, ARTICLE, CHROME = 0, 1, 2
# Inside ``main`` but outside any ``article``. Treated as the article unless an ``article`` contains more text.
_MAIN_ZONE = 3

OUTLINE_SCHEMA = (
    "blocks array<string>, zones array<byte>, fingerprint long,"
    " subtrees array<struct<hash: long, in_article: boolean, first_block: int, last_block: int>>"
)

# Standard HTML element names, grouped by how the parser handles them.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_RAW_TEXT_TAGS = "script style title textarea iframe noscript noembed noframes".split()
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td"
    " tfoot th thead tr ul".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav select svg template video".split()
)
# These short blocks naturally recur across articles, so they are only removed as part of a larger template.
_LABEL_TAGS = frozenset("h1 h2 h3 h4 h5 h6 li dt dd td th".split())
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
_IMPLICITLY_CLOSED_BY |= {"tr": {"tr"}, "p": _BLOCK_TAGS}

# Keywords in class, id and role attributes that commonly indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies dialog footer gdpr masthead menu modal nav navbar navigation newsletter notice"
    " pagination popup promo related replies reply search share sidebar signup social sponsor sponsored subscribe"
    " toolbar widget".split()
)
# Classes with these prefixes are modifiers (e.g. "has-sidebar") and do not identify the element itself.
_MODIFIER_CLASS_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"?|=\s*'[^']*'?|[^>=]+|=)*)>?""",
    re.DOTALL,
)
_WORD_CHAR_PATTERN = re.compile(r"\w")
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}


def _hash_parts(*parts: object) -> int:
    return xxhash.xxh3_64_intdigest(repr(parts).encode()) >> 1


def _infer_element_zone(tag: str, attribute_text: str, parent_zone: int) -> int:
    if tag == "main":
        return ARTICLE if parent_zone == ARTICLE else _MAIN_ZONE
    # Per the HTML standard, a nested article is a comment on the enclosing article.
    if (
        parent_zone == CHROME
        or tag in _BOILERPLATE_TAGS
        or (tag == "article" and parent_zone == ARTICLE)
    ):
        return CHROME
    if tag in ("html", "body"):
        return parent_zone
    attributes = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attribute_text.lower())
    }
    names = " ".join(attributes.get(key, "") for key in ("class", "id", "role")).split()
    words = {
        word
        for name in names
        if not name.startswith(_MODIFIER_CLASS_PREFIXES)
        for word in re.split(r"[^a-z]+", name)
    }
    is_hidden = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")
    if (
        is_hidden
        or words & _BOILERPLATE_KEYWORDS
        or (parent_zone == PLAIN and "header" in {tag, *words})
    ):
        return CHROME
    if tag == "article":
        return ARTICLE
    return (
        _MAIN_ZONE
        if parent_zone == PLAIN and attributes.get("role") == "main"
        else parent_zone
    )


@dataclass(slots=True)
class _Element:
    tag: str
    zone: int
    first_block: int
    block_depth: int
    child_hashes: list[int] = field(default_factory=list)
    paragraph_chars: int = 0


class _OutlineBuilder:
    """Tracks the stack of open elements in constant time per tag, tolerating missing and unmatched end tags."""

    def __init__(self) -> None:
        self.blocks: list[str] = []
        self.zones: list[int] = []
        self.subtrees: list[tuple[int, bool, int, int]] = []
        self.only_links: set[int] = set()
        # Character count and block range of the parent with the most paragraph text; block ranges of elements with an h1.
        self.densest = (0, 0, 0)
        self.headed: list[range] = []
        self._last_headline = -1
        self._has_unlinked_word = False
        self._open = [_Element("", PLAIN, 0, 0)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pending: list[str] = []

    def text(self, raw_text: str) -> None:
        current = self._open[-1]
        if raw_text and (
            current.zone != CHROME or self._open[current.block_depth].zone == CHROME
        ):
            self._pending.append(unescape(raw_text))
            self._has_unlinked_word |= not self._depths["a"] and bool(
                _WORD_CHAR_PATTERN.search(self._pending[-1])
            )

    def start(self, tag: str, attribute_text: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(
                self._open[self._open[-1].block_depth].tag, ()
            ):
                self.close_from(self._open[-1].block_depth)
        if tag == "br":
            self._pending.append(" ")
        elif tag not in _VOID_TAGS and (
            tag in _BLOCK_TAGS or not attribute_text.endswith("/")
        ):
            parent, depth = self._open[-1], len(self._open)
            zone = _infer_element_zone(tag, attribute_text, parent.zone)
            self._open.append(
                _Element(
                    tag,
                    zone,
                    len(self.blocks),
                    depth if tag in _BLOCK_TAGS else parent.block_depth,
                )
            )
            self._depths[tag].append(depth)

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        depths = self._depths[tag]
        if depths and (
            tag in _BLOCK_TAGS
            or depths[-1] > self._open[-1].block_depth
            or tag in _BOILERPLATE_TAGS
        ):
            self.close_from(depths[-1])

    def close_from(self, depth: int) -> None:
        """Close the element at ``depth``, which must be at least 1, and all its open descendants."""
        while len(self._open) > depth:
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_block()
            element = self._open.pop()
            self._depths[element.tag].pop()
            if element.child_hashes:
                digest = _hash_parts(element.tag, element.child_hashes)
                self._open[-1].child_hashes.append(digest)
                if len(element.child_hashes) > 1:
                    self.subtrees.append(
                        (digest, False, element.first_block, len(self.blocks) - 1)
                    )
                if element.first_block <= self._last_headline:
                    self.headed.append(range(element.first_block, len(self.blocks)))
                if element.tag == "p" and element.zone != CHROME:
                    self._open[-1].paragraph_chars += len(self.blocks[-1])
                self.densest = max(
                    self.densest,
                    (element.paragraph_chars, element.first_block, len(self.blocks)),
                )

    def _end_block(self) -> None:
        text, self._pending = " ".join("".join(self._pending).split()), []
        if text:
            container = self._open[self._open[-1].block_depth]
            container.child_hashes.append(_hash_parts(container.tag, text))
            self.subtrees.append(
                (
                    container.child_hashes[-1],
                    container.tag in _LABEL_TAGS,
                    len(self.blocks),
                    len(self.blocks),
                )
            )
            if container.tag == "h1" and container.zone != CHROME:
                self._last_headline = len(self.blocks)
            if not self._has_unlinked_word:
                self.only_links.add(len(self.blocks))
            self.blocks.append(text)
            self.zones.append(container.zone)
            self._has_unlinked_word = False


def _parse_html(html: str) -> _OutlineBuilder:
    outline, position = _OutlineBuilder(), 0
    outline.start("html", "")
    while markup := _MARKUP_PATTERN.search(html, position):
        outline.text(html[position : markup.start()])
        closing_slash, tag, attribute_text = markup.groups("")
        tag, position = tag.lower(), markup.end()
        if closing_slash:
            outline.end(tag)
        elif tag in _RAW_TEXT_END_PATTERNS:
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
        elif tag:
            outline.start(tag, attribute_text)
    outline.text(html[position:])
    outline.end("html")
    outline.close_from(1)
    return outline


def _resolve_zones(outline: _OutlineBuilder) -> list[int]:
    """Return the final zone of each block. If the markup identifies an article, everything outside it is chrome.

    Otherwise the article is inferred from the parent element with the most paragraph text. Chrome then includes link-only
    blocks and everything outside the smallest element that contains both those paragraphs and a headline.
    """
    chars_by_zone = Counter()
    for block, zone in zip(outline.blocks, outline.zones):
        chars_by_zone[zone] += len(block)
    if chars_by_zone[
        content_zone := max(ARTICLE, _MAIN_ZONE, key=chars_by_zone.__getitem__)
    ]:
        return [ARTICLE if zone == content_zone else CHROME for zone in outline.zones]

    n_chars, start, end = outline.densest
    paragraphs = range(start, end if n_chars else start)
    all_blocks = range(len(outline.blocks))
    content_span = next(
        (
            span
            for span in outline.headed
            if paragraphs and start in span and end - 1 in span
        ),
        all_blocks,
    )

    def resolve_zone(index: int, zone: int) -> int:
        if zone == PLAIN and index in paragraphs:
            return ARTICLE
        return (
            zone
            if index in content_span and index not in outline.only_links
            else CHROME
        )

    return [resolve_zone(index, zone) for index, zone in enumerate(outline.zones)]


def outline_page(html: bytes) -> tuple:
    """Parse a page into a tuple matching ``OUTLINE_SCHEMA``.

    A subtree's hash covers its tags and text but not its attributes, which vary from page to page. Pages with identical
    articles share a fingerprint.
    """
    outline = _parse_html(html.decode("utf-8-sig", errors="replace"))
    zones = _resolve_zones(outline)
    article_blocks, cumulative_counts = [], [0]
    for block, zone in zip(outline.blocks, zones):
        if zone == ARTICLE:
            article_blocks.append(block)
        cumulative_counts.append(len(article_blocks))
    subtrees = []
    for digest, is_label, first_block, last_block in outline.subtrees:
        in_article = cumulative_counts[last_block + 1] > cumulative_counts[first_block]
        if not (in_article and is_label):
            subtrees.append((digest ^ in_article, in_article, first_block, last_block))
    return (
        outline.blocks,
        zones,
        _hash_parts(article_blocks or outline.blocks),
        subtrees,
    )
