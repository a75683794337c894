"""Parse a page's visible text into blocks and classify each block from the page's markup.

Malformed HTML is parsed leniently: unclosed elements are closed with their parents, and unmatched
end tags are ignored.
"""

import html
import re
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

# Zones: the markup identifies a block as boilerplate, gives no signal, or marks it as article text.
FURNITURE, UNMARKED, ARTICLE = range(3)

# Block kinds: a paragraph; a heading, quotation or preformatted text; or anything else.
PARAGRAPH, CITED, OTHER = range(3)

# Tag names, grouped by how they affect text extraction.
RAW_TAGS = "script style title textarea noscript noframes iframe template".split()
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg video".split()
)
CONTENT_ROLES = {"article": "article", "main": "main"}
# Maps a start tag to the open elements it implicitly closes. Any block also closes an open <p>.
IMPLIED_END_TAGS = dict(
    li="li", dd="dd dt", dt="dd dt", td="td th", th="td th", tr="tr td th"
)

# Keywords in a class, id or role that indicate boilerplate.
COMMENT_NAMES = frozenset("comment comments replies reply".split())
ADVERT_NAMES = frozenset("ad ads advert adverts advertisement".split())
BOILERPLATE_NAMES = COMMENT_NAMES.union(
    ADVERT_NAMES,
    """advertising banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies
    copyright dialog footer gdpr masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related share sharing sidebar signup social sponsor sponsored subscribe
    toolbar topbar widget""".split(),
)
# Neutral keywords that only describe position or layout. A label indicates boilerplate if all its
# other words are boilerplate keywords: "comment-list" does, "comments-open" and "related-work" don't.
LAYOUT_NAMES = frozenset(
    """area article articles bar block body bottom box buttons container entry form icons inline
    inner item left links list main page panel post posts primary reader right section site slot
    text thread top unit user wrap wrapper""".split()
)

# Link density at which a block outside a marked article is treated as navigation.
MAX_LINK_DENSITY = 0.7
# An article with no title and less than this fraction of the non-link text is treated as a teaser.
MIN_ARTICLE_SHARE = 0.2

MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|"""
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
SELF_CLOSING_PATTERN = re.compile(r"""(?:^|["'\s])/$""")
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
RAW_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE) for tag in RAW_TAGS
}


class Block(NamedTuple):
    """A block of text. ``place`` is a hash of its enclosing element's tag path and class."""

    text: str
    place: int
    zone: int
    kind: int


@dataclass(slots=True, eq=False)
class _Element:
    """An HTML element spanning the page's text nodes from ``start`` to ``end`` (exclusive).

    ``role`` is "article", "main" or None. ``doubt`` is the category from ``_classify_boilerplate``.
    """

    tag: str = ""
    role: str | None = None
    doubt: str | None = None
    path: int = 0
    place: int = 0
    start: int = 0
    end: int = 0


def page_blocks(markup: str) -> list[Block]:
    """Return non-empty blocks in document order, with entities decoded and whitespace collapsed."""
    page = _Page(markup)
    zones = page.zones()
    blocks = []
    for start, end in zip(page.breaks, page.breaks[1:]):
        # Drop inline boilerplate, such as a button, from the block's text.
        zone = max(
            (zones[node] for node in range(start, end) if page.sizes[node]),
            default=None,
        )
        nodes = [
            node
            for node in range(start, end)
            if zones[node] == zone or not page.sizes[node]
        ]
        text = " ".join(
            "".join([html.unescape(page.texts[node]) for node in nodes]).split()
        )
        if zone == UNMARKED:
            link_chars = sum(page.sizes[node] for node in nodes if page.in_link[node])
            if link_chars >= MAX_LINK_DENSITY * sum(page.sizes[node] for node in nodes):
                zone = FURNITURE
        if text:
            blocks.append(
                Block(text, page.holders[start].place, zone, page.kinds[start])
            )
    return blocks


class _Page:
    """A parsed page: its text nodes, the node indices where blocks start, and its elements."""

    def __init__(self, markup: str):
        self.texts = []
        self.holders = []
        self.kinds = []
        self.in_link = []
        self.breaks = [0]
        self.elements: list[_Element] = []
        self._open = [_Element()]
        self._open_blocks = self._open.copy()
        self._depth = Counter()
        for text, tag, attributes in _tokens(markup):
            if text:
                self.texts.append(text)
                self.holders.append(self._open_blocks[-1])
                self.kinds.append(self._kind())
                self.in_link.append(self._depth["a"] > 0 and not self._depth["h1"])
            if (tag in BLOCK_TAGS or not tag) and self.breaks[-1] < len(self.texts):
                self.breaks.append(len(self.texts))
            if attributes is not None:
                self._start(tag, attributes)
            elif self._depth[tag]:
                self._end(tag)
        while len(self._open) > 1:
            self._pop()
        self.sizes = [len(text.strip()) for text in self.texts]

    def zones(self) -> list[int]:
        """Return the zone of each text node."""
        text_sizes = [
            size * (not is_link) for size, is_link in zip(self.sizes, self.in_link)
        ]
        excluded = self._ruled_out(text_sizes)
        if article := self._wrapped_article(text_sizes, excluded):
            excluded = self._ruled_out(text_sizes, article)
        main, zone = self._main_element(
            [size * (not skip) for size, skip in zip(text_sizes, excluded)]
        )
        zones = [FURNITURE] * len(text_sizes)
        # The title may precede the main content element.
        titles = [e for e in self.elements if e.tag == "h1" and e.start < main.end]
        for element, node_zone in (
            *((title, UNMARKED) for title in titles[-1:]),
            (main, zone),
        ):
            zones[element.start : element.end] = [node_zone] * (
                element.end - element.start
            )
        return [
            FURNITURE if skip else node_zone for node_zone, skip in zip(zones, excluded)
        ]

    def _ruled_out(
        self, text_sizes: list[int], article: _Element | None = None
    ) -> list[bool]:
        """Flag text nodes in boilerplate elements, except wrappers of the page or ``article``."""
        title_starts = [
            e.start for e in self.elements if e.tag == "h1" or e.role == "main"
        ]
        content = [e for e in self.elements if e.role]
        content_starts = [e.start for e in content]
        content_max_ends = list(accumulate((e.end for e in content), max, initial=0))
        offsets = list(accumulate(text_sizes, initial=0))
        excluded = [False] * len(text_sizes)
        excluded_end = 0
        for element in self.elements:
            start, end = element.start, element.end
            if start < excluded_end or not element.doubt:
                continue
            in_content = start < content_max_ends[bisect_right(content_starts, start)]
            if element.doubt == "slight" and in_content:
                continue
            has_title = bisect_left(title_starts, start) < bisect_left(
                title_starts, end
            )
            wraps_page = has_title and 2 * (offsets[end] - offsets[start]) > offsets[-1]
            wraps_article = article and start <= article.start and article.end <= end
            if element.doubt != "furniture" and (wraps_page or wraps_article):
                continue
            excluded[start:end], excluded_end = [True] * (end - start), end
        return excluded

    def _wrapped_article(
        self, text_sizes: list[int], excluded: list[bool]
    ) -> _Element | None:
        """Find the page's article if it was excluded by its own or an ancestor's boilerplate label.

        Returns the longest such article if it is longer than all retained non-link text, or if no
        other article or title remains. One in a comment section qualifies only if no text remains.
        """
        landmarks = [
            element for element in self.elements if element.role or element.tag == "h1"
        ]
        candidates = [
            e for e in landmarks if e.role and e.start < e.end and excluded[e.start]
        ]
        if not candidates:
            return None
        offsets = list(accumulate(text_sizes, initial=0))
        retained_offsets = list(
            accumulate(
                (0 if skip else n for n, skip in zip(text_sizes, excluded)), initial=0
            )
        )
        ineligible = [
            e
            for e in self.elements
            if e.doubt in ("furniture", retained_offsets[-1] and "comments")
        ]
        starts = [element.start for element in ineligible]
        max_ends = list(
            accumulate((element.end for element in ineligible), max, initial=0)
        )
        candidates = [
            e for e in candidates if e.end > max_ends[bisect_right(starts, e.start)]
        ]
        best = max(
            reversed(candidates),
            key=lambda e: offsets[e.end] - offsets[e.start],
            default=None,
        )
        has_alternative = any(
            retained_offsets[e.end] > retained_offsets[e.start]
            for e in landmarks
            if e.role != "main"
        )
        if best and (
            not has_alternative
            or offsets[best.end] - offsets[best.start] > retained_offsets[-1]
        ):
            return best
        return None

    def _main_element(self, text_sizes: list[int]) -> tuple[_Element, int]:
        """Return the main content element and its zone.

        Prefers an element marked as article or main, then the smallest element containing a title
        and most of the non-link text, and falls back to the whole page.
        """
        offsets = list(accumulate(text_sizes, initial=0))

        def text_size(element: _Element) -> int:
            return offsets[element.end] - offsets[element.start]

        titles = [
            element
            for element in self.elements
            if element.tag == "h1" and text_size(element)
        ]
        title_starts = [title.start for title in titles]
        earliest_ends = list(
            accumulate((title.end for title in reversed(titles)), min)
        )[::-1]

        def has_title(element: _Element) -> bool:
            first = bisect_left(title_starts, element.start)
            return first < len(titles) and earliest_ends[first] <= element.end

        for role, zone in (("article", ARTICLE), ("main", UNMARKED)):
            candidates = [element for element in self.elements if element.role == role]
            best = max(
                candidates, key=lambda e: (has_title(e), text_size(e)), default=None
            )
            if best and (
                has_title(best) or text_size(best) >= MIN_ARTICLE_SHARE * offsets[-1]
            ):
                return best, zone
        containers = (
            e
            for e in reversed(self.elements)
            if 2 * text_size(e) > offsets[-1] and e.tag != "h1"
        )
        return (
            next(filter(has_title, containers), _Element(end=len(text_sizes))),
            UNMARKED,
        )

    def _kind(self) -> int:
        tag = self._open_blocks[-1].tag
        if tag in HEADING_TAGS or self._depth["blockquote"] or self._depth["pre"]:
            return CITED
        return PARAGRAPH if tag == "p" else OTHER

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS and tag != "br":
            while (open_tag := self._open_blocks[-1].tag) in (
                "p",
                *IMPLIED_END_TAGS.get(tag, "").split(),
            ):
                self._end(open_tag)
        if (
            tag in VOID_TAGS
            or tag not in BLOCK_TAGS
            and SELF_CLOSING_PATTERN.search(attributes)
        ):
            return
        path = zlib.crc32(tag.encode(), self._open_blocks[-1].path)
        matches = ATTRIBUTE_PATTERN.findall(attributes.lower()) if attributes else ()
        values = {name: "".join(value) for name, *value in matches}
        # Strip digits from the class: they are often page ids and would mask a shared layout.
        place = zlib.crc32(
            values.get("class", "").encode().translate(None, b"0123456789"), path
        )
        role = tag if tag in CONTENT_ROLES else CONTENT_ROLES.get(values.get("role"))
        element = _Element(
            tag, role, _classify_boilerplate(tag, values), path, place, len(self.texts)
        )
        self.elements.append(element)
        self._open.append(element)
        self._depth[tag] += 1
        if tag in BLOCK_TAGS:
            self._open_blocks.append(element)

    def _end(self, tag: str) -> None:
        while self._pop() != tag:
            pass

    def _pop(self) -> str:
        element = self._open.pop()
        element.end = len(self.texts)
        self._depth[element.tag] -= 1
        if element is self._open_blocks[-1]:
            self._open_blocks.pop()
        return element.tag


def _tokens(markup: str) -> Iterator[tuple[str, str, str | None]]:
    """Yield ``(preceding text, tag, attributes)`` for each tag.

    Only start tags have attributes. The last item holds the trailing text and an empty tag.
    """
    position = 0
    while match := MARKUP_PATTERN.search(markup, position):
        text = markup[position : match.start()]
        position = match.end()
        is_end, tag, attributes = match.groups()
        tag = tag.lower() if tag else "!"
        if tag in RAW_END_TAG_PATTERNS and not is_end:
            if not attributes.endswith("/"):
                position = RAW_END_TAG_PATTERNS[tag].search(markup, position).end()
            attributes = None
        yield text, tag, None if is_end else attributes
    yield markup[position:], "", None


def _classify_boilerplate(tag: str, attributes: dict[str, str]) -> str | None:
    """Return an element's boilerplate category based on its tag and attributes, or None.

    "furniture" is always removed. "comments" and "named" elements are removed unless they wrap the
    article. "slight" applies only outside the article: inside it, a header contains the title, an
    id such as "cookies" names a section, and a span with class "comment" is part of a code sample.
    """
    hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    if (
        tag in BOILERPLATE_TAGS
        or hidden
        or HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    ):
        return "furniture"
    category = {"form": "named", "header": "slight"}.get(tag)
    if not attributes or tag in ("html", "body", "main"):
        return category
    for attribute in ("class", "id", "role"):
        for label in attributes.get(attribute, "").split():
            words = set(re.findall("[a-z]+", label))
            keywords = words - LAYOUT_NAMES
            if keywords == {"header"} and tag != "form":
                category = None if words & {"article", "entry", "post"} else "slight"
            elif keywords and keywords <= BOILERPLATE_NAMES:
                is_text = tag in HEADING_TAGS or tag in ("span", "code")
                if keywords & COMMENT_NAMES and not is_text:
                    return "comments"
                if keywords & ADVERT_NAMES or not (is_text or attribute == "id"):
                    return "named"
                category = category or "slight"
    return category
