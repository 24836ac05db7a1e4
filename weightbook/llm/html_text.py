"""Extract the main text of web pages using text-to-tag ratios (based on Weninger et al., 2010).

A page is parsed into lines, one per block of text. The lines' text-to-tag ratios are smoothed with a Gaussian
kernel and split into two clusters. The element that contains most of the high-density cluster is the content
region. Lines that the markup identifies as boilerplate have a ratio of zero.
"""

import re
from collections import Counter, defaultdict
from html.parser import HTMLParser
from itertools import takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weightbook.llm.arrays import as_bytes
from weightbook.llm.columns import text_or_empty, unwrap_columns, wrap_columns
from weightbook.llm.tasks import batch_column

# HTML tag categories.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object script select style svg template textarea title "
    "video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | {"p"}
PROSE_TAGS = PARAGRAPH_TAGS | frozenset(
    "blockquote caption dd dt figcaption li pre td th".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
CONTAINER_TAGS = frozenset("article center div form main section td".split())
BLOCK_TAGS = (PROSE_TAGS | BOILERPLATE_TAGS | CONTAINER_TAGS).union(
    "address body details dl fieldset figure hgroup hr html legend ol summary table tbody tfoot thead tr ul".split()
)
# The open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Attributes that identify an element, and the keywords in them that indicate boilerplate.
NAMING_ATTRIBUTES = ("class", "id", "itemprop", "role")
ADVERT_WORDS = frozenset(
    "ad adbox ads adsbygoogle adsense adslot adunit advert advertisement advertising adverts promo sponsor "
    "sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS.union(
    "alert alertdialog banner breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo "
    "cookie cookies copyright dialog disclaimer disqus foot footer gdpr header login masthead menu menubar modal nav "
    "navbar navigation newsletter notice pager pagination popup related replies reply respond search share sharing "
    "side sidebar signup social subscribe toolbar topbar widget".split()
)
# After these words, the rest of a class name describes layout or topic, as in "has-sidebar" or "tag-cookies".
QUALIFIER_WORDS = frozenset("category has no tag with without".split())
CONTENT_WORDS = frozenset("article content entry post story".split())

NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# These references can exceed Python's integer parsing limit and are not valid code points anyway.
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")
MARKUP_START_PATTERN = re.compile(r"<[A-Za-z/!?]")
# Headings that introduce a comments section.
COMMENTS_HEADING_PATTERN = re.compile(
    r"(?i)(reader |user )?comments( \(\d+\))?:?|\d+ (comments?|responses|replies):?"
)

KERNEL_RADIUS = 2
KERNEL = np.exp(-0.5 * np.arange(-KERNEL_RADIUS, KERNEL_RADIUS + 1) ** 2)
# Minimum fraction of the best region's weight for a region with the same DOM path to count as a continuation.
MIN_CONTINUATION_SHARE = 0.2
# Weight multipliers for low-density text and for regions that contain the page title.
SPARSE_WEIGHT, TITLED_WEIGHT = 0.25, 8
# A title and two paragraphs with at least this many characters per tag mark an article, which comments may follow.
ARTICLE_TEXT_TAG_RATIO = 50


class Element:
    """An open or closed HTML element, including state inherited from its ancestors."""

    def __init__(
        self,
        tag: str,
        attributes: dict[str, str | None],
        parent: "Element | None",
        follows_text: bool = False,
    ) -> None:
        self.tag, self.parent = tag, parent
        self.classes = attributes.get("class") or ""
        self.block = self if tag in BLOCK_TAGS or not parent else parent.block
        self.path = hash((parent and parent.path, tag, self.classes))
        self.in_link = (tag == "a" and "href" in attributes) or bool(
            parent and parent.in_link
        )
        self.unseen = (
            tag in NON_CONTENT_TAGS
            or _is_hidden(attributes)
            or bool(parent and parent.unseen)
        )
        self.is_main = tag == "main" or attributes.get("role") == "main"
        self.in_main = self.is_main or bool(parent and parent.in_main)
        is_article = tag == "article" or attributes.get("itemprop") == "articleBody"
        self.article = (parent and parent.article) or (self if is_article else None)

        use_attributes = (
            attributes and tag not in ("html", "body") and self.block.tag != "pre"
        )
        words = _extract_attribute_words(attributes) if use_attributes else set()
        # Mid-sentence, a class such as "search-term" describes inline text, so only advert keywords apply.
        keywords = (
            ADVERT_WORDS
            if follows_text and self.block.tag in PARAGRAPH_TAGS
            else BOILERPLATE_WORDS
        )
        markers = (words & keywords) | ({tag} & BOILERPLATE_TAGS)
        # A nested article is a comment or a teaser.
        if tag == "article" and self.article is not self:
            markers.add(tag)
        self.claims_content = is_article or bool(words & CONTENT_WORDS)
        # Unlike a site header, an article header contains the article's title.
        is_in_content = (
            self.article
            or self.in_main
            or self.claims_content
            or (parent and parent.claims_content)
        )
        is_article_header = markers == {"header"} and bool(
            is_in_content or tag in HEADING_TAGS
        )
        self.in_title_box = is_article_header or bool(parent and parent.in_title_box)
        self.is_marked = self.furniture = bool(markers) and not is_article_header
        self.may_contain = (
            tag in CONTAINER_TAGS
            and not self.in_title_box
            and (tag != "section" or bool(attributes))
        )
        self.container = self
        self.holds_content = self.is_main or (tag == "h1" and self.article is not None)
        self.holds_title = tag == "h1"
        self.holds_heading = tag in HEADING_TAGS
        self.holds_article = is_article
        self.in_teaser = False
        self.n_lines = self.n_paragraphs = self.n_wrapped = self.n_chars = 0

    def report_to_parent(self) -> None:
        """Propagate this element's flags and counts to its parent. Must be called on its children first."""
        parent = self.parent
        parent.holds_content |= self.holds_content
        parent.holds_title |= self.holds_title
        parent.holds_heading |= self.holds_heading
        parent.holds_article |= self.holds_article
        parent.n_lines += self.n_lines
        parent.n_paragraphs += self.n_paragraphs
        parent.n_wrapped += self.may_contain and self.n_lines == self.n_paragraphs == 1
        parent.n_chars += self.n_chars

    def settle(self, page_chars: int, lenient: bool) -> None:
        """Classify this element. Call after all counts have been propagated and its parent has been classified.

        An element that wraps the main content is never boilerplate, regardless of its attributes. If ``lenient``,
        any heading counts as the title in a form or in an element also marked as content. Single-paragraph wrappers
        are not containers when they make up most of their parent's lines. An article in an aside, or in boilerplate
        with at most half of the page's text, is likely a teaser: its text is still scored, but its heading is not
        treated as the page title.
        """
        parent = self.parent
        has_title = self.holds_title or (
            lenient
            and self.holds_heading
            and (self.claims_content or self.tag == "form")
        )
        has_article_body = (
            has_title and self.n_paragraphs > 1 and 2 * self.n_chars > page_chars
        )
        self.furniture = (self.is_marked or parent.furniture) and not (
            self.holds_content or has_article_body
        )
        is_secondary = self.tag == "aside" or (
            not self.claims_content and 2 * self.n_chars <= page_chars
        )
        is_teaser = self.is_marked and self.holds_article and is_secondary
        self.in_teaser = (is_teaser or parent.in_teaser) and not self.is_main
        is_wrapper = (
            self.n_lines == 1
            and parent.n_wrapped > 1
            and 2 * parent.n_wrapped >= parent.n_lines
        )
        self.container = (
            self if self.may_contain and not is_wrapper else parent.container
        )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        "style" in attributes and HIDDEN_STYLE_PATTERN.search(attributes["style"] or "")
    )


def _extract_attribute_words(attributes: dict[str, str | None]) -> set[str]:
    """Tokenize the naming attributes and any one-word ``aria-label``, adding "ad" for ``data-ad`` attributes."""
    names = " ".join(attributes.get(key) or "" for key in NAMING_ATTRIBUTES).split()
    label = (attributes.get("aria-label") or "").split()
    words = {"ad" for key in attributes if f"{key}-".startswith("data-ad-")}
    for name in names + label if len(label) == 1 else names:
        for word in map(str.lower, NAME_TOKEN_PATTERN.findall(name)):
            if word in QUALIFIER_WORDS:
                break
            words.add(word)
    return words


class Line(NamedTuple):
    """The text between two block boundaries, with the number of tags since the previous line."""

    text: str
    link_chars: int
    n_tags: int
    element: Element

    @property
    def is_furniture(self) -> bool:
        tag = self.element.block.tag
        is_link_list = (
            2 * self.link_chars > len(self.text) and tag not in PARAGRAPH_TAGS
        )
        return (
            self.element.furniture
            or is_link_list
            or (self.element.in_title_box and tag not in HEADING_TAGS)
        )

    @property
    def is_title(self) -> bool:
        return self.element.block.tag == "h1" and not self.element.in_teaser

    @property
    def ratio(self) -> float:
        """Characters per tag, with link text weighted at 0.1. Zero for boilerplate."""
        return (
            0.0
            if self.is_furniture
            else (len(self.text) - 0.9 * self.link_chars) / max(self.n_tags, 1)
        )

    @property
    def container(self) -> Element:
        """The nearest enclosing container, skipping the line's own block if it has no other lines."""
        block = self.element.block
        return (
            block.parent if block.n_lines == 1 and block.parent else block
        ).container

    @property
    def box(self) -> Element:
        """The line's own block if it is a list item, otherwise the parent block."""
        block = self.element.block
        return block.parent.block if block.parent and block.tag != "li" else block

    @property
    def region(self) -> Element:
        return self.element.article or self.container


class LineParser(HTMLParser):
    """Parses HTML into lines, implicitly closing unclosed elements as a browser would."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._lines: list[Line] = []
        self._current = self._line_start = Element("", {}, None)
        self._elements: list[Element] = []
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = self._n_tags = 0

    def read(self, html: str) -> list[Line]:
        self.feed(
            OVERLONG_CHAR_REF_PATTERN.sub(
                "\N{REPLACEMENT CHARACTER}", html.removeprefix("\N{BYTE ORDER MARK}")
            )
        )
        # Unterminated markup consumes the rest of the page. Skip close(), which would rescan it from every "<".
        if not MARKUP_START_PATTERN.match(self.rawdata):
            self.close()
        self._end_line()
        for element in reversed(self._elements):
            element.report_to_parent()
        page_chars = sum(len(line.text) for line in self._lines)
        for lenient in (False, True):
            for element in self._elements:
                element.settle(page_chars, lenient)
            paragraphs = (line for line in self._lines if line.element.block.tag == "p")
            if any(
                not (line.is_furniture or line.element.in_teaser) for line in paragraphs
            ):
                break
        return self._lines

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS or tag == "br":
            self._end_line()
        if tag in BLOCK_TAGS and self._current.unseen == self._current.block.unseen:
            while (
                block := self._current.block.tag
            ) == "p" or block in IMPLIED_END_TAGS.get(tag, ()):
                self._close(block)
        self._n_tags += 1
        if tag not in VOID_TAGS:
            self._current = Element(
                tag, dict(attrs), self._current, follows_text=bool(self._parts)
            )
            self._elements.append(self._current)
            self._open[tag] += 1
            if self._current.furniture:
                self._end_line()

    def handle_endtag(self, tag: str) -> None:
        self._n_tags += 1
        if self._open[tag]:
            self._close(tag)
        elif tag in ("p", "br"):
            self._end_line()

    def handle_data(self, data: str) -> None:
        if self._current.unseen or (not self._parts and data.isspace()):
            return
        if not self._parts:
            self._line_start = self._current
        self._parts.append(data)
        if self._current.in_link:
            self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def _close(self, tag: str) -> None:
        while True:
            closed, self._current = self._current, self._current.parent
            self._open[closed.tag] -= 1
            if closed.tag in BLOCK_TAGS or closed.furniture:
                self._end_line()
            if closed.tag == tag:
                return

    def _end_line(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            element = self._line_start
            self._lines.append(Line(text, self._link_chars, self._n_tags, element))
            element.n_lines += 1
            element.n_paragraphs += element.block.tag == "p"
            element.n_chars += len(text)
            self._n_tags = 0
        self._parts, self._link_chars = [], 0


def classify_dense_lines(ratios: np.ndarray) -> np.ndarray:
    """Split the smoothed ratios into two clusters and return a mask of the lines in the upper one.

    Ratios are log-scaled so that one huge paragraph does not form its own cluster. The threshold minimizes
    within-cluster variance (Otsu's method). Zero padding at both ends of the page guarantees a lower cluster.
    """
    smoothed = np.convolve(np.log1p(ratios), KERNEL)
    sorted_ratios = np.sort(smoothed)
    n_lower = np.arange(1, len(sorted_ratios))
    separation = np.cumsum(sorted_ratios - sorted_ratios.mean())[:-1] ** 2 / (
        n_lower * n_lower[::-1]
    )
    return (
        smoothed[KERNEL_RADIUS:-KERNEL_RADIUS] > sorted_ratios[separation.argmax()]
    ) & (ratios > 0)


def _find_content_regions(lines: list[Line], dense_mask: list[bool]) -> set[Element]:
    """Return the region with the most high-density text, along with its continuation regions.

    A title multiplies a region's weight, while being an article only breaks ties. An untitled region after the
    article body is treated as a comment thread and scored by its highest-weighted block instead of its total.
    """
    block_weights: defaultdict[Element, Counter[Element]] = defaultdict(Counter)
    for line, is_dense in zip(lines, dense_mask):
        block_weights[line.region][line.box] += len(line.text) * (
            1 if is_dense else SPARSE_WEIGHT
        )
    weights = {region: blocks.total() for region, blocks in block_weights.items()}
    titled = {line.region for line in lines if line.is_title}
    n_dense_paragraphs = Counter(
        line.region
        for line in lines
        if line.element.block.tag == "p" and line.ratio >= ARTICLE_TEXT_TAG_RATIO
    )

    def has_title(region: Element) -> bool:
        return region in titled and region.parent is not None and region.n_lines > 1

    before_article = set(
        takewhile(
            lambda region: not (has_title(region) and n_dense_paragraphs[region] > 1),
            weights,
        )
    )

    def score_region(region: Element) -> tuple[float, bool]:
        weight = (
            weights[region]
            if region in titled or region in before_article
            else max(block_weights[region].values())
        )
        return (
            weight * (TITLED_WEIGHT if has_title(region) else 1),
            region.article is not None,
        )

    best = max(weights, key=score_region)
    # Without a class, a matching DOM path is weak evidence of a continuation, so also require a minimum weight.
    min_weight = 0 if best.classes else MIN_CONTINUATION_SHARE * weights[best]
    matching = {
        region
        for region in weights
        if region.path == best.path and weights[region] >= min_weight
    }
    return {best} if best in titled and not best.classes else matching


def _trim_to_article(
    region_lines: dict[int, Line], dense_mask: list[bool]
) -> list[int]:
    """Return the content regions' line indices, from the first to the last high-confidence article line.

    Smoothing lowers the ratios at a region's edges, so sparse lines count if their markup matches the article text.
    Small containers that look like user comments (a name followed by one or two paragraphs) do not.
    """
    dense_paths = {
        line.element.block.path for i, line in region_lines.items() if dense_mask[i]
    }
    n_chars = sum(len(line.text) for line in region_lines.values())
    n_prose = Counter(
        line.container
        for line in region_lines.values()
        if line.element.block.tag in PROSE_TAGS
    )

    def is_article_line(line: Line) -> bool:
        block = line.element.block
        container = line.container
        is_comment = (
            0 < container.n_paragraphs == n_prose[container] < min(container.n_lines, 3)
            and 2 * container.n_chars < n_chars
        )
        return (
            bool(block.article or block.tag in PROSE_TAGS or block.path in dense_paths)
            and not is_comment
        )

    article_indices = [i for i, line in region_lines.items() if is_article_line(line)]
    return [
        i
        for i in region_lines
        if not article_indices or article_indices[0] <= i <= article_indices[-1]
    ]


def _drop_comments_section(indices: list[int], lines: list[Line]) -> list[int]:
    """Drop the last section from ``indices`` if its heading introduces user comments."""
    last_heading = next(
        (
            i
            for i in reversed(indices[1:])
            if lines[i].element.block.tag in HEADING_TAGS
        ),
        None,
    )
    return (
        indices[: indices.index(last_heading)]
        if last_heading and COMMENTS_HEADING_PATTERN.fullmatch(lines[last_heading].text)
        else indices
    )


def _is_within_region(
    element: Element | None, cache: dict[Element | None, bool]
) -> bool:
    visited = []
    while element not in cache:
        visited.append(element)
        element = element.parent
    cache.update(dict.fromkeys(visited, cache[element]))
    return cache[element]


def extract_article_text(html: str) -> str:
    """Return the text blocks of a page's article in document order, joined by single spaces."""
    all_lines = LineParser().read(html)
    ratios = np.array([line.ratio for line in all_lines])
    if not ratios.any():
        return ""
    lines = [line for line, ratio in zip(all_lines, ratios) if ratio]
    dense_mask = classify_dense_lines(ratios)[ratios > 0].tolist()
    regions = _find_content_regions(lines, dense_mask)
    cache = {None: False} | dict.fromkeys(regions, True)
    if not all(region.in_teaser for region in regions):
        cache |= {line.element: False for line in lines if line.element.in_teaser}
    indices = _trim_to_article(
        {
            i: line
            for i, line in enumerate(lines)
            if _is_within_region(line.element, cache)
        },
        dense_mask,
    )
    if lines[indices[0]].element.block.tag not in HEADING_TAGS:
        # The title may come just before the region, possibly followed by a byline.
        indices[:0] = [
            i for i in range(max(indices[0] - 2, 0), indices[0]) if lines[i].is_title
        ][-1:]
    return " ".join(lines[i].text for i in _drop_comments_section(indices, lines))


def _extract_article_batch(pages: pa.Array) -> list[list[str]]:
    return [
        [
            extract_article_text(page.decode(errors="replace"))
            for page in as_bytes(pages)
        ]
    ]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``: the article in ``html``, without menus, adverts, notices, forms, comments, scripts or markup.

    Character references are decoded and whitespace is collapsed to single spaces. Long or malformed pages are
    parsed in full, and no shuffle is required. Null, empty and boilerplate-only pages produce ``""``. An
    unterminated tag or comment hides the rest of the page, as in a browser. Ties between regions go to the first.
    All rows, including duplicates, and all columns are preserved, except that an existing ``text`` is replaced.
    """
    extracted = batch_column(
        _extract_article_batch, "text string", text_or_empty("html")
    )
    return unwrap_columns(
        wrap_columns(pages, extracted=extracted), text=F.col("extracted.text")
    )
