"""Extract the main text of web pages using tag-path ratios (Wu, Li, Hu and Wu, 2013).

An article's paragraphs share one tag path from the root, and that path contains long, punctuated text. The steps are:

1. Sum text length and punctuation per path, excluding link text.
2. Combine the sums and their per-block averages into one score. Paths marked up as boilerplate score zero, and paths
   in the most specific landmark or directly after the headline are boosted.
3. Smooth the scores over the path tree, so that headings, lists and short paragraphs inherit the score of the
   surrounding article.
4. Keep the blocks of every path that scores close to the best.
"""

import math
import re
from collections import Counter
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import Column

from counterweight.llm.markup import HEADING_TAGS, TextBlock, Element, parse_page
from counterweight.llm.tasks import map_texts

# Tags, ARIA roles or item properties, and common words in class names and ids that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner comment complementary contentinfo dialog form menu menubar navigation search
    toolbar""".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs comment comments
    consent cookie cookies copyright disclaimer discussion foot footer gdpr header login masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo recommended related replies reply respond share
    sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Boilerplate words long enough to match as substrings of compound names, such as "commentlist" or "cookieBar".
BOILERPLATE_STEMS = re.compile(
    "advert|breadcrumb|comment(?!ar)|cookie|footer|navigation|newsletter|sidebar|sponsor"
)
# Common headings of comment sections.
COMMENT_HEADING_PATTERN = re.compile(
    r"(?:readers?'? )?comments(?: \(\d+\))?:?|\d+ (?:comments?|repl(?:y|ies))|leave a (?:comment|reply)",
    re.IGNORECASE,
)
# Common words in class names and ids that indicate main content.
CONTENT_WORDS = frozenset("article content entry main post story".split())
# Elements that are part of the body text and therefore never an article's container.
TEXT_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)
PUNCTUATION = ".,;:!?…。，、；：！？،؟।"

# Score multiplier for paths marked up as content. Longer, more punctuated text can still outscore them.
MARKUP_PRIOR = 6
DECAY_PER_LEVEL = 0.2
MAX_LINK_DENSITY = 0.7
MIN_PARAGRAPH_LENGTH = 80

_NOWHERE, _HINTED, _MAIN, _ARTICLE = range(4)
_WORD_PATTERN = re.compile("[a-z]+")
# Class names that describe an element's state, layout or topic rather than its purpose.
_QUALIFIER_PATTERN = re.compile(
    r"(?<!\S)(?:category|tag)-\S*|(?<![a-z])(?:has|no|with|without)[-_]\S*"
)


@dataclass(eq=False, slots=True)
class _DomPath:
    """A tag path from the root, with aggregate statistics for its text blocks. ``furniture`` flags boilerplate."""

    parent: Self | None
    tag: str
    furniture: bool
    landmark: int
    has_lead: bool = False
    blocks: int = 0
    length: int = 0
    linked: int = 0
    punctuation: float = 0.0
    smoothed: float = 0.0

    def fused(self) -> float:
        """Return the geometric mean of length, length per block, punctuation and punctuation per block."""
        return (
            math.sqrt(self.length * (1 + self.punctuation) / self.blocks)
            if self.blocks
            else 0.0
        )

    def is_link_list(self) -> bool:
        is_body_text = self.tag == "p" or self.tag in HEADING_TAGS
        return not is_body_text and self.linked > MAX_LINK_DENSITY * (
            self.linked + self.length
        )


def main_text(html: Column | str, threshold: float = 0.5) -> Column:
    """Extract a page's article blocks, space-joined in page order, with entities decoded and whitespace collapsed.

    A path is kept if its smoothed score is at least ``threshold`` times the best score. Nulls, empty pages and pages
    with only boilerplate and links return an empty string. Malformed HTML is parsed on a best-effort basis.
    """

    def extract_articles(pages: pa.Array) -> pa.Array:
        return pa.array(
            [
                " ".join(extract_content_blocks(page, threshold))
                for page in pages.to_pylist()
            ],
            pa.string(),
        )

    return map_texts(extract_articles, html, "string")


def extract_content_blocks(html: str, threshold: float = 0.5) -> list[str]:
    elements, blocks = parse_page(html)
    element_paths = _build_dom_paths(elements, blocks)
    paths = list(dict.fromkeys(element_paths.values()))
    for block in blocks:
        path, non_link_length = (
            element_paths[block.element],
            len(block.text) - block.linked,
        )
        if not path.furniture:
            path.blocks += 1
            path.length += non_link_length
            path.linked += block.linked
            path.punctuation += (
                sum(map(block.text.count, PUNCTUATION))
                * non_link_length
                / len(block.text)
            )
    _mark_lead_paragraphs(blocks, element_paths)
    best_score = _smooth_scores(paths)
    content_paths = {
        path
        for path in paths
        if path.blocks
        and path.smoothed >= threshold * best_score > 0
        and not path.is_link_list()
    }
    return [
        block.text for block in blocks if element_paths[block.element] in content_paths
    ]


def _mark_lead_paragraphs(
    blocks: list[TextBlock], element_paths: dict[Element, _DomPath]
) -> None:
    """Mark the path of the first full paragraph after each headline, unless it lies outside the headline's landmark."""
    headline = None
    for block in blocks:
        path = element_paths[block.element]
        if path.furniture:
            continue
        if path.tag == "h1":
            headline = path
        elif (
            headline
            and path.tag not in HEADING_TAGS
            and len(block.text) - block.linked >= MIN_PARAGRAPH_LENGTH
        ):
            path.has_lead |= path.landmark >= headline.landmark
            headline = None


def _smooth_scores(paths: list[_DomPath]) -> float:
    """Propagate each score within its container, and with decay to its ancestors. Return the best score.

    Body text and paths inside a landmark propagate upwards without decay. If the most specific landmark contains a
    headline or lead paragraph, the best score comes from that landmark, so longer text elsewhere can be included with
    the article but cannot displace it.
    """
    scored = [path for path in paths if path.length and not path.is_link_list()]
    max_landmark = max(
        (path.landmark for path in scored if path.tag not in HEADING_TAGS),
        default=_NOWHERE,
    )
    for path in scored:
        path.smoothed = path.fused() * (
            MARKUP_PRIOR if path.landmark >= max_landmark or path.has_lead else 1
        )
    has_headline_or_lead = any(
        path.landmark >= max_landmark and (path.has_lead or path.tag == "h1")
        for path in scored
    )
    candidates = [
        path
        for path in scored
        if path.landmark >= max_landmark or not has_headline_or_lead
    ]
    best_score, landmark = max(
        ((path.smoothed, min(path.landmark, max_landmark)) for path in candidates),
        default=(0.0, _NOWHERE),
    )
    for path in reversed(paths[1:]):
        skip_decay = (
            path.tag in TEXT_TAGS
            or path.tag == "section"
            or path.parent.landmark >= max(landmark, _MAIN)
        )
        path.parent.smoothed = max(
            path.parent.smoothed,
            min(path.smoothed, best_score) * (1 if skip_decay else DECAY_PER_LEVEL),
        )
    for path in paths[1:]:
        # A headline is usually one level above its body text, so undo one level of decay.
        inherited = path.parent.smoothed / (DECAY_PER_LEVEL if path.tag == "h1" else 1)
        path.smoothed = max(path.smoothed, inherited)
    return best_score


def _build_dom_paths(
    elements: list[Element], blocks: list[TextBlock]
) -> dict[Element, _DomPath]:
    """Map each element to its path, parents first. A path segment is a tag, its class and id words, and its role."""
    content_stats = _compute_content_stats(elements, blocks)
    comment_sections = _find_comment_sections(blocks)
    element_paths = {elements[0]: _DomPath(None, "body", False, _NOWHERE)}
    path_cache: dict[tuple, _DomPath] = {}
    for element in elements[1:]:
        parent = element_paths[element.parent]
        tag = element.tag
        get_attr = element.attributes.get
        # Ignore heading ids: they tend to repeat the heading text, which may contain any word.
        names = _QUALIFIER_PATTERN.sub(
            "",
            f"{get_attr('class', '')} {'' if tag in HEADING_TAGS else get_attr('id', '')}",
        )
        words = frozenset(_WORD_PATTERN.findall(names))
        role = get_attr("role") or get_attr("itemprop")
        stats = content_stats[element]
        # An element containing the headline and most of the text is not boilerplate, regardless of its class or id.
        wraps_page = (
            stats["headlines"] > 0
            and 2 * stats["length"] > content_stats[elements[0]]["length"]
        )
        wraps_page &= tag == "form" or tag not in BOILERPLATE_TAGS
        has_marker = (
            tag in BOILERPLATE_TAGS
            or role in BOILERPLATE_ROLES
            or not words.isdisjoint(BOILERPLATE_WORDS)
        )
        has_marker = (
            has_marker
            or element in comment_sections
            or bool(BOILERPLATE_STEMS.search(names))
        )
        is_boilerplate = (parent.furniture and not _is_article_title(tag, parent)) or (
            has_marker and not wraps_page
        )
        landmark = max(parent.landmark, _classify_landmark(tag, role, words, stats))
        path = _DomPath(
            parent,
            "header" if tag == "div" and "header" in words else tag,
            is_boilerplate,
            landmark,
        )
        element_paths[element] = path_cache.setdefault(
            (parent, tag, words, role, is_boilerplate, landmark), path
        )
    return element_paths


def _classify_landmark(
    tag: str, role: str | None, words: frozenset[str], stats: Counter
) -> int:
    if tag == "article" or role in ("article", "articlebody"):
        return _ARTICLE
    if "main" in (tag, role):
        return _MAIN
    is_article_like = stats["headlines"] > 0 and stats["paragraphs"] > 1
    return (
        _HINTED
        if is_article_like
        or (tag not in TEXT_TAGS and not words.isdisjoint(CONTENT_WORDS))
        else _NOWHERE
    )


def _is_article_title(tag: str, parent: _DomPath) -> bool:
    return (
        tag in HEADING_TAGS
        and parent.tag == "header"
        and parent.landmark >= _MAIN
        and not parent.parent.furniture
    )


def _find_comment_sections(blocks: list[TextBlock]) -> set[Element]:
    """Return the elements whose first text block is a heading such as "12 comments"."""
    sections, visited = set(), set()
    for block in blocks:
        element = block.element
        if (
            element.tag in HEADING_TAGS
            and element.parent not in visited
            and COMMENT_HEADING_PATTERN.fullmatch(block.text)
        ):
            sections.add(element.parent)
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return sections


def _compute_content_stats(
    elements: list[Element], blocks: list[TextBlock]
) -> dict[Element, Counter]:
    """Count the ``headlines``, other non-link text ``length`` and full ``paragraphs`` in each element's subtree."""
    content_stats = {element: Counter() for element in elements}
    for block in blocks:
        stats = content_stats[block.element]
        non_link_length = len(block.text) - block.linked
        if block.element.tag == "h1":
            stats["headlines"] += 1
        else:
            stats["length"] += non_link_length
            stats["paragraphs"] += non_link_length >= MIN_PARAGRAPH_LENGTH
    for element in reversed(elements[1:]):
        content_stats[element.parent].update(content_stats[element])
    return content_stats
