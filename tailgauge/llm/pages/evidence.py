"""Markup labels and shape features for classifying text blocks as main content or boilerplate."""

import math
import re
from collections import defaultdict
from enum import IntEnum

import numpy as np

from tailgauge.llm.pages.blocks import HEADINGS, Block, Element, Page

# Tag names and class, id and role tokens that indicate boilerplate. The layout words can also appear on elements
# that wrap the whole article.
BOILERPLATE_WORDS = frozenset(
    "advert advertisement advertising adverts alert aside breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright dialog disclaimer discussion footer login newsletter notice "
    "pagination popup promo promotion recommended related replies reply respond responses share sharing signup social "
    "sponsor sponsored subscribe".split()
)
LAYOUT_WORDS = frozenset(
    "ad ads banner form header masthead menu modal nav navbar navigation search sidebar toolbar topbar widget".split()
)
# Class names that describe a state or a topic, such as has-sidebar or tag-cookies.
DESCRIPTIVE_NAME_PATTERN = re.compile(r"\b(?:has|no|with|tag|category)[-_]\S+")
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
LEGAL_PHRASE_PATTERN = re.compile(
    r"(?i)©|all rights reserved|uses? cookies|privacy policy|terms of (?:use|service)"
)
MAX_NOTICE_LENGTH = 300

PROSE_TAGS = frozenset({"p", "blockquote", "pre"})
SENTENCE_ENDS = tuple('.!?…。"”')
TITLE_FACTOR = 4

# Block shape features and their initial weights before training, in log-odds per unit.
PRIOR_WEIGHTS = {
    "constant": -3.5,
    "log_words": 0.6,
    "link_share": -5.0,
    "ends_sentence": 0.4,
    "is_prose_tag": 0.8,
    "is_heading": 1.0,
    "is_title": 2.5,
    "is_in_main_container": 3.5,
    "is_legal_notice": -2.5,
}


class MarkupLabel(IntEnum):
    """The page region a block belongs to, according to the page's markup."""

    FURNITURE, OUTSIDE_ARTICLE, UNMARKED, ARTICLE = range(4)


def extract_block_features(page: Page) -> tuple[np.ndarray, np.ndarray]:
    """Return each block's `MarkupLabel` and a matrix of shape features with one row per block."""
    prose_chars = defaultdict(float)
    landmarks = defaultdict(set)
    for block in page.blocks:
        prose_chars[block.element] += block.prose
    for element in reversed(page.elements[1:]):
        prose_chars[element.parent] += prose_chars[element]
        if element.tag in ("h1", "article", "main"):
            landmarks[element].add(element.tag)
        if element in landmarks:
            landmarks[element.parent] |= landmarks[element]

    boilerplate = set()
    regions = {"article": set(), "main": set()}
    for element in page.elements[1:]:
        wraps_article = (
            element in landmarks
            and prose_chars[element] > prose_chars[page.elements[0]] / 2
        )
        is_in_article = any(element.parent in region for region in regions.values())
        if element.parent in boilerplate or _is_boilerplate(
            element, wraps_article, is_in_article
        ):
            boilerplate.add(element)
            continue
        for tag, region in regions.items():
            if element.tag == tag or element.parent in region:
                region.add(element)
    article = regions["article"] or regions["main"]

    def label_element(element: Element) -> MarkupLabel:
        if element in boilerplate:
            return MarkupLabel.FURNITURE
        return (
            MarkupLabel.ARTICLE
            if element in article
            else MarkupLabel.OUTSIDE_ARTICLE if article else MarkupLabel.UNMARKED
        )

    labels = [label_element(block.element) for block in page.blocks]
    container = _find_main_container(
        page,
        [
            block
            for block, label in zip(page.blocks, labels)
            if label >= MarkupLabel.UNMARKED
        ],
    )
    features = [
        _shape_features(block, block.element in container) for block in page.blocks
    ]
    return np.array(labels, int), np.array(features, float).reshape(
        len(labels), len(PRIOR_WEIGHTS)
    )


def _is_boilerplate(element: Element, wraps_article: bool, is_in_article: bool) -> bool:
    words = {element.tag}
    if element.names and element.tag not in ("html", "body", "main"):
        words.update(
            word.lower()
            for word in NAME_WORD_PATTERN.findall(
                DESCRIPTIVE_NAME_PATTERN.sub("", element.names)
            )
        )
    if is_in_article or not words.isdisjoint(("article", "entry", "post")):
        words.discard("header")
    return not words.isdisjoint(BOILERPLATE_WORDS) or not (
        wraps_article or words.isdisjoint(LAYOUT_WORDS)
    )


def _find_main_container(page: Page, candidate_blocks: list[Block]) -> set[Element]:
    """Return the highest-scoring element and all its descendants.

    Elements are scored by the non-link text in their children and grandchildren, with a boost for containing the title.
    """
    scores, title_ancestors = defaultdict(float), set()
    for block in candidate_blocks:
        parent = block.element.parent or block.element
        grandparent = parent.parent or parent
        scores[parent] += block.prose
        scores[grandparent] += block.prose / 2
        if block.element.tag == "h1":
            title_ancestors |= {parent, grandparent}
    best_element = max(
        scores,
        key=lambda element: scores[element]
        * (TITLE_FACTOR if element in title_ancestors else 1),
        default=None,
    )
    container = {best_element}
    for element in page.elements:
        if element.parent in container:
            container.add(element)
    return container


def _shape_features(block: Block, is_in_main_container: bool) -> tuple[float, ...]:
    tag, text = block.element.tag, block.text
    return (
        1,
        math.log1p(text.count(" ")),
        block.link_share,
        text.endswith(SENTENCE_ENDS),
        tag in PROSE_TAGS,
        tag in HEADINGS,
        tag == "h1",
        is_in_main_container,
        len(text) <= MAX_NOTICE_LENGTH and bool(LEGAL_PHRASE_PATTERN.search(text)),
    )
