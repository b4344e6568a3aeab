"""Boilerplate removal by two-pass classification of a page's text blocks (Pomikálek, 2011).

The context-free pass classifies each block by length, link density and stop-word density. The
context-sensitive pass resolves undecided blocks from their nearest good or bad neighbours.

Markup signals are applied between the passes. Only a definite boilerplate marker, such as ``<nav>``
or an exact ``comments`` class, overrides a good block. Weaker hints affect only the other blocks: a
boilerplate-like name demotes them to bad, and being inside the article promotes them to near-good,
so that one good neighbour is enough to keep them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import compress, groupby

from pyspark.sql import DataFrame

from abasto.llm.batches import add_columns_from_text
from abasto.llm.stop_words import STOP_WORDS
from abasto.llm.web.blocks import HEADING_TAGS, Block, parse_page
from abasto.llm.web.marks import PageAnnotations
from abasto.llm.web.names import stands_apart

GOOD = "good"
NEAR_GOOD = "near good"
SHORT = "short"
BAD = "bad"


@dataclass(frozen=True)
class BlockRules:
    """First-pass thresholds. Lengths are in characters and densities are fractions of a block."""

    stop_words: frozenset[str] = STOP_WORDS
    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.10
    high_stop_density: float = 0.18
    max_link_density: float = 0.3
    max_link_density_in_article: float = 0.7

    def judge(self, block: Block) -> str:
        """Return the context-free label of a block."""
        length = len(block.text)
        if block.link_chars > self.max_link_density * length:
            return BAD
        if "©" in block.text and length < self.long_length:
            return BAD
        if length < self.short_length:
            return SHORT
        words = block.text.lower().split(" ")
        stop_density = sum(map(self.stop_words.__contains__, words)) / len(words)
        if stop_density >= self.high_stop_density and length >= self.long_length:
            return GOOD
        return NEAR_GOOD if stop_density >= self.low_stop_density else BAD

    def is_link_list(self, block: Block) -> bool:
        """Return whether a block's link density exceeds even the in-article threshold."""
        return block.link_chars > self.max_link_density_in_article * len(block.text)


def extract_main_text(
    pages: DataFrame,
    rules: BlockRules = BlockRules(),
    column: str = "html",
    separator: str = " ",
) -> DataFrame:
    """Add ``text``: the article's blocks in document order, joined by ``separator``.

    The text is empty for null, empty or boilerplate-only pages. If a page has no good block,
    extraction expands from its longest block (the first one on ties). Pages are processed in full
    and in linear time, regardless of length, nesting depth or malformed markup.
    """
    return add_columns_from_text(
        pages,
        column,
        lambda html: (separator.join(extract_main_blocks(html, rules)),),
        "text string",
    )


def extract_main_blocks(html: str, rules: BlockRules = BlockRules()) -> list[str]:
    """Return the text of each block in the article."""
    page = parse_page(html, stands_apart)
    blocks = page.blocks
    labels = [rules.judge(block) for block in blocks]

    long_flags = (
        len(block.text) - block.link_chars >= rules.long_length for block in blocks
    )
    may_be_prose = [
        label in (GOOD, NEAR_GOOD) or is_long
        for label, is_long in zip(labels, long_flags)
    ]
    markup = PageAnnotations(page, may_be_prose, rules.long_length)
    labels = [
        BAD if is_boilerplate else label
        for label, is_boilerplate in zip(labels, markup.surrounding)
    ]
    labels = _apply_structural_hints(
        blocks, _ensure_anchor_block(blocks, labels, markup, rules), markup, rules
    )

    flow_indices = list(
        compress(range(len(blocks)), _iter_in_flow_flags(blocks, labels, markup))
    )
    return [
        blocks[i].text
        for i in compress(
            flow_indices, classify_by_context([labels[i] for i in flow_indices])
        )
    ]


def classify_by_context(labels: Sequence[str]) -> list[bool]:
    """Return the second-pass keep mask, resolving each run of undecided blocks from its neighbours.

    A run is kept between two good blocks and dropped between two bad ones; page edges count as bad.
    Otherwise it is kept from the good side up to and including its farthest near-good block.
    """
    keep_mask = [label == GOOD for label in labels]
    for is_undecided, run in groupby(
        range(len(labels)), lambda i: labels[i] in (NEAR_GOOD, SHORT)
    ):
        if not is_undecided:
            continue
        run = list(run)
        anchors = [
            i
            for i in (run[0] - 1, run[-1] + 1)
            if 0 <= i < len(keep_mask) and keep_mask[i]
        ]
        if anchors:
            anchors += [i for i in run if labels[i] == NEAR_GOOD]
            keep_mask[min(anchors) : max(anchors) + 1] = [True] * (
                max(anchors) - min(anchors) + 1
            )
    return keep_mask


def _ensure_anchor_block(
    blocks: Sequence[Block],
    labels: list[str],
    markup: PageAnnotations,
    rules: BlockRules,
) -> list[str]:
    """Promote the longest candidate to good if none is, restricted to the marked article if any.

    A page with no article markup and no detected prose may be in a language with no stop-word list,
    so it is reclassified using only length and link density.
    """
    has_article = any(markup.in_article)
    if not has_article and not {GOOD, NEAR_GOOD}.intersection(labels):
        fallback_rules = replace(rules, low_stop_density=0, high_stop_density=0)
        labels = [
            BAD if is_boilerplate else fallback_rules.judge(b)
            for b, is_boilerplate in zip(blocks, markup.surrounding)
        ]
    candidates = [
        i
        for i, block in enumerate(blocks)
        if (markup.in_article[i] and not rules.is_link_list(block))
        or (not has_article and labels[i] != BAD)
    ]
    if not candidates or any(labels[i] == GOOD for i in candidates):
        return labels
    anchor = max(candidates, key=lambda i: len(blocks[i].text))
    return [GOOD if i == anchor else label for i, label in enumerate(labels)]


def _apply_structural_hints(
    blocks: Sequence[Block],
    labels: Sequence[str],
    markup: PageAnnotations,
    rules: BlockRules,
) -> list[str]:
    """Adjust labels by page structure, leaving good blocks and definite boilerplate unchanged.

    Blocks inside the article or sharing a container with a good block become near-good, including
    tables and listings. So does a heading that directly precedes a good block.
    """
    good_blocks = [block for block, label in zip(blocks, labels) if label == GOOD]
    good_containers = {
        element for block in good_blocks for element in (block.holder, block.container)
    }
    long_flags = (
        len(block.text) - block.link_chars >= rules.short_length for block in blocks
    )
    features = zip(labels, long_flags, markup.in_article)
    likely_boilerplate = markup.doubtful(
        [
            label == GOOD or (is_long and in_article)
            for label, is_long, in_article in features
        ]
    )

    def adjust_label(i: int, block: Block) -> str:
        if labels[i] == GOOD or markup.surrounding[i]:
            return labels[i]
        is_title = block.holder.tag in HEADING_TAGS and GOOD in labels[i + 1 : i + 2]
        is_title |= block.holder.tag == "h1" and markup.in_article[i]
        in_good_container = block.container in good_containers and "©" not in block.text
        in_main_content = markup.in_article[i] or in_good_container
        if likely_boilerplate[i] or (
            rules.is_link_list(block) and not (is_title and in_main_content)
        ):
            return BAD
        return NEAR_GOOD if in_main_content or is_title else labels[i]

    return [adjust_label(i, block) for i, block in enumerate(blocks)]


def _iter_in_flow_flags(
    blocks: Sequence[Block], labels: Sequence[str], markup: PageAnnotations
) -> Iterator[bool]:
    """Yield a flag per block: False for bad blocks embedded in the article, which the second pass skips."""
    for is_bad, run in groupby(range(len(blocks)), lambda i: labels[i] == BAD):
        run = list(run)
        is_embedded = False
        if is_bad and 0 < run[0] and run[-1] + 1 < len(blocks):
            prev_block = blocks[run[0] - 1]
            next_block = blocks[run[-1] + 1]
            between_paragraphs = prev_block.holder.tag == next_block.holder.tag == "p"
            is_embedded = (
                markup.in_article[run[0] - 1] and markup.in_article[run[-1] + 1]
            ) or (
                between_paragraphs
                and prev_block.container is next_block.container
                and all(markup.surrounding[i] for i in run)
            )
        yield from [not is_embedded] * len(run)
