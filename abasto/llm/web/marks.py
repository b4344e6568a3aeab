"""Annotate a page's blocks as boilerplate, article or teaser, using markup rules and heuristics."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, pairwise
from operator import and_, or_

from abasto.llm.web import names
from abasto.llm.web.blocks import HEADING_TAGS, Element, Page

_ADVERT_LABEL = re.compile(
    r"\W*(?:advertisement|sponsored(?: content)?|anzeige|werbung|publicité|publicidad)\W*",
    re.IGNORECASE,
)
_COMMENTS = "comments?|kommentare|commentaires|comentarios"
_REPLIES = f"(?:{_COMMENTS}|replies|responses)"
_COMMENTS_HEADING = re.compile(
    rf"(?:\d+|reader|user) {_REPLIES}\W*|{_REPLIES} ?\(\d+\)"
    r"|(?:\d+|one) (?:comment|response|thought)s? (?:on|to) [\"“].*"
    r"|(?:add|leave|post) a (?:comment|reply)(?: cancel reply)?\W*"
    rf"|(?P<if_last>{_COMMENTS})\W*|(?P<if_outside>discussion|replies|responses)\W*",
    re.IGNORECASE,
)


class PageAnnotations:
    """Per-block flags for one page, computed from its markup and a mask of candidate prose blocks.

    ``surrounding`` flags definite boilerplate. ``in_article`` flags blocks inside an element marked
    as an article, and ``in_teaser`` blocks in a short article outside the main one. Only
    ``surrounding`` is definitive; the other two are hints. ``min_paragraph_chars`` is the minimum
    text length for a hint to count.
    """

    def __init__(
        self, page: Page, is_prose: Sequence[bool], min_paragraph_chars: int
    ) -> None:
        self._page = page
        self._paragraph = min_paragraph_chars
        non_empty = (
            element for element in page.elements if element.first < element.end
        )
        self._elements = [
            element for element in non_empty if element.tag not in ("html", "body")
        ]
        self._names = {
            e: names.get_element_names(e, self._heading_of(e)) for e in self._elements
        }
        self._articles = [e for e in self._elements if e.tag == "article"]
        self._mains = [
            e for e in self._elements if "main" in (e.tag, e.attributes.get("role"))
        ]
        self._titles = _BlockPrefixSums(
            block.holder.tag == "h1" for block in page.blocks
        )
        self._title_banners = self._banners_of_story()
        self._headers = self._header_elements()

        comments, discussions = _find_comment_sections(page)
        discussions += [
            e
            for e, elem_names in self._names.items()
            if names.is_discussion(elem_names)
        ]
        is_boilerplate = self._covered(
            [*self._sure_elements(is_prose), *comments, *_find_advert_labels(page)]
        )
        self.in_teaser = self._teasers(is_boilerplate)
        self.in_article = self._article(
            list(map(or_, is_boilerplate, self.in_teaser)), discussions
        )
        self._in_story = _BlockPrefixSums(
            map(or_, self.in_article, self._covered(self._mains))
        )
        self.surrounding = list(
            map(or_, is_boilerplate, self._beside_article(discussions))
        )

    def doubtful(self, is_content: Sequence[bool]) -> list[bool]:
        """Flag likely boilerplate: teasers, bylines and elements with a suspicious word in a name.

        A word is ignored across the page if it also names an element with real content, e.g.
        "widget" when every paragraph is a widget. It is also ignored on sections of the article.
        """
        content_counts = _BlockPrefixSums(is_content)
        in_article = _BlockPrefixSums(self.in_article)
        words_by_element = {
            element: names.find_suspicious_words(elem_names)
            for element, elem_names in self._names.items()
            if elem_names
            and not (element.tag == "section" and in_article.within(element))
        }
        ignored_words = set().union(
            *(
                words
                for element, words in words_by_element.items()
                if content_counts.within(element)
            )
        )
        suspects = [
            e
            for e, words in words_by_element.items()
            if words - ignored_words and e not in self._title_banners
        ]
        suspects += [header for header in self._headers if not self._is_own(header)]

        is_heading = [block.holder.tag in HEADING_TAGS for block in self._page.blocks]
        in_header = self._covered(
            filter(_BlockPrefixSums(is_heading).within, self._headers)
        )
        bylines = (
            header and not heading for header, heading in zip(in_header, is_heading)
        )
        flags = zip(self._covered(suspects), bylines, is_content, self.in_teaser)
        return [
            ((suspect or byline) and not content) or teaser
            for suspect, byline, content, teaser in flags
        ]

    def _header_elements(self) -> list[Element]:
        """Return headers and title banners, except unclosed ones that wrap the main content."""
        candidates = filter(self._titles.within, self._articles + self._mains)
        main_content = max(
            candidates, key=lambda element: element.end - element.first, default=None
        )
        ancestors = set(main_content.lineage() if main_content else ())
        headers = (
            element
            for element, elem_names in self._names.items()
            if names.is_header(element, elem_names)
        )
        return [
            element
            for element in (*headers, *self._title_banners)
            if element not in ancestors
        ]

    def _banners_of_story(self) -> set[Element]:
        """Return the banners that contain the title of an article or main element."""
        in_main_content = _BlockPrefixSums(self._covered(self._articles + self._mains))
        titled = filter(
            in_main_content.within, filter(self._titles.within, self._elements)
        )
        return {e for e in titled if names.has_only_banner_name(e, self._names[e])}

    def _sure_elements(self, is_prose: Sequence[bool]) -> list[Element]:
        """Return definite boilerplate elements and forms, except those that wrap the main content.

        Content overrides the name: a prose section within an article is not treated as a menu.
        """
        article_prose = _BlockPrefixSums(
            map(and_, is_prose, self._covered(self._articles))
        )
        boilerplate = [
            e
            for e, elem_names in self._names.items()
            if names.is_boilerplate(e, elem_names)
            and e not in self._title_banners
            and not (
                e.tag == "section"
                and article_prose.within(e)
                and names.has_only_link_list_name(e, elem_names)
            )
        ]
        forms = [element for element in self._elements if element.tag == "form"]
        wrappers = self._wrappers(boilerplate, forms, is_prose)
        return [element for element in boilerplate + forms if element not in wrappers]

    def _wrappers(
        self, boilerplate: list[Element], forms: list[Element], is_prose: Sequence[bool]
    ) -> set[Element]:
        """Return the elements that wrap the main element or the titled article.

        If the page has neither, an element is a wrapper if it holds most of the prose and is a
        form, contains the title, or is a layout container named after a nested component. If all
        prose is in other boilerplate elements, fall back to the longest article that is either not
        flagged as boilerplate or also has an article name.
        """
        unclosed_navs = {
            e for e in boilerplate if e.tag == "nav" and self._titles.within(e)
        }
        matched_by_tag = [
            e
            for e in boilerplate
            if e.tag in names.BOILERPLATE_TAGS and e not in unclosed_navs
        ]
        lengths = _BlockPrefixSums(self._plain_lengths(self._covered(matched_by_tag)))
        articles = list(filter(lengths.within, self._articles))
        candidate_groups = self._mains, list(filter(self._titles.within, articles))
        if not any(candidate_groups):
            containers = (
                outer
                for outer, inner in pairwise(boilerplate)
                if inner.first < outer.end
            )
            possible_wrappers = {
                e for e in containers if names.has_only_layout_name(e, self._names[e])
            }
            possible_wrappers.update(filter(self._titles.within, boilerplate))
            in_boilerplate = self._covered(
                matched_by_tag + [e for e in boilerplate if e not in possible_wrappers]
            )
            prose_lengths = _BlockPrefixSums(
                self._plain_lengths(
                    [b or not p for b, p in zip(in_boilerplate, is_prose)]
                )
            )
            if prose_lengths.all:
                return {
                    e
                    for e in boilerplate + forms
                    if 2 * prose_lengths.within(e) > prose_lengths.all
                }
            excluded = {e for e in boilerplate if not names.is_article(self._names[e])}
            candidate_groups = ([e for e in articles if e not in excluded],)
        content_roots = (
            max(group, key=lengths.within) for group in candidate_groups if group
        )
        return {ancestor for root in content_roots for ancestor in root.lineage()}

    def _beside_article(self, discussions: list[Element]) -> list[bool]:
        """Flag blocks in headers, discussions and plugins outside the article, if one was found."""
        in_article = _BlockPrefixSums(self.in_article)
        plugins = [
            element
            for element, elem_names in self._names.items()
            if names.is_plugin(elem_names)
        ]
        outside = [
            element
            for element in discussions + plugins
            if not in_article.within(element)
        ]
        outside += [header for header in self._headers if not self._is_own(header)]
        return self._covered(outside if in_article.all else ())

    def _is_own(self, header: Element) -> bool:
        return self._in_story.within(header) > 0

    def _teasers(self, is_excluded: Sequence[bool]) -> list[bool]:
        lengths = _BlockPrefixSums(self._plain_lengths(is_excluded))
        titled = filter(self._titles.within, [*self._articles, *self._title_holders()])
        in_main_content = _BlockPrefixSums(
            self._covered(e for e in titled if lengths.within(e) >= self._paragraph)
        )
        untitled = (
            element for element in self._articles if not self._titles.within(element)
        )
        short_articles = (
            element for element in untitled if lengths.within(element) < self._paragraph
        )
        return self._covered(
            e
            for e in short_articles
            if in_main_content.all and not in_main_content.within(e)
        )

    def _article(
        self, is_excluded: Sequence[bool], discussions: list[Element]
    ) -> list[bool]:
        """Flag the article's blocks, including a title directly above them.

        Start from the most reliable marker that covers the title or enough of the text. Each
        subsequent marker is included if it adds at least a paragraph of text outside discussions.
        """
        blocks = self._page.blocks
        lengths = self._plain_lengths(is_excluded)
        in_discussion = self._covered(discussions)
        selected: set[int] = set()
        total_chars = sum(
            length
            for length, is_discussion in zip(lengths, in_discussion)
            if not is_discussion
        )
        for elements in filter(None, self._article_marks()):
            covered = enumerate(self._covered(elements))
            candidates = {
                i for i, is_covered in covered if is_covered and not is_excluded[i]
            }
            has_title = any(blocks[i].holder.tag == "h1" for i in candidates)
            added = {i for i in candidates - selected if not in_discussion[i]}
            added_chars = sum(lengths[i] for i in added)
            if selected:
                selected |= added if added_chars >= self._paragraph else set()
            elif has_title or 4 * added_chars > total_chars:
                selected, prev_index = candidates, min(candidates) - 1
                if (
                    prev_index >= 0
                    and blocks[prev_index].holder.tag == "h1"
                    and not has_title
                ):
                    in_header = self._covered(self._headers)[prev_index]
                    selected |= (
                        set() if is_excluded[prev_index] or in_header else {prev_index}
                    )
        return [i in selected for i in range(len(blocks))]

    def _article_marks(self) -> Iterator[list[Element]]:
        """Yield the elements that match each article marker, most reliable marker first."""
        yield list(filter(self._titles.within, self._articles))
        yield self._articles
        body_itemprops = ("article-body", "articlebody")
        yield [
            e for e in self._elements if e.attributes.get("itemprop") in body_itemprops
        ]
        yield self._mains
        menu_items = _BlockPrefixSums(
            block.link_chars == len(block.text) for block in self._page.blocks
        )
        title_containers = self._title_holders()
        yield [
            e
            for e in self._elements
            if e in title_containers and not menu_items.within(e)
        ]
        yield [
            element
            for element, elem_names in self._names.items()
            if names.is_article(elem_names)
        ]

    def _title_holders(self) -> set[Element]:
        """Return title containers whose own ``<p>`` text totals at least the minimum length."""
        char_counts: Counter[Element] = Counter()
        for block in self._page.blocks:
            if block.holder.tag == "p":
                char_counts[block.container] += len(block.text)
        titles = (block for block in self._page.blocks if block.holder.tag == "h1")
        return {
            title.container
            for title in titles
            if char_counts[title.container] >= self._paragraph
        }

    def _heading_of(self, element: Element) -> str:
        first_block = self._page.blocks[element.first]
        return (
            first_block.text[: self._paragraph]
            if first_block.holder.tag in HEADING_TAGS
            else ""
        )

    def _plain_lengths(self, is_excluded: Sequence[bool]) -> list[int]:
        blocks = zip(self._page.blocks, is_excluded)
        return [
            0 if excluded else len(block.text) - block.link_chars
            for block, excluded in blocks
        ]

    def _covered(self, elements: Iterable[Element]) -> list[bool]:
        """Return a mask of the blocks contained in any of ``elements``."""
        deltas = [0] * (len(self._page.blocks) + 1)
        for element in elements:
            deltas[element.first] += 1
            deltas[element.end] -= 1
        return [depth > 0 for depth in accumulate(deltas[:-1])]


class _BlockPrefixSums:
    """Prefix sums of a per-block value, for totals over the whole page or within an element."""

    def __init__(self, block_values: Iterable[int]) -> None:
        self._before = [0, *accumulate(block_values)]
        self.all = self._before[-1]

    def within(self, element: Element) -> int:
        return self._before[element.end] - self._before[element.first]


def _find_comment_sections(page: Page) -> tuple[list[Element], list[Element]]:
    """Return the definite and the possible reader comment sections, based on their headings.

    A section extends to the next non-comment heading of the same or higher rank. "3 comments" is
    definite, a bare "Comments" is definite only as the last section, and "Responses" may be part
    of an article.
    """
    definite, possible = [], []
    next_heading = dict.fromkeys(HEADING_TAGS, len(page.blocks))
    for index, block in reversed(list(enumerate(page.blocks))):
        if (tag := block.holder.tag) not in HEADING_TAGS:
            continue
        if tag != "h1" and (match := _COMMENTS_HEADING.fullmatch(block.text)):
            is_last = next_heading[tag] >= block.container.end
            is_definite = not match["if_outside"] and (is_last or not match["if_last"])
            section = Element(
                "", {}, index, min(next_heading[tag], block.container.end)
            )
            (definite if is_definite else possible).append(section)
        else:
            next_heading |= {
                heading_tag: index for heading_tag in HEADING_TAGS if heading_tag >= tag
            }
    return definite, possible


def _find_advert_labels(page: Page) -> Iterator[Element]:
    for index, block in enumerate(page.blocks):
        if block.holder.tag != "h1" and _ADVERT_LABEL.fullmatch(block.text):
            yield Element("", {}, index, index + 1)
