"""Classify an HTML element by its tag, classes, id and role.

Only a full name match is definitive: ``comments`` and ``ad-slot`` are boilerplate, whereas
``market-share`` merely contains a suspicious word.
"""

from __future__ import annotations

import re

from abasto.llm.web.blocks import HEADING_TAGS, Element

BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())

_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog complementary contentinfo dialog menu menubar navigation search".split()
)
# Words commonly used in the class names and ids of page components.
_ADVERT_WORDS = (
    "ad ads adsbygoogle adsense advert advertisement advertising adverts sponsored"
)
_LINK_LIST_WORDS = (
    "breadcrumb breadcrumbs menu menubar nav navbar navigation pagination share social"
)
_LAYOUT_WORDS = f"{_LINK_LIST_WORDS} banner footer masthead sidebar topbar"
_BOILERPLATE_WORDS = f"""{_ADVERT_WORDS} {_LAYOUT_WORDS} comment commentlist comments consent cookie cookies disqus
    gdpr modal newsletter notice popup promo related replies reply respond signup sponsor
    subscribe"""
_DISCUSSION_WORDS = "discussion discussions feedback reactions responses"
_POSITION_WORDS = """amp article blog bottom entry global google inline js left main mobile page post
    primary reader right secondary section site sticky top user"""
_CONTAINER_WORDS = """area articles bar block body box button buttons container content form icons inner item
    items links list panel posts section slot stories text thread unit widget widgets wrap
    wrapper"""

_SUSPICIOUS_WORDS = frozenset(
    f"{_BOILERPLATE_WORDS} {_DISCUSSION_WORDS} widget".split()
)
_ARTICLE_NAME = re.compile(
    "(?:article|entry|main|post|story)(?: ?(?:body|content|text))?|content"
)
# Plugins add their own prefixes and suffixes. Names like "has-comments" only describe an article.
_PLUGIN_NAME = re.compile(
    r"(?!(?:category|has|no|tag|with) ).*?\b(?:comments|consent|cookie)\b"
)
_SEPARATOR = re.compile(r"[\W_]+")


def _compile_name_pattern(keywords: str) -> re.Pattern:
    """Compile a regex for ``keywords`` with optional modifiers, e.g. "right sidebar box"."""
    prefix, keyword, suffix = (
        "|".join(w.split())
        for w in (_POSITION_WORDS, keywords, f"{_POSITION_WORDS} {_CONTAINER_WORDS}")
    )
    return re.compile(f"(?:(?:{prefix}) )*(?:{keyword})(?: (?:{keyword}|{suffix}))*")


_ADVERT_NAME = _compile_name_pattern(_ADVERT_WORDS)
_SURE_NAME = _compile_name_pattern(_BOILERPLATE_WORDS)
_DISCUSSION_NAME = _compile_name_pattern(_DISCUSSION_WORDS)
_HEADER_NAME = _compile_name_pattern("header")
_LINK_LIST_NAME = _compile_name_pattern(_LINK_LIST_WORDS)
_FRAME_NAME = _compile_name_pattern(_LAYOUT_WORDS)
_BANNER_NAME = _compile_name_pattern("banner")


def normalize_name(name: str) -> str:
    """Normalize a name to lowercase words, dropping trailing digits and single letters.

    Leading digits are kept so that "7ad3" does not become "ad".
    """
    words = (word.rstrip("0123456789") for word in _SEPARATOR.split(name.lower()))
    return " ".join(word for word in words if len(word) > 1)


def get_element_names(element: Element, heading: str = "") -> list[str]:
    """Return normalized classes, labels, custom tag and id, unless the id anchors ``heading``."""
    attributes = element.attributes
    if not attributes and "-" not in element.tag:
        return []
    names = [
        *attributes.get("class", "").split(),
        attributes.get("aria-label"),
        attributes.get("itemprop"),
    ]
    if "-" in element.tag:
        names.append(element.tag)
    if "id" in attributes and not _is_heading_anchor(
        normalize_name(attributes["id"]), normalize_name(heading)
    ):
        names.append(attributes["id"])
    return [normalize_name(name) for name in names if name]


def is_boilerplate(element: Element, names: list[str]) -> bool:
    """Return whether the element is definitely a menu, sidebar, ad, notice or reader comment."""
    return _has_boilerplate_tag_or_role(element) or any(
        map(_SURE_NAME.fullmatch, names)
    )


def has_only_layout_name(element: Element, names: list[str]) -> bool:
    """Return whether the only boilerplate signal is a layout name, such as ``right-sidebar``."""
    return _has_only_matching_names(_FRAME_NAME, element, names)


def has_only_link_list_name(element: Element, names: list[str]) -> bool:
    """Return whether the only boilerplate signal is a link list name, e.g. ``menu``, ``social``."""
    return _has_only_matching_names(_LINK_LIST_NAME, element, names)


def has_only_banner_name(element: Element, names: list[str]) -> bool:
    """Return whether the only boilerplate signal is the name ``banner`` (an ad or a title area)."""
    return _has_only_matching_names(_BANNER_NAME, element, names)


def is_header(element: Element, names: list[str]) -> bool:
    """Return whether the element is a header of either the site or the article."""
    is_semantic_header = (
        element.tag == "header" or element.attributes.get("role") == "banner"
    )
    return is_semantic_header or any(map(_HEADER_NAME.fullmatch, names))


def is_discussion(names: list[str]) -> bool:
    """Return whether any name indicates a discussion: reader comments or an article section."""
    return any(map(_DISCUSSION_NAME.fullmatch, names))


def is_plugin(names: list[str]) -> bool:
    """Return whether any name indicates a third-party comment or cookie consent plugin."""
    return any(map(_PLUGIN_NAME.match, names))


def is_article(names: list[str]) -> bool:
    """Return whether any name indicates an article body."""
    return any(map(_ARTICLE_NAME.fullmatch, names))


def find_suspicious_words(names: list[str]) -> frozenset[str]:
    """Return the words in ``names`` that often indicate boilerplate."""
    return _SUSPICIOUS_WORDS.intersection(" ".join(names).split())


def stands_apart(element: Element) -> bool:
    """Return whether an inline element is an ad or custom boilerplate like ``<cookie-notice>``.

    Other names are ignored here: a ``<span class="comment">`` is usually part of a code listing.
    """
    pattern = _SURE_NAME if "-" in element.tag else _ADVERT_NAME
    return element.parent.tag not in HEADING_TAGS and any(
        map(pattern.fullmatch, get_element_names(element))
    )


def _has_boilerplate_tag_or_role(element: Element) -> bool:
    return (
        element.tag in BOILERPLATE_TAGS
        or element.attributes.get("role") in _BOILERPLATE_ROLES
    )


def _has_only_matching_names(
    pattern: re.Pattern, element: Element, names: list[str]
) -> bool:
    if not any(map(pattern.fullmatch, names)) or _has_boilerplate_tag_or_role(element):
        return False
    return all(map(pattern.fullmatch, filter(_SURE_NAME.fullmatch, names)))


def _is_heading_anchor(element_id: str, heading: str) -> bool:
    """Return whether the id equals the heading text or its leading words.

    Prefix matches exclude comment ids, since "Comments on this story" is still a comment section.
    """
    return heading == element_id or (
        heading.startswith(f"{element_id} ") and "comment" not in element_id
    )
