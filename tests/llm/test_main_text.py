"""All pages in this file, including their ads and reader comments, are synthetic test data."""

from __future__ import annotations

import html
import re
from collections import Counter
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from abasto.llm import queries
from abasto.llm.stop_words import STOP_WORDS
from abasto.llm.web import BlockRules, extract_main_text
from abasto.llm.web.main_text import extract_main_blocks
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_checking_passthrough,
    corpus,
    generate_words,
    sample_rows,
)
from tests.support import collect_sorted

FIRST, SECOND, OTHER = (" ".join(generate_words(Random(seed), 60)) for seed in range(3))
TEASER = " ".join(generate_words(Random(9), 20))
KEYWORDS = " | ".join(f"keyword{n}" for n in range(30))
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">News</a></ul>'
STORY = f"<h1>Title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p><p>The end.</p>"
REPLY = f'<article class="comment"><p>{OTHER}</article>'
STORY_BLOCKS = ["Title", FIRST, "Short.", SECOND, "The end."]

LAYOUTS = {
    "no marks at all": f"""<div>Site</div>{MENU}<div>{TEASER}</div>{MENU}<div>{STORY}</div>
        <div><p>{KEYWORDS}</p><p>Print</p></div>{MENU}<div>&copy; Site</div>""",
    "table": f"<table><tr><td>{MENU}<p>Hot</p><td>{STORY}<tr><td>Imprint</table>",
    "classes": f"""<div class="cookie-notice">{OTHER}</div><div class=x>{STORY}</div>
        <div id="comments"><p>{OTHER}</p></div><div class='site_footer'>{OTHER}</div>""",
    "semantic": f"""<header><h1>Site</h1></header><main><article>{STORY}
        <div class="ad">{OTHER}</div><section class="comments"><article>{OTHER}</article></section>
        </article><aside>{OTHER}</aside></main><form><p>{OTHER}</p></form><p>{TEASER}</p>""",
    "header in the article": STORY.replace("<h1>", "<article><header><h1>").replace(
        "</h1>", "</h1><p>By us</p></header>"
    ),
    "title above the article": STORY.replace("</h1>", "</h1><article>")
    + "</article><p>Print",
    "wrapped in a form": f'<body class="has-sidebar"><form>{MENU}<div>{STORY}</div></form>',
    "comments under a heading": f"<div>{STORY}<h3>2 Comments</h3><p>{OTHER}</p></div>",
    "notice and comment": f"""<div class="notice">{OTHER}</div><div>{STORY}</div>
        <div class="comment"><p>{OTHER}</p></div>""",
    "articles as comments": f"<article>{STORY}{REPLY}</article>{REPLY}",
    "discussion": f'<main><article>{STORY}</article><div class="discussion"><p>{OTHER}</main>',
    "responses": f"<article>{STORY}</article><div><h2>Responses</h2><p>{OTHER}</div>",
    "linked title": f"<article>{STORY}".replace("Title", '<a href="/">Title</a>'),
    "site header": f"<header><p>{OTHER}</p></header><article>{STORY}</article>",
    "form in the article": f"<article>{STORY}<form><p>{OTHER * 3}</form></article>",
    "comments come last": f"<main>{STORY}<h2>Comments</h2><p>{OTHER}<h2>Add a comment</h2></main>",
    "suspicious boxes": f"""<main>{STORY}<div class="x-share-tools">Share this</div>
        <div class="widget">Most read</div></main>""",
    "only the rules decide": f"{MENU}<div><p>Hot</div>{STORY}<div><p>{KEYWORDS}</div>{MENU}",
    "links in the article": f"<article>{STORY}{MENU}</article>",
    "unread parts": f"""<head><title>x</title><style>p>a{{}}</style></head><!-- <p>{OTHER} -->
        <script>"<p>{OTHER}"</script>{STORY}<p hidden>{OTHER}<p style="display: none">{OTHER}
        <p><button>Like</button><svg><text>x</text></svg>""",
    "camel case": f"""<div>{STORY}<div class="commentList"><p>{OTHER}</p></div>
        <div class="cookieBar">{OTHER}</div><div ID="rightSidebar2">{OTHER}</div></div>""",
    "inline adverts": f"""<article>{STORY}<ins class="adsbygoogle">Buy <b>now</b></ins>
        <a class="sponsored" href="/x">Deal</a></article>""",
    "advert in a paragraph": STORY.replace(
        "Short.", 'Short.<span class="ad">Buy now</span>'
    ),
    "advert labels": STORY.replace(
        "<p>Short.</p>", "<p>- Advertisement -<p>Short.<p>ANZEIGE"
    ),
    "custom elements": f"<main>{STORY}<cookie-notice><p>{OTHER}</cookie-notice><amp-ad>Buy</main>",
    "roles and labels": f"""<main>{STORY}<div aria-label="Advertisement">Buy</div>
        <div role="alert">{OTHER}</div><div role="search">Find</div></main>""",
    "classes that describe": f"""<div class="post has-sidebar category-social">{STORY}</div>
        <ol class="commentlist"><li>{OTHER * 5}</ol>""",
    "wrapper and long comments": f"""<div class="content-sidebar-wrap"><article>{STORY}</article>
        </div><div id="disqus_thread"><p>{OTHER * 5}</p></div>""",
    "menu left open": f'<nav>{MENU}<div class="post">{STORY}</div>',
    "header left open": f"<header>{MENU}<article>{STORY}</article>",
    "site title in the menu": f"<nav><h1>Site</h1>{MENU}</nav><div>{STORY}</div>",
    "title in a banner": '<main><div class="banner">'
    + STORY.replace("</h1>", "</h1></div>"),
    "site banner": f'<div class="banner"><h1>Site</h1><p>{OTHER}</div><article>{STORY}</article>',
    "comments as microdata": f'<div>{STORY}</div><div itemprop="comment"><p>{OTHER}</div>',
    "plug-ins": f"""<div id="acme-consent-sdk"><p>{OTHER}</div><article>{STORY}</article>
        <div class="Comments_root__x1"><p>{OTHER}</div><div id="cookie-law-bar"><p>{OTHER}</div>""",
    "about cookies": f'<div class="cookie-recipe comments-open"><article>{STORY}</article></div>',
    "invitation to reply": f"<main>{STORY}<h3>Leave a Reply</h3><p>{OTHER}</p></main>",
    "counted thoughts": f"<main>{STORY}<h2>3 thoughts on &ldquo;Title&rdquo;</h2><p>{OTHER}</main>",
}

LAYOUTS_WITHOUT_H1 = {
    "beside a sidebar": f'<div class="has-sidebar"><div>{STORY}</div><div class="sidebar">{OTHER}',
    "wrapped in a form": f"<body><form>{MENU}<div>{STORY}</div></form></body>",
    "nested replies": f"<article>{STORY}{REPLY * 9}</article>",
    "form after a skip link": f'<a href="#x">Skip</a><form>{MENU}<div>{STORY}</div></form>',
    "widget": f'<div id="header"><h3>Site</h3></div><div class="widget Blog">{STORY}</div>',
    "layout named after its sidebar": f"""<div class="right-sidebar"><article>{STORY}</article>
        <div class="c-sidebar"><p>{OTHER}</div></div>""",
    "plain story in such a layout": f"""<div class="wrap sidebar-right"><div>{STORY}</div>
        <div class="sidebar"><p>{OTHER * 3}</div></div>""",
    "layout named after its footer": f"""<div class="sticky-footer-wrapper">{MENU}<div>{STORY}</div>
        <footer>{OTHER}</footer></div>""",
    "sidebar with parts": f"""<div>{STORY}</div><div class="sidebar"><p>{OTHER}</p>
        <div class="sidebar-widget">{OTHER * 3}</div></div>""",
    "sponsored post": f'{MENU}<article class="post sponsored">{STORY}</article>',
    "long discussion": f"""<main><article>{STORY}</article>
        <div class="discussion">{f'<p>{OTHER}' * 9}</div></main>""",
    "nested in a wrapper": f"<article><article>{STORY}</article></article>",
    "named replies": f'<main>{STORY}<article id="comment-12"><p>{OTHER * 2}</article></main>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_main_content(layout):
    assert extract_main_blocks(LAYOUTS[layout]) == STORY_BLOCKS


@pytest.mark.parametrize("layout", LAYOUTS_WITHOUT_H1)
def test_extracts_main_content_without_h1(layout):
    assert (
        extract_main_blocks(LAYOUTS_WITHOUT_H1[layout].replace("h1>", "h2>"))
        == STORY_BLOCKS
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ('<pre>x = 1 <span class="comment"># one</span></pre>', "x = 1 # one"),
        ("<p>Since <relative-time>May</relative-time>.</p>", "Since May."),
        ('<p id="7ad3">A generated id.</p>', "A generated id."),
        ('<h2><span id="Advertising">Advertising</span></h2>', "Advertising"),
        ('<section id="related"><h2>Related work</h2></section>', "Related work"),
        ("<h2>3 thoughts on gardening</h2>", "3 thoughts on gardening"),
        (
            '<section aria-label="How to share">Advertisement pays.</section>',
            "Advertisement pays.",
        ),
    ],
)
def test_keeps_content_that_resembles_boilerplate(markup, text):
    assert extract_main_blocks(f"<article>{STORY}{markup}</article>") == [
        *STORY_BLOCKS,
        text,
    ]


@pytest.mark.parametrize("wrapper", ["main", 'div role="main"', 'div class="post"'])
def test_keeps_all_article_sections(wrapper):
    page_html = f"""{MENU}<{wrapper}><section><h1>Title</h1><p>{FIRST}</p></section>
        <section><h2>More</h2><p>{SECOND}</p></section><div class="ad">{OTHER}</div>
        <section><h2>Steps</h2><ul><li>One<li>Two</ul></section></{wrapper.split()[0]}><p>Print"""
    assert extract_main_blocks(page_html) == [
        "Title",
        FIRST,
        "More",
        SECOND,
        "Steps",
        "One",
        "Two",
    ]


@pytest.mark.parametrize("wrapper", ["body", "main"])
@pytest.mark.parametrize(
    "heading", ["", "<h2>Next</h2>", '<h2><a href="/x">Next</a></h2>']
)
@pytest.mark.parametrize("length", [150, None])
def test_extracts_non_semantic_article_between_teasers(wrapper, heading, length):
    first = FIRST[:length].strip()
    second = SECOND[:length].strip()
    teasers = f"<article>{heading}<p>{TEASER}</p></article>" * 3
    page_html = (
        f"<{wrapper}>{teasers}<div><h1>Title</h1><p>{first}<p>{second}</div>{teasers}"
    )
    assert extract_main_blocks(page_html) == ["Title", first, second]


def test_keeps_non_semantic_article_next_to_article_elements_with_prose():
    page_html = f"<div>{STORY}</div>" + f"<article><p>{OTHER}</p></article>" * 2
    assert extract_main_blocks(page_html) == [*STORY_BLOCKS, OTHER, OTHER]


@pytest.mark.parametrize(
    "mark", ["article", "main", "div", 'div itemprop="articleBody"', 'div class="post"']
)
@pytest.mark.parametrize("box", ["div", "section", "article"])
def test_keeps_prose_outside_content_container(mark, box):
    article = f"<{mark}>{STORY}</{mark.split()[0]}>"
    sibling = f"<{box}><p>{OTHER}</p></{box}>"
    assert extract_main_blocks(f"{article}{sibling}{MENU}<p>Print") == [
        *STORY_BLOCKS,
        OTHER,
    ]
    assert extract_main_blocks(f"{sibling}{article}{sibling}") == [
        OTHER,
        *STORY_BLOCKS,
        OTHER,
    ]


def test_short_blocks_outside_content_container_inherit_neighbour_labels():
    page_html = f"<article>{STORY}</article><div><h2>More</h2><p>{OTHER}<p>Bye.</div>{MENU}<p>Print"
    assert extract_main_blocks(page_html) == [*STORY_BLOCKS, "More", OTHER, "Bye."]


def test_keeps_article_split_across_containers_after_bare_text():
    page_html = (
        f"<div>{OTHER}</div><div>{STORY}</div>" + f"<div><p>{SECOND}</p></div>" * 2
    )
    assert extract_main_blocks(page_html) == [OTHER, *STORY_BLOCKS, SECOND, SECOND]


def test_keeps_title_between_links_in_nested_content_containers():
    page_html = f"<main>{MENU}<article><h1>Title</h1>{MENU}<p>{FIRST}</article><p>{SECOND}</main>"
    assert extract_main_blocks(page_html) == ["Title", FIRST, SECOND]


def test_keeps_content_after_reader_comments():
    page_html = f"<article>{STORY}{REPLY}</article><article><p>{FIRST}<p>Bye."
    assert extract_main_blocks(page_html) == [*STORY_BLOCKS, FIRST, "Bye."]


@pytest.mark.parametrize(
    "text", [OTHER, TEASER, "Brief."], ids=["long", "medium", "short"]
)
@pytest.mark.parametrize(
    "part",
    [
        '<section id="related-work"><h2>More</h2><p>{}</section>',
        '<section class="social-impact"><h2>More</h2><p>{}</section>',
        '<section id="market-share"><h2>More</h2><table><tr class="header"><td>{}</section>',
        "<article><h2>More</h2><p>{}</article>",
    ],
)
def test_keeps_article_sections_regardless_of_id_or_class(part, text):
    page_html = f"<article>{STORY}{part.format(text)}</article>"
    assert extract_main_blocks(page_html) == [*STORY_BLOCKS, "More", text]


@pytest.mark.parametrize("name", ['id="menu"', 'class="social"'])
def test_keeps_section_with_navigation_name_only_if_it_contains_prose(name):
    template = (
        f"<article>{STORY}<section {name}><h2>More</h2><p>{{}}</section></article>"
    )
    assert extract_main_blocks(template.format(OTHER)) == [*STORY_BLOCKS, "More", OTHER]
    assert extract_main_blocks(template.format("Follow us")) == STORY_BLOCKS


@pytest.mark.parametrize(
    "subject", ["Responses", "Discussion", "Comments", "Cookies", "Menu"]
)
def test_keeps_section_regardless_of_heading_text(subject):
    sections = f'<h2 id="{subject}">{subject}</h2><p>{OTHER}<h2>Outlook</h2><p>Fine.'
    expected = [*STORY_BLOCKS, subject, OTHER, "Outlook", "Fine."]
    assert extract_main_blocks(f"<article>{STORY}{sections}</article>") == expected


@pytest.mark.parametrize("lead", [OTHER, TEASER], ids=["long", "medium"])
@pytest.mark.parametrize("box", ["article", "div"])
def test_keeps_lead_paragraph_in_article_header(box, lead):
    page_html = f"{MENU}<{box}><header><h1>Title</h1><p>{lead}<p>By us</header><p>{FIRST}</{box}>"
    assert extract_main_blocks(page_html) == ["Title", lead, FIRST]


def test_keeps_article_when_every_block_is_a_widget():
    wrapped = re.sub(
        "(<.*?</.*?>)", r'<div class="elementor-widget-container">\1</div>', STORY
    )
    assert (
        extract_main_blocks(f"<header><h1>Site</h1></header><main>{wrapped}</main>")
        == STORY_BLOCKS
    )


def test_keeps_lead_and_closing_paragraphs_in_separate_containers():
    page_html = f"<div>{OTHER}</div><div>{STORY}</div><div><p>{OTHER}</p></div>"
    assert extract_main_blocks(page_html) == [OTHER, *STORY_BLOCKS, OTHER]


def test_keeps_code_blocks_and_lists_in_non_semantic_article():
    page_html = f"{MENU}<div><p>{FIRST}<pre>{KEYWORDS}</pre><ul><li>One<li>Two</ul></div><p>Print"
    assert extract_main_blocks(page_html) == [FIRST, KEYWORDS, "One", "Two"]


def test_falls_back_to_first_longest_block_without_prose():
    assert extract_main_blocks(
        f"<div><p>a</div>{MENU}<div><p>bb</div>{MENU}<div><p>cc</div>"
    ) == ["bb"]


def test_uses_length_and_link_density_for_languages_without_known_stop_words():
    first = "они пошли в сад " * 20 + "утром"
    second = "漢字" * 150
    assert extract_main_blocks(
        f"{MENU}<div><p>{first}</div>{MENU}<div><p>{second}"
    ) == [first, second]
    assert extract_main_blocks(f"{MENU}<form><p>{first}<p>{second}</form>") == [
        first,
        second,
    ]


def test_stop_words_distinguish_prose_from_keywords():
    page_html = LAYOUTS["no marks at all"].replace("h1>", "h2>")
    assert KEYWORDS not in extract_main_blocks(page_html)
    assert KEYWORDS in extract_main_blocks(
        page_html, BlockRules(stop_words=frozenset())
    )
    non_semantic_html = f"<div><p>{FIRST}</div>{MENU}<div><p>{KEYWORDS}</div>"
    assert extract_main_blocks(
        non_semantic_html, BlockRules(stop_words=frozenset("|"))
    ) == [KEYWORDS]


@pytest.mark.parametrize("seed", range(4))
def test_random_layouts_match_two_pass_reference(seed):
    rng = Random(seed)

    def generate_block() -> tuple[str, str, str]:
        stop_word_ratio = rng.choice([0, 0.12, 0.3, 0.5])
        words = generate_words(rng, rng.choice([2, 6, 11, 20, 35, 70]))
        words = [
            "the" if rng.random() < stop_word_ratio else f"{word}x" for word in words
        ]
        n_link_words = rng.choice(
            [0, 0, 0, len(words) // 4, len(words) // 2, len(words)]
        )
        tag = rng.choice(["div"] * 8 + ["nav", 'div class="ad"'])
        return tag, " ".join(words[:n_link_words]), " ".join(words[n_link_words:])

    for _ in range(150):
        blocks = [generate_block() for _ in range(rng.randrange(14))]
        blocks.insert(rng.randint(0, len(blocks)), ("div", "", FIRST))
        page_html = "".join(
            f"<{tag}><p><a href=x>{link}</a> {text}</p></{tag[:3]}>"
            for tag, link, text in blocks
        )
        reference_blocks = [
            (f"{link} {text}".strip(), len(link), tag != "div")
            for tag, link, text in blocks
        ]
        assert extract_main_blocks(page_html) == brute_force.filter_boilerplate_blocks(
            reference_blocks, STOP_WORDS
        )


def test_block_rules_extract_sample_articles_without_semantic_tags(sample):
    """With semantic tags replaced by plain divs, only low-quality article paragraphs are lost."""
    n_correct = n_expected = n_extracted = 0
    for (page_html,) in sample_rows(sample, "pages", "html"):
        non_semantic_html = re.sub(
            r'<(/?)(article|nav|footer|div class="ad"|h1)>', r"<\1div>", page_html
        )
        expected = Counter(extract_main_blocks(page_html))
        extracted = Counter(extract_main_blocks(non_semantic_html))
        n_expected += sum(map(len, expected.elements()))
        n_extracted += sum(map(len, extracted.elements()))
        n_correct += sum(map(len, (expected & extracted).elements()))
    assert n_correct / n_expected > 0.97 and n_correct / n_extracted > 0.99


def test_keeps_only_long_text_outside_short_article():
    article = "<article><h1>Title</h1><p>Short.</p></article>"
    assert extract_main_blocks(f"{article}<div>Print this page</div>") == [
        "Title",
        "Short.",
    ]
    assert extract_main_blocks(f"{article}<div><p>{TEASER}</div>") == [
        "Title",
        "Short.",
        TEASER,
    ]


def test_short_blocks_inherit_labels_from_classified_neighbours():
    def build_page(*blocks: str) -> str:
        return "".join(f"<div><div>{block}</div></div>" for block in blocks)

    assert extract_main_blocks(build_page(FIRST, "a", "b", SECOND)) == [
        FIRST,
        "a",
        "b",
        SECOND,
    ]
    assert extract_main_blocks(build_page(MENU, "a", MENU, "b", FIRST, "c", MENU)) == [
        FIRST
    ]
    assert extract_main_blocks(build_page(FIRST, TEASER, "a", MENU, TEASER)) == [
        FIRST,
        TEASER,
    ]


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        (
            "<p>a&amp;b &lt;i&gt; &#233;&#x1F642;&amp;amp;\n\t c<br>d",
            ["a&b <i> é🙂&amp; c d"],
        ),
        (
            '<P title="a>b">un<b>bro</i>ken 1 < 2</div></p>on<a href="',
            ["unbroken 1 < 2", "on"],
        ),
        (
            f"<article><p>{KEYWORDS}<p>No <a href=/x>link</a> list",
            [KEYWORDS, "No link list"],
        ),
        (f"<nav>Menu</nav>{MENU}<footer>Imprint</footer>", []),
        ("<div>" * 50_000 + "deep" + "</b>" * 50_000 + "<!--" * 50_000, ["deep"]),
        ("&#" + "1" * 5_000 + ";", ["�"]),
    ],
    ids=[
        "references",
        "broken",
        "no stop words",
        "no article",
        "deep",
        "huge reference",
    ],
)
def test_handles_edge_case_markup(source, blocks):
    assert extract_main_blocks(source) == blocks


TAGS = [
    "p",
    "a href=x",
    "article",
    "main",
    "nav",
    "h1",
    "h2",
    "li",
    "td",
    "script",
    "b",
    "form",
]
TAGS += ["amp-ad", "span class=ad"]
HTML_FRAGMENTS = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")] + [
    "<",
    '"',
    "Comments",
    FIRST,
]


@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25).map("".join))
def test_malformed_html_yields_normalized_non_empty_blocks(page_html):
    assert all(
        block == " ".join(block.split()) != ""
        for block in extract_main_blocks(page_html)
    )


def test_handles_edge_case_rows(spark):
    pages_df = corpus(spark, EDGE_CASE_ROWS).withColumnRenamed("text", "html")
    result = collect_checking_passthrough(extract_main_text(pages_df))
    assert len(result) == len(EDGE_CASE_ROWS)
    assert all(row.text == " ".join((row.html or "").split()) for row in result)


def test_page_texts_query_returns_sample_articles(spark, sample):
    def extract_article(page_html: str) -> str:
        inner_html = re.search("(?s)<article>(.*)</article>", page_html)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = sample_rows(sample, "pages", "page_id", "url", "html")
    expected = sorted(
        (page_id, url, extract_article(page_html), len(extract_article(page_html)))
        for page_id, url, page_html in pages
    )
    assert collect_sorted(queries.page_texts(spark, sample)) == expected
