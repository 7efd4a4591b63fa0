"""Tests for main text extraction and boilerplate removal. All pages are synthetic."""

import html
import re
import time
from itertools import compress

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketframe.llm import queries
from marketframe.llm.html_blocks import BlockSplitter
from marketframe.llm.main_text import (
    BlockRules,
    extract_main_text,
    classify_blocks,
    select_main_text,
    assign_regions,
    resolve_undecided_blocks,
)
from marketframe.llm.stop_words import STOP_WORDS
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    get_plan_string,
    prose,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_rows

FIRST = prose(1)
SECOND = prose(2)
OTHER = prose(3)
LINK_LIST_HTML = "<ul>" + "<li><a href='/x'>Another page</a>" * 3 + "</ul>"
KEYWORD_SPAM = "cheap flights hotels " * 10


def extract_main_lines(page):
    return select_main_text(BlockSplitter().split(page)).splitlines()


def test_classifies_by_text_statistics_and_neighbors_without_semantic_markup():
    page = f"""<div>{LINK_LIST_HTML}</div><div>Welcome back</div>
        <div><h2>Title</h2><p>{FIRST}<p>Short.</div><div>Between</div><div><p>{SECOND}<p>The end.</div>
        <div>Sign in</div><div>{KEYWORD_SPAM}</div><div><a href=/>{OTHER}</a></div><div>(c) 2024</div>"""
    assert extract_main_lines(page) == [
        "Title",
        FIRST,
        "Short.",
        "Between",
        SECOND,
        "The end.",
    ]


@pytest.mark.parametrize(
    "furniture",
    [
        *(
            f"<{tag}><p>{OTHER}</p></{tag}>"
            for tag in "nav header footer aside form noscript script style".split()
        ),
        *(
            f"<div class='x {name}'><p>{OTHER}</div>"
            for name in "ad cookie-notice comment_list sidebar2".split()
        ),
        *(
            f"<div id={name}><p>{OTHER}</div>"
            for name in "adBanner CommentList SIDEBAR sideBar disqus_thread".split()
        ),
        f"<section id=comments><article><p>{OTHER}</article></section>",
        f"<section id=reader-comments><p>{OTHER}</section><div itemprop=comment>{OTHER}</div>",
        f"<p aria-hidden=true>{OTHER}<p class=sr-only>{OTHER}<p STYLE='Visibility: hidden'>{OTHER}",
        f"<fieldset><legend>Vote</legend>{OTHER}</fieldset><div role=search>{OTHER}</div>",
        f"<p hidden>{OTHER}<p style='display: none'>{OTHER}",
        f"<!-- <p>{OTHER} -->",
        LINK_LIST_HTML,
    ],
    ids=lambda snippet: snippet[:24],
)
@pytest.mark.parametrize("box", ["div", "article", "main"])
def test_removes_boilerplate_at_any_position(furniture, box):
    page = f"<body class=sidebar>{furniture}<{box}><h1>Title</h1><p>{FIRST}{furniture}<p>{SECOND}</{box}>{furniture}"
    assert extract_main_lines(page) == ["Title", FIRST, SECOND]


@pytest.mark.parametrize(
    "part",
    [
        "<h2 id=social-media>Heading</h2><p>{}",
        "<h2><span id=Social_life>Heading</span></h2><p>{}",
        "<section id=market-share><h2>Heading</h2><p>{}</section>",
        "<h2>Heading</h2><div class='element-3ad4f21 kAdXyz hasSidebar'>{}</div>",
        "<h2>Heading</h2><pre><code><span class='token comment'>{}</span></code></pre>",
    ],
)
def test_keeps_content_whose_id_or_class_only_resembles_boilerplate(part):
    page = f"<article><h1 id=chocolate-cookies>Title</h1><p>{FIRST}{part.format(SECOND)}</article>"
    assert extract_main_lines(page) == ["Title", FIRST, "Heading", SECOND]


@pytest.mark.parametrize(
    "header",
    ["<div class=post-header>{}</div>", "<header class=entryHeader>{}</header>"],
)
def test_keeps_title_when_header_is_sibling_of_content(header):
    site_header = "<header class=main-header><h1>Site</h1></header>"
    page = f"{site_header}{header.format('<h1>Title</h1><p>By someone')}<div itemprop=articleBody><p>{FIRST}</div><p>{OTHER}"
    assert extract_main_lines(page) == ["Title", FIRST]


@pytest.mark.parametrize(
    "sentence", ["这是一个没有空格的句子。", "Это довольно длинное предложение."]
)
def test_keeps_non_latin_prose_without_known_stop_words(sentence):
    page = f"{LINK_LIST_HTML}<div><h2>Title</h2><p>{sentence * 20}</div><div>{'12,5 € ' * 40}</div>"
    assert extract_main_lines(page) == ["Title", sentence * 20]
    assert (
        select_main_text(
            BlockSplitter().split(page), BlockRules(trust_other_scripts=False)
        )
        == ""
    )


def test_article_tag_keeps_non_prose_blocks_and_excludes_outside_text():
    page = f"""<p>{OTHER}<article class="post tag-cookies"><header><h1>Title</h1><p>By someone</header>
        <p>{KEYWORD_SPAM}<p>Yes.<h3>See also</h3>{LINK_LIST_HTML}<article><p>{OTHER}</article></article><p>{OTHER}"""
    assert extract_main_lines(page) == ["Title", KEYWORD_SPAM.strip(), "Yes."]


def test_infers_article_from_container_with_title_and_most_prose():
    page = f"<div>{OTHER}</div><div><h1>Title</h1><p>{FIRST}<div>Caption</div><p>{SECOND}</div><div>Bye</div>"
    assert extract_main_lines(page) == ["Title", FIRST, "Caption", SECOND]
    assert extract_main_lines(
        f"{LINK_LIST_HTML}<div><h1>Title</h1><p>Brief news.</div><div>Bye</div>"
    ) == ["Title", "Brief news."]


def test_title_class_alone_is_not_treated_as_article_markup():
    assert extract_main_lines(
        f"<h1 class=post-title>Title</h1><div><p>{FIRST}</div>"
    ) == ["Title", FIRST]


@pytest.mark.parametrize("heading", ["Comments (2)", "2 Kommentare", "Leave a reply"])
def test_extraction_stops_at_comments_heading(heading):
    assert extract_main_lines(
        f"<h3>{heading}</h3>{LINK_LIST_HTML}<p>{FIRST}<h3>{heading}</h3><p>{OTHER}<p>{SECOND}"
    ) == [FIRST]


@pytest.mark.parametrize("box", ["article", "div"])
def test_article_section_titled_comments_does_not_stop_extraction(box):
    page = f"<{box}><h1>Syntax</h1><p>{FIRST}<h2>Comments</h2><p>{SECOND}<h2>Loops</h2><p>{OTHER}</{box}>"
    expected = ["Syntax", FIRST, "Comments", SECOND, "Loops", OTHER]
    assert (
        extract_main_lines(page)
        == extract_main_lines(f"{page}<h2>Comments</h2><p>{prose(4)}")
        == expected
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<article class=page><article><h1>Title</h1><p>{}<p>{}</article></article>",
        "<div class=content-sidebar-wrap><article><h2>Title</h2><p>{}<p>{}</article></div>",
        "<form><div><h2>Title</h2><p>{}<p>{}</div></form>",
        "<article><h1>Title</h1>"
        + "<div class=elementor-widget-container><p>{}</div>" * 2
        + "</article>",
        "<div><h1>Site</h1></div><div class='widget Blog'><h3>Title</h3><p>{}<p>{}</div>",
        "<article><header><h1>Title</h1><p>By someone<p>{}</header><p>{}</article>",
    ],
)
def test_text_statistics_override_markup_that_would_drop_article(layout):
    page = f"{LINK_LIST_HTML}{layout.format(FIRST, SECOND)}<div class='widget HTML'><p>{OTHER}</div><div>Bye</div>"
    assert extract_main_lines(page) == ["Title", FIRST, SECOND]


def test_removes_long_ad_even_when_article_is_short_or_empty():
    assert extract_main_lines(
        f"<div class=ad><p>{OTHER}</div><article><h1>Title</h1><p>Brief.</article>"
    ) == ["Title", "Brief."]
    assert extract_main_lines(f"<div class=ad>{OTHER}</div><article></article>") == []


def test_keeps_prose_in_language_without_known_stop_words():
    polish_text = (
        "Wczoraj wieczorem poszliśmy do parku, gdzie dzieci bawiły się przy fontannie aż zapadł zmrok. "
        * 3
    )
    assert extract_main_lines(
        f"{LINK_LIST_HTML}<div><p>{polish_text}</div><div>{KEYWORD_SPAM}</div>"
    ) == [polish_text.strip()]


def reference_classify_blocks(blocks):
    def get_initial_label(block):
        words = block.text.lower().split()
        short_words = [word for word in words if word.isalpha() and len(word) < 4]
        if block.link_density > 0.3 or len(block.text) < 150:
            return "bad" if block.link_density > 0.3 else "short"
        has_stop_words = sum(word in STOP_WORDS for word in words) >= 0.08 * len(words)
        return (
            "good"
            if has_stop_words
            or len(set(short_words)) > 1
            and len(short_words) >= 0.12 * len(words)
            else "bad"
        )

    labels = list(map(get_initial_label, blocks))
    decided_indices = [n for n, label in enumerate(labels) if label != "short"]
    for index, block in enumerate(blocks):
        neighbors = [n for n in decided_indices if n < index][-1:] + [
            n for n in decided_indices if n > index
        ][:1]
        good_neighbors = [n for n in neighbors if labels[n] == "good"]
        is_near_content = any(
            blocks[n].container == block.container
            or (block.tag, n) == ("h2", index + 1)
            for n in good_neighbors
        )
        yield labels[index] == "good" or labels[index] == "short" and (
            len(good_neighbors) == 2 or is_near_content
        )


def test_both_classification_passes_are_required_without_semantic_markup(medium_data):
    char_counts = {
        name: [0, 0, 0]
        for name in ("both", "short are bad", "short are good", "no first pass")
    }
    for (page,) in read_table_rows(medium_data, "pages", "html"):
        ground_truth = [block.article > 0 for block in BlockSplitter().split(page)]
        stripped_page = re.sub(
            "<(/?)(nav|article|footer|div)[^>]*>", r"<\1div>", page
        ).replace("h1>", "h2>")
        blocks = BlockSplitter().split(stripped_page)
        regions = assign_regions(blocks, BlockRules())
        labels = classify_blocks(blocks, regions, BlockRules())
        predictions = {
            "both": resolve_undecided_blocks(blocks, regions, labels),
            "short are bad": labels,
            "short are good": [label is not False for label in labels],
            "no first pass": [True] * len(blocks),
        }
        assert extract_main_lines(stripped_page) == [
            block.text for block in compress(blocks, reference_classify_blocks(blocks))
        ]
        for name, predicted in predictions.items():
            for i, mask in enumerate(
                [map(all, zip(predicted, ground_truth)), predicted, ground_truth]
            ):
                char_counts[name][i] += sum(
                    len(block.text) for block in compress(blocks, mask)
                )
    # The recall threshold is lower because some articles are junk with no stop words, identifiable only by markup.
    passing_variants = [
        name
        for name, (n_correct, n_predicted, n_expected) in char_counts.items()
        if n_correct > max(0.99 * n_predicted, 0.85 * n_expected)
    ]
    assert passing_variants == ["both"]


def test_teaser_is_not_selected_as_main_article():
    assert extract_main_lines(
        f"<article>Next week</article>{LINK_LIST_HTML}<div><p>{FIRST}</div>"
    ) == [FIRST]


@pytest.mark.parametrize(
    "wrapper",
    [
        "<form id=page><div>{}</div></form>",
        "<div class=ad-free><div class=content-sidebar-wrap><article>{}</article></div></div>",
        "<article class='post comments-open'>{}</article>",
    ],
)
def test_article_wrapper_is_not_treated_as_boilerplate(wrapper):
    inner_html = f"<h1>Title</h1><p>{FIRST}<div class=ad>{OTHER}</div><p>{SECOND}<div class=sidebar>{OTHER}</div>"
    page = f"<header><h1>Site</h1></header>{wrapper.format(inner_html)}<div>Bye</div>"
    assert extract_main_lines(page) == ["Title", FIRST, SECOND]


def test_boilerplate_with_title_is_not_treated_as_article_wrapper():
    long_ad = f"<h1>Offer</h1><p>{OTHER}<p>{OTHER}<p>{OTHER}"
    assert extract_main_lines(
        f"<div class=popup>{long_ad}</div><div><h1>Title</h1><p>{FIRST}</div>"
    ) == ["Title", FIRST]
    assert extract_main_lines(
        f"<aside>{long_ad}</aside><div class=popup hidden>{long_ad}</div><div><p>{FIRST}</div>"
    ) == [FIRST]
    assert extract_main_lines(
        f"<div class=popup><h1>Offer</h1><p>{OTHER}</div><p>{FIRST}<p>{SECOND}"
    ) == [FIRST, SECOND]


def test_removes_other_articles_only_when_one_contains_title():
    other_articles = f"<section><article><p>{OTHER}</article><article><h2>Next</h2><p>{OTHER}</article></section>"
    assert extract_main_lines(
        f"{other_articles}<article><h1>Title</h1><p>{FIRST}</article>{other_articles}"
    ) == ["Title", FIRST]
    assert extract_main_lines(
        f"<article><p>{FIRST}</article><article><p>{SECOND}</article>"
    ) == [FIRST, SECOND]


def test_handles_html_entities_whitespace_and_malformed_markup():
    page = """<title>No</title><script>var end = "</p>";</script><h1>A &amp;amp; B</h1><ARTICLE>
        <p title="a > b"><b>un<i>broken</i> &lt;p&gt; 1 < 2\n\t&#x41;&eacute;<br>same<br> <br>next<p>last <a href=x"""
    assert extract_main_lines(page) == [
        "A &amp; B",
        "unbroken <p> 1 < 2 Aé same",
        "next",
        "last",
    ]


@pytest.mark.parametrize(
    "part",
    [
        "<a ",
        "<div>",
        "<!--",
        "<![x",
        "<script ",
        "<p a='",
        "</p>",
        "&#1111",
        "<b><p></b>",
        "<form><h1>a",
    ],
)
def test_adversarial_pages_take_linear_time(part):
    start_time = time.process_time()
    extract_main_lines("&#" + "1" * 5000 + part * 50_000)
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize("part", ["a", "A", "aB", "a1", "ab-"])
def test_adversarial_class_names_take_linear_time(part):
    start_time = time.process_time()
    assert extract_main_lines(f"<p class={part * 200_000}>{FIRST}") == [FIRST]
    assert time.process_time() - start_time < 5


@settings(max_examples=200)
@given(
    st.lists(
        st.sampled_from(
            "< > </ p a li br article h1 nav ' = &# ; ! -- x".split() + [" ", FIRST]
        )
    )
)
def test_arbitrary_markup_produces_trimmed_non_empty_lines(fragments):
    assert all(
        line == " ".join(line.split()) != ""
        for line in extract_main_lines("".join(fragments))
    )


def test_page_texts_query_extracts_every_article_element(spark, medium_data):
    expected = []
    for page_id, url, page in read_table_rows(
        medium_data, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
    result = queries.page_texts(spark, medium_data)
    assert "Exchange" not in get_plan_string(result)
    assert_same_rows(result, expected)


def test_handles_edge_case_rows(spark):
    expected = [
        (None, ""),
        ("", ""),
        (LINK_LIST_HTML, ""),
        (FIRST, FIRST),
        (FIRST, FIRST),
    ]
    expected.append((f"<p>{FIRST}" * 10_000, "\n".join([FIRST] * 10_000)))
    pages = make_df(spark, [row[:1] for row in expected], "html string").withColumn(
        "text", F.lit(0)
    )
    result = extract_main_text(with_conflicting_columns(pages))
    assert_same_rows(result.select("html", "text"), expected)
    assert_conflicting_columns_preserved(result)
    assert collect_rows(extract_main_text(pages.limit(0))) == []
