"""Test main-text extraction on handwritten and held-out pages. All pages are synthetic."""

import html
import re
from itertools import cycle

import pytest
from hypothesis import given
from hypothesis import strategies as st

from millrace.llm.html_blocks import extract_text_blocks
from millrace.llm.main_text import (
    FEATURES,
    extract_block_features,
    extract_main_text,
    fit_block_tree,
)
from millrace.llm.page_examples import STYLES, example_page, generate_labelled_pages
from tests.llm import plain
from tests.support import assert_rows, stored_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
FIRST_PARAGRAPH = "The council voted on Tuesday to rebuild the old harbour wall, which two winters of storms have left in pieces."
SECOND_PARAGRAPH = "Work is to begin in May and will close the eastern quay for most of the summer, the engineers told reporters."
READER_COMMENT = "I have lived by that wall for thirty years and can tell you that nobody has ever listened to us about it."
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">Local news</a><li><a href="/sport">Sport</a></ul>'
ARTICLE = (
    f"Harbour wall to be rebuilt\n{FIRST_PARAGRAPH}\nIt is late.\n{SECOND_PARAGRAPH}"
)
BODY = f"<h1>Harbour wall to be rebuilt</h1><p>{FIRST_PARAGRAPH}<p>It is late.<p>{SECOND_PARAGRAPH}</p>"

LAYOUTS = {
    "semantic": f"""<header><h1>Coast Herald</h1><nav>{MENU}</nav></header>
        <main><article><header><h1>Harbour wall to be rebuilt</h1><p class="byline">By a reporter</p></header>
        <p>{FIRST_PARAGRAPH}</p><div class="advertisement">{READER_COMMENT}</div><p>It is late.</p><p>{SECOND_PARAGRAPH}</p>
        <footer>Filed under harbours</footer></article>
        <section id="comments"><article><div class="content"><p>{READER_COMMENT * 9}</p></div></article></section></main>
        <aside><p>{READER_COMMENT}</p></aside><div class="cookieBanner">We use cookies to improve your visit.</div>""",
    "wrapped in a form": f"""<form><div class="page with-sidebar"><div id="nav">{MENU}</div>
        <div class="entry">{BODY}</div><div class="sidebar"><p>{READER_COMMENT}</p></div></div></form>""",
    "misleading names": f"""<div class="logo"><h1>Coast Herald</h1></div><div class="content-sidebar-wrap">
        <article class="post tag-social has-comments">{BODY}</article><div role="complementary">{READER_COMMENT}</div></div>""",
    "anonymous": f"""<div><div>Coast Herald</div>{MENU}</div><div><div>{BODY}</div>
        <div><h3>2 remarks</h3>{f'<div><div><a href="/u">A reader</a></div><p>{READER_COMMENT}</p></div>' * 2}</div></div>
        <div><p>Copyright 2031 Coast Herald. All rights reserved, and no part may be reproduced.</p></div>""",
    "comments in the article": f"""<div><h1>Harbour wall to be rebuilt</h1><div class="share">{MENU}</div>
        {BODY.partition("</h1>")[2]}<h2>Kommentare (2)</h2>{f"<h4>A reader</h4><p>{READER_COMMENT}" * 2}</div>""",
    "table": f"<TABLE><TR><TD>{MENU}<TD>{BODY}<TR><TD>Last changed in March. Write to the webmaster.</TABLE>",
    "flat": f"{MENU}{BODY}<hr>{MENU}",
    "bare": BODY,
}

HEADLINE = ARTICLE.partition("\n")[0]
PARAGRAPHS = BODY.partition("</h1>")[2]
TEASER = f'<article><h3><a href="/ferries">Ferry fares rise</a></h3><p>{READER_COMMENT}</p></article>'
# Complete articles whose markup could be misclassified as boilerplate.
MISLEADING_LAYOUTS = {
    "linked headline": f'<article><h1><a href="/wall">{HEADLINE}</a></h1>{PARAGRAPHS}</article>',
    "permalink": f'<main><h1>{HEADLINE}<a href="#wall">¶</a></h1>{PARAGRAPHS}</main>',
    "page header": f'<div class="content"><div class="page-header"><h1>{HEADLINE}</h1></div>{PARAGRAPHS}</div>',
    "post header": f'<div class="post-header"><h1>{HEADLINE}</h1></div><div class="post-body">{PARAGRAPHS}</div>',
    "widgets": f'<main><div class="widget"><h1>{HEADLINE}</h1></div><div class="widget">{PARAGRAPHS}</div></main>',
    "unclosed link": f'<a href="/">Home<article>{BODY}</article>',
    "unclosed advert": f'<div class="ad">Buy boats now.<article>{BODY}</article>',
    "unclosed inline advert": f'<span class="ad">Buy boats now.<article>{BODY}</article>',
    "behind a dialog": f'<div aria-hidden="true"><article>{BODY}</article></div>',
    "body in an inner article": f"<article><h1>{HEADLINE}</h1><article>{PARAGRAPHS}</article></article>",
    "caption first": f"<article><div>Advertisement</div>{BODY}</article>",
    "teasers": f"<main><article>{BODY}</article><section><h2>More stories</h2>{TEASER * 3}</section></main>",
}
# Markup embedded in an article, paired with the lines it should add to the extracted text.
EMBEDDED_BLOCKS = {
    "linked paragraph": (
        f'<p><a href="/minutes">{READER_COMMENT}</a></p>',
        [READER_COMMENT],
    ),
    "heading linked to itself": (
        '<h2><a href="#costs">The costs</a></h2>',
        ["The costs"],
    ),
    "id of a heading": (
        '<h2 id="legal-questions">Legal questions</h2>',
        ["Legal questions"],
    ),
    "id of a chapter": (
        f'<section id="social-life"><h2>Social life</h2>{READER_COMMENT}</section>',
        ["Social life", READER_COMMENT],
    ),
    "id of an aside": (
        f'<section id="newsletter"><h2>Newsletter</h2>{READER_COMMENT}</section>',
        [],
    ),
    "table": (
        "<table><tr><th>Year<th>Cost<tr><td>2031<td>4</table>",
        ["Year", "Cost", "2031", "4"],
    ),
    "inline advert": (
        '<span class="ad">Buy boats now</span><ins class="adsbygoogle">Sale</ins>',
        [],
    ),
    "advert by its attributes": (
        f'<div data-ad-slot="1">{READER_COMMENT}</div><p aria-label="Advertisement">Sale</p>',
        [],
    ),
    "captioned advert": ("<div><div>– Anzeige –</div><p>Buy boats now</p></div>", []),
    "decoration": (f'<div aria-hidden="true">{READER_COMMENT}</div>', []),
    "pointer": (f'<p>Read also: <a href="/storms">{READER_COMMENT}</a></p>', []),
    "related links": (f"<h3>Related stories</h3>{MENU}", []),
    "comments as articles": (
        f"<section>{f'<article><p>A reader<p>{READER_COMMENT}</article>' * 3}</section>",
        [],
    ),
}


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(generate_labelled_pages(spark))


def extract_texts(spark, tree, sources) -> list[str]:
    pages_df = plain.create_dataframe(
        spark,
        [(page_id, "", source) for page_id, source in enumerate(sources)],
        PAGES_SCHEMA,
    )
    return [row.text for row in sorted(extract_main_text(pages_df, tree).collect())]


@pytest.mark.parametrize(
    ("source", "texts"),
    [
        ("<p>a<b>b</b> \t\n<i>c</i>&nbsp;d<br>e<br> <br>f", ["ab c d e", "f"]),
        (
            "&amp;lt; &lt;p&gt; &#233;&#xE9; &copy &nosuch; &#150; 1 < 2 <3",
            ["&lt; <p> éé © &nosuch; – 1 < 2 <3"],
        ),
        (
            '<script>x="</p><p>no"</SCRIPT ><style>p{}</style>a<!-- <p>no -->b<!-->c<?php no ?>',
            ["abc"],
        ),
        ("""<p title="a>b" data-x='"'>c</p><img alt=it's>d""", ["c", "d"]),
        (
            'a<span hidden>no</span><button>no</button><svg><text>no</svg><svg/>b<p style="display: none">no',
            ["ab"],
        ),
        (
            "<title>no</title><select><option>no</select><ul><li>a<li>b</ul></div></p>c<script>no",
            ["a", "b", "c"],
        ),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};<p", ["A�"]),
    ],
    ids=[
        "white space",
        "references",
        "scripts",
        "attributes",
        "hidden",
        "unbalanced",
        "long numbers",
    ],
)
def test_parses_html_into_text_blocks(source, texts):
    assert [block[0] for block in extract_text_blocks(source)] == texts


HTML_FRAGMENTS = '<p> </p> <div> </div> </a> <li> <td> <h1> </h2> <nav> <br> <!-- --> <script> < > & " x'.split()


@given(
    st.lists(
        st.sampled_from([*HTML_FRAGMENTS, "<a href=x>", " "]) | st.text(max_size=3)
    ).map("".join)
)
def test_arbitrary_html_yields_trimmed_non_empty_blocks(source):
    for text, n_words, link_density, *_ in extract_text_blocks(source):
        assert (
            text == " ".join(text.split()) != ""
            and n_words > 0
            and 0 <= link_density <= 1
        )


def test_features_include_word_count_and_link_density_of_adjacent_blocks(spark):
    pages_df = plain.create_dataframe(
        spark,
        [(1, "", '<p><a href="/">ab</a> cd<p>one two three<p><a href="/">x</a>')],
        PAGES_SCHEMA,
    )
    expected = [
        (0, [2, 0.5, 0, 0, 3, 0]),
        (1, [3, 0, 2, 0.5, 1, 1]),
        (2, [1, 1, 3, 0, 0, 0]),
    ]
    assert_rows(
        extract_block_features(pages_df).selectExpr(
            "block_no", "slice(features, 1, 6)"
        ),
        expected,
    )


def test_extracts_exact_article_from_handwritten_layouts(spark, tree):
    assert dict(
        zip(LAYOUTS, extract_texts(spark, tree, LAYOUTS.values()))
    ) == dict.fromkeys(LAYOUTS, ARTICLE)


def framed(middle: str) -> str:
    return f"<title>{HEADLINE} | Coast Herald</title><nav>{MENU}</nav>{middle}<footer>All rights reserved.</footer>"


def test_extracts_full_article_from_misleading_layouts(spark, tree):
    actual = extract_texts(spark, tree, map(framed, MISLEADING_LAYOUTS.values()))
    assert dict(zip(MISLEADING_LAYOUTS, actual)) == dict.fromkeys(
        MISLEADING_LAYOUTS, ARTICLE
    )


def test_separates_embedded_boilerplate_from_article_content(spark, tree):
    sources = (
        framed(f"<article>{BODY}{markup}<p>{FIRST_PARAGRAPH}</article>")
        for markup, _ in EMBEDDED_BLOCKS.values()
    )
    expected = {
        name: "\n".join([ARTICLE, *lines, FIRST_PARAGRAPH])
        for name, (_, lines) in EMBEDDED_BLOCKS.items()
    }
    assert dict(zip(EMBEDDED_BLOCKS, extract_texts(spark, tree, sources))) == expected


def test_precision_and_recall_on_held_out_pages_of_every_style(spark, tree):
    sources, articles = zip(*map(example_page, range(8000, 8400)))
    actual = [set(text.split("\n")) for text in extract_texts(spark, tree, sources)]
    expected = [set(text.split("\n")) for text in articles]
    for styles, threshold in [
        (STYLES, 0.97),
        *(([style], 0.94) for style in set(STYLES)),
    ]:
        pairs = [
            pair
            for pair, style in zip(zip(actual, expected), cycle(STYLES))
            if style in styles
        ]
        n_common, n_actual, n_expected = (
            sum(len(line.split()) for pair in pairs for line in select_lines(*pair))
            for select_lines in (
                set.intersection,
                lambda lines, _: lines,
                lambda _, lines: lines,
            )
        )
        assert (
            n_common > threshold * n_actual and n_common > threshold * n_expected
        ), styles


def test_generated_sql_matches_decision_tree_predictions(spark, tree):
    def predict(features, node=tree.root) -> bool:
        while not isinstance(node, bool):
            node = (
                node[2]
                if features[list(FEATURES).index(node[0])] <= node[1]
                else node[3]
            )
        return node

    sources = [example_page(seed)[0] for seed in range(9000, 9040)]
    pages_df = plain.create_dataframe(
        spark,
        [(page_id, "", source) for page_id, source in enumerate(sources)],
        PAGES_SCHEMA,
    )
    main_blocks = [
        block
        for block in sorted(extract_block_features(pages_df, "page_id").collect())
        if predict(block.features)
    ]
    expected = [
        "\n".join(block.block_text for block in main_blocks if block.page_id == page_id)
        for page_id in range(40)
    ]
    assert extract_texts(spark, tree, sources) == expected


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_extracts_article_element_from_sample_pages(spark, tree, folder, request):
    folder = request.getfixturevalue(folder)
    expected = []
    for page in stored_rows(folder, "pages"):
        article = (
            (page["html"] or "").partition("<article>")[2].partition("</article>")[0]
        )
        lines = (
            " ".join(html.unescape(fragment).split())
            for fragment in re.split("<[^>]*>?", article)
        )
        text = "\n".join(filter(None, lines))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(
        extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"), tree), expected
    )


def test_edge_case_rows(spark, tree):
    long_page = f"<article>{f'<p>{FIRST_PARAGRAPH}' * 30_000}"
    long_text = "\n".join([FIRST_PARAGRAPH] * 30_000)
    cases = [
        (None, ""),
        ("", ""),
        (MENU, ""),
        ("<div>" * 50_000 + BODY, ARTICLE),
        (long_page, long_text),
    ]
    cases.append((f"<article><p>😀 {FIRST_PARAGRAPH}", f"😀 {FIRST_PARAGRAPH}"))
    rows = [(page_id, "u", *case) for page_id, case in enumerate(cases)] + [
        (None, None, BODY, ARTICLE)
    ] * 2
    pages_df = plain.with_conflicting_columns(
        plain.create_dataframe(spark, [row[:3] for row in rows], PAGES_SCHEMA)
    )
    result_df = extract_main_text(
        pages_df.selectExpr("*", "0 AS text", "0 AS blocks", "0 AS _block"), tree
    )
    assert_rows(
        result_df, [(page_id, url, text, len(text)) for page_id, url, _, text in rows]
    )
    assert_rows(
        extract_main_text(plain.create_dataframe(spark, [], PAGES_SCHEMA), tree), []
    )


@pytest.mark.parametrize(
    "rows", [[], [(BODY, ARTICLE), (MENU, None)]], ids=["no pages", "one kind of block"]
)
def test_rejects_training_data_without_both_classes(spark, rows):
    with pytest.raises(ValueError, match="both inside and outside"):
        fit_block_tree(plain.create_dataframe(spark, rows, "html string, text string"))
