"""Tests for HTML parsing and main text extraction. All pages in this file are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farpoint.llm.web.blocks import parse_page
from farpoint.llm.web.examples import synthesize_labelled_pages, sample_labelled_pages
from farpoint.llm.web.extraction import extract_main_text, train_classifier
from tests.frames import make_df, collect_sorted_tuples
from tests.llm.corpus import add_conflicting_columns, generate_text
from tests.llm.held_out_pages import PAGES

TITLE = "Rivers rise"
FIRST = f"{generate_text(45, 1)}."
SECOND = f"{generate_text(30, 2)}."
OTHER = f"{generate_text(25, 3)}."
LINKS = '<a href="/">Home</a> <a href="/news">News</a> <a href="/about">About us</a>'
ARTICLE_HTML = f"<h2>{TITLE}</h2><p>{FIRST}</p><p>{SECOND}</p>"
LAYOUTS = {
    "semantic": f"""<header><h1>Daily</h1><nav>{LINKS}</nav></header>
        <div id=cookie-bar>{OTHER}</div>
        <main><article><h1>{TITLE}</h1><p>{FIRST}<div class="ad slot">{OTHER}</div><p>{SECOND}</p>
        <aside>{OTHER}</aside><footer>Filed under water</footer></article>
        <section class="comments"><article><p>{OTHER * 9}</p></article></section>
        <form><label>Your name</label><button>Send</button></form></main>
        <footer>{OTHER}</footer>""",
    "classes": f"""<body class="has-sidebar"><div id="topMenu">{LINKS}</div><div class="post-body">
        <h1>{TITLE}</h1><p>{FIRST}</p><p hidden>{OTHER}</p><p>{SECOND}</p></div><div id="comments">
        <div class="content"><p>{OTHER}</p></div></div><div class="sidebar"><p>{OTHER}</p></div>""",
    "unnamed": f"""<div class="x1">{LINKS}</div><div class="x2">We use cookies.</div>
        <div class="x3"><h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p></div>
        <div class="x4"><h3>Replies</h3><div><b>Ann</b><p>{OTHER}</p></div></div>
        <div class="x5">&copy; Daily</div>""",
    "mixed": f"""<main><article class="post tag-social"><h1>{TITLE}</h1><p>{FIRST}</p>
        <div><p>{SECOND}</p></div></article><div class="x9"><h2>Replies</h2>
        <div><b>Ann</b><p>{OTHER * 9}</p></div></div></main>""",
    "wrapped": f"""<form><div class="with-sidebar"><nav>{LINKS}</nav><article><header><h1>{TITLE}
        </h1></header><p>{FIRST}<br>{SECOND}</article></div></form>""",
    "table": f"""<table><tr><td>{LINKS}<td><h1>{TITLE}</h1><p>{FIRST}<p>{SECOND}
        <tr><td>&copy; Daily</table>""",
    "has sidebar": f"""<div class="layout has-sidebar"><nav>{LINKS}</nav><article>{ARTICLE_HTML}</article>
        <div class="sidebar"><p>{OTHER}</p></div></div>""",
    "page-wide form": f"<form><nav>{LINKS}</nav><article>{ARTICLE_HTML}</article></form>",
    "tagged": f'<nav>{LINKS}</nav><article class="post tag-social">{ARTICLE_HTML}</article>',
    "anchors": f"""<article><h1>{TITLE}</h1><section id="binary-search"><p>{FIRST}</p></section>
        <section id="side-effects"><p>{SECOND}</p></section></article>""",
    "tooltip": f'<article><h1>{TITLE}</h1><p title="the hidden cost">{FIRST}<p>{SECOND}</article>',
    "teaser": f"<div>{ARTICLE_HTML}</div><article><h3>Also today</h3><p>{generate_text(9, 4)}</p></article>",
    "comment list": f'<article>{ARTICLE_HTML}<ol class="commentlist"><li><p>{OTHER}</ol></article>',
    "thread": f'<article>{ARTICLE_HTML}<div id="disqus_thread"><p>{OTHER}</p></div></article>',
    "hosted blog": f"""<div class="header-outer"><h1 class="title">Daily</h1></div>
        <div class="main-outer"><div class="post hentry"><h3 class="post-title entry-title">{TITLE}
        </h3><div class="post-body entry-content">{FIRST}<br>{SECOND}</div>
        <div class="post-footer">Posted by Ann</div></div><div class="comments" id="comments">
        <dl><dt>Bob said<dd><p>{OTHER}</p></dl></div></div>""",
}


def make_pages_df(spark, rows):
    df = make_df(spark, rows, "page_id long, url string, html string")
    return add_conflicting_columns(df.selectExpr("*", "url AS text", "-1 AS n_chars"))


def blocks(markup):
    return [block.text for block in parse_page(markup).blocks]


@pytest.fixture(scope="module")
def classifier(spark):
    bodies = (
        "".join(f"<p>{generate_text(n * 9, key)}." for n in range(1, 6))
        for key in range(40)
    )
    rows = [
        (key, "", f"<nav>{LINKS}</nav><article>{body}")
        for key, body in enumerate(bodies)
    ]
    return train_classifier(synthesize_labelled_pages(make_pages_df(spark, rows)))


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("<p>a <b>b</b>c<br>d\n\t e</p>f<P>g", ["a bc d e", "f", "g"]),
        (
            "1 < 2 &amp;lt; &#233;&#x1F600;&nbsp;&copy &bogus;",
            ["1 < 2 &lt; é😀 © &bogus;"],
        ),
        ('<script>"</p>x<!--"</SCRIPT >a<!-- <p>b --><style>p{}</style>c', ["ac"]),
        (
            '<!DOCTYPE html><title>t</title><a title="x > y">a</a></div>b<p class="cut',
            ["ab"],
        ),
        (f"&#{'0' * 9_000}65; &#{'9' * 9_000};", ["A �"]),
        (
            "<p>un<x-b>f</x-b>it <ruby>漢<rt>k</ruby>字<x-y><p>z</x-y>",
            ["unfit 漢k字", "z"],
        ),
    ],
    ids=[
        "spaces",
        "references",
        "scripts",
        "broken",
        "long references",
        "unknown tags",
    ],
)
def test_parses_markup_into_text_blocks(markup, expected):
    assert blocks(markup) == expected


@given(
    st.lists(
        st.sampled_from([*"<>/=\"' &#;a!-", "<p", "</div", "<li>", "<script", "<!--"])
    )
)
@settings(deadline=None)
def test_parses_arbitrary_markup(fragments):
    assert all(
        text == " ".join(text.split()) != "" for text in blocks("".join(fragments))
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(classifier, layout):
    assert classifier.main_texts([LAYOUTS[layout]]) == [f"{TITLE} {FIRST} {SECOND}"]


def test_accuracy_on_held_out_layouts(classifier):
    fields = {
        "title": TITLE,
        "first": FIRST,
        "second": SECOND,
        "other": OTHER,
        "links": LINKS,
    }
    extracted = classifier.main_texts(
        [page.format(**fields) for page in PAGES.values()]
    )
    assert extracted.count(f"{TITLE} {FIRST} {SECOND}") >= 0.8 * len(PAGES)


def test_handles_edge_case_and_very_large_pages(spark, classifier):
    duplicate_row = (1, None, "<article>😀 é</article>")
    nested_html = f"{'<div>' * 20_000}<main><p>{FIRST}"
    long_html = f"<article>{f'<p>{SECOND}' * 10_000}"
    rows = [
        duplicate_row,
        duplicate_row,
        (2, "u", None),
        (3, "u", ""),
        (4, "u", nested_html),
        (5, "u", long_html),
    ]
    result_df = extract_main_text(
        make_pages_df(spark, [*rows, (None, "u", f"<nav>{LINKS}")]), classifier
    )
    texts = ["😀 é", "😀 é", "", "", FIRST, " ".join([SECOND] * 10_000), ""]
    keys = [*(row[:2] for row in rows), (None, "u")]
    assert collect_sorted_tuples(result_df) == [
        (*key, text, len(text)) for key, text in zip(keys, texts)
    ]


def test_empty_input(spark):
    empty_df = make_pages_df(spark, [])
    model = train_classifier(synthesize_labelled_pages(empty_df))
    assert extract_main_text(empty_df, model).count() == 0


def test_classifier_learns_main_text_from_annotated_pages(spark):
    rows = [
        (f"<article>drop {n}</article><aside>keep {n}</aside>", f"keep {n}")
        for n in range(9)
    ]
    annotated_df = make_df(
        spark, [*rows, (None, ""), ("x", None)], "html string, text string"
    )
    model = train_classifier(sample_labelled_pages(annotated_df))
    assert model.main_texts(["<article>one</article><aside>two</aside>"]) == ["two"]
