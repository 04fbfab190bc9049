"""Tests that main-text extraction recovers known articles in full from synthetic HTML pages."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gavel.llm.html_text import find_dense_spans, extract_main_text, main_text
from gavel.llm.queries import page_texts
from gavel.sources.tables import create_small_df
from tests.llm.corpus import generate_prose, sort_rows, with_conflicting_columns
from tests.rows import read_rows

BLOCKS = ["A title", generate_prose(1, 60), "Short.", generate_prose(2, 40), "End."]
MENU = " | ".join(f"<a href='/{n}'>Section {n}</a>" for n in range(9))
NOISE = {"n": generate_prose(3, 14), "links": MENU}

LAYOUTS = {
    "semantic": """<title>{n}</title><style>p {{}}</style><script>x = "</p><p>{n}"</script>
        <header><h1>Site</h1></header><nav>{links}</nav><main><article><header><h1>{0}</h1></header>
        <p>{1}<aside>{n}</aside><p>{2}<div class="ad-slot">{n}</div><p>{3}</p><p>{4}</p>
        <footer>{n}</footer></article><section id="comments"><article><p>{n} {n} {n} {n} {n} {n} {n}
        {n} {n} {n} {n} {n}</p></article></section></main><footer>{n}</footer>""",
    "named": """<body class="has-sidebar"><div class="cookieNotice">{n}</div><div class="post">
        <h1>{0}</h1><div class="text"><p>{1}</p><ul><li>{2}<li>{3}</ul><!-- <p>{n}</p> -->
        <p hidden>{n}</p><p>{4}</div></div><div id="sidebar"><p>{n}</p></div><form>{n}</form>""",
    "unnamed": """<div>{links}</div><div><p>{n}</p></div><div><h1>{0}</h1><p>{1}</p><p>{2}</p>
        <div>{links}</div><p>{3}</p><p>{4}</p></div><div><p>{n} {n}</p></div><div>{n}</div>""",
    "in unlike parts": """<div><div>{links}</div><div>{n}</div><div><h1>{0}</h1><p>{1}</p>
        <div class="x1"><p>{2}</p></div><div class="x2"><p>{3}</p><p>{4}</p></div></div>
        <div><div><p>{n} {n}</p></div><div><p>{n} {n}</p></div></div></div>""",
    "framed, without a headline": """<div class="content-sidebar-wrap"><div><div><h2>{0}</h2><p>{1}
        </div><div><p>{2}<p>{3}<p>{4}</div></div><div class="sidebar">{n}</div></div>""",
    "under the site's name": """<div><h1>Site</h1></div><div>{n} {n} {n}</div><div>{links}</div>
        <div><h2>{0}</h2><p>{1}<p>{2}<p>{3}<p>{4}</div>""",
    "above long comments": """<div><h1>{0}</h1><p>{1}<p>{2}<p>{3}<p>{4}</div>
        <div><p>{n} {n} {n} {n} {n} {n}<p>{n} {n} {n} {n} {n} {n}</div>""",
    "table": """<table><tr><td>{links}<td>{0}<br>{1}<br><br>{2}<br>{3}<hr>{4}<td>{n}</table>""",
    "paragraphs as regions": """<div>{n}</div><div><div>{0}</div><div>{1}</div><div>{2}</div>
        <div>{3}</div><div>{4}</div></div><div>{n}</div>""",
    "wrapped in a form": """<form><div>{links}</div><div><h1>{0}</h1><p>{1}<p>{2}<p>{3}<p>{4}</div>
        <button>{n}</button></form>""",
    "never closed": """<head><body><nav>{links}<article><h1>{0}</h1><p><b>{1}<br><p>{2}</b><p>{3}
        </i></div><p>{4}""",
    "a post's own header": """<div class="site-header"><h2>Site</h2></div><div class="post">
        <div class="post-header"><h1>{0}</h1></div><div><p>{1}<p>{2}<p>{3}<p>{4}</div></div>""",
    "a header in main": """<main><header><h1>{0}</h1></header><p>{1}<p>{2}<p>{3}<p>{4}</main>""",
    "open for comments": """<article class="post comments-open"><header><h2>{0}</h2></header>
        <p>{1}<p>{2}<p>{3}<p>{4}</article>""",
    "names that only look like furniture": """<article><h1>{0}</h1><p>{1}<h2 id="related-work">{2}
        </h2><pre><span class="comment">{3}</span></pre><h2 class="part-header">{4}</h2>""",
    "comments as inner articles": """<article><h1>{0}</h1><p>{1}<p>{2}<p>{3}<p>{4}</p>
        <article><p>{n} {n} {n}</article><article><p>{n} {n} {n}</article></article>""",
    "told in inner articles": """<article><h1>{0}</h1><article><p>{1}<p>{2}</article>
        <article><p>{3}<p>{4}</article></article>""",
    "captioned boxes": """<article><h1>{0}</h1><p>{1}<div><span>- Advertisement -</span><p>{n}</div>
        <p>{2}<div aria-label="Sponsored">{n}</div><p>{3}<ins class="adsbygoogle">{n}</ins><p>{4}
        <h3>Read more</h3><ul><li>{links}</ul><section><h3>Comments (2)</h3><p>{n}<p>{n}""",
    "under an empty advert slot": """<div><div>Advertisement</div><h2>{0}</h2><p>{1}<p>{2}<p>{3}
        <p>{4}</div>""",
    "ending in a data table": """<div><h1>{0}</h1><p>{1}</p><table><tr><td>{2}<td>{3}<tr><td>{4}
        </table></div><div>{n}</div>""",
    "a title above bare divs": """<div>{links}</div><div><h2>{0}</h2><div>{1}</div><div>{2}</div>
        <div>{3}</div><ul><li>{4}</ul></div>""",
    "a bare div after paragraphs": """<div><h1>{0}</h1><p>{1}<p>{2}<p>{3}<p>{4}<div>{n}</div>""",
    "above an unnamed thread": """<div><h2>{0}</h2><p>{1}<p>{2}<p>{3}<p>{4}</div><div><ol>
        <li><b>Reader one</b><p>{n} {n} {n} {n} {n} {n}<li><b>Reader two</b><p>{n} {n} {n} {n}""",
    "among unnamed sections": """<section><h1>{0}</h1><p>{1}<p>{2}</section><section><p>{3}<p>{4}
        </section><section><h3>Opinions</h3><div>Reader one<p>{n}</div><div>Reader two<p>{n}</div>
        </section><section><h3>Elsewhere</h3><p>{links}<p>{links}<p>{links}<p>{n}</section>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout].format(*BLOCKS, **NOISE)) == " ".join(BLOCKS)


@pytest.mark.parametrize(
    "page",
    [
        "<div><h1>{title}</h1><p>{lead}</p><div>{steps}</div></div>",
        "<article><h1>{title}</h1><div>{lead}</div><div>{steps}</div></article>",
    ],
)
def test_labelled_steps_are_not_classified_as_comments(page):
    title = BLOCKS[0]
    lead = BLOCKS[1]
    step = BLOCKS[3]
    steps = "".join(f"<div><b>Step {n}</b><p>{step}</p></div>" for n in (1, 2))
    actual = main_text(page.format(title=title, lead=lead, steps=steps))
    assert actual == f"{title} {lead} Step 1 {step} Step 2 {step}"


def test_dense_spans_require_density_spike_and_end_at_drop():
    lengths = [9, 0, 0, 0, 5, 40, 0, 0, 90, 3, 0, 0, 0, 30, 30, 30]
    assert list(find_dense_spans(lengths, window=3, surge=80)) == [
        range(4, 10),
        range(13, 16),
    ]
    assert list(find_dense_spans([2, 0, 0, 0, 7], window=3, surge=80)) == [range(4, 5)]
    assert list(find_dense_spans([], window=3, surge=80)) == []


def test_normalizes_entities_whitespace_and_inline_markup():
    page = "<p> caf&eacute;&#33;\n\t&lt;b&gt;&nbsp; un<i>broken</i> <a href=x>link</a> &amp;amp;"
    assert main_text(page) == "café! <b> unbroken link &amp;"


HTML_FRAGMENTS = [*re.findall("<[^>]*>|.", "".join(LAYOUTS.values())), "<![", "&#"]


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_normalizes_whitespace_in_malformed_html(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_pages_and_empty_input(spark):
    long_text = generate_prose(0, 200_000)
    expected = {
        None: "",
        "": "",
        "<nav>Home</nav><footer>Imprint</footer>": "",
        "plain text": "plain text",
        f"{'<div><b>' * 5000}{long_text}": long_text,
        f"&#{'9' * 5000};": "\N{REPLACEMENT CHARACTER}",
    }
    rows = [(None, None, page) for page in expected] * 2
    pages_df = with_conflicting_columns(
        create_small_df(spark, rows, "page_id long, url string, html string")
    )
    actual_df = extract_main_text(pages_df.withColumn("text", pages_df.html))
    assert sort_rows(actual_df) == sort_rows(
        [(None, None, text) for text in expected.values()] * 2
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_report_matches_text_of_article_elements(spark, small_dir):
    expected = []
    for page in read_rows(small_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sort_rows(page_texts(spark, small_dir)) == sort_rows(expected)
