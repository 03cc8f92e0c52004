"""Tests that article extraction recovers the exact article text from synthetic sites."""

import html
import json
import re
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import with_extra_columns
from tests.llm.layouts import (
    CLUTTERED_LAYOUTS,
    MENU,
    FRAGMENTED_LAYOUTS,
    filled,
    make_line,
)
from tillstream.llm import plans
from tillstream.llm.markup import parse_page
from tillstream.llm.site_templates import infer_templates, extract_articles

LAYOUTS = {
    "semantic": """<html><head><title>{title}</title><style>p{{}}</style></head><body>
        <header><h1>The Site</h1><nav>{menu}</nav></header><div class="cookie-notice">{advert}</div>
        <main><article><header><h1>{title}</h1></header><div class="body">{body}
        <div class="ad">{advert}</div></div><footer>Filed under {advert}</footer></article>
        <section id="comments">{comments}<form><p>Say <textarea>it</textarea></form></section>
        </main><aside><p>{advert}</aside><footer>© Us</footer><script>a="<p>no</p>"</script>""",
    "nameless": """<div>{menu}</div><div><h3>Offers</h3><p>{advert}</p></div>
        <div><h2>{title}</h2>{body}<p>Thanks for reading.</p></div><div>{comments}</div>
        <div><h4>Terms</h4><p>{terms}</p></div>""",
    "cryptic": """<div class=k1>{menu}</div><div class=k2><h1>{title}</h1><div class=k3>{body}
        <div class=k4><h5>Our partners</h5><p>{teaser}</p></div><div class=k7>{menu}</div></div>
        <div class=k5>{comments}</div></div><div class=k6>{advert}</div>""",
    "flat": """{menu}<h1>{title}</h1>{body}<p>{terms}</p>""",
    "boxed": """<div class=box>{menu}</div><div class=box><h2>Weather</h2><p>{advert}</div>
        <div class="box c4ad1"><header><h1>{title}</h1></header>{body}</div>
        <div class=box>{comments}</div>""",
    "tabular": """<form><table><tr><td>{menu}<td><h1>{title}</h1>{body}<td><p>{advert}
        <tr><td>{terms}</table></form>""",
}


def make_site_page(layout, page_index):
    """Return (url, html, expected text). On page 0, the ad and each comment are longer than the article."""
    lengths = [120] * (2 + page_index % 3) if page_index else [12, 3]
    blocks = [
        make_line(page_index, 4),
        *(make_line(100 * page_index + i + 50, n) for i, n in enumerate(lengths)),
    ]
    comments = [make_line(-9 * page_index - i, 40) for i in range(4 - page_index % 4)]
    markup = LAYOUTS[layout].format(
        menu=MENU,
        title=blocks[0],
        body="".join(f"<p>{block}</p>" for block in blocks[1:]),
        comments="".join(f"<div><b>Kim</b><p>{comment}</div>" for comment in comments),
        advert=make_line(7_000 + page_index, 30),
        teaser=make_line(8_000 + page_index, 8),
        terms=make_line(1, 700),
    )
    return f"https://{layout}.test/{page_index}", markup, "\n\n".join(blocks)


def pages(spark, rows):
    schema = pa.schema(dict.fromkeys(("url", "html", "expected"), pa.string()))
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(2)


def check_extraction(pages_df, templates_df=None):
    rows = extract_articles(
        pages_df, templates_df or infer_templates(pages_df)
    ).collect()
    assert len(rows) == pages_df.count()
    for row in rows:
        assert (row.text, row.n_chars) == (row.expected, len(row.expected)), row.url
    return rows


def test_extracts_articles_from_all_layouts(spark):
    check_extraction(
        pages(
            spark, [make_site_page(layout, n) for layout in LAYOUTS for n in range(12)]
        )
    )


@pytest.mark.parametrize(
    "layouts", [CLUTTERED_LAYOUTS, FRAGMENTED_LAYOUTS], ids=["cluttered", "scattered"]
)
def test_extracts_exact_text_from_adversarial_layouts(spark, layouts):
    rows = [
        (f"http://{name}", *filled(layouts[name], n))
        for name in layouts
        for n in range(30)
    ]
    check_extraction(pages(spark, rows))


def test_supports_multiple_layouts_per_host(spark, without_broadcast):
    rows = [
        ("http://one.test", *make_site_page(name, n)[1:])
        for name in LAYOUTS
        for n in range(12)
    ]
    check_extraction(pages(spark, rows))


def test_infers_classes_for_rare_layout_on_large_host(spark):
    rows = [
        ("http://one.test", *filled(CLUTTERED_LAYOUTS["rotating-advert"], n))
        for n in range(30)
    ]
    rows += [
        ("http://one.test", *filled(CLUTTERED_LAYOUTS["teasers"], n))
        for n in range(30, 1_600)
    ]
    check_extraction(pages(spark, rows))


def test_extraction_is_exact_when_template_exceeds_row_limit(spark):
    rows = [
        ("http://one.test", *make_site_page(name, n)[1:])
        for name in LAYOUTS
        for n in range(12)
    ]
    rows += [
        ("http://one.test", *filled(CLUTTERED_LAYOUTS["rotating-advert"], n))
        for n in range(30)
    ]
    rows += [make_site_page("flat", n) for n in range(12)] + [
        (None, "<p>alone", "alone")
    ]
    pages_df = with_extra_columns(pages(spark, rows), "_layout", "part")
    templates_df = infer_templates(pages_df, row_tokens=30)
    null_template_flags = {
        (row.host, row.template is None) for row in templates_df.collect()
    }
    assert null_template_flags == {("one.test", True), ("flat.test", False)}
    check_extraction(pages_df, templates_df)


def test_class_hierarchy_matches_page_structure(spark):
    [row] = infer_templates(
        pages(spark, [make_site_page("nameless", n) for n in range(12)])
    ).collect()
    root, *descendants = json.loads(row.template)
    texts = parse_page(make_site_page("nameless", 5)[1]).texts

    def get_node_texts(node):
        return [text.content for text in texts if text.token in node["tokens"]]

    assert get_node_texts(root) == ["Offers", "Terms", make_line(1, 700)]
    # Menu items, paragraphs and comments each have a distinct repetition pattern.
    assert [node["parent"] for node in descendants if node["repeats"]] == [0] * 3
    nested_texts = sorted(
        get_node_texts(node) for node in descendants if node["parent"]
    )
    assert nested_texts == [["Home", "About us", "Shop"], ["Thanks for reading."]]


def test_duplicate_articles_and_shared_lines_are_not_boilerplate(spark):
    def make_page(host, tag, *blocks):
        markup = f"<nav>{MENU}</nav><{tag}>{''.join(f'<p>{block}' for block in blocks)}</{tag}>"
        return f"http://{host}/", markup, "\n\n".join(blocks)

    rows = [
        make_page(f"copies.{tag}", tag, make_line(1, 50), make_line(2, 50))
        for tag in ("article", "div")
    ] * 20
    rows += [
        make_page("edits", "div", make_line(1, 50), make_line(2, 50), f"Edit {n}")
        for n in range(20)
    ]
    rows += [
        make_page("quotes", "article", make_line(n, 50), *["A motto."] * (n % 2))
        for n in range(40)
    ]
    # The only article with a list is duplicated on a third of one site's pages and on all of another's.
    list_html = f"<div><h1>Tips</h1><p>{make_line(1, 90)}<ul><li>First</ul></div>"
    for n in range(30):
        ad_html = f"<div class=k>{make_line(n, 5)}</div>"
        unique_text = make_line(50 + n, 90)
        duplicate_page = list_html + ad_html, f"Tips\n\n{make_line(1, 90)}\n\nFirst"
        unique_page = (
            f"<div><h1>{n}</h1><p>{unique_text}</div>{ad_html}",
            f"{n}\n\n{unique_text}",
        )
        rows += [
            ("http://all/", *duplicate_page),
            ("http://some/", *(unique_page if n % 3 else duplicate_page)),
        ]
    check_extraction(pages(spark, rows))


def test_handles_edge_case_markup_and_rows(spark):
    cases = {
        None: "",
        "": "",
        "plain  text\n": "plain text",
        "<nav>Menu</nav><footer>End</footer>": "",
        "<P title='a>b'>1 < 2 &amp;amp; &#x1F600;&nbsp;&eacute</P></div></p>": "1 < 2 &amp; 😀 é",
        "<p>in<b>line</b><br>and <a href=x>link</a><!-- <p>no --><p>next<script>x": (
            "inline and link\n\nnext"
        ),
        "<p>seen <span hidden>no</span><svg><text>no</text></svg>it<div hidden>no</div>": "seen it",
        "<article><ul><li>one<li>two</ul><table><tr><td>a<td>b</table><pre> x\n y": (
            "one\n\ntwo\n\na\n\nb\n\nx y"
        ),
        "<div><p>a<h2 class=part-header>b</h2><p>c<ol class=commentlist><li>no": "a\n\nb\n\nc",
        "one<br>line<br> <BR/>two": "one line\n\ntwo",
        "<div><h1>Head</h1><p>Lead<div><p>The whole long body of this article": (
            "Head\n\nLead\n\nThe whole long body of this article"
        ),
        "<p>&#" + "9" * 5_000 + ";": "\ufffd",
        "<div>" * 20_000 + "deep": "deep",
        "<p>word" * 20_000: "\n\n".join(["word"] * 20_000),
    }
    rows = [
        (url, *case)
        for url in (None, "nowhere", "http://odd.test")
        for case in cases.items()
    ]
    extracted_rows = check_extraction(
        with_extra_columns(pages(spark, rows), "text", "_host", "template")
    )
    assert {(row["_host"], row.template) for row in extracted_rows} == {
        ("mine", "mine")
    }


def test_handles_empty_input(spark):
    check_extraction(pages(spark, []))


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"' &x!", "--", "p", "div", "script", "svg", "a", "href"]
        )
    )
)
def test_parses_arbitrary_strings(parts):
    assert all(
        text.content == text.content.strip()
        for text in parse_page("".join(parts)).texts
    )


@pytest.mark.parametrize(
    "unread",
    [
        "<span class=ad><SPAN>Advert</SPAN> Buy <span>it</span> now</span>",
        "<a class=sponsored href=/offers/>Buy now</a>",
        '<svg><svg x="1"/><svg></svg><text>Logo</text></svg>',
        "<template><template></template>Row</template>",
        '<script>write("<script>")</script>',
        "<span hidden><span>Never closed</span>",
        '<i class="share"/>',
    ],
)
def test_skipped_element_ends_at_matching_end_tag(unread):
    page = parse_page(
        f"<p>One {unread} two <span>three</span><script></script> <i>four</i>.</p>"
    )
    assert [text.content for text in page.texts] == ["One two three four."]


def test_parses_pathological_markup_in_linear_time():
    start_time = time.process_time()
    for fragment in (
        "<svg>",
        '<a b="',
        "<!--",
        "<",
        "</div>",
        "<i hidden>",
        "<svg><svg></svg>",
    ):
        parse_page(fragment * 30_000)
    assert time.process_time() - start_time < 5


def test_crawl_extraction_matches_article_elements(spark, corpus_dir):
    def extract_article_text(markup):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        return "\n\n".join(
            " ".join(html.unescape(b).split()) for b in blocks if b.strip()
        )

    crawled_pages = pq.read_table(f"{corpus_dir}/pages.parquet").to_pylist()
    actual = {
        row.page_id: row.text
        for row in plans.page_articles(spark, corpus_dir).collect()
    }
    assert actual == {
        page["page_id"]: extract_article_text(page["html"]) for page in crawled_pages
    }
