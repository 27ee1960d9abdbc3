"""HTML extraction tests. All pages, including comments and malformed markup, are synthetic."""

import re
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm.html_blocks import Page
from farelake.llm.html_extraction import extract_main_text, infer_wrappers
from farelake.llm.wrappers import from_page, generalize
from tests.llm.support import generate_text, with_clashing_columns
from tests.support import collect_sorted_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"

SITE_TEMPLATES = {
    "semantic": """<!DOCTYPE html><title>{other}</title><script>"</p><p>no"</script>
        <header><h1>The Site</h1></header><nav>{links}</nav><div class="ad">{other}</div>
        <article><header><h1>{title}</h1></header>{body}<aside>{other}</aside>
        <div class="shareBar">{other}</div><section id="comments">{comments}</section></article>
        <form><label>{other}</label></form><footer>{other}</footer>""",
    "named": """<div class="page has-sidebar"><div id="topMenu">{links}</div>
        <div class="cookie-notice">{other}</div><div class="post post-{number:04}"><h1>{title}</h1>
        <div class="text">{body}<div class="ad-slot">{other}</div></div></div>
        <div class="comment-list">{comments}</div><div class="sidebar"><p>{other}</div></div>""",
    "unnamed": """<div class="a">{links}</div><div class="b">We store a crumb on your device.</div>
        <div class="c"><div class="d"><h1>{title}</h1>{body}<div class="k">Sign up today!</div>
        </div><div class="e"><h3>Readers say</h3>{comments}</div></div>
        <div class="f"><p>{other}</p>{links}</div><div class="g">All rights kept {number}</div>""",
    "table": """<form><table><tr><td class="l">{links}<td class="m"><h2>{title}</h2>{body}
        <tr class="z"><td>Made by hand since 1999</table></form>""",
    "bare": """<div><div><h1>The Site</h1></div><div>{links}</div><div><p>{other}</p></div>
        <div><h1>{title}</h1>{body}</div><div><h3>Readers say</h3>{comments}</div>
        <div><p>Ours since {number}</p></div></div>""",
    "flat": """<div>{links}</div><div>{other}</div><h1>{title}</h1>{body}
        <div><h3>Readers say</h3>{comments}</div><div>Ours since {number}</div>""",
    "teasers": """<div id="x1"><h1>{title}</h1><div id="x2">{body}</div></div>
        <section><article><p>{other}</p></article><article><p>{other}</p></article></section>""",
}


def make_page(site, page_number):
    paragraphs = [
        generate_text((site, page_number, n), 25) for n in range(1 + page_number % 4)
    ]
    comment_template = '<div class="r"><div class="w">reader{}</div><p>{}</p></div>'
    comments = [
        comment_template.format(n, generate_text((page_number, n), 30, "cc"))
        for n in range(page_number % 6)
    ]
    links = [
        f'<li><a href="/{n}">{generate_text((page_number, n), 2)}</a>' for n in range(5)
    ]
    markup = SITE_TEMPLATES[site].format(
        number=page_number,
        title=generate_text(page_number, 4),
        body="".join(
            f"<p>{text}" + "</p>" * (n % 2) for n, text in enumerate(paragraphs)
        ),
        other=generate_text((page_number, "other"), 12, "bb"),
        links=f"<ul>{''.join(links)}</ul>",
        comments="".join(comments),
    )
    return markup, " ".join([generate_text(page_number, 4), *paragraphs])


def induce_wrapper(*pages):
    return reduce(generalize, (from_page(Page(markup)) for markup in pages))


def stream(element):
    if isinstance(element, int):
        return "#text"
    return (
        f"<{element.label}>{''.join(map(stream, element.children))}</{element.label}>"
    )


def test_extracts_articles_from_all_site_templates(frame):
    rows, expected = [], []
    for site in SITE_TEMPLATES:
        for page_number in range(12):
            markup, text = make_page(site, page_number)
            rows.append((len(rows), f"https://{site}.example/{page_number}", markup))
            expected.append((*rows[-1][:2], text, len(text)))
    assert (
        collect_sorted_rows(
            extract_main_text(with_clashing_columns(frame(PAGE_SCHEMA, *rows)))
        )
        == expected
    )


def test_single_page_hosts_drop_all_boilerplate_except_template_text(frame):
    pages = [
        make_page(site, page_number)
        for site in SITE_TEMPLATES
        for page_number in range(12)
    ]
    rows = [(n, f"https://{n}.example/", markup) for n, (markup, _) in enumerate(pages)]
    actual = collect_sorted_rows(
        extract_main_text(frame(PAGE_SCHEMA, *rows)), "page_id", "text"
    )
    assert [text.removesuffix(" Sign up today!") for _, text in actual] == [
        t for _, t in pages
    ]


def test_preserves_article_lists_tables_and_sections(frame):
    markup = """<nav>no</nav><article><h1>a</h1><p>b <a href=x>c</a></p><p><a href=x>d</a></p>
        <section><h2>e</h2><ul><li>f<li>g</ul></section><section><h2>h</h2><p>i<p>j</section>
        <table><tr><td>k<td>l<tr><td>m<td>n</table><ul><li><a href=x>no</a></ul></article>"""
    assert extract_main_text(
        frame(PAGE_SCHEMA, (1, None, markup))
    ).first().text == " ".join("abcdefghijklmn")


def test_extracts_article_spanning_unnamed_containers(frame):
    markup = """<div>no</div><div><h1>a</h1><div>b</div><div>c</div><h2>d</h2><div><p>e</div>
        <div class="ad">no</div><div><p>f<p>g</div></div><div>no</div>"""
    assert (
        extract_main_text(frame(PAGE_SCHEMA, (1, None, markup))).first().text
        == "a b c d e f g"
    )


def test_handles_edge_case_pages(frame):
    long_text = generate_text(1, 100_000)
    cases = {
        None: "",
        "": "",
        "<nav>only a menu</nav>": "",
        "1 < 2 &amp;&nbsp;&#x1D518;\n\t&lt;p&gt;": "1 < 2 & 𝔘 <p>",
        '<P title="a>b">un<B>brok</B>en<br>a<!-- <p>no --><p>b<style>p{}': "unbroken a b",
        f"{'<div>' * 3000}deep": "deep",
        f"<p>{long_text.replace(' na ', ' na<p>')}": long_text,
    }
    rows = [(n, f"http://host{n}/", markup) for n, markup in enumerate(cases)]
    extracted_df = extract_main_text(
        frame(PAGE_SCHEMA, *rows, *[(None, None, "<p>same")] * 3)
    )
    assert collect_sorted_rows(extracted_df, "page_id", "text") == [
        (None, "same")
    ] * 3 + [*enumerate(cases.values())]
    assert extract_main_text(frame(PAGE_SCHEMA)).isEmpty()


def test_infers_multiple_wrappers_when_host_exceeds_shape_limit(frame):
    pages_df = frame(
        PAGE_SCHEMA, *[(n, "http://a/", make_page("semantic", n)[0]) for n in range(12)]
    )
    assert (
        infer_wrappers(pages_df).count()
        == 1
        < infer_wrappers(pages_df, shapes_per_wrapper=2).count()
    )
    assert collect_sorted_rows(
        extract_main_text(pages_df, shapes_per_wrapper=2), "page_id", "text"
    ) == [(n, make_page("semantic", n)[1]) for n in range(12)]


def test_detects_template_text_across_wrappers_of_same_host(frame):
    markup = """<article><h1>title {0}</h1><p>{1}</p><div class="k">Sign up today!</div></article>
        <footer class="f{0}">no</footer>"""
    rows = [
        (n, f"http://host{n // 7}/", markup.format(n, generate_text(n, 20)))
        for n in range(10)
    ]
    extracted_df = extract_main_text(
        frame(PAGE_SCHEMA, *rows, (10, None, "<p>alone")), shapes_per_wrapper=1
    )
    expected = [(n, f"title {n} {generate_text(n, 20)}") for n in range(10)]
    assert collect_sorted_rows(extracted_df, "page_id", "text") == [
        *expected,
        (10, "alone"),
    ]


def test_excludes_long_repeated_records_and_deeply_nested_boilerplate(frame):
    article = "<h1>a</h1><p>b</p>"
    nested_divs = "<div>" * 150
    records = [
        "".join(f'<div class="c{n}">no</div>' for n in range(size)) for size in (5, 40)
    ]
    cases = [
        *(f"<article>{article}{record * 2}</article>" for record in records),
        f"{nested_divs}<nav><p>no</nav><article>{article}</article><footer><p>no</footer>",
        f"{nested_divs}<nav>{nested_divs}<p>no</nav><article>{nested_divs}{article}</article><footer>{nested_divs}<p>no",
        f"{nested_divs}<article>{article}" + '<div class="comment"><p>no</p>' * 2000,
    ]
    rows = [(n, f"http://host{n}/", markup) for n, markup in enumerate(cases)]
    assert collect_sorted_rows(
        extract_main_text(frame(PAGE_SCHEMA, *rows)), "text"
    ) == [("a b",)] * len(cases)


def test_aligns_frequent_tags_in_long_sequences():
    pages = [
        "".join(f'<div class="{prefix}{n}">x</div><p>x' for n in range(120))
        for prefix in "ab"
    ]
    paragraphs = [part for part in induce_wrapper(*pages).parts if part.label == "p"]
    assert len(paragraphs) == 120 and not any(part.optional for part in paragraphs)


@pytest.mark.parametrize(
    ("pages", "expected"),
    [
        (["<h1>a</h1><p>b", "<p>c<p>d"], "(<h1>#text</h1>)?(<p>#text</p>)+"),
        (["<dt>a<dd>b", "<dt>a<dd>b<dt>c<dd>d"], "(<dt>#text</dt><dd>#text</dd>)+"),
        (["<h1>a</h1>", "<h1>a</h1><li>b<li>c"], "<h1>#text</h1>(<li>#text</li>)*"),
    ],
)
def test_mismatches_become_optional_or_repeated(pages, expected):
    assert str(induce_wrapper(*pages)) == f"<page>{expected}</page>"


TAG_SOUP = st.lists(
    st.sampled_from(["<div>", "</div>", "<p>x", "<h2>x</h2>", "<li>x"]), max_size=9
)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        TAG_SOUP.map(lambda tags: "".join(["<h1>x</h1>", *tags])),
        min_size=1,
        max_size=4,
    )
)
def test_wrapper_matches_all_source_pages_and_covers_all_blocks(pages):
    wrapper = induce_wrapper(*pages)
    parsed = list(map(Page, pages))
    assert all(re.fullmatch(str(wrapper), stream(page.root)) for page in parsed)
    assert sum(len(slot.members) for slot in wrapper.slots()) == sum(
        len(p.blocks) for p in parsed
    )
