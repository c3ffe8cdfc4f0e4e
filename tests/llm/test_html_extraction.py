"""Tests for wrapper induction and main text extraction on synthetic sites."""

from __future__ import annotations

import random
from functools import reduce

import pytest

from loadsluice.llm.html_extraction import (
    extract_main_text,
    infer_wrappers,
    extract_page_text,
)
from loadsluice.llm.queries import page_texts
from loadsluice.llm.wrappers import MAX_TERMS, align, from_bytes, page_wrapper, to_bytes
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    write_tables,
    create_df,
    generate_prose,
    add_conflicting_columns,
)

PAGE_SCHEMA = "page_id bigint, url string, html string"
LAYOUTS = {
    "semantic": """<!DOCTYPE html><html><head><title>{ad}</title><script>a="</p>{ad}"</script>
        </head><body><header><h1>The site</h1></header><nav>{menu}</nav>
        {notice}<div class="ad">{ad}</div>
        <main><article>{article}<div class="share-bar">{ad}</div><form>{ad}</form></article>
        <section id="comments">{comments}</section></main><aside><article>{ad}</article></aside>
        <footer>{ad}""",
    "named boxes": """<form><div class="page has-sidebar"><div id="top-menu">{menu}</div>{notice}
        <div class="content">{article}<div class="adSlot">{ad}</div></div>
        <div class="sidebar">{ad}</div><div class="comment-list">{comments}</div></div></form>""",
    "meaningless names": """<div class="c1">{menu}</div>{notice}<div class="c2"><div class="c3">
        {article}<div class="c4">Sign up to read more of this.</div>
        <div class="c5">{menu}</div></div><div class="c6">{ad}</div>
        <div class="c7">{comments}</div></div><div class="c8">Ours.</div>""",
    "no names": """<div>{menu}</div>{notice}<div>{article}</div><div>{comments}</div>
        <div>All rights reserved by the people who run this site.</div>""",
    "flat": """<div class="c1">{menu}</div>{article}<div class="c2">{comments}</div>""",
    "table": """<table><tr><td colspan=2>Welcome to the site<tr><td>{menu}<td>{article}
        <tr><td><p>All rights reserved.</table>""",
    "glued names": """<div id="topnav">{ad}</div><article class="post comments-open">{article}
        <div class="ad2">{ad}</div><ol class="commentlist"><li>{ad}</ol></article>""",
    "boxes in the article": """<article>{article}<div><h3>You may like these</h3>{menu}</div>
        <div class="c1"><h3>Readers say</h3>{comments}</div></article>""",
    "one teaser": """<div class="c1">{article}</div>
        <div class="c2"><article><h3><a href=/>{ad}</a></h3><p>{ad}</article></div>""",
}
# Layouts that split the title, lead and remaining paragraphs across multiple containers.
FRAGMENTED_LAYOUTS = [
    "<header><h1>The site</h1></header><main><header>{title}</header>{lead}{rest}</main>",
    "<div class=c1><div class=page-header>{title}</div>{lead}{rest}</div>",
    "<header><p>The site</p>{title}</header><main>{lead}{rest}</main>",
    "<main>{title}<article>{lead}{rest}</article></main>",
    "{title}{lead}<main>{rest}</main>",
    "<div class=c1>{title}<div class=c2>{lead}</div><div class=c3>{rest}</div></div>",
    "<div class=c1>{title}{lead}</div><div class=ad>Buy</div><div class=c2>{rest}</div>",
    "{title}<div class=c1>{lead}</div><div class=ad>Buy</div><div class=c1>{rest}</div>",
]


def site(layout: str, n_pages: int) -> list[tuple[str, str]]:
    """Generate (HTML, expected main text) pairs for a site with the given layout."""
    pages = []
    for page_id in range(n_pages):
        rng = random.Random(page_id)
        tags = [
            "h1",
            "p",
            *rng.choices(["p", "p", "h2", "blockquote", "ul"], k=rng.randrange(9)),
        ]
        blocks = [
            generate_prose((page_id, i), 5 if tag[0] == "h" else 40)
            for i, tag in enumerate(tags)
        ]
        comments = (
            f"<div>{generate_prose(i, 1)}</div><div>{generate_prose((i, page_id), 30)}</div>"
            for i in range(page_id % 5)
        )
        html = LAYOUTS[layout].format(
            article="".join(
                f"<{t}>{'<li>' * (t == 'ul')}{b}</{t}>" for t, b in zip(tags, blocks)
            ),
            menu=f"<ul>{f'<li><a href=/>{generate_prose(page_id, 1)}</a>' * rng.randint(3, 6)}</ul>",
            notice="<div>We use cookies.</div>" * (page_id % 2),
            ad=generate_prose(-page_id, 12),
            comments="".join(f"<div>{comment}</div>" for comment in comments),
        )
        pages.append((html, " ".join(blocks)))
    return pages


def induce_wrapper(pages):
    return reduce(align, map(page_wrapper, pages))


def create_single_host_df(spark, pages):
    return create_df(
        spark,
        [(page_id, "a://b/", html) for page_id, html in enumerate(pages)],
        PAGE_SCHEMA,
    )


def test_mismatches_become_slots_optional_parts_and_repeated_groups():
    pages = [
        "<h1>Shop</h1><p>Ann</p><dl><dt>a<dd>1<dt>b<dd>2</dl><ul><li>x</ul>",
        "<h1>Shop</h1><h2>Sale</h2><p>Bo</p><dl><dt>c<dd>3</dl><ul><li>y<li>z</ul>",
    ]
    assert str(from_bytes(to_bytes(induce_wrapper(pages)))) == (
        "<body><h1>#text</h1>(<h2>#text</h2>)?<p>#slot</p>"
        "<dl>(<dt>#slot</dt><dd>#slot</dd>)+</dl><ul>(<li>#slot</li>)+</ul></body>"
    )


def test_extracts_article_from_every_layout(spark, tmp_path):
    cases = [
        (page_id, f"https://{layout.replace(' ', '-')}.test/{page_id}", html, text)
        for layout in LAYOUTS
        for page_id, (html, text) in enumerate(site(layout, 30))
    ]
    duplicate_page = site("no names", 1)[0]
    cases += [(1, "http://copies.test/", duplicate_page[0], duplicate_page[1])] * 5
    cases += [(None, None, "<p>alone", "alone"), (2, "https://table.test/", None, "")]
    cases += [(3, "", "", "")]
    random.Random(0).shuffle(cases)
    data_dir = write_tables(
        tmp_path, pages=create_df(spark, [case[:3] for case in cases], PAGE_SCHEMA)
    )
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    assert_rows_equal(page_texts(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a&amp;lt;b &eacute;&#x41;&nbsp;\n c<br>d<b>e</b>f<!-- <p>no -->g",
            "a&lt;b éA c defg",
        ),
        ("<P TITLE='a > b'>1 < 2</P><p hidden>no<p style='display: none'>no", "1 < 2"),
        ("<nav>no</nav><article></article><footer>no</footer>", ""),
        (
            "<article><header><h1>a</h1></header>b<article>reply</article>c</article>no",
            "a b c",
        ),
        ("<article><p>a <span class=ad><span>no</span>no</span> b</article>", "a b"),
        (
            "<form><nav>no</nav><div><h2>a</h2></div><div><p>the text</div></form>",
            "a the text",
        ),
        ("<p>a<script>never closed<p>no", "a"),
        ("<p>a&#" + "9" * 5000 + ";</div></p>b<a href=", "a\ufffd b"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<article>" + "<p>word " * 50_000, " ".join(["word"] * 50_000)),
    ],
    ids=range(10),
)
def test_handles_markup_edge_cases(html, text):
    assert (
        extract_page_text(html)
        == extract_page_text(html, induce_wrapper([html, "<article><p>x</article>"]))
        == text
    )


@pytest.mark.parametrize(
    "layout", FRAGMENTED_LAYOUTS, ids=range(len(FRAGMENTED_LAYOUTS))
)
def test_extracts_article_split_across_containers(layout):
    pages = {}
    for page_id in range(12):
        title, lead, *rest = (
            generate_prose((page_id, i), 40 if i else 5) for i in range(4 + page_id % 3)
        )
        paragraphs = "".join(f"<p>{text}</p>" for text in rest)
        html = layout.format(
            title=f"<h1>{title}</h1>", lead=f"<p>{lead}</p>", rest=paragraphs
        )
        pages[f"{html}<div class=c9>{generate_prose(-page_id, 9)}</div>"] = " ".join(
            [title, lead, *rest]
        )
    wrapper = induce_wrapper(pages)
    assert [extract_page_text(html, wrapper) for html in pages] == list(pages.values())


@pytest.mark.parametrize("banner", ["<header>{}</header>", "<div>{}</div>", "{}"])
def test_site_name_is_not_treated_as_headline_on_single_page(banner):
    html = (
        banner.format("<h1>The site</h1>") + "<article><h2>Title</h2><p>Text.</article>"
    )
    assert (
        extract_page_text(html)
        == extract_page_text(html, induce_wrapper([html]))
        == "Title Text."
    )


def test_preserves_lines_shared_by_all_articles():
    pages = [
        f"<article><h1>News</h1><p>{generate_prose(i)}<p>Our motto.</article>"
        for i in range(9)
    ]
    assert (
        extract_page_text(pages[0], induce_wrapper(pages))
        == f"News {generate_prose(0)} Our motto."
    )


def test_wrappers_for_irregular_markup_are_bounded_and_preserve_text(spark):
    rng, pages = random.Random(0), {}
    for page_id in range(300):
        tags = rng.choices(
            ["<div>", "</div>", "<p>", "<ul>", "<li>", "</ul>", "<section>"], k=40
        )
        words = [f"w{page_id}-{i}" for i in range(40)]
        pages[f"<article>{''.join(map(str.__add__, tags, words))}</article>"] = (
            " ".join(words)
        )
    wrapper = from_bytes(to_bytes(induce_wrapper(pages)))
    assert str(wrapper) == str(induce_wrapper(pages))
    assert all(extract_page_text(html, wrapper) == text for html, text in pages.items())
    pages_df = create_single_host_df(spark, pages)
    wrappers_df = infer_wrappers(pages_df)
    assert all(
        len(list(from_bytes(row.wrapper).walk())) <= MAX_TERMS
        for row in wrappers_df.collect()
    )
    extracted_df = extract_main_text(pages_df, wrappers=wrappers_df).select(
        "html", "text"
    )
    assert dict(extracted_df.collect()) == pages


def build_themed_pages(n_themes: int) -> dict[str, str]:
    """Map HTML to main text for three pages per theme: two with a themed outer div, one with a shared one."""
    pages = {}
    for page_id in range(3 * n_themes):
        title = generate_prose((page_id, 0), 5)
        text = generate_prose((page_id, 1), 40)
        theme = f"t{page_id // 3}"
        html = f"""<div class={theme if page_id % 3 else "plain"}><header><h1>{title}</h1></header>
            <main><div>We use cookies.</div><p class={theme}>{text}</p></main></div>"""
        pages[html] = f"{title} {text}"
    return pages


def test_keeps_headlines_and_drops_notices_for_host_with_many_layouts(spark):
    pages = build_themed_pages(300)
    pages_df = create_single_host_df(
        spark, random.Random(0).sample(list(pages), len(pages))
    )
    assert dict(extract_main_text(pages_df).select("html", "text").collect()) == pages


@pytest.mark.parametrize("max_terms", [1, 100, 10**9])
def test_host_splitting_does_not_affect_extracted_text(spark, max_terms):
    sites = [*(site(layout, 30) for layout in LAYOUTS), build_themed_pages(20).items()]
    cases = [(f"a://h{i}/", *page) for i, pages in enumerate(sites) for page in pages]
    schema = "url string, html string, expected string"
    wrappers_df = infer_wrappers(create_df(spark, cases, schema), max_terms=max_terms)
    assert sum(row.n_pages for row in wrappers_df.collect()) == len(cases)
    html, text = sites[2][0]
    cases += [("a://h2/", f"<nav class=new>x</nav>{html}", text), ("a://h2/", None, "")]
    cases += [(None, "<p>alone", "alone")]
    extracted_df = extract_main_text(
        create_df(spark, cases, schema), wrappers=wrappers_df
    )
    assert_rows_equal(extracted_df.select("url", "html", "text"), cases)


def test_handles_precomputed_wrappers_empty_input_and_conflicting_columns(spark):
    (unseen_html, text), *training_pages = site("meaningless names", 6)
    wrappers_df = infer_wrappers(
        create_df(
            spark, [(0, "a://b/", html) for html, _ in training_pages], PAGE_SCHEMA
        )
    )
    assert_rows_equal(wrappers_df.select("host", "n_pages"), [("b", 5)])
    pages_df = add_conflicting_columns(
        create_df(spark, [(1, "a://B/new", unseen_html)], PAGE_SCHEMA),
        "text",
        "host",
        "wrapper",
    )
    row = extract_main_text(pages_df, wrappers=wrappers_df).first()
    assert (row.text, row.host, row.wrapper) == (text, "mine", "mine")
    assert extract_main_text(pages_df.limit(0)).count() == 0
