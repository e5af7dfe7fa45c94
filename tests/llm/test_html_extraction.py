"""Tests for main-text extraction, using synthetic sites with known article text."""

import random

import pytest

from dockside.llm import queries
from dockside.llm.html_extraction import extract_main_text
from dockside.llm.html_templates import infer_templates
from tests.llm.corpus import prose
from tests.rows import make_df, values

MENU = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5))
LAYOUTS = {
    "semantic": """<header><h1><a href="/">Site</a></h1></header><nav><ul>{menu}</ul></nav><main>
        <article><header><h1>{title}</h1></header>{body}<footer>{other}</footer></article>
        <section id="comments"><article><p>{comment}</article></section></main>
        <aside>{other}</aside>""",
    "named": """<div class="page has-sidebar"><div class="cookieNotice">{other}</div>
        <div class="post"><h1>{title}</h1>{body}<div class="share-box">{other}</div></div>
        <div class="sidebar"><p>{other}</div><form><label>{other}</label></form></div>""",
    "opaque": """<div class="a1"><h1>The Site</h1><ul>{menu}</ul></div><div class="b2">
        <div class="c3"><h1>{title}</h1><p>Please subscribe.</p>{body}
        <div class="d4">{other}</div></div>
        <div class="e5"><div class="f6"><p>{comment}</p></div></div></div>
        <div class="g7">{other}</div>""",
    "title apart": """<div><ul>{menu}</ul></div><div class="x"><h1>{title}</h1>
        <div class="y">{other}</div><div class="z">{body}</div>
        <div class="w"><p>{comment}</p></div></div>""",
    "bare": """<div>{other}</div><div><h2>{title}</h2>{body}</div><div><p>{other}</div>
        <div>{legal}</div>""",
    "table": """<table><tr><td colspan=2>{legal}<tr><td><ul>{menu}</ul>{other}
        <td><b>{title}</b><br>{lines}</table>""",
}


def generate_site_pages(layout_name, num_pages):
    for page_number in range(num_pages):
        rng = random.Random(page_number)
        paragraphs = [
            prose(rng.random(), rng.randint(15, 60)) for _ in range(rng.randint(2, 6))
        ]
        paragraphs += ["A passage that many articles quote."] * (page_number % 2)
        title = prose(-page_number, 4)
        html = LAYOUTS[layout_name].format(
            title=title,
            body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
            lines="<br><br>".join(paragraphs),
            menu=MENU,
            other=prose(rng.random(), 8),
            comment=prose(rng.random(), rng.randint(5, 70)),
            legal=prose(7, 300),
        )
        yield f"https://{layout_name.replace(' ', '-')}.example/{page_number}", html, "\n".join(
            [title, *paragraphs]
        )


def make_pages_df(spark, rows):
    rows_with_ids = [
        (page_id, url, html) for page_id, (url, html, *_) in enumerate(rows)
    ]
    pages_df = make_df(spark, "page_id long, url string, html string", rows_with_ids)
    return pages_df.selectExpr("*", "0 AS host", "0 AS text", "0 AS template")


def check(spark, rows, **options):
    actual = values(
        extract_main_text(make_pages_df(spark, rows), **options),
        "page_id",
        "url",
        "text",
    )
    for (_, url, text), (_, _, expected) in zip(actual, rows, strict=True):
        assert text == expected, url


@pytest.mark.parametrize(
    "options", [{}, {"max_broadcast_tokens": 0}], ids=["broadcast", "shuffled"]
)
def test_extracts_articles_from_every_layout(spark, options):
    page_counts = dict.fromkeys(LAYOUTS, 12) | {"opaque": 500}
    check(
        spark,
        [
            page
            for name, count in page_counts.items()
            for page in generate_site_pages(name, count)
        ],
        **options,
    )


def test_extracts_articles_from_single_and_duplicated_pages_using_markup(spark):
    check(
        spark,
        [
            *generate_site_pages("semantic", 1),
            *generate_site_pages("named", 1),
            *list(generate_site_pages("title apart", 1)) * 9,
        ],
    )


def test_keeps_lead_paragraph_in_separate_container_regardless_of_page_count(spark):
    layouts = [
        "<article><h1>{}</h1><div class='lead'>{}</div><div class='body'>{}</div></article>",
        "<article><h1>{}</h1><section class='k1'>{}</section><p>{}</p></article>",
        "<main><h1>{}</h1><div class='postLead'>{}</div><div class='body'>{}</div></main>",
        "<div><h1>{}</h1><div class='lead'>{}</div><p>{}</p></div>",
        "<div><h1>{}</h1><div class='k1'><div><p>{}</p></div></div><p>{}</p></div>",
    ]
    articles = [
        (prose(n, 4), prose(100 + n, 20), prose(200 + n, 90)) for n in range(12)
    ]
    rows = [
        (
            f"https://h{host}-{num_pages}.example/{n}",
            layout.format(*parts),
            "\n".join(parts),
        )
        for host, layout in enumerate(layouts)
        for num_pages in (3, 12)
        for n, parts in enumerate(articles[:num_pages])
    ]
    check(spark, rows)


def test_template_nests_classes_and_excludes_unordered_classes(spark):
    def make_page(page_number):
        optional_html = "<dl><dt>Note</dt></dl>" * (page_number % 2)
        unordered_tags = ["<ol></ol>", "<ul></ul>"][:: 1 if page_number % 2 else -1] * (
            page_number < 8
        )
        return (
            "http://a.example/",
            f"<div>{optional_html}{''.join(unordered_tags)}<p>{page_number}</div>",
        )

    ((_, template),) = infer_templates(
        make_pages_df(spark, map(make_page, range(12)))
    ).collect()
    root_entries = [entry for entry in template if entry.parent_class is None]
    child_entries = [
        entry for entry in template if entry.parent_class == root_entries[0]["class"]
    ]
    assert (len(template), len(root_entries), len(child_entries)) == (6, 3, 3)


def test_handles_edge_case_pages(spark):
    cases = {
        None: "",
        "": "",
        "<script>never closed <p>x": "",
        "bare 1 < 2 &amp;&amp; caf&eacute;&#33;&#x21;": "bare 1 < 2 && café!!",
        "<P title='a>b'> a\n b<B>c</b>d<!-- <p>no --><br/>e</i></div><p>": "a bcd\ne",
        "<title>T</title><style>p{}</style>": "",
        "<p>a <button>no</button><a href=x>b</a><p hidden>no": "a b",
        "<div>" * 20_000 + "deep": "deep",
        "<p>word " * 30_000: "\n".join(["word"] * 30_000),
        "<p>&#" + "9" * 5000 + ";": "\ufffd",
        "<div><h1>T</h1><section><p>longer</section><section><p>b</section>": "T\nlonger\nb",
    }
    check(
        spark, [(url, html, text) for url in (None, "") for html, text in cases.items()]
    )


def test_keeps_article_text_that_resembles_boilerplate(spark):
    cases = {
        "<h2 id='related-work'>Related work</h2>": "Related work",
        "<p title='x hidden y=1' data-note='display:none'>shown": "shown",
        "<p style='visibility: hidden'>no<p aria-hidden=true>no<p aria-hidden=false>yes": "yes",
        "<p>see <code><span class=comment>// note</span></code>": "see // note",
        "<ul><li><a href=x>link</a><li>a plain item</ul>": "link\na plain item",
        "<table><tr><td><a href=x>Oslo</a><td>is cold</table>": "Oslo\nis cold",
        f"<ul>{MENU}<li>Here</ul><p>after a menu": "after a menu",
    }
    wrappers = [
        "<article class='tag-social category-search'>",
        "<div class='post comments-open'>",
    ]
    intro = "An opening paragraph of some length."
    rows = [
        (None, f"{wrapper}<p>{intro}</p>{html}", f"{intro}\n{text}")
        for wrapper in wrappers
        for html, text in cases.items()
    ]
    check(spark, rows)


def test_handles_empty_input(spark):
    check(spark, [])


def test_removes_only_boilerplate_from_sample_pages(spark, sample_dir):
    article_expr = "regexp_extract(html, '(?s)<article>(.*)</article>')"
    build_letters_expr = "regexp_replace({}, '<[^>]*>|&[a-z]+;|[^a-z]', '')".format
    expected_df = queries.read_table(spark, sample_dir, "pages").selectExpr(
        "page_id", build_letters_expr(article_expr)
    )
    actual_df = queries.page_texts(spark, sample_dir).selectExpr(
        "page_id", build_letters_expr("text")
    )
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())
