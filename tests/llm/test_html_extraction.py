import html
import re

import pytest

from tests.llm.support import create_df, read_table_rows
from tillmart.llm.dom import parse_page
from tillmart.llm.html_extraction import induce_wrappers, with_main_text
from tillmart.llm.queries import page_texts
from tillmart.llm.tree_matching import align

# This markup has no semantic tags or class names, so boilerplate can only be detected by comparing pages.
NON_SEMANTIC_LAYOUT = (
    '<div class="k">{legal}</div><div class="w"><h1>{title}</h1><p>{body}<div class="x">Tell a friend</div><p>End {n}'
    '</div><div class="y"><div class="z">I agree {n}</div><div class="z">Me too {n}</div></div><div>Imprint</div>'
)
SEMANTIC_LAYOUT = (
    '<header><h1>Site</h1></header><div id="cookie-bar">We bake {n}</div><form><main class="has-sidebar"><article>'
    '<header><h1>{title}</h1></header><p>{body}</p><div class="ad">Buy {n}</div><ul><li><a href="/">More {n}</a></ul>'
    '<p>End {n}</p><section id="comments"><article><p>{legal} {n}</article></section></article>'
    "<aside>{legal}</aside></main></form><footer>Imprint</footer>"
)


def extract_texts(spark, rows):
    indexed_rows = [(index, *row, "old") for index, row in enumerate(rows)]
    pages_df = create_df(
        spark, indexed_rows, "n int, url string, html string, text string"
    )
    return [
        row.text
        for row in with_main_text(pages_df, induce_wrappers(pages_df))
        .orderBy("n")
        .collect()
    ]


def assert_articles_extracted(spark, sites):
    """Check each page's extracted text. ``sites`` maps hosts to synthetic ``(markup, *expected_blocks)`` pages."""
    cases = [
        (host, markup, "\n\n".join(blocks))
        for host, pages in sites.items()
        for markup, *blocks in pages
    ]
    texts = extract_texts(
        spark, [(f"https://{host}.example/", markup) for host, markup, _ in cases]
    )
    mismatches = [
        (host, text)
        for (host, _, expected), text in zip(cases, texts, strict=True)
        if text != expected
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(cases)} pages are wrong: {dict(mismatches)}"


def story(n):
    return f"Story number {n} goes on and on."


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("<p>a<b>b</b>\n c<br>d<p>&amp;lt; &#233;&nbsp;x", ["ab c d", "&lt; é x"]),
        (
            '<title>t</title><script>"</p>"</script><!-- <p>no --><div title="a>b">x < y</div>z',
            ["x < y", "z"],
        ),
        (
            "</div><ul><li>a<li>b<ul><li>c</ul>d</ul><p>cut <a hre",
            ["a", "b", "c", "d", "cut"],
        ),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=["inline", "unseen", "broken", "deep"],
)
def test_parses_text_blocks(markup, blocks):
    assert [text for _, text in parse_page(markup).blocks] == blocks


def test_alignment_preserves_order_and_skips_extra_nodes():
    seed = parse_page(
        '<nav></nav><div class="a"><p></div><div class="b"><p></div>'
    ).shape
    shape = parse_page(
        '<nav></nav><aside></aside><div class="b"><h2></h2><p></div>'
    ).shape
    assert align(shape, seed) == [0, 1, -1, 4, -1, 5]
    assert set(align(parse_page("<table><tr><td><p>").shape, seed)) == {-1}


def test_repeated_anonymous_elements_preserve_text_with_bounded_tree_size():
    page = parse_page("<div>line</div>" * 10_000)
    assert len(page.blocks) == 10_000 and len(page.shape) < 100


def test_alternating_elements_have_bounded_tree_size():
    page = parse_page("<div>line</div><div><p>more</p></div>" * 5000)
    assert len(page.blocks) == 10_000 and len(page.shape) < 100


def test_separates_article_from_boilerplate_after_many_anonymous_elements(spark):
    row, sites = "<div>Row</div>", {}
    for host, rows_before, article, rows_after in [
        ("few", 5, "<div>{}</div>", 0),
        ("more", 23, "<div>{}</div>", 0),
        ("many", 500, "<div>{}</div>", 0),
        ("prose", 23, "<div><p>{}</p></div>", 0),
        ("middle", 500, "<div><p>{}</p></div>", 500),
    ]:
        markup = row * rows_before + article + "<div>Imprint</div>" + row * rows_after
        sites[host] = [(markup.format(story(n)), story(n)) for n in range(3)]
    assert_articles_extracted(spark, sites)


def test_extracts_articles_with_and_without_semantic_markup(spark):
    sites = [("a", NON_SEMANTIC_LAYOUT, n) for n in (0, 1, 2, 3, *[4] * 30)] + [
        ("b", SEMANTIC_LAYOUT, n) for n in range(3)
    ]
    sites += [("alone", SEMANTIC_LAYOUT, 7), ("a", SEMANTIC_LAYOUT, 8)]
    rows, expected = [], []
    for host, template, n in sites:
        fields = {
            "n": n,
            "title": f"Title {n}",
            "body": f"Story number {n} goes on and on.",
        }
        rows.append(
            (
                f"https://{host}.example/{n}",
                template.format(legal="Terms apply. " * 40, **fields),
            )
        )
        expected.append(f"{fields['title']}\n\n{fields['body']}\n\nEnd {n}")
    assert extract_texts(spark, rows) == expected


def test_extracts_articles_from_near_duplicate_pages(spark):
    def render_post(n, body):
        return (
            f'<div class="post"><h1>Title {n}</h1><p>{body}</p></div>',
            f"Title {n}",
            body,
        )

    def render_with_view_counts(layout):
        views = [(0, count) for count in range(20)] + [(1, 0)]
        markup = layout + '<div class="views">{} views</div>'
        return [
            (markup.format(f"Title {n}", story(n), count), f"Title {n}", story(n))
            for n, count in views
        ]

    sites = {
        "mostly": [
            render_post(n, "same body" if n < 80 else story(n)) for n in range(100)
        ],
        "wholly": [render_post(n, "same body") for n in range(5)],
        "marked": render_with_view_counts("<article><h1>{}</h1><p>{}</p></article>")[
            :-1
        ],
        "unmarked": render_with_view_counts('<h1>{}</h1><div class="text">{}</div>'),
    }
    assert_articles_extracted(spark, sites)


def test_removes_only_boilerplate_text_from_template_nodes(spark):
    nested_layout = (
        '<div class="post"><h1>Title {}</h1><p>{}</p><div class="x">{}</div></div>'
    )
    sibling_layout = (
        '<div class="post"><h1>Title {}</h1><p>{}</p></div><div class="x">{}</div>'
    )
    sites = {}
    for host, markup, unique_text in [
        ("inside", nested_layout, "A correction"),
        ("beside", sibling_layout, story(10) * 3),
    ]:
        sites[host] = [
            (markup.format(n, story(n), "Tell a friend"), f"Title {n}", story(n))
            for n in range(9)
        ]
        sites[host].append(
            (markup.format(9, story(9), unique_text), "Title 9", story(9), unique_text)
        )
    assert_articles_extracted(spark, sites)


def render_pages(layout, page_numbers):
    markup = "<nav>Menu</nav><h1>Title {}</h1>" + layout + "<footer>Imprint</footer>"
    return [(markup.format(n, story(n)), f"Title {n}", story(n)) for n in page_numbers]


def test_extracts_articles_from_multiple_layouts_per_host(spark):
    post = '<div class="post"><p>{}</p></div>'
    article = "<article><p>{}</p></article>"
    legal_notice = f'<div class="k"><p>{"Terms apply. " * 40}</p></div>'
    sites = {
        "two": render_pages(post, range(5)) + render_pages(article, range(5, 8)),
        "single": render_pages(post, range(5)) + render_pages(article, [5]),
        "notice": render_pages(legal_notice + post, range(5))
        + render_pages(legal_notice + article, range(5, 8)),
        "three": render_pages(post, range(5))
        + render_pages(
            '<article><p>{}</p><div class="x">Tell a friend</div></article>',
            range(5, 8),
        )
        + render_pages(
            '<div class="tale"><p>{}</p><div class="y">Print this</div></div>',
            range(8, 10),
        ),
    }
    assert_articles_extracted(spark, sites)


def test_longer_extra_block_does_not_replace_article(spark):
    post = '<div class="post"><p>{}</p></div>'
    pages = render_pages(post, range(5))
    for n, css_class in [(5, "y"), (6, "y"), (7, "z")]:
        pages += render_pages(
            post + f'<div class="{css_class}">{"I agree. " * 10 * n}</div>', [n]
        )
    texts = extract_texts(
        spark, [("https://a.example/", markup) for markup, *_ in pages]
    )
    assert [text.split("\n\n")[:2] for text in texts] == [
        blocks for _, *blocks in pages
    ]


def test_handles_layout_count_above_per_pass_limit(spark):
    layout = (
        '<div class="{}"><p>{{}}</p><div class="x">Welcome to department {}</div></div>'
    )
    pages_by_layout = [
        render_pages(layout.format("q" * (n + 1), n), [2 * n, 2 * n + 1])
        for n in range(70)
    ]
    assert_articles_extracted(
        spark, {"many": [page for pages in pages_by_layout for page in pages]}
    )


def test_handles_edge_case_pages(spark):
    near_duplicate = (
        "<nav>Menu</nav><article><h1>Same</h1><p>Same too</p><p>{}</p></article>"
    )
    cases = [
        (None, None, ""),
        ("http://a.example/", "", ""),
        ("not a url", "bare text", "bare text"),
        ("http://a.example/", "<nav>Menu</nav><footer>Imprint</footer>", ""),
        *(
            ("http://b.example/", near_duplicate.format(n), f"Same\n\nSame too\n\n{n}")
            for n in (1, 2, 2)
        ),
        ("http://c.example/", "<p>word" * 20_000, "\n\n".join(["word"] * 20_000)),
    ]
    assert extract_texts(spark, [case[:2] for case in cases]) == [
        case[2] for case in cases
    ]
    assert extract_texts(spark, []) == []


def test_sample_page_text_matches_article_element(spark, sample_dir):
    expected = []
    for page in read_table_rows(sample_dir, "pages"):
        blocks = re.split(
            r"</?(?:p|h1)>", re.search(r"(?s)<article>(.*)</article>", page["html"])[1]
        )
        texts = (
            " ".join(html.unescape(re.sub(r"<[^>]*>", "", block)).split())
            for block in blocks
        )
        expected.append(
            (
                page["page_id"],
                page["url"],
                text := "\n\n".join(filter(None, texts)),
                len(text),
            )
        )
    assert sorted(page_texts(spark, sample_dir).collect()) == sorted(expected)
