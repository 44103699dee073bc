"""Tests for main text extraction. All pages are synthetic, and many are deliberately malformed."""

import itertools
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from milepost.llm import wrappers
from milepost.llm.html_tree import Node, serialize_tree, parse_page, deserialize_tree
from milepost.llm.main_text import extract_main_text
from milepost.llm.wrappers import (
    Slot,
    SiteTemplate,
    extract_content_blocks,
    match_trees,
)
from tests.compare import by_key, rows
from tests.llm.corpus import generate_text
from tests.llm.sites import STYLES, generate_site

PAGES_SCHEMA = "page_id long, url string, html string"


def extract(*pages: str) -> list[list[str]]:
    return extract_content_blocks([parse_page(page) for page in pages])


def make_non_semantic_page(rng: random.Random) -> tuple[str, list[str]]:
    """Return a page of plain divs with more boilerplate than content, and its article blocks."""
    title, *paragraphs = (
        generate_text(rng, rng.randint(5, 25)) for _ in range(rng.randint(3, 6))
    )
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    banner = "<div>Sale today</div>" * rng.randrange(2)
    page = f"""<div><h1>The Site</h1><div>{generate_text(random.Random(0), 200)}</div></div>{banner}
        <div><a href=/a>{generate_text(rng, 3)}</a> | <a href=/b>{generate_text(rng, 3)}</a></div>
        <div><div><h1>{title}</h1><div>Tell a friend about us.</div>{body}</div>
             <div>{generate_text(rng, 6)}</div></div>
        <div>All rights reserved, in every country.</div>"""
    return page, [title, *paragraphs]


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("", []),
        ("just  text", ["just text"]),
        ("<P>a <B>b</B>c\n d<p>e<br>f<br> <br>g", ["a bc d", "e f", "g"]),
        ("<p>1 < 2 &amp;lt; &#233;&#x1F600;&nbsp;&bogus;", ["1 < 2 &lt; é😀 &bogus;"]),
        ("&am<b>p;", ["&amp;"]),
        ("<p>&#" + "0" * 5000 + "65;&#" + "9" * 5000 + ";", ["A�"]),
        (
            '<script>x="</p><p>no"</script><style>p{}</style><!-- <p>no --><p>yes',
            ["yes"],
        ),
        ('<p title="a > b">yes<img alt=no></p><script>never closed', ["yes"]),
        (
            "<p>a<span hidden>no<span>no</span>no</span>b<p style='display: none'>no",
            ["ab"],
        ),
        (
            "<ul><li>a<li class=ad>no<li>b</ul><table><tr><td>c<td>d</table>",
            ["a", "b", "c", "d"],
        ),
        ("<nav>no</nav><div class=ad>no</div><article></article><footer>no", []),
        ("<form><div class='sidebar-layout'><main>yes</main></div></form>", ["yes"]),
        (
            "<div class='post tag-social css-3ad9'>yes</div><div id=cookieNotice>no</div>",
            ["yes"],
        ),
        ("<div class=ad title=//x/>no</div><script src=//x/>no()</script>yes", ["yes"]),
        ("<div class='ad'/>a <script src='x' />b <nav/>c", ["a b", "c"]),
        ("a</br>b<noframes>no</noframes><noembed>no</noembed>", ["a b"]),
    ],
)
def test_parses_markup_like_a_browser(page, expected):
    assert extract(page) == [expected]


@pytest.mark.parametrize(
    "layout",
    [
        "<nav><ul><li><a href=/>Home</a></ul><main>{}</main><nav>More</nav>",
        "<HEADER>Site<nav><a href=/>Home</a><article>{}</article>",
        "<nav><article>A teaser</article></nav><article>{}</article>",
        "<article>{}</article><aside><article>A teaser in a page that was cut off",
        "<article class='post share-enabled'>{}</article>",
        "<div class=content-sidebar-wrap><div class=content>{}</div><div class=sidebar>no</div>",
        "<a href=#top>Skip</a><form><div id=menu>no</div><div id=Content>{}</div></form>",
        "<div id=main><form><div class=post>{}</div></form></div>",
    ],
)
def test_keeps_article_despite_unclosed_boilerplate_or_misleading_names(layout):
    assert extract(layout.format("<h2>Title</h2><p>One<p>Two")) == [
        ["Title", "One", "Two"]
    ]


def test_boilerplate_only_page_has_no_text():
    page = "<div class=modal><div class=content>We use cookies</div></div><form><p>Log in</form>"
    assert extract(page) == [[]]


@pytest.mark.parametrize(
    ("name", "is_furniture"),
    [
        *(
            (name, True)
            for name in "adbox commentlist cookiebar mainmenu rightsidebar".split()
        ),
        *(
            (name, False)
            for name in "address commentary infobox leadbox maincontent".split()
        ),
    ],
)
def test_detects_boilerplate_from_compound_class_names(name, is_furniture):
    page = f"<article><p>Text</p><div class={name}>Box</div></article>"
    assert extract(page) == [["Text"] if is_furniture else ["Text", "Box"]]


def test_single_page_uses_markup_heuristics():
    page = f"""<header><h1>Site</h1></header><div role=dialog>We use cookies</div><main>
        <article><header><h1>Title</h1></header><p>One <a href=x>link</a>.<aside>no</aside>
        <section><h2>Part</h2><blockquote>Two</blockquote><p>Two</section>
        <ul><li><a href=1>Also read</a></ul><form><p>Sign up</form><article>A reply</article>
        </article><section id=comments><article>{"long comment " * 99}</article></section></main>"""
    assert extract(page) == [["Title", "One link.", "Part", "Two", "Two"]]


@pytest.mark.parametrize("n_pages", [3, 12])
def test_alignment_finds_template_without_semantic_markup(n_pages):
    rng = random.Random(n_pages)
    pages, articles = zip(*(make_non_semantic_page(rng) for _ in range(n_pages)))
    assert extract(*pages) == list(articles)
    assert extract(pages[0]) != [articles[0]]


@pytest.mark.parametrize("style", STYLES)
@pytest.mark.parametrize("n_pages", [4, 30])
def test_removes_sidebars_ads_and_comments_in_every_markup_style(style, n_pages):
    for seed in range(8):
        pages, articles = zip(*generate_site(style, seed, n_pages))
        assert extract(*pages) == list(articles)


@pytest.mark.parametrize(
    "layout",
    [
        "<div class=lead><h1>{}</h1><p>{}<p>{}</div><div class=rest><p>{}<p>{}<p>{}</div>",
        "<section><h1>{}</h1><p>{}<p>{}<p>{}</section><section><h2>{}</h2><p>{}</section>",
        "<h1>{}</h1><div>{}</div><div>{}</div><div>{}</div><ul><li>{}<li>{}</ul>",
        "<h1>{}</h1><p>{}<p>{}<p>{}<table><tr><td>{}<td>{}</table>",
        "<h1>{}</h1><p>{}<p>{}<section><p>{}</section><section><p>{}<p>{}</section>",
    ],
)
def test_extracts_full_article_across_multiple_containers(layout):
    rng = random.Random(5)
    article = ["Title", *(generate_text(rng, 40) for _ in range(5))]
    assert extract(layout.format(*article)) == [article]


def test_removes_paragraph_on_all_pages_but_keeps_one_shared_by_some():
    rng = random.Random(1)
    articles = [
        [generate_text(rng, 30), *["A shared quote."] * (n % 2)] for n in range(8)
    ]
    pages = [
        f"<article><p>{'<p>'.join(article)}<p>Join us!</article>"
        for article in articles
    ]
    assert extract(*pages) == articles


def test_removes_long_boilerplate_from_short_pages_without_containers():
    articles = [[f"Title {n}", f"Text {n}"] for n in range(3)]
    pages = [
        f"<h1>{title}</h1><p>{text}<p>{'Terms apply. ' * 50}"
        for title, text in articles
    ]
    assert extract(*pages) == articles


@pytest.mark.parametrize("tag", ["article", "div"])
@pytest.mark.parametrize("n_pages", [2, 8])
def test_keeps_text_of_duplicate_and_near_duplicate_articles(tag, n_pages):
    text = generate_text(random.Random(2), 80)
    for endings in (["same"] * n_pages, [f"v{n}" for n in range(n_pages)]):
        pages = [
            f"<{tag}><h1>Title</h1><p>{text}<p>{ending}</{tag}>" for ending in endings
        ]
        assert extract(*pages) == [["Title", text, ending] for ending in endings]


def test_tree_match_score_equals_reference():
    def make_tree(depth: int) -> Node:
        children = [
            make_tree(depth - 1) for _ in range(rng.randrange(6) if depth else 0)
        ]
        return Node(rng.choice("ab"), children=children)

    def reference_score(a: Node, b: Node) -> int:
        best = [[0] * (len(b.children) + 1) for _ in range(len(a.children) + 1)]
        for i, x in enumerate(a.children):
            for j, y in enumerate(b.children):
                weight = reference_score(x, y) if x.label == y.label else 0
                best[i + 1][j + 1] = max(
                    best[i][j + 1], best[i + 1][j], best[i][j] + weight
                )
        return 1 + best[-1][-1]

    rng = random.Random(3)
    for a, b in ((make_tree(3), make_tree(3)) for _ in range(200)):
        assert match_trees(SiteTemplate([a]).layout, b)[0] == reference_score(a, b)


@pytest.mark.parametrize(
    "lengths", [*itertools.permutations((10, 30, 60)), (3000, 5, 700)]
)
def test_removes_trailing_boilerplate_regardless_of_article_length(lengths):
    rng = random.Random(6)
    articles = [
        [f"Title {n}", *(generate_text(rng, 12) for _ in range(n))] for n in lengths
    ]
    layout = "<div><h1>{}</h1><div>{}</div><div>Tell a friend about us.</div></div>"
    pages = [
        layout.format(title, "</div><div>".join(body)) for title, *body in articles
    ]
    assert extract(*pages) == articles


@pytest.mark.parametrize("in_halves", [False, True])
def test_match_score_equals_reference_for_wide_trees_of_unequal_size(
    in_halves, monkeypatch
):
    def make_divs(n_divs: int, depth: int) -> str:
        class_attrs = rng.choices(
            ["", "", " class=a1", " class=a2"], k=n_divs if depth else 0
        )
        divs = (
            f"<div{attr}>{make_divs(rng.randrange(4), depth - 1)}</div>"
            for attr in class_attrs
        )
        return "".join(divs) or f"text {rng.randrange(30)}"

    def reference_score(a: Slot, b: Node) -> int:
        if not b.children:
            return 1 + (tuple(b.blocks) in a.texts)
        best = [[0] * (len(b.children) + 1) for _ in range(len(a.children) + 1)]
        for (i, x), (j, y) in itertools.product(
            enumerate(a.children), enumerate(b.children)
        ):
            weight = reference_score(x, y) if x.label == y.label else 0
            best[i + 1][j + 1] = max(
                best[i][j + 1], best[i + 1][j], best[i][j] + weight
            )
        return (1 + best[-1][-1]) * (4 if b.name and a.name == b.name else 1)

    if in_halves:
        monkeypatch.setattr(wrappers, "_HELD_CELLS", 100)
    rng = random.Random(7)
    for depth in [0] * 10 + [25, 30, 60]:
        nested_html = "<div class=a1>" * depth + "deep"
        *template_pages, page = (
            parse_page(make_divs(rng.randint(5, 120), 3) + nested_html)
            for _ in range(3)
        )
        layout = SiteTemplate(template_pages).layout
        assert match_trees(layout, page)[0] == reference_score(layout, page)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.from_regex(
                r"</?(div|p|h1|li|td|a|main|article|form|br|script)( href| class=ad)?>|[xy <&\"=]",
                fullmatch=True,
            )
        ).map("".join),
        max_size=4,
    )
)
def test_malformed_html_yields_non_empty_normalised_blocks(pages):
    for blocks in extract(*pages):
        assert all(block and block == " ".join(block.split()) for block in blocks)


def test_keeps_all_text_in_very_deep_wide_and_long_pages():
    assert extract("<div>" * 20_000 + "deep") == [["deep"]]
    articles = [[f"{prefix}{n}" for n in range(10_000)] for prefix in "ab"]
    assert (
        extract(*("".join(f"<div>{b}</div>" for b in article) for article in articles))
        == articles
    )


@pytest.mark.usefixtures("many_partitions")
def test_skewed_host_is_split_across_partitions_that_each_induce_a_wrapper(spark):
    rng = random.Random(4)
    samples = [make_non_semantic_page(rng) for _ in range(300)]
    input_rows = [
        (n, f"https://Hot.example:80/{n}", page) for n, (page, _) in enumerate(samples)
    ]
    extracted_df = extract_main_text(
        spark.createDataFrame(input_rows, PAGES_SCHEMA).coalesce(1), cohort_pages=20
    )

    actual = by_key(
        extracted_df.withColumn("task", spark_partition_id()), "page_id", "text", "task"
    )
    assert [actual[n][0] for n in range(300)] == [
        "\n\n".join(article) for _, article in samples
    ]
    assert len({partition_id for _, partition_id in actual.values()}) > 4


def test_handles_nulls_duplicates_invalid_urls_and_empty_input(spark):
    input_rows = [
        (1, None, "<p>a"),
        (1, None, "<p>a"),
        (None, "no url", None),
        (2, "//x", "<p>b<p>c"),
    ]
    pages = spark.createDataFrame(input_rows, PAGES_SCHEMA).selectExpr(
        "*", "1 AS text", "2 AS host"
    )
    expected = [
        (None, "no url", ""),
        (1, None, "a"),
        (1, None, "a"),
        (2, "//x", "b\n\nc"),
    ]
    assert rows(extract_main_text(pages)) == expected
    assert rows(extract_main_text(pages.filter("page_id < 0"))) == []


def test_tree_serialization_round_trips_and_excludes_scripts():
    script = f"<script>{random.Random(1).randbytes(50_000).hex()}</script>"
    body = "<main id=m1><h1>Título</h1><p>a\x00 &#xD800; 😀 <a href=x>link</a><p>two"
    tree = parse_page(script + body + "<div>deep" * 500)

    def get_node_fields(root: Node) -> list[dict]:
        return [vars(node) | {"children": len(node.children)} for node in root.walk()]

    assert get_node_fields(deserialize_tree(serialize_tree(tree))) == get_node_fields(
        tree
    )
    assert len(serialize_tree(tree)) < len(script) / 50
