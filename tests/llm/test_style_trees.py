"""Tests for HTML parsing and boilerplate removal with site style trees, using synthetic pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbflow.llm import plans
from curbflow.llm.dom import parse
from curbflow.llm.style_trees import learn_style_trees, extract_main_text
from tests.llm.support import index_by_id, prose, read_table_rows, with_extra_columns

PAGE_SCHEMA = "page_id long, url string, html string"


def extract_texts_by_id(pages_df, **options):
    texts_df = extract_main_text(pages_df, learn_style_trees(pages_df), **options)
    return {
        page_id: row["text"]
        for page_id, row in index_by_id(texts_df, "page_id").items()
    }


def make_paragraphs(seed):
    return [prose(100 * seed + n, 20) for n in range(1 + seed % 4)]


@pytest.mark.parametrize(
    "markup, blocks",
    [
        (
            "<p>a <B>b</B>c<br>d\n &amp;lt; &#233;&nbsp;<p><b>open<p>e",
            ["a bc d &lt; é", "open", "e"],
        ),
        (
            '<title>t</title><script>"</p>"</script><!-- <p>c --><style>p{}</style>1 < 2',
            ["1 < 2"],
        ),
        (
            "<div title='a>b'>x<ul><li>y<li>z</ul>w</div></span></table>",
            ["x", "y", "z", "w"],
        ),
        (
            "<p>a<span hidden>b<span>c</span>d</span>e<button>f</button><svg/>g<div style='display: none'>h",
            ["aeg"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><script>never closed <p>d",
            ["a", "b", "c"],
        ),
        ("<div>" * 20_000 + "deep" + "<a " * 20_000, ["deep"]),
    ],
    ids=["inline", "not text", "nesting", "hidden", "unclosed", "deep"],
)
def test_parser_extracts_text_blocks(markup, blocks):
    assert [text for _, text in parse(markup)[1]] == blocks


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ p div li a svg hidden = \" ' <!-- --> script &amp x".split() + [" "]
        )
    )
)
def test_parser_handles_arbitrary_markup(tokens):
    elements, blocks = parse("".join(tokens))
    assert elements[0].chars == sum(len(text) for _, text in blocks)


def test_entropy_alone_detects_boilerplate_per_site(spark):
    def make_article(n):
        return ["In short"] * (n % 4 < 2) + make_paragraphs(n)

    def make_page(n, content_class, boilerplate_class):
        html_by_class = {
            content_class: "".join(f"<p>{text}" for text in make_article(n))
            + "<p>Follow us<div class=z>Pass this on</div>",
            boilerplate_class: f"<p>{prose(-1, 200)}<div class=y>{prose(-2 - n % 3, 10)}</div>",
        }
        visitor_counter = f"<div>Visitor {n * 7919} of {content_class}</div>"
        return f"<div class=u>{html_by_class['u']}</div><div class=v>{html_by_class['v']}</div>{visitor_counter}"

    rows = [
        (n, f"http://{host}.example/{n}", make_page(n, *host))
        for n, host in enumerate(["uv", "vu"] * 20)
    ]
    actual = extract_texts_by_id(
        spark.createDataFrame(rows, PAGE_SCHEMA), markup_weight=1
    )
    assert actual == {n: "\n".join(make_article(n)) for n in range(40)}


def test_removes_boilerplate_from_small_sections_of_large_site(spark):
    def make_page(n, section):
        article = "<p>".join(make_paragraphs(n)) + "<p>Follow us" * (section != "pair")
        return f"<div class={section}><div class=u>{article}</div><div class=v>{prose(section, 200)}</div></div>"

    sections = ["pair"] * 2 + ["few"] * 7 + ["most"] * 991
    rows = [
        (n, f"http://site.example/{n}", make_page(n, section))
        for n, section in enumerate(sections)
    ]
    actual = extract_texts_by_id(spark.createDataFrame(rows, PAGE_SCHEMA))
    assert [n for n in range(1_000) if actual[n] != "\n".join(make_paragraphs(n))] == []


@pytest.mark.parametrize("depth", [1, 1_024])
def test_repetition_score_propagates_through_branches_of_any_depth(spark, depth):
    rows = [
        (0, "http://site.example/", "<div>" * depth + f"<p>the same<p>{char * 24}")
        for char in "ab"
    ]
    trees_df = learn_style_trees(spark.createDataFrame(rows, PAGE_SCHEMA))
    assert [row["branch"] for row in index_by_id(trees_df, "node").values()] == [
        0.75
    ] * (depth + 1)


def test_pages_with_duplicate_id_or_html_are_scored_by_their_own_nodes(spark):
    def make_page(u_seed, v_seed):
        return f"<div class=u>{prose(u_seed, 20)}</div><div class=v>{prose(v_seed + 0.5, 20)}</div>"

    seeds = [*range(20), 0]
    rows = [(None, "http://u.example/", make_page(n, 0)) for n in seeds]
    rows += [(1, "http://v.example/", make_page(0, n)) for n in seeds]
    pages_df = spark.createDataFrame(rows, PAGE_SCHEMA)
    actual = (
        extract_main_text(pages_df, learn_style_trees(pages_df))
        .select("page_id", "text")
        .collect()
    )
    expected = [(None, prose(n, 20)) for n in seeds] + [
        (1, prose(n + 0.5, 20)) for n in seeds
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize(
    "layout",
    [
        "<div class=c1>{menu}</div><div class=c2>{story}</div><div class=c3>{remarks}</div><div class=c4>{legal}</div>",
        "<table><tr><td>{menu}<td>{story}<td>{remarks}<tr><td>{legal}</table>",
        "<p>{menu}{story}<p>{legal}",
        "<div>{menu}</div>{boxed}<div>{legal}</div>",
    ],
    ids=["numbered classes", "table", "flat", "boxes of varying number"],
)
def test_extracts_main_text_without_semantic_markup(spark, layout):
    def make_page(n):
        title, *body = [prose(-n - 9, 4), *make_paragraphs(n)]
        parts = {
            "menu": prose(-1, 9),
            "legal": f"{prose(-2, 150)} {n}",
            "remarks": f"<div>{prose(n + 0.5, 9)}</div>",
        }
        body_divs = "".join(f"<div>{text}</div>" for text in body)
        return layout.format(
            story=f"<h1>{title}</h1><p>" + "<p>".join(body),
            boxed=f"<h1>{title}</h1>{body_divs}",
            **parts,
        )

    actual = extract_texts_by_id(
        spark.createDataFrame(
            [(n, f"http://site.example/{n}", make_page(n)) for n in range(12)],
            PAGE_SCHEMA,
        )
    )
    assert actual == {
        n: "\n".join([prose(-n - 9, 4), *make_paragraphs(n)]) for n in range(12)
    }


def test_falls_back_to_markup_when_repetition_is_uninformative(spark):
    template = (
        "<header><h1>Site</h1></header><nav>Home</nav><div class=cookieNotice>Accept</div>{}"
        f"<aside>{prose(1)}</aside>"
        f"<section id=comments><article>{prose(2, 900)}</article></section><form>Name</form><footer>End</footer>"
    )
    article = "<h1>Title</h1><p>Body with <a href=x>a link</a>.<div class='ad-300'>Buy</div><ul><li>Point</ul>"
    pages = [
        template.format(
            f"<div>Stray</div><article><header>{article}</header><footer>Tags</footer></article>"
        ),
        template.format(
            f"<div><a href=a>One</a> <a href=b>Two</a></div><div class=x>{article}</div>"
        ),
        f"<body class=has-sidebar><form><div class='page with-sidebar'>{article}<div class=sidebar>More</form>",
    ]
    rows = [(n, f"http://site{n}.example/", markup) for n, markup in enumerate(pages)]
    rows += [(n, "http://copies.example/", pages[1]) for n in range(3, 9)]
    assert extract_texts_by_id(
        spark.createDataFrame(rows, PAGE_SCHEMA)
    ) == dict.fromkeys(range(9), "Title\nBody with a link.\nPoint")


def test_handles_nulls_duplicates_long_pages_column_collisions_and_empty_input(spark):
    long_paragraphs = [prose(n, 30) for n in range(5_000)]
    rows = [
        (1, "http://a/", None),
        (2, "http://a/", ""),
        (3, "::", "<nav>Only a menu</nav>"),
        (None, None, "bare"),
    ]
    rows += [(4, "http://b/", "<p>twice")] * 2 + [
        (5, "http://a/", "<p>".join(long_paragraphs))
    ]
    pages_df = with_extra_columns(
        spark.createDataFrame(rows, PAGE_SCHEMA), "text", "site", "nodes"
    )
    actual = extract_main_text(pages_df, learn_style_trees(pages_df)).collect()
    texts = ["", "", "", "bare", "twice", "twice", "\n".join(long_paragraphs)]
    assert sorted(map(tuple, actual), key=str) == sorted(
        ((*row[:2], text) for row, text in zip(rows, texts)), key=str
    )
    assert extract_texts_by_id(spark.createDataFrame([], PAGE_SCHEMA)) == {}


@pytest.mark.parametrize("size", ["small_dir", "large_dir"])
def test_extracts_exact_article_text_from_stored_pages(spark, request, size):
    data_dir = request.getfixturevalue(size)
    actual = index_by_id(plans.page_texts(spark, data_dir), "page_id")
    for page in read_table_rows(data_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        assert (
            actual[page["page_id"]]["text"],
            actual[page["page_id"]]["n_chars"],
        ) == (text, len(text))
