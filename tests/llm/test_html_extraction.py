"""Extraction returns the full article text of synthetic sites, without boilerplate."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farecraft.llm.html_extraction import extract_main_text
from farecraft.llm.html_tree import Block, parse_page
from farecraft.llm.tree_matching import match_trees
from farecraft.llm.wrappers import Wrapper
from farecraft.runtime import create_small_dataframe
from tests.llm.made_up import prose, deterministic_settings

LAYOUTS = {
    "declared": """<html><head><title>{title}</title><script>x = "</p>"</script></head><body>
        <header><h1>Site</h1></header><nav>{links}</nav><div class="ad-slot">{noise}</div>
        <main><article><header><h1>{title}</h1></header>{body}<aside>{noise}</aside></article>
        <section id="comments"><article><p>{noise} {noise}</article></section></main>
        <form><label>Mail</label><input></form><footer>&copy; {noise}</footer>""",
    "anonymous": """<div>Welcome to the site with all the news</div>{sometimes}<div>{links}</div>
        <div><div><h1>{title}</h1>{body}<div>Tell your friends about it</div></div>
        <div><p>{noise}</div></div><div>All rights reserved, now and for ever more</div>""",
    "table": """<table><tr><td colspan=2>The Daily Table<tr><td>{links}
        <td><h2>{title}</h2>{body}<p>Printed from the Daily Table<tr><td>Imprint</table>""",
    "framed": """<form><div class="sidebar-layout"><div class="has-ads"><article><h1>{title}</h1>
        {body}<p class="shareLinks">{noise}</p><span hidden>{noise}</span></article></div>
        <div role="complementary">{noise}</div></div></form>""",
}


def article(page_id):
    return [
        prose(f"title {page_id}", 5),
        *(prose((page_id, n), 40) for n in range(page_id % 5 + 1)),
    ]


def page(layout, page_id, lines=None):
    title, *paragraphs = lines or article(page_id)
    return LAYOUTS[layout].format(
        title=title,
        body="".join(f"<p>{paragraph}" for paragraph in paragraphs),
        links="".join(
            f"<a href='/{n}'>{prose((page_id, -n), 9)}</a> " for n in range(1, 20)
        ),
        noise=prose(f"noise {page_id}", 8),
        sometimes="<div><div>Closed on Sundays</div></div>" * (page_id % 2),
    )


def extract_main_texts(*sources):
    pages = list(map(parse_page, sources))
    return list(map(Wrapper(pages).main_text, pages))


def test_extracts_articles_from_every_layout(spark):
    rows = [
        (n, f"HTTP://{site}.test:80/{n}", page(site, n))
        for site in LAYOUTS
        for n in range(70)
    ]
    pages = create_small_dataframe(spark, rows, "page_id long, url string, html string")
    result = extract_main_text(pages).collect()
    assert len(result) == len(rows)
    for row in result:
        assert (row.text.split("\n"), row.n_chars) == (
            article(row.page_id),
            len(row.text),
        ), row.url


def test_rare_layout_template_is_inferred_from_all_its_pages_on_the_host(spark):
    rows = [
        (n, "//a.test", page("declared" if n % 100 else "anonymous", n))
        for n in range(600)
    ]
    rows.append((600, "//b.test", page("anonymous", 600)))
    pages = create_small_dataframe(spark, rows, "page_id long, url string, html string")
    text_by_id = dict(extract_main_text(pages).select("page_id", "text").collect())
    assert "Tell your friends about it" in text_by_id.pop(600)
    assert [n for n in range(600) if text_by_id[n].split("\n") != article(n)] == []


def test_single_page_cohorts_use_host_template(spark):
    rows = [(n, f"//{site}.test", page(site, n)) for site in LAYOUTS for n in range(20)]
    rows += [
        (4, f"//copies.test/{n}", page("declared", n, article(4))) for n in range(20)
    ]
    pages = create_small_dataframe(spark, rows, "page_id long, url string, html string")
    result = extract_main_text(pages, cohort_pages=1).collect()
    assert len(result) == len(rows)
    assert [
        row[:2] for row in result if row.text.split("\n") != article(row.page_id)
    ] == []


def test_keeps_line_that_is_constant_only_within_a_cohort(spark):
    texts = [[f"Title {n}", f"By writer {n % 2}", prose(n)] for n in range(60)]
    rows = [
        (n, "//a.test", "<h1>{}</h1><div>{}</div><p>{}".format(*texts[n]))
        for n in range(60)
    ]
    pages = create_small_dataframe(spark, rows, "page_id long, url string, html string")
    result = extract_main_text(pages, cohort_pages=2).collect()
    assert [
        row.page_id for row in result if row.text.split("\n") != texts[row.page_id]
    ] == []


def test_removing_unmarked_boilerplate_requires_page_alignment():
    boilerplate = "Tell your friends about it"
    assert boilerplate in extract_main_texts(page("anonymous", 1))[0]
    assert (
        boilerplate
        not in extract_main_texts(page("anonymous", 1), page("anonymous", 2))[0]
    )


@pytest.mark.parametrize(("paragraphs", "before"), [(20, 14), (30, 14), (2000, 900)])
@pytest.mark.parametrize("opening", ["<div class=box>", "<div>"])
def test_removes_boilerplate_block_among_many_siblings(paragraphs, before, opening):
    texts = [
        [f"Title {n}", *(prose((n, k), 9) for k in range(paragraphs + n))]
        for n in range(5)
    ]
    sources = []
    for title, *lines in texts:
        blocks = [f"<div>{line}</div>" for line in lines]
        blocks.insert(before, f"{opening}Tell your friends about it</div>")
        sources.append(f"<h1>{title}</h1>{''.join(blocks)}")
    assert [text.split("\n") for text in extract_main_texts(*sources)] == texts


@pytest.mark.parametrize("versions", [2, 20])
def test_article_duplicates_and_revisions_are_not_treated_as_boilerplate(versions):
    base = article(4)
    for make_version in (
        (lambda n: base),
        (lambda n: [*base, f"More {n}"]),
        (lambda n: [str(n), *base]),
    ):
        texts = list(map(make_version, range(versions)))
        result = extract_main_texts(
            *(page("declared", n, lines) for n, lines in enumerate(texts))
        )
        assert result == ["\n".join(lines) for lines in texts]


@pytest.mark.parametrize(("layout", "pages"), [("anonymous", 3), ("declared", 30)])
def test_keeps_sentence_shared_across_articles(layout, pages):
    texts = [[f"Title {n}", "Same opening.", *article(n)] for n in range(pages)]
    result = extract_main_texts(
        *(page(layout, n, lines) for n, lines in enumerate(texts))
    )
    assert result == ["\n".join(lines) for lines in texts]


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("", ""),
        ("<nav>only a menu</nav>", ""),
        ("no markup, 1 < 2 > 0", "no markup, 1 < 2 > 0"),
        (
            "<p> a\n\tb&nbsp;&amp;lt; &#x1F600;&eacute; <P>un<b>bro</b>ken",
            "a b &lt; 😀é\nunbroken",
        ),
        ("<p><b>one<br>two<p>three</b> four", "one\ntwo\nthree four"),
        ("<ul><li>a<ul><li>b</ul><li>c</ul>", "a\nb\nc"),
        (
            "<p title='a > b'>x<!-- <p>no -->y<style>p{}</style><svg><text>no</text></svg>z",
            "xyz",
        ),
        ("<p>before<script>never closed <p>after", "before"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<div class=ad>" + "<div>" * 500 + "</div>" * 500 + "no</div>yes", "yes"),
        ("<font>" * 500 + "<p>text<footer>no", "text"),
        ("<p>&#" + "9" * 5000 + ";", "�"),
        (
            "".join(f"<div>{n}</div>" for n in range(3000)),
            "\n".join(map(str, range(3000))),
        ),
    ],
    ids=lambda value: value[:20],
)
def test_normalizes_text_and_handles_malformed_html(source, text):
    assert extract_main_texts(source) == [text]


@pytest.mark.parametrize(
    "markup",
    [
        "<p>one<footer><p>no</footer><nav><div>no</div>no</nav><p>two",
        "<p>one<div class=ad><div>no</div>no</div>two",
        "<p>one<span hidden><span>no</span>no</span><svg>no</svg><p>two",
        "<p>one<p style='display: none'>no<p>two",
        "<ul><li>one<li class=share>no<li>two</ul>",
        "<form><nav>no</nav><main><p>one<p>two</main></form><aside><form><main>no",
        "<p>one<p>two" + "<div class=ad>no" * 3000,
    ],
    ids=lambda value: value[:30],
)
def test_removes_boilerplate_and_hidden_elements_at_any_depth(markup):
    for depth in (3, *range(115, 125), 5000):
        assert extract_main_texts("<div>" * depth + markup) == ["one\ntwo"], depth


def test_aligns_deeply_nested_trees():
    sources = ["<div>" * 500 + "one<nav>no", "<div>" * 500 + "two<footer>no"]
    assert extract_main_texts(*sources) == ["one", "two"]


def test_matching_respects_labels_parents_and_order():
    def make_tree(label, *children):
        return Block(label, label, children=list(children))

    left = make_tree(
        "r",
        make_tree("a", make_tree("x")),
        make_tree("b", make_tree("x"), make_tree("y")),
        make_tree("c"),
    )
    right = make_tree(
        "r",
        make_tree("b", make_tree("x"), make_tree("z"), make_tree("y")),
        make_tree("a", make_tree("x")),
        make_tree("c"),
    )
    assert [left_node.label for left_node, _ in match_trees(left, right)] == list(
        "rbxyc"
    )


@pytest.mark.parametrize("width", [2, 5, 30, 100, 600])
def test_wide_tree_matching_agrees_with_full_dp_table(width):
    rng = random.Random(width)

    def make_tree(label, n_children, depth):
        children = [
            make_tree(rng.choice("abc"), rng.randrange(depth), depth - 1)
            for _ in range(n_children)
        ]
        return Block(label, label, children=children)

    def match_with_full_dp(left, right):
        if left.label != right.label:
            return []
        prev_row = [[]] * (len(right.children) + 1)
        for left_child in left.children:
            row = [[]]
            for j, right_child in enumerate(right.children):
                paired = prev_row[j] + match_with_full_dp(left_child, right_child)
                row.append(max(prev_row[j + 1], row[j], paired, key=len))
            prev_row = row
        return [(left, right), *prev_row[-1]]

    for _ in range(600 // width):
        left, right = make_tree("r", width, 3), make_tree(
            "r", width + rng.randint(-2, 2), 3
        )
        assert match_trees(left, right) == match_with_full_dp(left, right)


TAGS = "div p li td tr a b h1 nav main article svg script table".split()
HTML_FRAGMENTS = [
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
    "x",
    "y",
    "<",
    "='",
    "<!--",
    "&#",
]


@deterministic_settings
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=60).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_tag_soup_gives_trimmed_lines(sources):
    for text in extract_main_texts(*sources):
        assert all(
            line and line == " ".join(line.split()) for line in text.splitlines()
        )


def test_skewed_host_is_spread_across_partitions(spark, nothing_small):
    pages = spark.range(4000).selectExpr(
        "id AS page_id", "'//hot' AS url", "'<p>' || id AS html"
    )
    partition_sizes = (
        extract_main_text(pages).groupBy(F.spark_partition_id()).count().collect()
    )
    assert max(size for _, size in partition_sizes) < 1200
