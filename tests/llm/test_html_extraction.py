"""Tests for HTML parsing, tree matching and wrapper induction, using synthetic pages and hosts."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelmill.llm import html_tree
from reelmill.llm.html_content import extract_article_blocks, mark_boilerplate
from reelmill.llm.html_extraction import extract_main_text, induce_wrappers
from reelmill.llm.html_tree import match_trees, parse_page
from reelmill.operators.sizes import create_local_dataframe
from tests.comparing import collect_rows, collect_values
from tests.llm.corpora import sort_rows_null_safe, prose, with_clashing_columns

HTML_FRAGMENTS = (
    "< > </ <p> </p> <a href=x> <li> <nav> <svg> <h1> <!-- = ' &# x".split()
)
SAMPLE_HTML = """<!DOCTYPE html><html><head><title>Site</title><style>p {}</style></head><body>
<div id="cookie-bar">We use cookies</div><header><h1>Site</h1><nav><a href=/>Home</a></nav></header>
<div class="layout has-sidebar"><main><article class="post tag-social">
<header><h1>Title</h1><p>By someone</p></header><p>One<span class="ad">Buy</span> two
<div class="adSlot">Buy now</div><ul><li>Three<li>Four</ul><p hidden>Unseen</p>
<form><label>Mail</label><input></form><footer>Filed under x</footer></article>
<section id="comments"><article><p>A long and angry comment on it all</p></article></section></main>
<aside><article><h2>Teaser</h2></article></aside></div><footer>&copy; Site</footer></body></html>"""


def extract_article_text(html):
    root = parse_page(html)
    mark_boilerplate(root)
    return "\n".join(extract_article_blocks(root, set(), {}))


def make_pages_df(spark, rows):
    return create_local_dataframe(spark, rows, "page_id long, url string, html string")


def make_article_blocks(article_id, num_paragraphs, words=30):
    return [
        f"Story {article_id}",
        *(prose(100 * article_id + p, words) for p in range(num_paragraphs)),
    ]


def make_unlabeled_page(page_id, blocks):
    """Build a page with an in-article notice and no tags or classes that identify boilerplate."""
    paragraphs = "".join(f"<p>{block}</p>" for block in blocks[1:])
    alert = "<div class=q><p>The site is down on Sunday</p></div>" * (page_id % 4 == 0)
    return (
        f"{alert}<div class=a><p>{prose(-1, 200)}</p><p>Since 1999</p></div>"
        f"<div class=b><div class=c><h2>{blocks[0]}</h2>{paragraphs}<p>Tell your friends!</p></div>"
        f"<div class=d><p>Most read</p><p>{prose(f'teaser {page_id}', 12)}</p></div></div>"
    )


def make_template_page(template, blocks, last_class=""):
    """Build a page with a long boilerplate block and a notice specific to the given template."""
    paragraphs = "".join(f"<p>{block}</p>" for block in blocks[1:-1])
    return (
        f"<div class=a{template}><p>{prose(template, 200)}</p><p>Since 1999</p></div>"
        f"<div class=b{template}><h2>{blocks[0]}</h2>{paragraphs}"
        f"<p class='{last_class}'>{blocks[-1]}</p><p>More in section {template}</p></div>"
    )


def extract_single_host_texts(spark, pages, wrappers=None):
    rows = [(n, f"//a.example/{n}", page) for n, page in enumerate(pages)]
    return collect_values(
        extract_main_text(make_pages_df(spark, rows), wrappers).orderBy("page_id"),
        "text",
    )


@pytest.mark.parametrize(
    "html, text",
    [
        (SAMPLE_HTML, "Title\nOne two\nThree\nFour"),
        ("<p>a<b>b<i>c</b> \n d<p>e<br>f</P>g", "abc d\ne\nf\ng"),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#xe9;&eacute;&nbsp;&am 1 < 2",
            "<p> &amp; ééé &am 1 < 2",
        ),
        ('<script>x="</p>"</SCRIPT><!-- <p>no --><p title="a>b">yes<!-- cut', "yes"),
        (
            "<div><a href=1>Home</a> | <a href=2>News</a></div><p>See <a href=3>this</a>",
            "See this",
        ),
        (
            "<form><div><h1>Title</h1><p>One</p><p>Two</p></div></form>",
            "Title\nOne\nTwo",
        ),
        ('<main><div class="sidebar-wrap"><article><h1>Title</h1><p>One', "Title\nOne"),
        (
            "<div><h1>Title</h1><p>The whole story</div><article>More",
            "Title\nThe whole story",
        ),
        (
            "<table><tr><td>Side<td><p>The story<p>goes on<tr><td>Foot",
            "The story\ngoes on",
        ),
        (
            "<div><p>The story<p>ends</div><div>" + "<div><p>Ann<p>No!</div>" * 5,
            "The story\nends",
        ),
        ("<h1>Title</h2><table><tr><td>a<td>b<tr><td>c</table>", "Title\na\nb\nc"),
        (
            "<div><div><h1>Title</h1></div><div><p>Body text<p>More</div>",
            "Title\nBody text\nMore",
        ),
        pytest.param("<div>" * 5000 + "deep", "deep", id="deep"),
        pytest.param("&#" + "9" * 5000 + ";", "\ufffd", id="huge reference"),
    ],
)
def test_extracts_article_without_wrapper(html, text):
    assert extract_article_text(html) == text


@pytest.mark.parametrize("depth", [0, 97, 98, 99, 150, 5000])
def test_removes_boilerplate_and_keeps_article_at_any_depth(depth):
    html = (
        "<form><article><header><h1>Title</h1><p>By someone</header><p>One</p><nav>Home</nav>"
        "<aside><p>Teaser</aside><div class=ad>Buy</div><p hidden>Unseen</p><form>Mail</form>"
        "<div><a href=1>Up</a> <a href=2>Next</a></div><p>Two</p><div id=comments><p>No!</div>"
        "<footer>Filed under x</footer></article></form>"
    )
    assert extract_article_text("<div>" * depth + html) == "Title\nOne\nTwo"


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_trimmed_nonempty_blocks(fragments):
    text = extract_article_text("".join(fragments))
    assert not text or all(line == line.strip() != "" for line in text.split("\n"))


def test_tree_matching_preserves_order_and_ancestry_and_prefers_equal_text():
    left = parse_page("<div><p>a</p><p>same</p></div><h2>x</h2><ul><li>moved</ul>")
    right = parse_page(
        "<h1>new</h1><div><p>b<p>c<p>same</div><h2>y</h2><ol><li>moved</ol>"
    )
    text_pairs = {(a.text, b.text) for a, b in match_trees(left, right) if a.text}
    assert text_pairs == {("a", "b"), ("same", "same"), ("x", "y")}


def test_matches_equal_text_in_long_sibling_lists_of_different_lengths():
    def make_tree(prefix, length):
        texts = ("notice" if n == 100 else f"{prefix} {n}" for n in range(length))
        return parse_page("".join(f"<p>{text}" for text in texts))

    pairs = match_trees(make_tree("left", 150), make_tree("right", 400))
    assert ("notice", "notice") in {(a.text, b.text) for a, b in pairs}


@pytest.mark.parametrize("seed", range(5))
def test_long_sibling_list_alignment_matches_full_alignment_score(seed, monkeypatch):
    def make_random_tree():
        templates = [
            "<p>{}</p>",
            "<h2>{}</h2>",
            "<div>{}</div>",
            "<div><p>{}<p>{}</div>",
        ]
        blocks = rng.choices(templates, k=rng.randrange(130, 300))
        return parse_page(
            "".join(block.format(*rng.sample(range(60), 2)) for block in blocks)
        )

    def compute_alignment_score():
        return sum(
            3 if a.digest == b.digest != 0 else 1 for a, b in match_trees(left, right)
        )

    rng = random.Random(seed)
    left = make_random_tree()
    right = make_random_tree()
    actual_score = compute_alignment_score()
    monkeypatch.setattr(html_tree, "_SIBLINGS_AT_ONCE", 300)
    assert actual_score == compute_alignment_score()


def test_wrapper_removes_unlabeled_boilerplate(spark_as_if_large):
    articles = [
        make_article_blocks(article_id, 2 + article_id % 5) for article_id in range(300)
    ]
    # This article is shorter than the adjacent teaser; the host's other pages identify its slot.
    articles.append(make_article_blocks(301, 1, words=3))
    rows = [
        (n, f"https://News.example/{n}", make_unlabeled_page(n, blocks))
        for n, blocks in enumerate(articles)
    ]
    assert extract_article_text(rows[1][2]) != "\n".join(articles[1])
    result_df = extract_main_text(make_pages_df(spark_as_if_large, rows))
    assert sorted(collect_rows(result_df, "page_id", "text")) == list(
        enumerate(map("\n".join, articles))
    )


def test_wrapper_applies_to_unseen_pages_from_same_host_only(spark):
    training_rows = [
        (n, f"http://a.example/{n}", make_unlabeled_page(n, make_article_blocks(n, 3)))
        for n in range(1, 4)
    ]
    blocks = make_article_blocks(9, 12)
    page = make_unlabeled_page(9, blocks)
    unseen_rows = [(1, "https://a.example/new", page), (2, "//b.example", page)]
    result_df = extract_main_text(
        make_pages_df(spark, unseen_rows),
        induce_wrappers(make_pages_df(spark, training_rows)),
    )
    assert collect_values(result_df.orderBy("page_id"), "text") == [
        "\n".join(blocks),
        "\n".join([*blocks, "Tell your friends!"]),
    ]


def test_induces_wrapper_for_each_host_template(spark_as_if_large):
    articles = [make_article_blocks(article_id, 2) for article_id in range(24)]
    pages = [
        make_template_page("uvwxyz"[n % 6], blocks) for n, blocks in enumerate(articles)
    ]
    assert extract_single_host_texts(spark_as_if_large, pages) == list(
        map("\n".join, articles)
    )


def test_templates_learned_from_rare_layouts_generalize_to_unseen_layouts(spark):
    articles = [make_article_blocks(article_id, 2) for article_id in range(24)]
    pages = [
        make_template_page("uvwxyz"[n % 6], blocks, "k" * (n + 1))
        for n, blocks in enumerate(articles)
    ]
    training_df = make_pages_df(
        spark, [(n, "//a.example", page) for n, page in enumerate(pages[:18])]
    )
    assert extract_single_host_texts(
        spark, pages, induce_wrappers(training_df)
    ) == list(map("\n".join, articles))


def test_article_revisions_with_distinct_layout_are_not_treated_as_template(spark):
    articles = [make_article_blocks(article_id, 3) for article_id in range(8)]
    revisions = [[*make_article_blocks(9, 3), f"Updated {n} times"] for n in range(3)]
    pages = [make_template_page("u", blocks) for blocks in articles]
    pages += [make_template_page("u", blocks, "k") for blocks in revisions]
    assert extract_single_host_texts(spark, pages) == list(
        map("\n".join, articles + revisions)
    )


def test_article_duplicates_and_revisions_are_not_treated_as_template(spark):
    def make_page(blocks):
        return f"<article><h1>{blocks[0]}</h1><p>{'<p>'.join(blocks[1:])}</article>"

    cases = [("copies", make_article_blocks(1, 3))] * 20 + [
        ("copies", make_article_blocks(n, 3)) for n in (2, 3)
    ]
    cases += [
        ("versions", [*make_article_blocks(4, 3), f"Updated {n} times"])
        for n in range(5)
    ]
    rows = [
        (n, f"http://{host}.example/", make_page(blocks))
        for n, (host, blocks) in enumerate(cases)
    ]
    result_df = extract_main_text(make_pages_df(spark, rows)).orderBy("page_id")
    assert collect_values(result_df, "text") == [
        "\n".join(blocks) for _, blocks in cases
    ]


def test_handles_edge_case_pages_duplicate_rows_and_extra_columns(spark):
    rows = [
        (None, None, "<p>😀"),
        (None, None, "<p>😀"),
        (1, "no url", None),
        (2, "//a.example", ""),
    ]
    expected = [(None, None, "😀", 1)] * 2 + [
        (1, "no url", "", 0),
        (2, "//a.example", "", 0),
    ]
    for page_id in range(3, 6):
        text = "\n".join(prose(page_id, 3000).split())
        rows.append((page_id, "//long.example", "<p>" + text.replace("\n", "<p>")))
        expected.append((page_id, "//long.example", text, len(text)))
    result_df = extract_main_text(with_clashing_columns(make_pages_df(spark, rows)))
    assert sort_rows_null_safe(collect_rows(result_df)) == sort_rows_null_safe(expected)


def test_handles_empty_input(spark):
    assert collect_rows(extract_main_text(make_pages_df(spark, []))) == []
