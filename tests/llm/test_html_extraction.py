"""Tests for HTML main-text extraction. All sites and pages are synthetic."""

import html
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F

from spendcast.llm import html_extraction
from spendcast.llm.html_extraction import extract_main_text, induce_wrappers
from spendcast.llm.html_trees import parse
from spendcast.llm.queries import page_texts, read_corpus_table
from spendcast.llm.wrappers import (
    Slot,
    extract_main_blocks,
    match_trees,
    merge,
    build_outline,
)
from spendcast.sources.tables import create_small_table
from tests.llm.corpora import collect_by_id, generate_text, with_clashing_columns


def pages(spark, rows):
    return create_small_table(spark, rows, "page_id long, url string, html string")


@pytest.fixture(scope="module")
def sample_articles(sample_dir):
    articles = {}
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article_html)
        )
        articles[page["page_id"]] = "\n".join(filter(None, blocks))
    return articles


def test_extracts_articles_from_sample_pages(spark, sample_dir, sample_articles):
    actual = collect_by_id(page_texts(spark, sample_dir), "page_id")
    assert {i: row.text for i, row in actual.items()} == sample_articles
    assert all(row.n_chars == len(row.text) for row in actual.values())


def test_wrappers_extract_sample_articles_without_semantic_markup(
    spark, sample_dir, sample_articles
):
    generic_html = F.regexp_replace(
        "html", '<(/?)(?:nav|article|footer|div class="ad")>', "<$1div>"
    )
    actual = collect_by_id(
        extract_main_text(
            read_corpus_table(spark, sample_dir, "pages").withColumn(
                "html", generic_html
            )
        ),
        "page_id",
    )
    assert sum(
        actual[i].text == text for i, text in sample_articles.items()
    ) >= 0.99 * len(sample_articles)


def build_shop_page(n):
    blocks = [f"Story {n}", *(generate_text(10 * n + k, 15) for k in range(1 + n % 4))]
    body = "".join(f"<p>{block}" for block in blocks[1:])
    banner = '<div class="z">Closed on Monday</div>' * (n % 2)
    page = (
        f'{banner}<div class="a"><p>{generate_text(999, 300)}</p></div><div class="b"><h1>{blocks[0]}</h1>'
        f'<div class="c">{body}<p>Thanks for reading.<div class="d">Tell a friend</div></div>'
        f'<div class="e">Offer {n}</div></div>'
    )
    return page, "\n".join(blocks)


def test_constant_nodes_are_boilerplate_even_when_longer_than_article(
    spark, no_broadcasts
):
    rows = [
        (n, f"https://Shop.example:8080/{n}", build_shop_page(n)[0]) for n in range(30)
    ]
    wrappers = induce_wrappers(pages(spark, rows), fan_in=3)
    (site,) = wrappers.collect()
    assert (site.host, Slot.loads(site.wrapper).pages) == ("shop.example", 30)
    assert induce_wrappers(
        pages(spark, rows[::-1]).repartition(7), fan_in=3
    ).collect() == [site]

    pages_df = pages(
        spark,
        [
            *rows,
            (77, "http://shop.example/new", build_shop_page(77)[0]),
            (-1, None, build_shop_page(1)[0]),
        ],
    )
    actual = collect_by_id(extract_main_text(pages_df, wrappers), "page_id")
    assert generate_text(999, 300) in actual.pop(-1).text
    assert {n: row.text for n, row in actual.items()} == {
        n: build_shop_page(n)[1] for n in [*range(30), 77]
    }


def test_large_host_merge_is_distributed_across_tasks_without_broadcast(
    spark, no_broadcasts, configure, monkeypatch
):
    def record_task_ids(wrappers):
        """Stub the merge to record which task first processed each page."""
        task = f"task{TaskContext.get().partitionId()}"
        return " ".join(
            wrapper if wrapper.startswith("task") else task for wrapper in wrappers
        )

    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(html_extraction, "_merge_all", record_task_ids)
    rows = [(n, f"https://shop.example/{n}", build_shop_page(n)[0]) for n in range(200)]
    (site,) = induce_wrappers(pages(spark, rows), fan_in=6).collect()
    pages_per_task = Counter(site.wrapper.split())
    assert pages_per_task.total() == 200 and max(pages_per_task.values()) < 100


def test_tree_matching_preserves_order_and_prefers_larger_subtrees():
    left = build_outline(
        parse("<div><p>a</p></div><section></section><div><p>b</p><ul><li>c</ul></div>")
    )
    right = build_outline(parse("<div><p>x</p><ul><li>y</ul></div><section></section>"))
    pairs = match_trees(left, right)
    assert len(pairs) == 5 and pairs[left.children[2]] is right.children[0]
    merged = [(slot.label, slot.pages) for slot in merge(left, right).children]
    assert merged == [("div", 1), ("section", 1), ("div", 2), ("section", 1)]


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("just < text &amp; more", ["just < text & more"]),
        (
            "<P>a\n\t<B>b</B>c &lt;p&gt; &#233;&eacute;&nbsp;d<p>e<br>f",
            ["a bc <p> éé d", "e", "f"],
        ),
        (
            '<title>t</title><p title="a>b">x <script>"</p>"</script><!-- <p>no -->y<style>p{}</style>',
            ["x y"],
        ),
        (
            '<p>a <span class="ad"><span>buy</span> now</span>b<button>ok</button><p hidden>c',
            ["a b"],
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>T</h1></header><p>b</article><aside>c",
            ["T", "b"],
        ),
        (
            '<article><p>a<form>f</form><div id="userComments"><article><p>a long comment</article></div>',
            ["a"],
        ),
        (
            '<form><div class="with-sidebar"><main><p>a</main><div class="sidebar">s</div></div></form>',
            ["a"],
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table></article>",
            list("abcde"),
        ),
        (
            "<main><section><p>a</section><section><p>a much longer one</section></main>",
            ["a", "a much longer one"],
        ),
        (
            '<ul><li><a href="/">Home page</a></ul><p>See <a href="/x">this</a>.',
            ["See this."],
        ),
        (
            '<div class="has-ads"><div class="post-header"><h1>T</h1></div><div><p>Body</div></div>',
            ["T", "Body"],
        ),
        ("<div><h1>Site</h1></div><article><h1>T</h1><p>b</article>", ["T", "b"]),
        (
            "<div><h1>T</h1><p>The story</div><div><p>What readers say</div>",
            ["T", "The story"],
        ),
        (
            "<main><div><h1>T</h1><p>A long lead</div><p>Body</main>",
            ["T", "A long lead", "Body"],
        ),
        ("<h1>A long headline</h1><div>Body</div>", ["A long headline", "Body"]),
        (
            "<div><h1>T</h1><p>Lead</div><div><p>A much longer body</div>",
            ["T", "Lead", "A much longer body"],
        ),
        ('<p>cut <a href="', ["cut"]),
        ("<div>" * 3000 + "deep<p>er", ["deep", "er"]),
        (f"<p>&#{'9' * 5000}; &#{'0' * 5000}65; &#000000000;", ["\ufffd A \ufffd"]),
    ],
    ids=range(19),
)
def test_extracts_blocks_without_wrapper(page, blocks):
    assert extract_main_blocks(parse(page), None) == blocks


def test_page_with_many_elements_is_not_truncated():
    def build_page(prefix):
        return parse(
            "<article>" + "".join(f"<div><p>{prefix} {n}</div>" for n in range(1024))
        )

    wrapper = merge(
        build_outline(build_page("first")), build_outline(build_page("second"))
    )
    assert [slot.pages for slot in wrapper.slots()] == [2] * (2 + 2 * 1024)
    assert extract_main_blocks(build_page("first"), wrapper) == [
        f"first {n}" for n in range(1024)
    ]


def test_finds_article_after_thousands_of_elements():
    def build_page(n, tag):
        listing = "".join(f"<div>Entry {k}</div>" for k in range(2000))
        return parse(
            f"<div>{listing}</div><div><{tag}><h1>Story {n}</h1><p>{generate_text(n, 30)}</{tag}></div>"
        )

    assert extract_main_blocks(build_page(1, "article"), None) == [
        "Story 1",
        generate_text(1, 30),
    ]
    for tag in ("article", "div"):
        wrapper = merge(
            build_outline(build_page(1, tag)), build_outline(build_page(2, tag))
        )
        assert extract_main_blocks(build_page(1, tag), wrapper) == [
            "Story 1",
            generate_text(1, 30),
        ]


def test_removes_boilerplate_from_every_layout_of_a_host(spark, no_broadcasts):
    def build_page(n):
        layout = "".join(chr(ord("a") + int(digit)) for digit in str(n // 2))
        return f'<div class="layout-{layout}"><h1>Story {n}</h1><p>{generate_text(n, 9)}<div>Tell a friend</div></div>'

    rows = [(n, f"https://shop.example/{n}", build_page(n)) for n in range(600)]
    edge_case_rows = [
        rows[0],
        (-1, "https://shop.example/", None),
        (-2, None, "<p>x"),
        (-3, "https://small.example/", "<p>y"),
    ]
    wrappers = induce_wrappers(pages(spark, rows + edge_case_rows))
    actual = extract_main_text(pages(spark, rows + edge_case_rows), wrappers).collect()
    expected = [
        (-3, "y"),
        (-2, "x"),
        (-1, ""),
        *((n, f"Story {n}\n{generate_text(n, 9)}") for n in [0, *range(600)]),
    ]
    assert sorted((row.page_id, row.text) for row in actual) == expected
    assert (
        len(collect_by_id(wrappers, "host")["shop.example"].wrapper)
        > html_extraction.WHOLE_WRAPPER_BYTES
    )


def test_wide_tree_match_count_equals_reference_recurrence():
    def generate_tree(width, depth):
        children = [
            generate_tree(rng.randint(0, 3), depth - 1)
            for _ in range(width if depth else 0)
        ]
        return Slot("" if depth == 3 else rng.choice("abc"), 1, 0, 0, {}, children)

    def count_max_matches(left, right):
        if left.label != right.label:
            return 0
        row = [0] * (len(right.children) + 1)
        for left_child in left.children:
            prev_row, row = row, [0]
            for j, right_child in enumerate(right.children):
                row.append(
                    max(
                        row[j],
                        prev_row[j + 1],
                        prev_row[j] + count_max_matches(left_child, right_child),
                    )
                )
        return row[-1] + 1

    rng = random.Random(8)
    for width in (1, 5, 64, 65, 200):
        left, right = generate_tree(width, 3), generate_tree(150, 3)
        assert len(match_trees(left, right)) == count_max_matches(left, right)
        assert merge(left, right).size == left.size + right.size - count_max_matches(
            left, right
        )


@pytest.mark.parametrize("depth", [99, 100, 101, 5000])
def test_detects_boilerplate_and_articles_at_any_depth(depth):
    def build_page(n):
        # Synthetic malformed page with unclosed divs.
        article = f'<article><header><h1>Story {n}</h1></header><div class="ad">Buy</div><p>Body {n}</article>'
        boilerplate = (
            f'<div id="comments">Nice {n}</div><footer>Page {n}</footer>'
            + f"<div>{generate_text(n, 40)}</div>" * n
        )
        return parse(
            "<div>" * depth
            + f"<nav>Menu {n}</nav><form><main>{article}</main></form>{boilerplate}"
        )

    wrapper = Slot.loads(
        merge(build_outline(build_page(1)), build_outline(build_page(2))).dumps()
    )
    assert (
        extract_main_blocks(build_page(1), None)
        == extract_main_blocks(build_page(1), wrapper)
        == ["Story 1", "Body 1"]
    )


HTML_FRAGMENTS = "<div> </div> <p> </p> <li> <svg> </svg> <nav> <article> <h1> <td> < > <!-- = \" ' & a b".split()
TAG_SOUP = st.lists(
    st.sampled_from([*HTML_FRAGMENTS, "<a href=x>", " "]), max_size=40
).map("".join)


@settings(deadline=None)
@given(st.lists(TAG_SOUP, min_size=2, max_size=2))
def test_tag_soup_yields_nonempty_normalized_blocks(html_docs):
    wrapper = Slot.loads(
        merge(*(build_outline(parse(html_doc)) for html_doc in html_docs)).dumps()
    )
    assert all(
        block and block == " ".join(block.split())
        for block in extract_main_blocks(parse(html_docs[0]), wrapper)
    )


def test_handles_edge_case_rows(spark):
    duplicate_html = "<article><p>Same text</article>"
    long_text = generate_text(1, 50_000)
    rows = [
        (1, None, None),
        (2, "http://a.example", ""),
        (3, "not a url", "<p>x"),
        (None, "http://a.example", long_text),
    ]
    rows += [(5, "http://copies.example/", duplicate_html)] * 7
    actual = extract_main_text(with_clashing_columns(pages(spark, rows))).collect()
    expected = [(1, ""), (2, ""), (3, "x"), (None, long_text), *[(5, "Same text")] * 7]
    assert sorted(((row.page_id, row.text) for row in actual), key=repr) == sorted(
        expected, key=repr
    )
    assert extract_main_text(pages(spark, [])).collect() == []
