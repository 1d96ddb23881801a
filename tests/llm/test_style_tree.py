"""Test main-text extraction on synthetic sites, using entropy alone and combined with markup hints."""

from collections import Counter

import pytest

from parwatch.llm.page_outline import FURNITURE, Outline
from parwatch.llm.style_tree import extract_main_text
from tests.llm import texts


def make_pages(spark, rows):
    return spark.createDataFrame(list(rows), "page_id BIGINT, url STRING, html STRING")


def collect_main_text(spark, rows, **options) -> dict:
    return {
        row.page_id: row.text
        for row in extract_main_text(make_pages(spark, rows), **options).collect()
    }


def make_story(n: int) -> list[str]:
    return [
        f"Story {n}",
        *(texts.make_prose(25, (n, line)) for line in range(1 + n % 4)),
        "Thanks for reading.",
    ]


def make_unmarked_page(n: int, slogan: str = "The daily nonsense") -> str:
    """Build a page with no markup hints and more template text than main content."""
    notice = f"<div class=q4>{texts.make_prose(20, 'notice')}</div>" * (n % 2)
    body = "".join(f"<p>{line}" for line in make_story(n))
    return (
        f"<body>{notice}<div><div>{slogan}</div><div>{texts.make_prose(150, 'about us')}<div>Visitor {n}</div></div>"
        f"<div>{body}<div class=k9>Tell your friends about us</div></div>"
        f"<ul><li><a href=/{n}>{texts.make_prose(9, (n, 'teaser'))}</a></ul></div>Printed on recycled bits</body>"
    )


@pytest.mark.parametrize("trust_markup", [True, False])
def test_entropy_removes_template_without_markup_hints(spark, trust_markup):
    rows = [(n, f"https://a.example/{n}", make_unmarked_page(n)) for n in range(12)]
    assert collect_main_text(spark, rows, trust_markup=trust_markup) == {
        n: "\n".join(make_story(n)) for n in range(12)
    }


def test_style_trees_are_built_per_host(spark):
    rows = [(n, f"https://a.example/{n}", make_unmarked_page(n)) for n in range(8)]
    rows += [
        (n, f"https://b.example/{n}", make_unmarked_page(n, slogan=f"Headline {n}"))
        for n in range(8, 16)
    ]
    actual = collect_main_text(spark, rows)
    assert actual[0].startswith("Story 0") and actual[8].startswith(
        "Headline 8\nStory 8"
    )


def test_keeps_branch_with_repeated_text_when_layout_varies(spark):
    def make_page(n: int, vary_layout: bool) -> str:
        tags = [
            ("p", "h2", "pre")[n // 3**position % 3 * vary_layout]
            for position in range(3)
        ]
        return f"<div>{texts.make_prose(50, n)}</div><div>" + "".join(
            f"<{tag}>stock</{tag}>" for tag in tags
        )

    actual = collect_main_text(
        spark, [(n, f"//host{n // 27}", make_page(n, n < 27)) for n in range(54)]
    )
    assert [n for n, text in sorted(actual.items()) if "stock" in text] == list(
        range(27)
    )


def test_markup_hints_remove_non_repeating_boilerplate(spark):
    html = """<!DOCTYPE html><html><head><title>Tab</title><style>p{}</style><script>var a="</p>"</script></head>
        <body class="has-sidebar"><header><h1>Site</h1></header><nav><a href="/">Home</a></nav><!-- <p>note -->
        <div id="cookieNotice">We use cookies</div><div class="with-sidebar"><main><article>
        <header><h1>Fish &amp; chips</h1></header><p title="a > b">One  <b>bo</b>ld<br>line &lt;p&gt;<p>Two&#x21;
        <div class="ad-slot">Buy</div><ul><li>Cod<li>Hake</ul><form><label>Mail</label></form>
        <section class="comments"><article><p>First!</p></article></section></article><div>More stories</div></main>
        <aside>Weather</aside></div><footer>&copy; Site</footer>"""
    expected = "Fish & chips One bold line <p> Two! Cod Hake"
    assert collect_main_text(
        spark, [(1, "https://lone.example/", html)], separator=" "
    ) == {1: expected}


def test_preserves_text_when_all_pages_are_duplicates(spark):
    rows = [
        (n, "https://mirror.example/", "<nav>Home</nav><div><p>The only story</div>")
        for n in range(6)
    ]
    assert set(collect_main_text(spark, rows).values()) == {"The only story"}


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("1 < 2 and 3 > 2", ["1 < 2 and 3 > 2"]),
        ("a</div></p>b<p", ["a", "b"]),
        ("<P CLASS=ad>gone<P>stays<!-- never closed <p>gone", ["stays"]),
        ("<b><div class=menu>gone</b> too</div>stays<script>never closed", ["stays"]),
        (
            "<table><tr><td class=nav>gone<td>stays<tr><td>also</table>",
            ["stays", "also"],
        ),
        (
            "<form><h1>Whole page</h1>in a form</form><div style='display: none'>gone</div>",
            ["Whole page", "in a form"],
        ),
        (
            "<div hidden>gone</div><pre>x = 1 <span class=comment># stays</span></pre>",
            ["x = 1 # stays"],
        ),
        (
            "<div class=site-header><h1>gone</h1></div><div class=postHeader>stays</div>too",
            ["stays", "too"],
        ),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"], id="long references"
        ),
        (
            "<article><h2>Teaser</h2></article><article><h1>Main</h1></article>",
            ["Main"],
        ),
    ],
)
def test_outline_handles_malformed_and_misleading_markup(html, blocks):
    outline = Outline(html)
    assert [
        block.text
        for block in outline.blocks
        if outline.containers[block.container].role != FURNITURE
    ] == blocks


def test_edge_case_rows(spark):
    long_text = texts.make_prose(300_000, "long")
    cases = [
        (1, None, None, ""),
        (2, "", "", ""),
        (None, "not a url", "<nav>only furniture</nav>", ""),
        (3, None, "plain", "plain"),
        (3, None, "plain", "plain"),
        (3, "//b", "<div>" * 5000 + "deep", "deep"),
        (4, "//c", f"<article>{long_text}", long_text),
    ]
    actual = extract_main_text(
        make_pages(spark, (case[:3] for case in cases))
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(cases)


def test_empty_input_and_conflicting_columns(spark):
    assert collect_main_text(spark, []) == {}
    texts.assert_conflicting_columns_preserved(
        extract_main_text(
            texts.with_conflicting_columns(make_pages(spark, [(1, "//a", "a")]))
        ),
        "text",
    )
