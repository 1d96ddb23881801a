"""Test per-site line deduplication against hand-computed results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from parwatch.llm.columns import extract_host
from parwatch.llm.line_dedup import drop_boilerplate_lines
from tests.llm import texts


def collect_clean_text(pages, site, **options) -> dict:
    return {
        row[0]: row.clean_text
        for row in drop_boilerplate_lines(pages, site, **options).collect()
    }


def test_drops_line_only_from_hosts_where_it_is_frequent(spark):
    shop = [
        (n, f"https://Shop.example:8080/{n}", f"Free delivery\nitem {n}")
        for n in range(4)
    ]
    news = [
        (n, f"http://news.example/{n}", "Free delivery\n" * (n < 13) + f"story {n}")
        for n in range(10, 20)
    ]
    pages = spark.createDataFrame(shop + news, "page_id INT, url STRING, text STRING")
    expected = {n: f"item {n}" for n, _, _ in shop} | {n: text for n, _, text in news}
    assert (
        collect_clean_text(pages, extract_host("url"), ratio=0.5, min_pages=2)
        == expected
    )


def test_ratio_threshold_is_exclusive_and_counts_each_page_once(spark):
    rows = [
        (0, "half\nmost\nloud\nloud\nloud"),
        (1, "half\n  most\r\n\nend"),
        (2, "most\n\nmost"),
        (3, "\n"),
    ]
    expected = {0: "half\nloud\nloud\nloud", 1: "half\n\nend", 2: "", 3: "\n"}
    assert (
        collect_clean_text(
            texts.make_documents(spark, rows), "source", ratio=0.5, min_pages=2
        )
        == expected
    )


def test_skips_small_sites_and_treats_null_as_a_site(spark):
    rows = [(n, f"menu\nown {n}", "small" if n < 4 else None) for n in range(9)]
    expected = {n: text if n < 4 else f"own {n}" for n, text, _ in rows}
    assert collect_clean_text(texts.make_documents(spark, rows), "source") == expected


def test_site_with_thousands_of_boilerplate_lines(spark):
    template = "\n".join(f"line {n}" for n in range(5000))
    docs = texts.make_documents(spark, [(n, f"{template}\nown {n}") for n in range(6)])
    assert collect_clean_text(docs, "source") == {n: f"own {n}" for n in range(6)}


@pytest.mark.parametrize(
    ("count_copies", "left_of_copies"), [(True, ""), (False, "much\ncopied")]
)
def test_heavily_duplicated_page(spark, count_copies, left_of_copies):
    docs = texts.make_documents(
        spark,
        [(n, f"menu\nown {n}" if n % 3 else "menu\nmuch\ncopied") for n in range(300)],
    )
    expected = {n: f"own {n}" if n % 3 else left_of_copies for n in range(300)}
    assert collect_clean_text(docs, "source", count_copies=count_copies) == expected


def test_uncounted_duplicates_do_not_lower_boilerplate_ratio(spark):
    docs = texts.make_documents(
        spark, [(n, f"menu\nown {n}" if n < 5 else "copied") for n in range(1000)]
    )
    assert collect_clean_text(docs, "source", count_copies=False) == {
        n: f"own {n}" if n < 5 else "copied" for n in range(1000)
    }


@pytest.mark.parametrize("count_copies", [True, False])
def test_returns_each_edge_case_row_once(spark, count_copies):
    result = drop_boilerplate_lines(
        texts.make_documents(spark, texts.make_edge_case_rows()),
        "source",
        count_copies=count_copies,
    )
    expected = [
        (n, text or "", len(text.split("\n")) if text else 0, 0)
        for n, text, _ in texts.make_edge_case_rows()
    ]
    actual = result.select("doc_id", "clean_text", "n_lines", "n_dropped").collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_empty_input_and_conflicting_columns(spark):
    assert collect_clean_text(texts.make_documents(spark, []), "source") == {}
    docs = texts.with_conflicting_columns(texts.make_documents(spark, [(1, "a")]))
    texts.assert_conflicting_columns_preserved(
        drop_boilerplate_lines(docs, "source"), "clean_text"
    )


def test_extract_host(spark):
    host_by_url = {
        "HTTPS://me:pw@WWW.Example.org:443/a b?c=@#d": "www.example.org",
        "example.org/path": "example.org",
        "//cdn.example?x": "cdn.example",
        "http://[::1]:80/": "[::1]",
        "/relative": None,
        None: None,
    }
    urls = spark.createDataFrame([(url,) for url in host_by_url], "url STRING")
    assert dict(urls.select("url", extract_host(F.col("url"))).collect()) == host_by_url
