"""Remove boilerplate lines that appear on a large fraction of a site's pages.

Frequency is computed per site, so a line that is boilerplate on one site is preserved when quoted on another.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parwatch.llm.columns import pack_rows, unpack_rows, text_or_empty
from parwatch.operators.skew import join_null_safe
from parwatch.sources import scratch

BOILERPLATE_RATIO = 0.02
MIN_PAGES = 5

_TRIM_CHARS = " \t\x0b\x0c\r"


def find_boilerplate_lines(
    pages: DataFrame,
    site: Column | str,
    text: str = "text",
    *,
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
    count_copies: bool = True,
) -> DataFrame:
    """Return ``site``, ``line_hash``, ``pages`` and ``site_pages`` for lines on more than ``ratio`` of a site's pages.

    A line must also appear on at least ``min_pages`` pages, because every line exceeds the ratio on a small site.
    Lines are trimmed before comparison and counted once per page; blank lines are ignored. Every row counts as a
    page, including empty and duplicate rows, and rows with a null site are grouped as one site.

    If ``count_copies`` is false, pages with the same lines count once per site. Set it to false if documents have
    not been deduplicated yet; otherwise every line of a heavily duplicated page is classified as boilerplate.
    """
    if not 0 < ratio <= 1:
        raise ValueError("ratio must be above 0 and at most 1")
    hashed_pages = pack_rows(
        pages,
        site=site,
        hashes=F.array_distinct(F.transform(_split_lines(text), _line_hash)),
    ).drop("row")
    if not count_copies:
        hashed_pages = hashed_pages.distinct()
    site_sizes = hashed_pages.groupBy("site").agg(F.count("*").alias("site_pages"))
    # With a plain explode, Spark adds a filter for empty arrays that hashes every page two more times.
    occurrences = hashed_pages.select(
        "site", F.explode_outer("hashes").alias("line_hash")
    )
    counts = occurrences.groupBy("site", "line_hash").agg(F.count("*").alias("pages"))
    frequent_lines = counts.filter(
        (F.col("pages") >= min_pages) & (F.col("line_hash") != _line_hash(F.lit("")))
    )
    return join_null_safe(frequent_lines, site_sizes, ["site"]).filter(
        F.col("pages") / F.col("site_pages") > ratio
    )


def drop_boilerplate_lines(
    pages: DataFrame,
    site: Column | str,
    text: str = "text",
    *,
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
    count_copies: bool = True,
) -> DataFrame:
    """Add ``clean_text`` (the text minus lines flagged by ``find_boilerplate_lines``), ``n_lines`` and ``n_dropped``.

    All input rows are returned. Remaining lines are preserved verbatim and in order. Null or empty text has no lines.
    """
    boilerplate = find_boilerplate_lines(
        pages, site, text, ratio=ratio, min_pages=min_pages, count_copies=count_copies
    )
    lookup_tables = scratch.materialize(
        _build_lookup_tables(boilerplate), "boilerplate"
    )
    joined = join_null_safe(
        pack_rows(pages, site=site), lookup_tables, ["site"], "left"
    ).withColumn("lines", _split_lines(F.col("row")[text]))

    def is_content(line: Column) -> Column:
        bucket = F.col("table")[
            F.pmod(_line_hash(line), F.array_size("table")).cast("int")
        ]
        return ~F.coalesce(F.array_contains(bucket, _line_hash(line)), F.lit(False))

    result_cols = {
        "clean_text": F.array_join("content", "\n"),
        "n_lines": F.array_size("lines").cast("long"),
        "n_dropped": (F.array_size("lines") - F.array_size("content")).cast("long"),
    }
    return unpack_rows(
        joined.withColumn("content", F.filter("lines", is_content)).withColumns(
            result_cols
        ),
        *result_cols,
    )


def _build_lookup_tables(boilerplate: DataFrame) -> DataFrame:
    """Bucket each site's n boilerplate line hashes so that a lookup scans only about sqrt(n) of them.

    Regardless of the site's page count, n is less than its mean lines per page divided by the ratio.
    """
    site_hashes = boilerplate.groupBy("site").agg(
        F.collect_list("line_hash").alias("hashes")
    )
    with_bucket_count = site_hashes.withColumn(
        "buckets", F.ceil(F.sqrt(F.array_size("hashes")))
    )
    table_expr = "transform(sequence(0, buckets - 1), bucket -> filter(hashes, hash -> pmod(hash, buckets) = bucket))"
    return with_bucket_count.select("site", F.expr(table_expr).alias("table"))


def _split_lines(text: Column | str) -> Column:
    return F.when(text_or_empty(text) == "", F.array()).otherwise(
        F.split(text_or_empty(text), "\n")
    )


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(_TRIM_CHARS)))
