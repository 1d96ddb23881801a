"""Entry points that run each corpus operator on a directory of tables: ``query(spark, data_dir) -> DataFrame``.

The queries return digests instead of long texts, so that two runs are cheap to compare. Queries that can be expressed
in plain SQL have a ``*_SQL`` reference implementation (DuckDB dialect), and the tests check that the results match.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parwatch.llm import corpus, curriculum, line_dedup, secret_scan
from parwatch.llm.columns import collapse_whitespace, word_count
from parwatch.llm.corpus import read_corpus_table
from parwatch.llm.exact_dedup import mark_exact_duplicates
from parwatch.llm.grid_join import link_similar_vectors
from parwatch.llm.jaccard_join import jaccard_components
from parwatch.llm.style_tree import extract_main_text
from parwatch.llm.token_counts import count_tokens
from parwatch.llm.toxicity import score_toxicity
from parwatch.llm.trie_bpe import encode_documents
from parwatch.sources import scratch


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in the tiered curriculum and its first position in the training order."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sizes_df = scratch.materialize(
        docs.select("doc_id", "source", word_count("text").alias("size")), "sizes"
    )
    plan = curriculum.plan_mix(
        sizes_df, corpus.tiered_schedule(sizes_df), "size", key=["doc_id", "size"]
    )
    first_epoch_df = curriculum.training_order(plan, keep_unused=True).filter(
        "epoch = 0 OR epoch IS NULL"
    )
    first_position = F.col("position").alias("first_position")
    return first_epoch_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", first_position
    )


EXACT_DUPLICATES_SQL = r"""
WITH hashed AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id NULLS LAST) = 1 AS kept, text_sha256
FROM hashed WINDOW copies AS (PARTITION BY text_sha256)
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates after collapsing whitespace, and mark which document to keep in each group."""
    normalized_text = collapse_whitespace("text")
    passthrough_cols = ["doc_id", F.sha2(normalized_text, 256).alias("text_sha256")]
    marked_df = mark_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents"),
        normalized_text,
        carry=passthrough_cols,
    )
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


SITE_LINE_DEDUP_SQL = f"""
WITH pages AS MATERIALIZED (
    SELECT row_number() OVER () AS page, count(*) OVER (PARTITION BY source) AS site_pages, doc_id, source,
           CASE WHEN text <> '' THEN string_split(text, chr(10)) ELSE [] END AS lines
    FROM documents
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (SELECT page, source, site_pages, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM pages)
), boilerplate AS (
    SELECT source, bare FROM lines WHERE bare <> '' GROUP BY source, bare, site_pages
    HAVING count(DISTINCT page) >= {line_dedup.MIN_PAGES}
       AND count(DISTINCT page) / site_pages > {line_dedup.BOILERPLATE_RATIO}
), kept AS (
    SELECT page, string_agg(line, chr(10) ORDER BY place) AS text, count(*) AS n_kept
    FROM lines l ANTI JOIN boilerplate b ON l.source IS NOT DISTINCT FROM b.source AND l.bare = b.bare
    GROUP BY page
)
SELECT doc_id, source, coalesce(text, '') AS text, len(lines) AS n_lines, len(lines) - coalesce(n_kept, 0) AS n_dropped
FROM pages LEFT JOIN kept USING (page)
"""


def site_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove site-level boilerplate lines from each document, using ``source`` as the site."""
    cleaned_df = line_dedup.drop_boilerplate_lines(
        read_corpus_table(spark, data_dir, "documents"), "source"
    )
    return cleaned_df.select(
        "doc_id", "source", F.col("clean_text").alias("text"), "n_lines", "n_dropped"
    )


NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc, string_agg(word, ' ') OVER (
        PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM (SELECT doc, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc, count(*) AS size FROM shingles GROUP BY doc
), sharing AS (
    SELECT a.doc AS one, b.doc AS other, count(*) AS shared FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM sharing JOIN sizes a ON a.doc = one JOIN sizes b ON b.doc = other
    WHERE 100 * shared >= 80 * (a.size + b.size - shared)
), reach (doc, reached) AS (
    SELECT doc, doc FROM worded UNION SELECT doc, other FROM reach JOIN links ON one = reached
)
SELECT any_value(own.doc_id) AS doc_id, coalesce(any_value(size), 0) AS n_shingles,
       min(others.doc_id) AS component_id, count(*) AS component_size
FROM worded own JOIN reach USING (doc) LEFT JOIN sizes USING (doc) JOIN worded others ON others.doc = reached
GROUP BY own.doc
"""


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, at Jaccard similarity >= 0.8 over five-word shingles."""
    return jaccard_components(read_corpus_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of the regex-matched spans, and all secret spans."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scanned_df = secret_scan.find_secrets(
        docs, secret_scan.fit_log_ratios(secret_scan.build_labelled_samples(docs))
    )

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def count_secrets(kind: str) -> Column:
        return F.array_size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return scanned_df.select(
        "doc_id",
        *map(count_secrets, secret_scan.PATTERNS),
        F.sha2(format_spans(filter_secrets(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets(secret_scan.RANDOM_KIND),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page as a single line."""
    extracted_df = extract_main_text(
        read_corpus_table(spark, data_dir, "pages"), separator=" "
    )
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the held-out third of the corpus."""
    scored_df = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        corpus.train_corpus_toxicity_model(spark, data_dir),
    )
    return scored_df.select(
        "doc_id", corpus.is_held_out().alias("held_out"), "score", "predicted"
    )


def bpe_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = corpus.load_vocabulary(corpus.ENCODING_VOCABULARY, tokenizer_dir)
    return encode_documents(
        read_corpus_table(spark, data_dir, "documents"), vocabulary, decode=True
    ).select(
        "doc_id",
        F.array_size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    vocabulary = corpus.load_vocabulary(corpus.COUNTING_VOCABULARY, tokenizer_dir)
    counts_df = count_tokens(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    )
    return counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches at cosine similarity >= 0.9, its connected component, and whether to keep it."""
    return link_similar_vectors(read_corpus_table(spark, data_dir, "embeddings"))
