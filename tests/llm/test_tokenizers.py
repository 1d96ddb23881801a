"""Test both BPE operators against the ``tokenizers`` library, using published and synthetic vocabularies."""

import json
import os
import random
import sys
from collections import Counter
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from parwatch.llm import batches
from parwatch.llm.corpus import (
    COUNTING_VOCABULARY,
    ENCODING_VOCABULARY,
    load_vocabulary,
)
from parwatch.llm.token_counts import count_tokens
from parwatch.llm.trie_bpe import build_trie, decode_token_ids, encode_documents
from parwatch.llm.vocabulary import read_vocabulary, token_bytes
from tests.compare import get_physical_plan
from tests.llm import texts

FRAGMENTS = [
    *"a aa aaa e the The ing 's 'S 're 'll ' 1 23 . ... ! -- < | > <|endoftext|> <|startoftext|> <|ENDOFTEXT|>".split(),
    *"é é ́ İ ß ẞ Σ ΟΣ ǅ 日本 한 하 🙂 ² Ⅷ".split(),
    *["᷺", "̖", "\U00031350", "\U0001e6c0", "�", "​"],
    *[
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x00",
        "\x1c",
        "\x85",
        "\xa0",
        " ",
        " ",
        "　",
    ],
]
PARAMETRIZE_VOCABULARIES = pytest.mark.parametrize(
    "name", [ENCODING_VOCABULARY, COUNTING_VOCABULARY]
)


def get_vocabulary_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def write_modified_vocabulary(
    output_dir: Path, name: str, merges: list[list[str]] | None = None, **overrides
) -> str:
    """Copy a published vocabulary, overriding its settings or rebuilding it from its byte tokens and new merges."""
    spec = json.loads(Path(get_vocabulary_path(name)).read_text()) | overrides
    if merges is not None:
        byte_tokens = [
            token
            for token in spec["model"]["vocab"]
            if len(token.removesuffix("</w>")) == 1
        ]
        tokens = dict.fromkeys(byte_tokens + list(map("".join, merges)))
        spec["model"] |= {
            "vocab": {token: token_id for token_id, token in enumerate(tokens)},
            "merges": merges,
        }
        spec["added_tokens"] = []
    (output_dir / name).write_text(json.dumps(spec))
    return str(output_dir / name)


def assert_matches_reference_tokenizer(spark, path: str, rows: list[tuple]) -> None:
    reference = Tokenizer.from_file(path)
    vocabulary = read_vocabulary(path)
    docs = texts.make_documents(spark, rows)
    actual = count_tokens(
        encode_documents(docs, vocabulary, decode=True), vocabulary
    ).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(
        row[:2] for row in rows
    )
    for row in actual:
        ids = reference.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == ids, row.text
        assert row.decoded == reference.decode(ids, skip_special_tokens=False)
        assert (row.n_bytes, row.n_tokens) == (
            len((row.text or "").encode()),
            len(ids),
        ), row.text


@PARAMETRIZE_VOCABULARIES
def test_edge_case_rows_and_unicode_match_reference(spark, name):
    rng = random.Random(name)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 12))) for _ in range(4000)
    ]
    long_word = "".join(texts.make_words(5000, "one word"))
    assert_matches_reference_tokenizer(
        spark,
        get_vocabulary_path(name),
        [*texts.make_edge_case_rows(), *enumerate([*random_texts, long_word])],
    )


@PARAMETRIZE_VOCABULARIES
def test_dense_merges_over_three_letters(spark, tmp_path, name):
    rng, merges = random.Random(name), {}
    tokens = [
        *"abc",
        *("a</w> b</w> c</w>".split() if name == ENCODING_VOCABULARY else ()),
    ]
    while len(merges) < 200:
        left, right = rng.choices(
            tokens, [1 / len(token.removesuffix("</w>")) ** 3 for token in tokens], k=2
        )
        if "<" not in left and left + right not in merges:
            merges[left + right] = [left, right]
            tokens.append(left + right)
    words = [
        "".join(rng.choices("abc", [4, 2, 1], k=rng.randint(1, 30)))
        for _ in range(4000)
    ]
    assert_matches_reference_tokenizer(
        spark,
        write_modified_vocabulary(tmp_path, name, list(merges.values())),
        list(enumerate(words)),
    )


def test_custom_normalizer_and_pre_tokenizer_match_reference(spark, tmp_path):
    pre_tokenizer = {
        "type": "ByteLevel",
        "add_prefix_space": True,
        "trim_offsets": True,
        "use_regex": True,
    }
    path = write_modified_vocabulary(
        tmp_path,
        COUNTING_VOCABULARY,
        normalizer={"type": "NFKC"},
        pre_tokenizer=pre_tokenizer,
    )
    assert_matches_reference_tokenizer(
        spark,
        path,
        list(enumerate(["ﬁne ² words", "", "a<|endoftext|>b", "<|endoftext|>"])),
    )


@PARAMETRIZE_VOCABULARIES
def test_pre_tokenization_matches_reference_across_unicode_planes(name):
    reference = Tokenizer.from_file(get_vocabulary_path(name))
    split = load_vocabulary(name).split
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, sys.maxunicode, 97),
    ]
    for text in (
        f"A{chr(code_point)}\u0316b 1{chr(code_point)}" for code_point in code_points
    ):
        normalized = (
            reference.normalizer.normalize_str(text)
            if reference.normalizer is not None
            else text
        )
        expected = [
            token_bytes(word)
            for word, _ in reference.pre_tokenizer.pre_tokenize_str(normalized)
        ]
        assert [word.encode() for word in split(text)] == expected, ascii(text)


def test_rejects_out_of_order_merges(tmp_path):
    with pytest.raises(ValueError, match="comes before"):
        read_vocabulary(
            write_modified_vocabulary(
                tmp_path, COUNTING_VOCABULARY, [["ab", "c"], ["a", "b"]]
            )
        )


def test_decoding_skips_unknown_ids_and_replaces_truncated_utf8(spark):
    reference = Tokenizer.from_file(get_vocabulary_path(COUNTING_VOCABULARY))
    ids = reference.encode("né 🙂").ids
    df = spark.createDataFrame(
        [(ids,), (ids[:-1],), ([None, -1, 10**9, *ids],), ([],), (None,)],
        "ids ARRAY<BIGINT>",
    )
    actual = df.select(
        decode_token_ids("ids", load_vocabulary(COUNTING_VOCABULARY))
    ).collect()
    assert [row[0] for row in actual] == [
        "né 🙂",
        reference.decode(ids[:-1]),
        "né 🙂",
        "",
        "",
    ]


def test_token_limit_is_inclusive(spark):
    docs = texts.make_documents(
        spark, [(count, " a" * count) for count in (1024, 1025)]
    )
    counts_df = count_tokens(docs, load_vocabulary(COUNTING_VOCABULARY))
    assert dict(counts_df.select("n_tokens", "over_limit").collect()) == {
        1024: False,
        1025: True,
    }


def test_trie_stores_each_proper_prefix_once():
    branches = list(build_trie([b"tens", b"team", b"to", b"tease", b"t"]))
    assert [(depth, path) for depth, path, _ in branches] == [
        (0, b""),
        (0, b"tea"),
        (3, b"s"),
        (2, b"n"),
        (1, b""),
    ]


def test_full_cache_evicts_all_but_pinned_entries(monkeypatch):
    monkeypatch.setattr(batches, "MEMO_BYTES", 1)
    cache = batches.WordCache(lambda words: map(len, words), {"fixed": 0})
    cache.learn(["one", "fixed"])
    cache.learn(["three", "one"])
    cache.learn(["three"])
    assert cache.known == {"fixed": 0, "three": 5}


def test_empty_input_and_conflicting_columns(spark):
    vocabulary = load_vocabulary(ENCODING_VOCABULARY)
    empty_df = texts.make_documents(spark, [])
    assert (
        encode_documents(empty_df, vocabulary).collect()
        == count_tokens(empty_df, vocabulary).collect()
        == []
    )
    docs = texts.with_conflicting_columns(texts.make_documents(spark, [(1, "a")]))
    for operator, output_column in (
        (encode_documents, "token_ids"),
        (count_tokens, "n_tokens"),
    ):
        result = operator(docs, vocabulary)
        texts.assert_conflicting_columns_preserved(result, output_column)
        assert get_physical_plan(result).count(
            "ArrowEvalPython"
        ) == 1 and "Exchange" not in get_physical_plan(result)
