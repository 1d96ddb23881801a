"""Test the patterns on handwritten cases and the Markov models on unseen strings. All credentials here are fake."""

import random
import string
from collections import Counter

import pytest

from parwatch.llm.secret_scan import (
    find_secrets,
    fit_log_ratios,
    build_labelled_samples,
)
from tests.llm import texts

HEX = "0123456789abcdef" * 2
NON_SECRET_STRINGS = (
    "AbstractSingletonProxyFactoryBean getElementsByClassName max_retries_per_connection DEFAULT_BUFFER_SIZE_BYTES "
    "internationalization Donaudampfschifffahrtsgesellschaft /usr/local/share/applications content-security-policy "
    "release-2024-03-15-candidate 4111111111111111 ------------------------ aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa"
)


@pytest.fixture(scope="module")
def log_ratios(spark):
    return fit_log_ratios(
        build_labelled_samples(
            texts.make_documents(
                spark, [(n, texts.make_prose(300, n)) for n in range(100)]
            )
        )
    )


def spans(spark, log_ratios, *input_texts: str) -> list[list[tuple]]:
    rows = (
        find_secrets(texts.make_documents(spark, enumerate(input_texts)), log_ratios)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(secret.kind, secret.start, secret.end) for secret in row.secrets]
        for row in rows
    ]


def test_pattern_match_lengths_order_and_code_point_offsets(spark, log_ratios):
    cases = {
        "🙂é API_Key\" : 'abcdefgh'": [("assign", 3, 23)],
        "password=abcdefg": [],
        "token=secret = abcdefgh": [],
        "ſecret=abcdefgh to\u212aen=abcdefgh": [],
        "passwd\t=abcdefgh": [],
        f"token={HEX}": [("assign", 0, 38), ("hex", 6, 38)],
        f"{HEX[1:]} x{HEX}g": [("hex", 33, 65)],
        "AKIA"
        + "A" * 11
        + " apikey:AKIA"
        + "B" * 12: [("assign", 16, 39), ("access", 23, 39)],
    }
    assert spans(spark, log_ratios, *cases) == list(cases.values())


def test_value_to_mask_excludes_variable_name(spark, log_ratios):
    key = "q7Zk2Xv9Lw4Rb8Nc1Jd6Hf3T"
    text = f"🙂 password = 'abcdefgh' and token={key} but {key} or {HEX}"
    secrets = (
        find_secrets(texts.make_documents(spark, [(1, text)]), log_ratios)
        .first()
        .secrets
    )
    values = [
        (secret.kind, text[secret.value_start : secret.end]) for secret in secrets
    ]
    assert values == [
        ("assign", "abcdefgh"),
        ("assign", key),
        ("random", key),
        ("hex", HEX),
    ]


def test_models_distinguish_unseen_keys_from_identifiers(spark, log_ratios):
    rng = random.Random(1)
    alphanumerics = string.ascii_letters + string.digits
    alphabets = (
        alphanumerics,
        alphanumerics + "+/",
        "0123456789ABCDEF",
        string.ascii_lowercase + string.digits,
    )
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(100)
    ]
    false_positives, *key_spans = spans(
        spark, log_ratios, NON_SECRET_STRINGS, *(f"see {key}, then" for key in keys)
    )
    assert false_positives == []
    assert key_spans.count([("random", 4, 36)]) >= 0.95 * len(keys)


def test_detects_key_at_end_of_long_path_in_long_text(spark, log_ratios):
    path = "/".join(texts.make_words(60, "path")) + "/q7Zk2Xv9Lw4Rb8Nc1Jd6Hf3T"
    text = f"{texts.make_prose(200_000, 'long')} {path}"
    assert spans(spark, log_ratios, text) == [
        [("random", len(text) - len(path), len(text))]
    ]


def test_training_labels_determine_what_is_classified_as_random(spark):
    alphabet = string.ascii_lowercase
    reversed_alphabet = string.ascii_lowercase[::-1]
    samples = [
        (alphabet, True),
        (reversed_alphabet, False),
        (None, True),
        ("ignored", None),
    ] * 50
    fitted_ratios = fit_log_ratios(
        spark.createDataFrame(samples, "sample STRING, is_random BOOLEAN")
    )
    assert spans(spark, fitted_ratios, alphabet, reversed_alphabet) == [
        [("random", 0, 26)],
        [],
    ]


def test_edge_case_rows_empty_input_and_conflicting_columns(spark, log_ratios):
    docs = texts.with_conflicting_columns(
        texts.make_documents(spark, texts.make_edge_case_rows())
    )
    empty_df = texts.make_documents(spark, [])
    result = find_secrets(docs, fit_log_ratios(build_labelled_samples(docs)))
    assert Counter((row.doc_id, *row.secrets) for row in result.collect()) == Counter(
        r[:1] for r in texts.make_edge_case_rows()
    )
    texts.assert_conflicting_columns_preserved(result, "secrets")
    assert (
        find_secrets(
            empty_df, fit_log_ratios(build_labelled_samples(empty_df))
        ).collect()
        == []
    )
