"""Load byte-level BPE vocabularies in the JSON format of the ``tokenizers`` library, and pre-tokenize text."""

import json
import re
import unicodedata
from dataclasses import dataclass
from pathlib import Path

import regex
from tokenizers import Tokenizer

# The two common word patterns: the one built into the byte-level pre-tokenizer, and one that drops whitespace.
_SPACE_PREFIXED_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_UNPREFIXED_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# The pipeline steps that correspond to each pattern in a vocabulary file.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_SPACE_PREFIXED_STEPS = [_BYTE_LEVEL | {"use_regex": True}]
_UNPREFIXED_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _UNPREFIXED_WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    _BYTE_LEVEL | {"use_regex": False},
]

# Vocabularies map printable Latin-1 bytes to themselves, and all other bytes to consecutive code points from 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 256)
)

_NON_LATIN_PATTERN = re.compile(r"[^\x00-\u02ff]")

Word = str | tuple[int]


class PreTokenizer:
    """Splits text into words that are encoded independently. An added token is returned as a tuple containing its id.

    The two common pipelines use a single-regex fast path. Other pipelines, and texts with characters whose handling
    depends on the Unicode version, fall back to the ``tokenizers`` library, which is ten times slower.
    """

    def __init__(self, spec: dict):
        steps = _get_pipeline_steps(
            spec["normalizer"], "normalizers"
        ) + _get_pipeline_steps(spec["pre_tokenizer"], "pretokenizers")
        if not steps or steps[-1]["type"] != "ByteLevel":
            raise ValueError("Only byte-level vocabularies are supported")
        unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
        if any(
            token[flag] for token in spec["added_tokens"] for flag in unsupported_flags
        ):
            raise ValueError("Only added tokens that match literally are supported")
        self.added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first_pattern = "|".join(
            map(re.escape, sorted(self.added, key=len, reverse=True))
        )
        self._added_pattern = re.compile(f"({longest_first_pattern or '(?!)'})")
        self._folds_case = steps == _UNPREFIXED_STEPS
        has_fast_path = steps in (_SPACE_PREFIXED_STEPS, _UNPREFIXED_STEPS)
        self._pattern = (
            regex.compile(
                _UNPREFIXED_WORD_PATTERN
                if self._folds_case
                else _SPACE_PREFIXED_WORD_PATTERN
            )
            if has_fast_path
            else None
        )
        fallback_spec = spec | {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._library = Tokenizer.from_str(json.dumps(fallback_spec))

    def __call__(self, text: str) -> list[Word]:
        first, *rest = self._added_pattern.split(text)
        words = self._plain_words(first)
        for added_token, next_segment in zip(rest[::2], rest[1::2], strict=True):
            words += [(self.added[added_token],), *self._plain_words(next_segment)]
        return words

    def _plain_words(self, text: str) -> list[Word]:
        if self._pattern and (
            text.isascii()
            or all(map(_is_normalization_stable, set(_NON_LATIN_PATTERN.findall(text))))
        ):
            if self._folds_case:
                # Python lowercases sigma based on its position in the word; the library ignores context.
                text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
            return self._pattern.findall(text)
        if self._library.normalizer is not None:
            text = self._library.normalizer.normalize_str(text)
        return [
            token_bytes(word).decode()
            for word, _ in self._library.pre_tokenizer.pre_tokenize_str(text)
        ]


@dataclass(frozen=True)
class Vocabulary:
    """Holds ``tokens`` by id, ``merges`` by rank as (left, right, merged) ids, and non-final and word-final byte ids."""

    tokens: list[str]
    merges: list[tuple[int, int, int]]
    inner_byte_ids: list[int]
    final_byte_ids: list[int]
    split: PreTokenizer
    decodes_to_bytes: bool


def read_vocabulary(path: str) -> Vocabulary:
    """Read a vocabulary from a file local to the driver. Executors receive it serialized with their tasks.

    Raises ``ValueError`` if encoding with this vocabulary would not exactly match the ``tokenizers`` library.
    """
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    decoder_type = (spec["decoder"] or {}).get("type")
    is_plain_bpe = not any(
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
    )
    if (
        model["type"] != "BPE"
        or not is_plain_bpe
        or decoder_type not in (None, "ByteLevel")
    ):
        raise ValueError(
            "Only plain BPE with a byte-level decoder, or none, is supported"
        )
    pre_tokenizer = PreTokenizer(spec)
    token_to_id = model["vocab"]
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [
        (token_to_id[left], token_to_id[right], token_to_id[left + right])
        for left, right in pairs
    ]
    _validate_merge_order(merges)
    id_to_token = {
        token_id: token
        for token, token_id in (token_to_id | pre_tokenizer.added).items()
    }
    alphabet = [
        chr(code_point)
        for code_point in sorted(_CODE_POINT_TO_BYTE, key=_CODE_POINT_TO_BYTE.get)
    ]
    end_of_word_suffix = model.get("end_of_word_suffix") or ""
    return Vocabulary(
        tokens=[id_to_token[token_id] for token_id in range(len(id_to_token))],
        merges=merges,
        inner_byte_ids=[token_to_id[char] for char in alphabet],
        final_byte_ids=[token_to_id[char + end_of_word_suffix] for char in alphabet],
        split=pre_tokenizer,
        decodes_to_bytes=decoder_type == "ByteLevel",
    )


def token_bytes(token: str) -> bytes:
    """Return the bytes a token represents. An added token outside the byte-level alphabet is encoded as UTF-8."""
    if all(ord(char) in _CODE_POINT_TO_BYTE for char in token):
        return token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
    return token.encode()


def _get_pipeline_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _is_normalization_stable(character: str) -> bool:
    """Return whether a character is assigned and is not a combining mark that older Unicode tables may lack."""
    category = unicodedata.category(character)
    return category != "Cn" and (
        category[0] != "M" or unicodedata.ucd_3_2_0.category(character) != "Cn"
    )


def _validate_merge_order(merges: list[tuple[int, int, int]]) -> None:
    """Check that each merged token is produced by exactly one merge, before any merge that uses it.

    BPE training guarantees this invariant, and both encoders rely on it.
    """
    rank_by_token = {merged: rank for rank, (_, _, merged) in enumerate(merges)}
    is_ordered = all(
        rank_by_token.get(token_id, -1) < rank
        for rank, merge in enumerate(merges)
        for token_id in merge[:2]
    )
    if len(rank_by_token) < len(merges) or not is_ordered:
        raise ValueError(
            "Each token must be made by one merge that comes before those that use it"
        )
