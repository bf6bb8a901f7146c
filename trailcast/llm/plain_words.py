"""A fast path to the BPE model of a lower-casing word tokenizer, for words made of common characters.

A tokenizer spends most of its time tracking offsets during normalisation and pre-tokenisation. Words of printable
ASCII and common Latin or Cyrillic letters are already in NFC, so they only need lower-casing and a simple regex.
"""

import json
import re
from collections.abc import Callable

from tokenizers import Tokenizer

from trailcast.llm.bpe import to_byte_level_token
from trailcast.llm.word_cache import pack_ids

# The pipeline steps that the fast path replaces, as they appear in the tokenizer JSON.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_LETTERS = "A-Za-zÀ-ÖØ-öø-ſЀ-џ"
_PLAIN_WORD = re.compile(f"[!-~{_LETTERS}]*")
_PIECE = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[0-9]|[^{_LETTERS}0-9]+")


def make_plain_word_encoder(
    tokenizer_json: str, tokenizer: Tokenizer
) -> Callable[[str], bytes | None]:
    """Build an encoder that returns a word's packed token ids, or None if the word or tokenizer is unsupported."""
    config = json.loads(tokenizer_json)
    steps = (config["normalizer"] or {}).get("normalizers"), (
        config["pre_tokenizer"] or {}
    ).get("pretokenizers")
    if steps != (_NORMALIZERS, _PRE_TOKENIZERS) or any(
        token["normalized"] for token in config["added_tokens"]
    ):
        return lambda word: None
    special_re = re.compile(
        "|".join(re.escape(token["content"]) for token in config["added_tokens"])
        or "(?!)"
    )
    tokenize = tokenizer.model.tokenize

    def encode(word: str) -> bytes | None:
        if word.isascii() and word.isalpha():
            pieces = [word.lower()]
        elif _PLAIN_WORD.fullmatch(word):
            pieces = [
                piece if piece.isascii() else to_byte_level_token(piece)
                for piece in _PIECE.findall(word.lower())
            ]
        else:
            return None
        return (
            None
            if special_re.search(word)
            else pack_ids([token.id for piece in pieces for token in tokenize(piece)])
        )

    return encode
