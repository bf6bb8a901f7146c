import random

from tokenizers import Tokenizer

from trailcast.llm.jobs import BYTE_TOKENIZER, PACKING_TOKENIZER
from trailcast.llm.plain_words import make_plain_word_encoder
from trailcast.llm.word_cache import pack_ids, read_tokenizer


def test_fast_path_matches_full_tokenizer():
    tokenizer_json = read_tokenizer(PACKING_TOKENIZER)
    rng = random.Random(0)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encode = make_plain_word_encoder(tokenizer_json, tokenizer)
    supported_chars = [
        char for char in map(chr, range(0xD800)) if encode(char) is not None
    ]
    assert set("aZ7'~éßİЖ") < set(supported_chars)
    fragments = supported_chars + ["'S", "'re", "'ll", "'", "ing", "!!"] * 30
    words = [
        template.replace("_", char)
        for char in supported_chars
        for template in ("_", "a_b", "._1")
    ]
    for word in words + [
        "".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(20_000)
    ]:
        assert encode(word) == pack_ids(
            tokenizer.encode(word, add_special_tokens=False).ids
        ), word
    assert {
        encode(word) for word in ("a<|endoftext|>", "é", "ΟΔΟΣ", "a\xa0b", "\x1f")
    } == {None}


def test_fast_path_is_disabled_for_unsupported_tokenizers():
    tokenizer_json = read_tokenizer(BYTE_TOKENIZER)
    assert (
        make_plain_word_encoder(tokenizer_json, Tokenizer.from_str(tokenizer_json))(
            "word"
        )
        is None
    )
