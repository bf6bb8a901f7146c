import random
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import make_documents, sorted_rows
from trailcast.llm.bpe import BytePairCodec
from trailcast.llm.jobs import BYTE_TOKENIZER, PACKING_TOKENIZER
from trailcast.llm.token_automaton import compile_merges
from trailcast.llm.word_cache import WordCache, pack_ids, read_tokenizer

# Synthetic text fragments on which tokenizers tend to disagree.
TEXT_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x00\x85\xa0 　'sd1².,é́İΣ中🙂࢏\U00011de0",
    "  ",
    "'ll",
    "the",
    " The",
    "<|endoftext|>",
]


def make_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 30))) for _ in range(count)
    ]


def apply_merges_sequentially(word: bytes, merges: list[tuple]) -> list[bytes]:
    tokens = [bytes([byte]) for byte in word]
    for left, right in merges:
        i = 0
        while i < len(tokens) - 1:
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [left + right]
            i += 1
    return tokens


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=14))
def test_automaton_matches_sequential_merges(index_pairs):
    vocab, merges = [b"a", b"b"], []
    for pair in index_pairs:
        left, right = (vocab[i % len(vocab)] for i in pair)
        if left + right not in vocab:
            vocab.append(left + right)
            merges.append((left, right))
    automaton = compile_merges(
        {token: token_id for token_id, token in enumerate(vocab)}, merges
    )
    for word in (
        bytes(word) for length in range(9) for word in product(b"ab", repeat=length)
    ):
        assert [
            vocab[token_id] for token_id in automaton.encode(word)
        ] == apply_merges_sequentially(word, merges)


@pytest.fixture(scope="module")
def codec(spark) -> BytePairCodec:
    return BytePairCodec(spark, BYTE_TOKENIZER)


def test_encode_matches_reference_tokenizer_and_round_trips(spark, codec):
    tokenizer = Tokenizer.from_str(read_tokenizer(BYTE_TOKENIZER))
    vocab_text = tokenizer.decode(
        random.Random(1).sample(range(50_257), 50_257), skip_special_tokens=False
    )
    rows = list(
        enumerate(
            [
                *make_edge_case_texts(2_000),
                vocab_text,
                "a" * 200_001,
                " " * 5_000,
                "-" * 9_999,
                None,
                "",
            ]
        )
    )
    rows += [rows[0], (None, "no id")]
    encoded_df = make_documents(spark, rows).select(
        "doc_id", codec.encode("text").alias("ids")
    )
    decoded_df = encoded_df.withColumn("text", codec.decode("ids"))
    filled_rows = [(doc_id, text or "") for doc_id, text in rows]
    expected = [
        (doc_id, pack_ids(tokenizer.encode(text, add_special_tokens=False).ids), text)
        for doc_id, text in filled_rows
    ]
    assert sorted_rows(decoded_df) == sorted_rows(expected)


def test_decode_matches_reference_tokenizer_for_arbitrary_ids(spark, codec):
    tokenizer = Tokenizer.from_str(read_tokenizer(BYTE_TOKENIZER))
    rng = random.Random(2)
    id_lists = [
        [*rng.choices(range(94, 256), k=6), 50_256, 50_257, 2**32 - 1]
        for _ in range(300)
    ]
    encoded_df = spark.createDataFrame(
        [*[(pack_ids(ids),) for ids in id_lists], (None,)], "ids binary"
    )
    expected = [
        (tokenizer.decode(ids, skip_special_tokens=False),) for ids in [*id_lists, []]
    ]
    assert encoded_df.select(codec.decode("ids")).collect() == expected


def test_full_cache_evicts_newer_words_and_encodes_correctly():
    cache_misses = []

    def encode_uncached(words: list[str]) -> list[bytes]:
        cache_misses.append("".join(words))
        return [word.upper().encode() for word in words]

    cache = WordCache(encode_uncached, max_bytes=50)
    for _ in range(2):
        assert cache.encode(pa.array([list("abcdefab"), [], ["c"]])).to_pylist() == [
            b"ABCDEFAB",
            b"",
            b"C",
        ]
    assert cache_misses == ["abcdef", "def"]


def test_handles_empty_input_and_rejects_unsupported_tokenizer(spark, codec):
    assert make_documents(spark, []).select(codec.encode("text")).collect() == []
    assert make_documents(spark, [(1, None)]).select(
        codec.encode("text")
    ).collect() == [(b"",)]
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(spark, PACKING_TOKENIZER)
