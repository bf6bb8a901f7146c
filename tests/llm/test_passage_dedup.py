import random

import pytest

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents,
    sorted_rows,
    random_sentences,
    random_words,
)
from trailcast.llm.passage_dedup import drop_repeated_passages


@pytest.mark.parametrize("unit", ["sentence", "content"])
def test_keeps_only_first_occurrence_of_duplicate_passage(spark, unit):
    rng = random.Random(0)
    passage = random_sentences(rng, 9, 45, 3, 2, 4)
    short_text = random_sentences(rng, 20, 29)
    prefix = "🙂 " + " ".join(random_words(rng, 7))
    suffix = " ".join(random_words(rng, 5))
    long_text = random_sentences(rng, *[12] * 8_000)
    rows = [
        (5, f"{short_text}\n{passage}"),
        (6, f"{prefix} {passage} {suffix}"),
        (7, f"{random_sentences(rng, 8)}\n{short_text}"),
    ]
    rows += [
        (8, passage.replace(". ", ".\n\n ")),
        (None, passage),
        (9, f"{long_text} {passage}"),
    ]
    rows += [(10, None), (11, ""), rows[0]]
    result_df = drop_repeated_passages(make_documents(spark, rows), unit)

    def make_removed_spans(start: int, length: int = len(passage)) -> list[tuple]:
        return [(start, start + length, 5, len(short_text) + 1)]

    actual = [
        (row.doc_id, row.text, list(map(tuple, row.removed)))
        for row in result_df.collect()
    ]
    expected = [(*rows[i], []) for i in (0, 0, 2, 6, 7)] + [
        (6, f"{prefix}  {suffix}", make_removed_spans(len(prefix) + 1))
    ]
    expected += [
        (8, "", make_removed_spans(0, len(rows[3][1]))),
        (None, "", make_removed_spans(0)),
        (9, f"{long_text} ", make_removed_spans(len(long_text) + 1)),
    ]
    assert sorted_rows(actual) == sorted_rows(expected)
    assert_extra_columns_preserved(result_df, "removed")


@pytest.mark.parametrize(
    ("unit", "separator", "min_words"), [("line", "\n", 1), ("paragraph", "\n\n", 7)]
)
def test_line_and_paragraph_dedup_matches_brute_force(
    spark, act_large, unit, separator, min_words
):
    act_large()
    rng = random.Random(1)
    pool = [" ".join(random_words(rng, rng.randint(1, 8))) for _ in range(40)]
    corpus = [[pool[0], *rng.sample(pool[1:], rng.randint(1, 6))] for _ in range(300)]
    seen, expected = set(), []
    for doc_id, units in enumerate(corpus):
        spans = [(start, end) for end in range(len(units) + 1) for start in range(end)]
        spans = [
            (start, end)
            for start, end in spans
            if len(" ".join(units[start:end]).split()) >= min_words
        ]
        removed_positions = {
            pos
            for start, end in spans
            if tuple(units[start:end]) in seen
            for pos in range(start, end)
        }
        seen |= {tuple(units[start:end]) for start, end in spans}
        expected.append(
            (
                doc_id,
                " ".join(
                    text
                    for pos, text in enumerate(units)
                    if pos not in removed_positions
                ).split(),
            )
        )
    docs_df = make_documents(spark, list(enumerate(map(separator.join, corpus))))
    actual = [
        (row.doc_id, row.text.split())
        for row in drop_repeated_passages(docs_df, unit, min_words).collect()
    ]
    assert sorted_rows(actual) == sorted_rows(expected)


def test_removes_mid_sentence_duplicates_of_at_least_fifty_words(spark):
    rng = random.Random(2)
    source = random_words(rng, 200)
    at_threshold = "\u3000".join(source[13:63]).upper()
    below_threshold = " ".join(source[100:149])
    rows = [
        (1, " ".join(source)),
        (2, f"İ🙂 x {at_threshold} y"),
        (3, f"x {below_threshold} y"),
    ]
    result = (
        drop_repeated_passages(make_documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert [row.text for row in result] == [rows[0][1], "İ🙂 x  y", rows[2][1]]
    assert result[1].removed == [
        (5, 5 + len(at_threshold), 1, len(" ".join(source[:13])) + 1)
    ]


@pytest.mark.parametrize("width", [4, 12])
def test_word_dedup_matches_brute_force_sliding_window(spark, act_large, width):
    act_large()
    rng = random.Random(width)
    source = random_words(rng, 3_000)

    def sample_fragment() -> list[str]:
        start = rng.randrange(len(source))
        length = rng.randint(1, 3 * width)
        periodic = (source[start : start + rng.randint(1, width)] * length)[
            : 2 * length
        ]
        return rng.choice(
            [
                source[start : start + length],
                source[:length],
                periodic,
                rng.choices("ab", k=length),
            ]
        )

    corpus = [
        [word for _ in range(rng.randint(0, 4)) for word in sample_fragment()]
        for _ in range(300)
    ]
    corpus += [max(corpus, key=len)] * 150
    first_occurrences, expected = {}, []
    for doc_id, words in enumerate(corpus):
        removed_positions = set()
        for pos in range(len(words) - width + 1):
            first_id, first_pos = first_occurrences.setdefault(
                tuple(words[pos : pos + width]), (doc_id, pos)
            )
            removed_positions.update(
                range(
                    max(pos, first_pos + width) if first_id == doc_id else pos,
                    pos + width,
                )
            )
        expected.append(
            (
                doc_id,
                [
                    word
                    for pos, word in enumerate(words)
                    if pos not in removed_positions
                ],
            )
        )
    docs_df = make_documents(spark, list(enumerate(map(" ".join, corpus))))
    actual = [
        (row.doc_id, row.text.split())
        for row in drop_repeated_passages(docs_df, min_words=width).collect()
    ]
    assert sorted_rows(actual) == sorted_rows(expected)


@pytest.mark.parametrize(
    ("unit", "kept"),
    [("sentence", "Buy it now. " * 2), ("content", "Buy it now. Buy it ")],
)
def test_dedup_within_document_keeps_first_passage(spark, unit, kept):
    (row,) = drop_repeated_passages(
        make_documents(spark, [(1, "Buy it now. " * 10)]), unit, min_words=5
    ).collect()
    assert (row.text, row.removed_chars) == (kept, 120 - len(kept))


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_passages(make_documents(spark, [])).collect() == []
