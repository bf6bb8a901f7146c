import random
import string
from collections import Counter

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents,
    sorted_rows,
)
from trailcast.llm.line_dedup import drop_frequent_lines


def brute_force_line_dedup(rows: list[tuple], min_documents: int) -> list[tuple]:
    def normalize(line: str) -> bytes:
        return line.strip(string.whitespace).encode().lower()

    doc_freq = Counter(
        key
        for _, text in set(rows)
        for key in set(map(normalize, (text or "").split("\n")))
        if key
    )
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if doc_freq[normalize(line)] < min_documents
        ]
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


def test_drops_frequent_lines_from_all_documents(spark, act_large):
    act_large()
    rng = random.Random(0)
    line_pool = [
        "",
        " \t",
        "Menu",
        " MENU\r",
        "\x0bmenu\x0c",
        "\xa0menu",
        "École",
        "école",
        *map(str, range(150)),
    ]
    rows = [
        (doc_id, "\n".join(["Home", *rng.choices(line_pool, k=2)]))
        for doc_id in range(300)
    ]
    rows += [
        (300, None),
        (301, ""),
        (302, "\n\n"),
        (None, "home\nno id"),
        (None, "other"),
        (1, "same id\nHOME"),
    ]
    rows += [(303, "only here\n" * 9), *[(304, "one row, repeated")] * 6]
    rows += [(305, "\n".join(f"home\nline {i}" for i in range(60_000)))]
    result = drop_frequent_lines(make_documents(spark, rows), min_documents=4)
    assert sorted_rows(
        result.select("doc_id", "text", "n_lines", "n_dropped")
    ) == sorted_rows(brute_force_line_dedup(rows, 4))
    assert_extra_columns_preserved(result, "n_lines")


def test_handles_empty_input(spark):
    assert drop_frequent_lines(make_documents(spark, [])).collect() == []
