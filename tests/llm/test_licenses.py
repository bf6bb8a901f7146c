import re

import pytest

from tests.helpers import get_executed_plan
from tests.llm.corpora import make_documents, sorted_rows
from trailcast.llm import licenses
from trailcast.llm.license_templates import TEMPLATES, LicenseTemplate
from trailcast.llm.licenses import scan_licenses

NOTICES = [template for template in TEMPLATES if not template.is_name]


def collect_license_spans(spark, texts: list[str], **options) -> list[list]:
    scanned_df = scan_licenses(make_documents(spark, list(enumerate(texts))), **options)
    return [row.spans for row in scanned_df.orderBy("doc_id").collect()]


def test_distinguishes_similar_license_notices(spark):
    for notice, spans in zip(
        NOTICES,
        collect_license_spans(
            spark, [f"Two words. {notice.text.upper()} End" for notice in NOTICES]
        ),
    ):
        actual = [
            (span.label, span.start_word, span.score)
            for span in spans
            if not span.is_name
        ]
        assert actual == [(notice.label, 2, 1)]


def test_merges_adjacent_alignment_diagonals_and_verifies_spans(spark):
    words = [f"w{i}" for i in range(40)]
    edited = [
        "lead",
        *words[:10],
        "in",
        "serted",
        *words[10:20],
        *words[21:30],
        "changed",
        *words[31:],
    ]
    swapped = [
        word
        for i in range(0, 40, 8)
        for word in words[i + 4 : i + 8] + words[i : i + 4]
    ]
    cases = [
        edited,
        words + words,
        words[:31],
        words[:20] + ["gap"] * 30 + words[20:],
        swapped,
    ]
    actual = collect_license_spans(
        spark,
        [" ".join(case) for case in cases],
        templates=[LicenseTemplate("own", " ".join(words))],
    )
    assert actual[0] == [(1, 42, "own", False, pytest.approx(38 / 41))]
    assert actual[1:] == [
        [(0, 40, "own", False, 1.0), (40, 80, "own", False, 1.0)],
        [],
        [],
        [],
    ]


def test_matches_license_names_in_edge_case_rows(spark, act_large):
    act_large()
    rows = [
        (1, None),
        (2, ""),
        (3, "--"),
        (4, "MIT-license_mit\nLICENSE"),
        (4, "MIT-license_mit\nLICENSE"),
        (4, "mit"),
    ]
    rows += [
        (None, "émit license, apache licenses, public license"),
        (None, "a General Public License"),
    ]
    rows += [(5, "word " * 300_000 + "apache license")]
    scanned_df = scan_licenses(make_documents(spark, rows)).select(
        "doc_id", "n_words", "spans.start_word", "spans.label"
    )
    expected = [
        (1, 0, [], []),
        (2, 0, [], []),
        (3, 0, [], []),
        *[(4, 4, [0, 2], ["mit", "mit"])] * 2,
        (4, 1, [], []),
    ]
    expected += [
        (None, 6, [], []),
        (None, 4, [1], ["gpl"]),
        (5, 300_002, [300_000], ["apache"]),
    ]
    assert sorted_rows(scanned_df) == sorted_rows(expected)


def test_handles_empty_input_and_rejects_empty_template(spark):
    assert scan_licenses(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="no words"):
        scan_licenses(make_documents(spark, []), [LicenseTemplate("blank", "...")])


@pytest.fixture
def hits_plan(spark, monkeypatch) -> str:
    """Capture the physical plan of the corpus scan."""
    plans = []
    monkeypatch.setattr(
        licenses,
        "materialize",
        lambda hits_df: plans.append(get_executed_plan(hits_df)) or hits_df,
    )
    scan_licenses(make_documents(spark, [(1, "MIT License")]))
    return plans[0]


def test_separator_regex_has_no_character_ranges(hits_plan):
    assert r"[^\x00\x01" in hits_plan and r"-\x" not in hits_plan


def test_splits_words_only_on_non_alphanumeric_ascii(spark):
    characters = [*map(chr, range(256)), "\u2003", "\u2014", "\U0001f600"]
    scanned_df = scan_licenses(
        make_documents(spark, [(ord(char), f"MIT{char}License") for char in characters])
    )
    separator_codes = {
        ord(char) for char in characters if char.isascii() and not char.isalnum()
    }
    expected = [
        (code, 2, ["mit"]) if code in separator_codes else (code, 1, [])
        for code in map(ord, characters)
    ]
    assert sorted_rows(
        scanned_df.select("doc_id", "n_words", "spans.label")
    ) == sorted_rows(expected)


def test_filters_positions_before_building_ngrams(hits_plan):
    operators = re.findall(r"BroadcastHashJoin|Generate \w+|Filter", hits_plan)
    assert operators == [
        "Filter",
        "BroadcastHashJoin",
        "Generate explode",
        "Filter",
        "Generate posexplode",
    ]
    assert "translate(ahead" in hits_plan


@pytest.mark.parametrize("gram_words", [1, 2, 4])
def test_handles_short_templates_and_non_ascii_letters(spark, gram_words):
    names = {"one": "Copyleft", "two": "Été libre", "four": "do as you like"}
    templates = [
        LicenseTemplate(label, text, is_name=True) for label, text in names.items()
    ]
    texts = [
        "COPYLEFT",
        "x éTé libre, ÉTé LIBRE",
        "ß do as do AS you like copyleft",
        "do as you li\u212ae",
        "Été",
    ]
    actual = collect_license_spans(
        spark, texts, templates=templates, gram_words=gram_words
    )
    labels = [[(span.label, span.start_word) for span in spans] for spans in actual]
    assert labels == [[("one", 0)], [("two", 3)], [("four", 3), ("one", 7)], [], []]
