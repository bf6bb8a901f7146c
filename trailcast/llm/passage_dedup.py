"""Passage-level deduplication: hash text units, group by digest and keep the first occurrence.

Units can be paragraphs, lines or sentences. A unit with at least ``min_words`` words is hashed on its own. A shorter
unit is extended to that length twice, once with the following units and once with the preceding ones. A duplicate
digest therefore always means a duplicate passage of at least ``min_words`` words, not just a few common short lines.

Layout-based units miss passages that start or end mid-unit. Content-defined chunking misses none: identical units
are removed by the same grouping, and the few units that match only partially are compared with a sliding window.
"""

from bisect import bisect_left, bisect_right
from functools import partial
from itertools import accumulate

import regex
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailcast.llm.documents import (
    doc_id_from_key,
    nest_documents,
    row_key,
    unnest_documents,
    value_udf,
    text_or_empty,
)
from trailcast.llm.word_windows import WordWindows
from trailcast.operators.skew import materialize_lookup, with_group_aggregates
from trailcast.workspace import materialize, repartition_if_small

MIN_WORDS = 50
# Whitespace delimiter for each unit type. Any capitalised word also starts a new sentence, so a passage is
# split the same way whether it is on its own line or embedded in another.
UNIT_BREAKS = {
    "paragraph": r"\n[^\S\n]*\n",
    "line": r"\n",
    "sentence": r"\s(?:(?<=\n|[.!?]\s)|(?=\p{Lu}))",
}
UNITS = (*UNIT_BREAKS, "content")

_PASSAGES_SCHEMA = "array<struct<digest binary, start int, end int>>"
_CONTENT_UNITS_SCHEMA = "array<struct<anchor bigint, digest bigint, start int, end int, head bigint, head_end int>>"
_WINDOWS_SCHEMA = "array<struct<anchor bigint, digest bigint, start int, end int>>"
_CONTENT_KEY = ["anchor", "digest"]


def _find_unit_spans(text: str, breaks: str) -> list[tuple[int, int]]:
    """Return the start and end offsets of each non-blank unit, excluding surrounding whitespace."""
    units, start = [], 0
    for end in [
        *(match.end() for match in regex.finditer(breaks, text, concurrent=False)),
        len(text),
    ]:
        if unit_text := text[start:end].lstrip():
            units.append(
                (end - len(unit_text), end - len(unit_text) + len(unit_text.rstrip()))
            )
        start = end
    return units


def _extract_passages(
    text: str, breaks: str, min_words: int
) -> list[tuple[bytes, int, int]]:
    """Return the digest and offsets of the shortest ``min_words``-word passages starting or ending at each unit."""
    units = _find_unit_spans(text, breaks)
    words = [text[start:end].lower().split() for start, end in units]
    normalised = [" ".join(unit).encode() for unit in words]
    word_offsets = [0, *accumulate(map(len, words))]
    forward = {
        (first, bisect_left(word_offsets, offset + min_words))
        for first, offset in enumerate(word_offsets)
    }
    backward = {
        (bisect_right(word_offsets, offset - min_words) - 1, stop)
        for stop, offset in enumerate(word_offsets)
    }
    return [
        (
            xxhash.xxh3_128_digest(b" ".join(normalised[first:stop])),
            units[first][0],
            units[stop - 1][1],
        )
        for first, stop in sorted(forward | backward)
        if first >= 0 and stop <= len(units)
    ]


def _merge_overlaps(duplicates: DataFrame) -> DataFrame:
    """Merge spans per ``key`` into a sorted, disjoint ``removed`` array. Each span keeps the source of its start."""
    window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = duplicates.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end + 1, F.lit(True))
    )
    numbered = flagged.withColumn(
        "span_no",
        F.count_if("opens").over(window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    source_aggs = [
        F.min(F.when(F.col("opens"), F.col(name))).alias(name)
        for name in ("source_doc_id", "source_start")
    ]
    spans = numbered.groupBy("key", "span_no").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), *source_aggs
    )
    span = F.struct("start", "end", "source_doc_id", "source_start")
    return spans.groupBy("key").agg(F.sort_array(F.collect_list(span)).alias("removed"))


def _explode_passages(texts: DataFrame, passages: Column) -> DataFrame:
    """Explode the ``passages`` array into rows, materialising it first so it is computed only once."""
    return materialize(texts.select("key", passages.alias("passages"))).select(
        "key", F.inline("passages")
    )


def _with_first_occurrence(
    passages: DataFrame,
    digest_cols: list[str],
    head_end_col: str = "end",
    **aggregates: Column,
) -> DataFrame:
    """Add the ``first`` occurrence of each passage's digest. That occurrence is preserved up to its ``head_end``."""
    first_occurrence = F.min(
        F.struct("key", "start", F.col(head_end_col).alias("head_end"))
    )
    return with_group_aggregates(
        passages, digest_cols, first=first_occurrence, **aggregates
    )


def _is_first_occurrence() -> Column:
    return (F.col("first.key") == F.col("key")) & (
        F.col("first.start") == F.col("start")
    )


def _select_duplicates(ranked: DataFrame) -> DataFrame:
    """Return later occurrences with their sources. Within one document they may overlap the first occurrence."""
    preserved_end = F.when(F.col("first.key") == F.col("key"), F.col("first.head_end"))
    source_cols = doc_id_from_key(F.col("first.key")).alias("source_doc_id"), F.col(
        "first.start"
    ).alias("source_start")
    return ranked.filter(~_is_first_occurrence()).select(
        "key", F.greatest("start", preserved_end).alias("start"), "end", *source_cols
    )


def _find_duplicates_by_layout(
    texts: DataFrame, breaks: str, min_words: int
) -> DataFrame:
    passages_udf = value_udf(
        partial(_extract_passages, breaks=breaks, min_words=min_words), _PASSAGES_SCHEMA
    )
    return _select_duplicates(
        _with_first_occurrence(
            _explode_passages(texts, passages_udf("text")), ["digest"]
        )
    )


def _find_duplicates_by_content(texts: DataFrame, chunker: WordWindows) -> DataFrame:
    """Return spans covering exactly the word windows that have an earlier occurrence.

    A window's first occurrence always lies in the first occurrence of a unit. Only those units are expanded into
    windows, regardless of the number of duplicates, and only if they share an anchor with a different unit.
    """

    def extract_windows(doc: dict) -> list[tuple[int, int, int, int]]:
        return [
            (unit["anchor"], *window)
            for unit in doc["units"]
            for window in chunker.windows(
                doc["text"][unit["start"] : unit["end"]], unit["start"]
            )
        ]

    units = _explode_passages(
        texts, value_udf(chunker.units, _CONTENT_UNITS_SCHEMA)("text")
    )
    candidate_units = materialize(
        with_group_aggregates(units, ["anchor"], holders=F.count("*")).filter(
            "holders > 1"
        )
    )
    ranked_units = materialize(
        _with_first_occurrence(
            candidate_units, _CONTENT_KEY, "head_end", copies=F.count("*")
        ).drop("digest")
    )

    partial_matches = ranked_units.filter("copies < holders")
    first_occurrences = partial_matches.filter(_is_first_occurrence()).groupBy("key")
    units_by_doc = first_occurrences.agg(
        F.collect_set(F.struct("anchor", "start", "end")).alias("units")
    )
    candidate_docs = texts.join(
        materialize_lookup(units_by_doc.select("key")), "key", "left_semi"
    ).join(units_by_doc, "key")
    windows = _explode_passages(
        candidate_docs,
        value_udf(extract_windows, _WINDOWS_SCHEMA)(F.struct("text", "units")),
    )
    windows = windows.withColumn("head_end", F.col("end"))
    # A duplicate unit is removed entirely. Its first window is ranked only to find where that window first occurs.
    duplicate_units = (
        partial_matches.filter(~_is_first_occurrence())
        .withColumnRenamed("head", "digest")
        .select(*windows.columns)
    )
    ranked_windows = _with_first_occurrence(
        windows.union(duplicate_units), _CONTENT_KEY, "head_end"
    )
    return _select_duplicates(ranked_units.filter("copies = holders")).union(
        _select_duplicates(ranked_windows)
    )


def _find_duplicate_spans(docs: DataFrame, unit: str, min_words: int) -> DataFrame:
    texts = repartition_if_small(
        docs.select(row_key().alias("key"), text_or_empty().alias("text")), "key"
    )
    if unit in UNIT_BREAKS:
        return _merge_overlaps(
            _find_duplicates_by_layout(texts, UNIT_BREAKS[unit], min_words)
        )
    return _merge_overlaps(_find_duplicates_by_content(texts, WordWindows(min_words)))


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(text))
    return F.array_join(
        F.zip_with(
            starts, ends, lambda start, end: F.substring(text, start + 1, end - start)
        ),
        "",
    )


def drop_repeated_passages(
    docs: DataFrame, unit: str = "content", min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove every passage of at least ``min_words`` words that occurs earlier in the corpus.

    Matching ignores case and whitespace. Occurrences are ordered by ``doc_id`` (nulls last) and then by offset, so
    duplicates within a document are also removed. If ``unit`` is "paragraph", "line" or "sentence", only runs of
    whole units are removed, and ``min_words=1`` simply deduplicates those units.

    Returns every row with its remaining ``text``, ``removed_chars`` and the ``removed`` array, overwriting any
    columns with those names. Each removed span has ``start`` and ``end`` character offsets into the original text,
    plus the ``source_doc_id`` and ``source_start`` where its beginning first occurs. Null and empty texts are
    unchanged. Rows with the same id and text count as one document and get the same result; rows that share only
    an id are ordered by a hash of their text.
    """
    if unit not in UNITS or min_words < 1:
        raise ValueError(f"The unit must be one of {UNITS}, and min_words at least 1.")
    joined = nest_documents(docs).join(
        materialize(_find_duplicate_spans(docs, unit, min_words)), "key", "left"
    )
    text = F.col("doc.text")
    removed = F.coalesce("removed", F.array())
    return unnest_documents(
        joined,
        text=F.when(F.size(removed) > 0, _remove_spans(text, removed)).otherwise(text),
        removed_chars=F.aggregate(
            removed, F.lit(0), lambda total, span: total + span["end"] - span["start"]
        ),
        removed=removed,
    )
