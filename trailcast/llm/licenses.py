"""License detection using k-gram matching and diagonal voting.

Word k-grams from the corpus are joined to an index of template k-grams. A hit at word p of a text and word q of
a template votes for the diagonal p - q. An inserted or deleted word shifts later votes to an adjacent diagonal,
so nearby diagonals are merged into one span, which is then verified by aligning its hits in order. The corpus is
read once, k-grams whose leading words appear in no template are filtered out before the join, and only hits
are shuffled.
"""

import re
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailcast.llm.documents import text_or_empty
from trailcast.llm.expressions import ascii_lower, find_all, let
from trailcast.llm.license_templates import TEMPLATES, LicenseTemplate
from trailcast.workspace import materialize, repartition_if_small

GRAM_WORDS = 3
MIN_SCORE = 0.8

# A word is a run of ASCII letters, digits and non-ASCII characters. Separators are listed individually so that
# Java uses a lookup table, which is several times faster than testing ranges in turn.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"
_MAX_INDEX_ROWS = 2_000_000
# Diagonals are merged if their gap is at most a fifth of the template length, capped at this many words.
_MAX_DIAGONAL_GAP = 12
_TEMPLATE_COLUMNS = ["template_no", "label", "is_name", "template_words"]


def _build_template_index(
    spark: SparkSession, templates: Sequence[LicenseTemplate], gram_words: int
) -> tuple[DataFrame, list]:
    """Return the k-gram index with ``template_place``, and a list of the grams. A short template is a single gram."""
    rows = []
    for template_no, template in enumerate(templates):
        words = re.findall(_WORD, template.text.encode().lower().decode())
        if not words:
            raise ValueError(f"The template for {template.label} has no words.")
        for position in range(max(len(words) - gram_words, 0) + 1):
            gram = words[position : position + gram_words]
            rows.append(
                (
                    template_no,
                    template.label,
                    template.is_name,
                    len(words),
                    position,
                    gram,
                )
            )
    if not 0 < len(rows) <= _MAX_INDEX_ROWS:
        raise ValueError(
            f"The templates are broadcast and must have 1 to {_MAX_INDEX_ROWS} word k-grams in all."
        )
    schema = "template_no int, label string, is_name boolean, template_words int, template_place int"
    return spark.createDataFrame(rows, f"{schema}, gram array<string>"), [
        row[-1] for row in rows
    ]


def _is_known_word(word: Column, vocabulary: set[str]) -> Column:
    """Check if lower-cased ``word`` is in ``vocabulary``. Skips slow non-ASCII lower-casing when it cannot match."""
    is_known = ascii_lower(word).isin(sorted(vocabulary))
    return (
        (F.octet_length(word) == F.length(word)) & is_known
        if all(map(str.isascii, vocabulary))
        else is_known
    )


def _find_template_hits(
    docs: DataFrame, templates: Sequence[LicenseTemplate], gram_words: int
) -> DataFrame:
    """Materialise one row per hit, and an ``is_first`` row for every document, even those without hits.

    ``row_no`` distinguishes rows with null or duplicate ids. It is non-deterministic until materialised.
    """
    index, template_grams = _build_template_index(
        docs.sparkSession, templates, gram_words
    )
    lengths = sorted({len(gram) for gram in template_grams})
    offsets = range(lengths[-1])
    # xxhash64 skips nulls, so null padding does not change a gram's hash.
    hashed_index = index.withColumn(
        "gram_hash", F.xxhash64(F.size("gram"), *[F.get("gram", i) for i in offsets])
    )

    texts = repartition_if_small(
        docs.select("doc_id", text_or_empty().alias("text")), "doc_id"
    )
    tokenized = texts.select("doc_id", find_all(F.col("text"), _WORD).alias("words"))
    numbered = tokenized.withColumns(
        {"row_no": F.monotonically_increasing_id(), "n_words": F.size("words")}
    )
    word_windows = F.arrays_zip(
        *[F.slice("words", i + 1, F.col("n_words")).alias(f"w{i}") for i in offsets]
    )
    exploded = numbered.select(
        "doc_id",
        "row_no",
        "n_words",
        F.posexplode_outer(word_windows).alias("place", "ahead"),
    )
    lookahead = [F.col(f"ahead.w{i}") for i in offsets]
    is_start = F.coalesce("place", F.lit(0)) == 0
    prefix_filters = [
        _is_known_word(lookahead[i], {gram[i] for gram in template_grams})
        for i in range(lengths[0])
    ]
    # Lower-case word by word, since a single non-ASCII character would put the whole text on the slow path.
    lowered = F.struct(*[ascii_lower(lookahead[i]).alias(f"w{i}") for i in offsets])
    candidates = exploded.filter(is_start | reduce(and_, prefix_filters)).withColumn(
        "ahead", lowered
    )
    grams = candidates.withColumn("length", F.explode(F.array(*map(F.lit, lengths))))
    words = [F.when(F.col("length") > i, lookahead[i]) for i in offsets]

    same_hash = F.xxhash64("length", *words) == F.col("gram_hash")
    same_words = F.least(
        F.lit(True),
        *[word.eqNullSafe(F.get("gram", i)) for i, word in enumerate(words)],
    )
    joined = grams.join(F.broadcast(hashed_index), same_hash & same_words, "left")
    flagged = joined.withColumn("is_first", is_start & (F.col("length") == lengths[0]))
    return materialize(
        flagged.filter(F.col("is_first") | F.col("label").isNotNull()).drop(
            "ahead", "gram", "gram_hash"
        )
    )


def _count_aligned_words(hits: Column) -> Column:
    """Count the words matched in the same order in the text and the template. ``hits`` must be sorted by position."""

    def extend_alignment(acc: Column, hit: Column) -> Column:
        end = hit["place"] + hit["length"]
        template_end = hit["template_place"] + hit["length"]
        gain = F.least(hit["length"], end - acc[0], template_end - acc[1])
        return let(
            gain,
            lambda gain: F.when(
                gain > 0, F.array(end, template_end, acc[2] + gain)
            ).otherwise(acc),
        )

    return F.aggregate(
        hits, F.array_repeat(F.lit(0), 3).cast("array<int>"), extend_alignment
    )[2]


def _verify_spans(hits: DataFrame, min_score: float) -> DataFrame:
    group_keys = ["row_no", "doc_id", *_TEMPLATE_COLUMNS]
    votes = hits.filter(F.col("label").isNotNull()).repartition("row_no")
    diagonals = votes.groupBy(
        *group_keys, (F.col("place") - F.col("template_place")).alias("diagonal")
    ).agg(F.collect_list(F.struct("place", "template_place", "length")).alias("hits"))
    diagonal_window = Window.partitionBy("row_no", "template_no").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(diagonal_window)
    flagged = diagonals.withColumn(
        "is_apart", gap > F.least(F.col("template_words") / 5, F.lit(_MAX_DIAGONAL_GAP))
    )
    bands = flagged.withColumn(
        "band", F.count_if("is_apart").over(diagonal_window)
    ).groupBy(*group_keys, "band")
    spans = bands.agg(
        F.sort_array(F.flatten(F.collect_list("hits"))).alias("hits")
    ).withColumns(
        {
            "start_word": F.col("hits")[0]["place"],
            "end_word": F.element_at("hits", -1)["place"] + F.col("hits")[0]["length"],
            "matched": _count_aligned_words(F.col("hits")),
        }
    )
    score = F.col("matched") / F.greatest(
        "template_words", F.col("end_word") - F.col("start_word")
    )
    return spans.withColumn("score", score).filter(
        F.col("score") >= F.when(F.col("is_name"), 1.0).otherwise(min_score)
    )


def _resolve_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Keep only the best match among overlapping notices, since related licenses differ by just a word or two."""
    position_window = Window.partitionBy("row_no", "is_name").orderBy(
        "start_word", "template_no", "band"
    )
    prev_max_end = F.max("end_word").over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "is_apart", F.col("is_name") | (F.col("start_word") >= prev_max_end)
    )
    overlap_groups = flagged.withColumn(
        "pile", F.count_if("is_apart").over(position_window)
    )
    score_window = Window.partitionBy("row_no", "is_name", "pile").orderBy(
        F.desc("score")
    )
    return overlap_groups.withColumn("rank", F.rank().over(score_window)).filter(
        "rank = 1"
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    gram_words: int = GRAM_WORDS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and verified license ``spans``, with spans in text order.

    Each span has a zero-based ``start_word``, an exclusive ``end_word``, its template's ``label`` and
    ``is_name``, and a ``score``: the aligned word count divided by the template length or the span length,
    whichever is greater. Overlapping notices that tie for the best score are all kept.

    Null or empty text has no words and no spans. Rows with null or duplicate ids are scanned
    independently. Other columns are ignored.
    """
    hits = _find_template_hits(docs, templates, gram_words)
    span = F.struct("start_word", "end_word", "label", "is_name", "score")
    spans = _resolve_overlapping_spans(_verify_spans(hits, min_score))
    spans_by_row = spans.groupBy("row_no").agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )
    doc_rows = (
        hits.filter("is_first")
        .groupBy("row_no")
        .agg(*[F.min(name).alias(name) for name in ("doc_id", "n_words")])
    )
    scanned = doc_rows.join(spans_by_row, "row_no", "left")
    return scanned.select(
        "doc_id", "n_words", F.coalesce("spans", F.array()).alias("spans")
    )
