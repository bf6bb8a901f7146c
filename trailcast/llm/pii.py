"""Format-preserving PII pseudonymisation using only built-in Spark functions, without a shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailcast.llm.documents import nest_documents, unnest_documents, text_or_empty
from trailcast.llm.expressions import find_all, let, replace_each
from trailcast.llm.feistel import permute
from trailcast.llm.pii_formats import FORMATS, PiiFormat
from trailcast.workspace import repartition_if_small

# A match must not start or end inside a word or number, except that a date may be followed by a time.
_LEFT_BOUNDARY = r"(?<![\p{L}\p{N}])"
_RIGHT_BOUNDARY = r"(?:(?![\p{L}\p{N}])|(?=T\d\d:))"


def _dispatch_by_format(
    format_index: Column,
    formats: Sequence[PiiFormat],
    build_expr: Callable[[PiiFormat], Column],
) -> Column:
    return F.coalesce(
        *[
            F.when(format_index == index, build_expr(fmt))
            for index, fmt in enumerate(formats)
        ]
    )


def _build_replacement(
    match: Column, formats: Sequence[PiiFormat], secret: str, inverse: bool
) -> Column:
    """Return the ``kind`` and ``pseudonym`` of a match. An invalid match has a null kind and keeps its text."""

    def build_struct(format_index: Column) -> Column:
        kind = _dispatch_by_format(format_index, formats, lambda fmt: F.lit(fmt.kind))
        digits = _dispatch_by_format(format_index, formats, lambda fmt: fmt.read(match))
        permuted = let(
            digits,
            lambda digits: permute(
                digits["value"], digits["radix"], secret, kind, inverse
            ),
        )
        formatted = let(
            permuted,
            lambda values: _dispatch_by_format(
                format_index, formats, lambda fmt: fmt.write(match, values)
            ),
        )
        return F.struct(
            kind.alias("kind"),
            F.when(format_index.isNull(), match)
            .otherwise(formatted)
            .alias("pseudonym"),
        )

    format_candidates = [
        F.when(match.rlike(f"^(?:{fmt.pattern})$"), F.when(fmt.is_valid(match), index))
        for index, fmt in enumerate(formats)
    ]
    return let(F.coalesce(*format_candidates), build_struct)


def _replace_pii(
    docs: DataFrame, secret: str, formats: Sequence[PiiFormat], inverse: bool
) -> DataFrame:
    """Return each nested document with its rewritten ``text`` and its ``pseudonyms``."""
    pattern = f"{_LEFT_BOUNDARY}(?:{'|'.join(fmt.pattern for fmt in formats)}){_RIGHT_BOUNDARY}"
    matches = find_all(text_or_empty("doc.text"), pattern)
    replacements = F.transform(
        matches, lambda match: _build_replacement(match, formats, secret, inverse)
    )
    text = F.col("doc.text")
    pseudonyms = F.col("replacements.pseudonym")
    return (
        repartition_if_small(nest_documents(docs), "key")
        .withColumn("replacements", replacements)
        .withColumn(
            "text",
            F.when(
                F.size(pseudonyms) > 0, replace_each(text, pattern, pseudonyms)
            ).otherwise(text),
        )
        .withColumn(
            "pseudonyms",
            F.filter(
                "replacements", lambda replacement: replacement["kind"].isNotNull()
            ),
        )
    )


def pseudonymize(
    docs: DataFrame,
    secret: str,
    formats: Sequence[PiiFormat] = FORMATS,
    report: bool = False,
) -> DataFrame:
    """Replace valid PII values in ``text`` with pseudonyms of the same format and length.

    For a given ``secret``, a value maps to the same pseudonym in every document, regardless of punctuation, and
    distinct values never collide. Numbers that fail their checksum and invalid dates are unchanged. The key derived
    from the secret appears in the query plan, so Spark's event logs must be protected like the secret itself.

    If ``report`` is set, adds the ``pseudonyms`` array (``kind``, ``pseudonym``) and its size ``n_pseudonyms``,
    overwriting any columns with those names. Rows are processed independently; null and empty texts are unchanged.
    """
    report_cols = {
        "n_pseudonyms": F.size("pseudonyms").cast("bigint"),
        "pseudonyms": F.col("pseudonyms"),
    }
    return unnest_documents(
        _replace_pii(docs, secret, formats, False),
        text=F.col("text"),
        **(report_cols if report else {}),
    )


def restore(
    docs: DataFrame, secret: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Undo ``pseudonymize``, given the same secret and formats."""
    return unnest_documents(
        _replace_pii(docs, secret, formats, True), text=F.col("text")
    )
