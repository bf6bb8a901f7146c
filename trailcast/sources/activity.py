"""Read and write user histories as CSV with bracketed lists or as ``user: cell:time ...`` text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcast.functions.arrays import is_null_free
from trailcast.operators.cleaning import normalize_columns, with_computed_columns
from trailcast.sources.delimited import read_csv_text, write_csv

_FLAT_LIST = r"\A[ \t\r\n]*\[[^\[\]]*\][ \t\r\n]*\z"
# The possessive quantifier stops the regex engine from recursing once per event on long lines.
_ACTIVITY_LINE = r"\A\s*\d+:(?:\s+\d+:\d+)*+\s*\z"


def _format_list(col_name: str) -> Column:
    return F.concat(
        F.lit("["),
        F.array_join(F.col(col_name).cast("array<string>"), ", "),
        F.lit("]"),
    )


def _parse_integer_list(col_name: str) -> Column:
    return F.when(
        F.col(col_name).rlike(_FLAT_LIST), F.from_json(col_name, "array<bigint>")
    )


def _filter_well_formed(sequences: DataFrame) -> DataFrame:
    return sequences.filter(
        F.col("user_id").isNotNull()
        & is_null_free("cells")
        & is_null_free("times")
        & (F.size("cells") == F.size("times"))
    )


def write_activity_csv(sequences: DataFrame, path: str) -> None:
    """Write ``user_id``, ``cells`` and ``times`` as CSV with a header, formatting each array like ``[4, 9]``."""
    list_cols = _format_list("cells").alias("location_id_bin"), _format_list(
        "times"
    ).alias("checkin_time")
    write_csv(sequences.select("user_id", *list_cols), path)


def read_activity_csv(
    spark: SparkSession,
    path: str,
    user_column: str = "user_id",
    time_column: str = "checkin_time",
    multi_line: bool = False,
) -> DataFrame:
    """Read an activity export into the ``activity_rows`` schema, leaving the list columns as strings.

    Headers are case-insensitive. The row index column may be unnamed or missing.
    """
    column_mapping = {
        "_c0": "row_index",
        user_column: "user_id",
        time_column: "checkin_time",
    }
    df = normalize_columns(read_csv_text(spark, path, multi_line), column_mapping)
    row_index = F.col("row_index") if "row_index" in df.columns else F.lit(None)
    return df.select(
        row_index.try_cast("bigint").alias("row_index"),
        F.col("user_id").try_cast("bigint").alias("user_id"),
        "location_id_bin",
        "checkin_time",
    )


def parse_activity_rows(df: DataFrame) -> DataFrame:
    """Parse the two list strings into ``cells`` and ``times`` arrays, dropping malformed rows."""
    parsed = with_computed_columns(
        df,
        cells=_parse_integer_list("location_id_bin"),
        times=_parse_integer_list("checkin_time"),
    )
    return _filter_well_formed(parsed).drop("location_id_bin", "checkin_time")


def write_activity_text(sequences: DataFrame, path: str) -> None:
    """Write one line per user, like ``3: 0:1600000000 7:1600000900``."""
    events = F.zip_with(
        "cells",
        "times",
        lambda cell, time: F.concat(F.lit(" "), cell, F.lit(":"), time),
    )
    line = F.concat("user_id", F.lit(":"), F.array_join(events, ""))
    sequences.select(line).write.mode("overwrite").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).toDF("line_text")


def parse_activity_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into ``user_id``, ``cells`` and ``times``, dropping lines with a malformed token."""

    def extract_integers(pattern: str) -> Column:
        return F.regexp_extract_all("line_text", F.lit(pattern)).try_cast(
            "array<bigint>"
        )

    parsed = with_computed_columns(
        lines.filter(F.col("line_text").rlike(_ACTIVITY_LINE)),
        user_id=F.regexp_extract("line_text", r"(\d+)", 1).try_cast("bigint"),
        cells=extract_integers(r"\s(\d+):\d+"),
        times=extract_integers(r":(\d+)"),
    )
    return _filter_well_formed(parsed).drop("line_text")


def read_activity_text(spark: SparkSession, path: str) -> DataFrame:
    return parse_activity_lines(read_lines(spark, path))
