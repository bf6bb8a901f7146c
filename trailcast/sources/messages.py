"""Read and write recommendation requests and responses as JSON."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcast.functions.arrays import first_n, is_null_free
from trailcast.operators.cleaning import with_computed_columns

REQUEST_SCHEMA = "user bigint, items array<int>, timestamps array<bigint>, seq_len int"
RESPONSE_SCHEMA = (
    "user bigint, recommendations array<struct<latitude: double, longitude: double>>"
)

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def _is_single_json_value(text: Column) -> Column:
    """Check that the first JSON value has no trailing content, which ``from_json`` does not validate.

    The check passes if the first closing brace ends the text. Otherwise the text must parse as exactly one
    JSON array element, both alone and with another element appended.
    """

    def wrapped_array_length(suffix: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), text, F.lit(suffix)))

    return ~text.rlike(r"\}[ \t\r\n]*+[^ \t\r\n]") | (
        (wrapped_array_length("]") == 1) & (wrapped_array_length(",0]") == 2)
    )


def parse_requests(requests: DataFrame, cell_count: int) -> DataFrame:
    """Replace ``body`` with the parsed ``user_id`` and ``cells`` (the unpadded history).

    Both are null unless the body is a JSON object with an integer ``user``, equal-length integer arrays
    ``items`` (valid cell IDs) and ``timestamps``, and a ``seq_len`` between 1 and that length.
    """
    parsed_body = F.from_json(
        "body", f"{REQUEST_SCHEMA}, unreadable string", _STRICT_JSON
    )
    request = F.col("request")
    items = request["items"]
    is_valid = (
        request.unreadable.isNull()
        & request.user.isNotNull()
        & (F.size(items) == F.size(request.timestamps))
        & request.seq_len.between(1, F.size(items))
        & (F.array_min(items) >= 0)
        & (F.array_max(items) < cell_count)
        & is_null_free(items)
        & is_null_free(request.timestamps)
    )
    parsed = with_computed_columns(
        requests, request=F.when(_is_single_json_value(F.col("body")), parsed_body)
    )
    output_cols = {
        "user_id": F.when(is_valid, request.user),
        "cells": F.when(is_valid, first_n(items, request.seq_len)),
    }
    return parsed.withColumns(output_cols).drop("body", "request")


def write_requests(requests: DataFrame, path: str) -> None:
    """Write ``dense_id``, ``cells``, ``time_bins`` and ``seq_len`` as one request body per line."""
    payloads = requests.select("dense_id", "cells", "time_bins", "seq_len")
    payloads.toDF("user", "items", "timestamps", "seq_len").write.json(
        path, mode="overwrite"
    )


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REQUEST_SCHEMA).json(path)


def build_response_json() -> Column:
    """Build the JSON response body from ``user_id`` and ``recommendations``; null if ``recommendations`` is null."""
    body = F.to_json(F.struct(F.col("user_id").alias("user"), "recommendations"))
    return F.when(F.col("recommendations").isNotNull(), body)


def write_responses(recommendations: DataFrame, path: str) -> None:
    """Write one response body per line."""
    responses = recommendations.filter(F.col("recommendations").isNotNull())
    responses.select(build_response_json()).write.mode("overwrite").text(path)


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RESPONSE_SCHEMA).json(path)
