"""Live tables over a stream of recommendation requests with at-least-once delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailcast.models.layers import Weights
from trailcast.operators.recommender import ANSWER_SCHEMA, Recommender
from trailcast.operators.scoring import predict_best_cell
from trailcast.sources.keyed_table import KeyedTable
from trailcast.sources.messages import parse_requests
from trailcast.streaming.live_table import LiveTable, deduplicate_stream

_PREDICTION_SCHEMA = (
    "user_id bigint, request_id bigint, sent_at timestamp, best_cell int"
)


def build_live_answers(
    requests: DataFrame, recommender: Recommender, path: str
) -> LiveTable:
    """Build a live table with one answer per ``request_id``, appended when the request first arrives."""
    table = KeyedTable(
        requests.sparkSession, path, ANSWER_SCHEMA, ("request_id",), append_only=True
    )
    return LiveTable(
        deduplicate_stream(requests, ["request_id"]), table, recommender.answer
    )


def build_live_predictions(requests: DataFrame, model: Weights, path: str) -> LiveTable:
    """Build a live table of the predicted cell for each user's latest valid request.

    The latest request is tracked with a running max aggregation, so the model runs once per user per
    micro-batch regardless of how many requests that user sends.
    """
    valid_requests = parse_requests(requests, len(model["rec.emb"])).filter(
        F.col("user_id").isNotNull()
    )
    latest_requests = valid_requests.groupBy("user_id").agg(
        F.max(F.struct("sent_at", "request_id", "cells")).alias("newest")
    )

    def predict_batch(batch: DataFrame) -> DataFrame:
        best_cell = predict_best_cell(model, "newest.cells").alias("best_cell")
        return batch.select("user_id", "newest.request_id", "newest.sent_at", best_cell)

    return LiveTable(
        latest_requests,
        KeyedTable(requests.sparkSession, path, _PREDICTION_SCHEMA, ("user_id",)),
        predict_batch,
    )
