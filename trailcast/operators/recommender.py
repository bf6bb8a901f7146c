"""Serving recommendation requests in batch or micro-batch mode."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailcast.models.layers import Weights
from trailcast.operators.places import PlaceSampler
from trailcast.operators.scoring import predict_best_cell
from trailcast.sources.messages import parse_requests, build_response_json
from trailcast.workspace import repartition_if_small

ANSWER_SCHEMA = (
    "request_id bigint, status string, user_id bigint, best_cell int, response string"
)


@dataclass(frozen=True)
class Recommender:
    """A next-cell model and a place sampler, loaded once and reused across requests."""

    model: Weights
    sampler: PlaceSampler
    seed: int = 0

    @classmethod
    def build(cls, model: Weights, visits: DataFrame, seed: int = 0) -> "Recommender":
        """Build from ``cell``, ``latitude`` and ``longitude`` rows, one per check-in or with a ``visit_count``."""
        cell_count = len(model["rec.emb"])
        valid_visits = visits.filter(F.col("cell").between(0, cell_count - 1))
        visit_count = (
            F.sum("visit_count") if "visit_count" in visits.columns else F.count("*")
        )
        places = valid_visits.groupBy("cell", "latitude", "longitude").agg(
            visit_count.alias("visit_count")
        )
        return cls(model, PlaceSampler.build(places, cell_count), seed)

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return one ``ANSWER_SCHEMA`` row per request. ``request_id`` must be unique.

        The status is ``rejected`` for an invalid body, ``no_places`` if the predicted cell has no visits,
        and ``ok`` otherwise.
        """
        parsed_df = parse_requests(
            repartition_if_small(requests.select("request_id", "body")),
            len(self.model["rec.emb"]),
        )
        predictions = parsed_df.select(
            "request_id",
            "user_id",
            predict_best_cell(self.model, "cells").alias("best_cell"),
        )
        status = (
            F.when(F.col("user_id").isNull(), "rejected")
            .when(F.col("recommendations").isNull(), "no_places")
            .otherwise("ok")
        )
        return self.sampler.recommend(predictions, "request_id", seed=self.seed).select(
            "request_id",
            status.alias("status"),
            "user_id",
            "best_cell",
            build_response_json().alias("response"),
        )
