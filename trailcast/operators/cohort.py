"""User cohort selection and dense ID assignment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailcast.operators.numbering import assign_dense_ids, remap_ids
from trailcast.operators.sequences import MIN_EVENTS
from trailcast.workspace import materialize


def compute_user_activity(checkins: DataFrame) -> DataFrame:
    """Compute and materialize each user's ``first_time``, ``last_time`` and ``event_count``."""
    aggregates = F.min("unix_time"), F.max("unix_time"), F.count("*")
    activity = checkins.groupBy("user_id").agg(*aggregates)
    return materialize(
        activity.toDF("user_id", "first_time", "last_time", "event_count")
    )


def filter_active_users(activity: DataFrame, min_events: int = MIN_EVENTS) -> DataFrame:
    return activity.filter(F.col("event_count") >= min_events)


def filter_users_with_known_friend(
    users: DataFrame, friendships: DataFrame, known_users: DataFrame
) -> DataFrame:
    """Keep the ``users`` who list one of ``known_users``, possibly themselves, as a friend."""
    matched = friendships.join(
        known_users.select(F.col("user_id").alias("second_friend")),
        "second_friend",
        "left_semi",
    )
    return users.join(
        matched.select(F.col("first_friend").alias("user_id")).distinct(),
        "user_id",
        "left_semi",
    )


def build_capped_user_map(users: DataFrame, max_id: int | None) -> DataFrame:
    """Map ``user_id`` to ``dense_id``, keeping dense IDs up to and including ``max_id`` if it is set."""
    user_map = assign_dense_ids(users).rows
    return user_map if max_id is None else user_map.filter(F.col("dense_id") <= max_id)


def remap_friendships(friendships: DataFrame, user_map: DataFrame) -> DataFrame:
    """Remap friendships between mapped users to ``first_id`` and ``second_id``, keeping duplicates and direction."""
    mapped = remap_ids(
        friendships, user_map, first_id="first_friend", second_id="second_friend"
    )
    return mapped.select("first_id", "second_id")
