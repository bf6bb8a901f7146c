"""DuckDB reference queries for the profiling jobs."""

from trailcast.plans.shared_sql import COMPLETE_CHECKINS, TIMED_CHECKINS


def _build_profile_query(table: str, column: str) -> str:
    is_coordinate = column in ("latitude", "longitude")
    value_expr = f"if(isnan({column}), NULL, {column})" if is_coordinate else column
    range_expr = "value" if is_coordinate else "NULL::DOUBLE"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
       count(*) - count(value) AS missing_count,
       100 * (count(*) - count(value)) / nullif(count(*), 0) AS missing_percent,
       count(DISTINCT value) + (count(value) < count(*))::INT AS distinct_count,
       min({range_expr}) AS min_value, max({range_expr}) AS max_value
FROM (SELECT {value_expr} AS value FROM {table})
"""


PROFILE_RAW_TABLES = "UNION ALL".join(
    [
        _build_profile_query("checkins", name)
        for name in ("user_id", "checkin_time", "latitude", "longitude", "location_id")
    ]
    + [
        _build_profile_query("friendships", name)
        for name in ("first_friend", "second_friend")
    ]
)

INCOMPLETE_CHECKINS = """
SELECT *, (user_id IS NULL)::INT + (checkin_time IS NULL)::INT + (location_id IS NULL)::INT
          + coalesce(isnan(latitude), true)::INT + coalesce(isnan(longitude), true)::INT AS missing_count
FROM checkins
WHERE missing_count > 0
"""

DISTINCT_CHECKIN_VALUES = """
SELECT 'user_id' AS column_name, user_id::VARCHAR AS value_text FROM checkins WHERE user_id IS NOT NULL
UNION SELECT 'location_id', location_id FROM checkins WHERE location_id IS NOT NULL
"""

CHECKIN_VALUE_COUNTS = """
SELECT column_name, value_text, count(*) AS checkin_count,
       rank() OVER (PARTITION BY column_name ORDER BY count(*) DESC) AS count_rank
FROM (SELECT unnest(['user_id', 'checkin_time', 'location_id']) AS column_name,
             unnest([user_id::VARCHAR, checkin_time, location_id]) AS value_text
      FROM checkins)
WHERE value_text IS NOT NULL
GROUP BY column_name, value_text
"""

DAILY_CHECKIN_COUNTS = f"""
WITH {TIMED_CHECKINS}
SELECT moment::DATE AS event_date, count(*) AS checkin_count FROM timed GROUP BY event_date
"""

FRIEND_COUNTS = """
SELECT user_id, count(*) FILTER (outgoing) AS out_count, count(*) FILTER (NOT outgoing) AS in_count
FROM (SELECT unnest([first_friend, second_friend]) AS user_id, unnest([true, false]) AS outgoing
      FROM friendships)
WHERE user_id IS NOT NULL
GROUP BY user_id
"""

ORDER_CHECKINS_BY_TIME = f"""
WITH {COMPLETE_CHECKINS}
SELECT row_number() OVER (ORDER BY unix_time, user_id, latitude, longitude, location_id) - 1 AS position_no,
       unix_time, user_id, latitude, longitude, location_id
FROM complete
"""

EXACT_DISTINCT_COUNTS = f"""
WITH {COMPLETE_CHECKINS}
SELECT period_name, count(*) AS checkin_count, count(DISTINCT user_id) AS user_count,
       count(DISTINCT location_id) AS location_count, count(DISTINCT latitude) AS latitude_count,
       count(DISTINCT longitude) AS longitude_count
FROM (SELECT *, unnest([checkin_time[:7], 'all']) AS period_name FROM complete)
GROUP BY period_name
"""
