"""DuckDB SQL queries for the expected contents of the live tables after all input is processed."""

from trailcast.plans.shared_sql import LOCATED_CHECKINS, RANKED_SCORES, TIMED_CHECKINS

STREAM_DAILY_COUNTS = f"""
WITH {TIMED_CHECKINS}
SELECT moment::DATE AS event_date, count(*) AS checkin_count, count(DISTINCT user_id) AS user_count
FROM timed
GROUP BY event_date
"""

STREAM_USER_HISTORIES = f"""
WITH {LOCATED_CHECKINS}
SELECT user_id, count(*) AS event_count, list(cell ORDER BY unix_time, cell)[:100] AS cells,
       list(unix_time ORDER BY unix_time)[:100] AS times
FROM located
GROUP BY user_id
"""

STREAM_RANKING_REPORT = f"""
WITH {RANKED_SCORES}
SELECT experiment, try_no, epoch_no, metric, k, count(*) AS row_count, avg(gain) AS metric_value
FROM gains
GROUP BY ALL
"""
