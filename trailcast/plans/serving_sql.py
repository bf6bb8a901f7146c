"""DuckDB reference query for ``build_user_requests``."""

from trailcast.plans.shared_sql import LOCATED_CHECKINS

BUILD_USER_REQUESTS = f"""
WITH {LOCATED_CHECKINS},
active AS (SELECT * FROM located QUALIFY count(*) OVER (PARTITION BY user_id) >= 4),
time_bins AS (
    SELECT *, ((11 * (unix_time - min(unix_time) OVER () + 1) - 1)
               // (max(unix_time) OVER () - min(unix_time) OVER () + 1))::INT AS time_bin
    FROM active
)
SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS dense_id,
       list(cell ORDER BY unix_time, cell)[:100] AS cells, list(time_bin ORDER BY unix_time)[:100] AS time_bins,
       least(count(*), 100)::INT AS seq_len
FROM time_bins
GROUP BY user_id
"""
