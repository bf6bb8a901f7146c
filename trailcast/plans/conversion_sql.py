"""DuckDB reference query for the export job."""

from trailcast.plans.shared_sql import EVENTS, USER_MAP

EXPORT_OUTSIDE_MODEL_FILES = f"""
WITH {USER_MAP}, {EVENTS}
SELECT 'activity' AS file_kind,
       dense_id || ': ' || string_agg(class_no || ':' || unix_time, ' ' ORDER BY event_no) AS line_text
FROM user_events JOIN vocabulary USING (cell) JOIN user_map USING (user_id)
GROUP BY dense_id
UNION ALL
SELECT 'graph', a.dense_id || ' ' || b.dense_id
FROM friendships JOIN user_map a ON a.user_id = first_friend JOIN user_map b ON b.user_id = second_friend
"""
