"""DuckDB reference queries for the final state of the stores after all batches are applied."""

from trailcast.plans.shared_sql import COMPLETE_CHECKINS, build_binning_ctes

MERGE_CHECKINS_INTO_SEQUENCES = f"""
WITH {COMPLETE_CHECKINS}, early AS (SELECT * FROM complete WHERE checkin_time < '2022-07'), {build_binning_ctes("early")}
SELECT user_id, list(unix_time ORDER BY unix_time) AS times,
       list(cell_key ORDER BY unix_time, latitude_bin, longitude_bin) AS cell_keys
FROM keyed
GROUP BY user_id
"""

UPSERT_USER_VECTORS = """
WITH updates AS (
    SELECT * FROM view_vectors
    WHERE epoch_no = (SELECT max(epoch_no) FROM view_vectors)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY batch_id, view_id) = 1
)
SELECT user_id, coalesce(vec, train_vec) AS vec, view_id,
       CASE WHEN view_id IS NULL THEN 'kept' WHEN train_vec IS NULL THEN 'inserted' ELSE 'updated'
       END AS change_kind
FROM user_vectors FULL JOIN updates USING (user_id)
"""
