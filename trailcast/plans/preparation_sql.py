"""DuckDB reference queries for the data preparation jobs."""

from trailcast.plans.shared_sql import COMPLETE_CHECKINS, EVENTS, LOCATED_CHECKINS

_ELIGIBLE_USERS = """
kept AS (
    SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS dense_id
    FROM complete
    WHERE user_id IN (SELECT first_friend FROM friendships WHERE second_friend IN (SELECT user_id FROM complete))
    GROUP BY user_id
    HAVING count(*) >= 4
)"""

_TIME_BINS = f"""{EVENTS},
time_bins AS (
    SELECT user_id, event_no, cell,
           ((11 * (unix_time - min(unix_time) OVER () + 1) - 1)
            // (max(unix_time) OVER () - min(unix_time) OVER () + 1))::INT AS time_bin
    FROM user_events
)"""

PREPARE_RESEARCH_DATASET = f"""
WITH {LOCATED_CHECKINS}, {_ELIGIBLE_USERS}
SELECT *, cells[-2] AS target_train, cells[-1] AS target_test
FROM (SELECT user_id, dense_id, list(cell ORDER BY unix_time, cell) AS cells,
             list(unix_time ORDER BY unix_time) AS times
      FROM kept JOIN located USING (user_id)
      GROUP BY user_id, dense_id)
"""

PREPARE_RESEARCH_EDGES = f"""
WITH {COMPLETE_CHECKINS}, {_ELIGIBLE_USERS}
SELECT a.dense_id AS first_id, b.dense_id AS second_id
FROM friendships JOIN kept a ON a.user_id = first_friend JOIN kept b ON b.user_id = second_friend
"""

CAP_USER_COHORT = """
WITH cohort AS (
    SELECT user_id, rank() OVER (ORDER BY user_id) - 1 AS dense_id FROM user_sequences QUALIFY dense_id <= 20000
)
SELECT user_id, dense_id, cells,
       coalesce((SELECT list(friend.dense_id ORDER BY friend.dense_id)
                 FROM friendships JOIN cohort friend ON friend.user_id = second_friend
                 WHERE first_friend = cohort.user_id), []) AS friend_ids
FROM cohort JOIN user_sequences USING (user_id)
"""

LOAD_TRAINING_EXAMPLES = r"""
WITH split AS (SELECT line_no, regexp_extract_all(line_text, '[^\s\x0B]+') AS tokens FROM activity_lines),
parsed AS (
    SELECT line_no, try_cast(regexp_extract(tokens[1], '^(\d+):$', 1) AS BIGINT) AS user_id,
           [try_cast(regexp_extract(token, '^(\d+):(\d+)$', 1) AS BIGINT) FOR token IN tokens[2:]] AS cells,
           [try_cast(regexp_extract(token, '^(\d+):(\d+)$', 2) AS BIGINT) FOR token IN tokens[2:]] AS times
    FROM split
),
usable AS (
    SELECT *, least(len(cells), 100) AS n, unnest([0, 1]) AS shift
    FROM parsed
    WHERE user_id IS NOT NULL AND len(cells) >= 3
      AND list_count(cells) = len(cells) AND list_count(times) = len(times)
)
SELECT line_no, ['train', 'test'][shift + 1] AS split_name, user_id,
       list_resize(cells[1 + shift:n - 2 + shift], 100, 0) AS cells,
       list_resize(times[1 + shift:n - 2 + shift], 100, 0) AS times,
       (n - 2)::INT AS seq_len, cells[n - 1 + shift] AS label_cell, times[n - 1 + shift] AS label_time
FROM usable
"""

BIN_EVENT_TIMES = f"WITH {_TIME_BINS} SELECT * FROM time_bins"

BIN_EVENT_GAPS = f"""
WITH {EVENTS},
gaps AS (
    SELECT *, coalesce(unix_time - lag(unix_time) OVER (PARTITION BY user_id ORDER BY event_no), 0) / 3600 AS gap
    FROM user_events
)
SELECT user_id, list(len([cut FOR cut IN [0, 5, 18, 50, 103, 388] IF cut < gap])::INT ORDER BY event_no) AS gap_bins
FROM gaps
GROUP BY user_id
"""

HISTORY_SNAPSHOTS = f"""
WITH {_TIME_BINS},
seen AS (
    SELECT user_id, as_of, coalesce(list(cell ORDER BY event_no DESC) FILTER (time_bin <= as_of), []) AS latest
    FROM (SELECT *, unnest(range(12)) AS as_of FROM time_bins)
    GROUP BY user_id, as_of
)
SELECT user_id, as_of::INT AS time_bin, list_reverse(list_resize(latest, 128, 0)) AS history,
       least(len(latest), 128)::INT AS history_len
FROM seen
"""
