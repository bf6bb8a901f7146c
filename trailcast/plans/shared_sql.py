"""Common table expressions (CTEs) shared by the DuckDB reference queries."""

TIMED_CHECKINS = r"""
timed AS (
    SELECT *, epoch(moment)::BIGINT AS unix_time
    FROM (SELECT *, try_strptime(checkin_time, '%Y-%m-%dT%H:%M:%SZ') AS moment FROM checkins)
    WHERE strftime(moment, '%Y-%m-%dT%H:%M:%SZ') = checkin_time
)"""

COMPLETE_CHECKINS = f"""{TIMED_CHECKINS},
complete AS (
    SELECT * FROM timed
    WHERE user_id IS NOT NULL AND location_id IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)
)"""


def build_binning_ctes(fit_table: str) -> str:
    """Build CTEs that fit quantile ``axis_edges`` on ``fit_table`` and use them to bin all complete check-ins."""
    return f"""
axis_values AS (
    SELECT axis, value, row_number() OVER (PARTITION BY axis ORDER BY value) - 1 AS place,
           count(*) OVER (PARTITION BY axis) AS n
    FROM (SELECT unnest(['latitude', 'longitude']) AS axis, unnest([latitude, longitude]) AS value
          FROM {fit_table})
),
axis_edges AS (
    SELECT axis, bin_no::INT AS bin_no, value AS upper_edge
    FROM axis_values JOIN range(15) bins(bin_no) ON place = (bin_no + 1) * (n - 1) // 15
),
binned AS (
    SELECT *,
        (SELECT count(*) FROM axis_edges
         WHERE axis = 'latitude' AND bin_no < 14 AND upper_edge < latitude)::INT AS latitude_bin,
        (SELECT count(*) FROM axis_edges
         WHERE axis = 'longitude' AND bin_no < 14 AND upper_edge < longitude)::INT AS longitude_bin
    FROM complete
),
keyed AS (SELECT *, '(' || latitude_bin || ', ' || longitude_bin || ')' AS cell_key FROM binned)"""


LOCATED_CHECKINS = f"""{COMPLETE_CHECKINS}, {build_binning_ctes("complete")},
located AS (SELECT *, (dense_rank() OVER (ORDER BY cell_key) - 1)::INT AS cell FROM keyed)"""

USER_MAP = """
user_map AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS dense_id FROM user_sequences)"""

EVENTS = """
user_events AS (
    SELECT user_id, generate_subscripts(cells, 1)::INT AS event_no, unnest(cells) AS cell,
           unnest(times) AS unix_time
    FROM user_sequences
),
vocabulary AS (
    SELECT cell, (row_number() OVER (ORDER BY cell) - 1)::INT AS class_no FROM user_events GROUP BY cell
)"""


def build_graph_ctes(users_table: str) -> str:
    """Build the ``edges``, ``arcs`` and ``degrees`` CTEs for the friendship graph restricted to ``users_table``."""
    return f"""
edges AS (
    SELECT DISTINCT least(first_friend, second_friend) AS low_user,
                    greatest(first_friend, second_friend) AS high_user
    FROM friendships
    WHERE first_friend <> second_friend
      AND first_friend IN (SELECT user_id FROM {users_table}) AND second_friend IN (SELECT user_id FROM {users_table})
),
arcs AS (
    SELECT low_user AS user_id, high_user AS friend_id FROM edges
    UNION ALL SELECT high_user, low_user FROM edges
),
degrees AS (
    SELECT user_id, count(friend_id) AS degree FROM {users_table} LEFT JOIN arcs USING (user_id) GROUP BY user_id
)"""


RANKED_SCORES = """
ordered AS (
    SELECT *, list_transform(list_sort(list_transform(scores, lambda score, i: {'s': 0 - score, 'cell': i - 1})),
                             lambda entry: entry.cell::INT) AS ranking
    FROM cell_scores
    WHERE list_bool_and(list_transform(scores, lambda score: isfinite(score)))
),
ranked AS (
    SELECT *, list_position(ranking, true_cell) AS true_rank FROM ordered WHERE true_cell BETWEEN 0 AND 224
),
gains AS (
    SELECT experiment, try_no, epoch_no, batch_id, k, unnest(['hits', 'map', 'ndcg']) AS metric,
           (true_rank <= k)::INT * unnest([1, 1 / true_rank, 1 / log2(true_rank + 1)]) AS gain
    FROM (SELECT *, unnest([1, 5, 10, 20, 50, 100]) AS k FROM ranked)
)"""
