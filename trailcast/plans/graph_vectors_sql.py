"""DuckDB reference queries for the link scoring jobs."""

from trailcast.plans.shared_sql import build_graph_ctes

SCORE_FRIEND_LINKS = """
SELECT first_friend, second_friend,
       list_dot_product(a.train_vec::DOUBLE[], b.train_vec::DOUBLE[]) AS dot_score,
       list_dot_product((a.train_vec || b.train_vec)::DOUBLE[],
                        (SELECT weights::DOUBLE[] FROM model_weights WHERE tensor = 'link.w'))
           + (SELECT weights[1]::DOUBLE FROM model_weights WHERE tensor = 'link.b') AS linear_score
FROM (SELECT DISTINCT * FROM friendships)
JOIN user_vectors a ON a.user_id = first_friend
JOIN user_vectors b ON b.user_id = second_friend
"""

EVALUATE_LINK_SCORES = f"""
WITH {build_graph_ctes("user_vectors")},
followers AS (
    SELECT user_id AS high_user,
           coalesce(lead(user_id) OVER (ORDER BY user_id), min(user_id) OVER ()) AS next_user
    FROM user_vectors
),
pairs AS (
    SELECT low_user AS src, unnest([high_user, next_user]) AS dst, unnest([1, 0]) AS y
    FROM edges JOIN followers USING (high_user)
),
scored AS (
    SELECT y, unnest(['train', 'test']) AS split_name,
           unnest([list_dot_product(a.train_vec::DOUBLE[], b.train_vec::DOUBLE[]),
                   list_dot_product(a.test_vec::DOUBLE[], b.test_vec::DOUBLE[])]) AS z
    FROM pairs JOIN user_vectors a ON a.user_id = src JOIN user_vectors b ON b.user_id = dst
)
SELECT split_name, count(z) AS pair_count, avg(greatest(z, 0) + ln(1 + exp(-abs(z))) - y * z) AS log_loss,
       avg(((z > 0) = (y = 1))::INT) AS accuracy
FROM (VALUES ('train'), ('test')) splits(split_name) LEFT JOIN scored USING (split_name)
GROUP BY split_name
"""
