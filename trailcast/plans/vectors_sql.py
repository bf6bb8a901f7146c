"""DuckDB reference queries for the jobs that process stored vectors."""

from trailcast.plans.shared_sql import EVENTS

NORMALIZE_USER_VECTORS = """
WITH entries AS (
    SELECT user_id, generate_subscripts(train_vec, 1) AS i, unnest(train_vec)::DOUBLE AS train,
           unnest(test_vec)::DOUBLE AS test
    FROM user_vectors
),
scaling AS (
    SELECT i, avg(train) AS mean,
           (SELECT weights FROM model_weights WHERE tensor = 'rec.scale')[i]::DOUBLE
               / sqrt(var_pop(train) + 0.00001) AS factor,
           (SELECT weights FROM model_weights WHERE tensor = 'rec.shift')[i]::DOUBLE AS shift
    FROM entries
    GROUP BY i
)
SELECT user_id, list((train - mean) * factor + shift ORDER BY i) AS train_norm,
       list((test - mean) * factor + shift ORDER BY i) AS test_norm
FROM entries JOIN scaling USING (i)
GROUP BY user_id
"""

LABEL_USER_VECTORS = f"""
WITH {EVENTS},
labelled AS (
    SELECT user_id, unnest(['train', 'test']) AS split_name, unnest([train_vec, test_vec]) AS vec,
           unnest([cells[-2], cells[-1]]) AS target_cell, (SELECT count(*) FROM vocabulary) AS class_count
    FROM user_vectors JOIN user_sequences USING (user_id)
    WHERE len(cells) >= 4
)
SELECT user_id, split_name, vec, target_cell, class_no,
       [(class = class_no)::INT FOR class IN range(class_count)] AS one_hot
FROM labelled JOIN vocabulary ON cell = target_cell
"""

EMBED_EVENTS = f"""
WITH {EVENTS},
cell_vectors AS (
    SELECT cell, weights[128 * cell + 1:128 * cell + 128] AS vec
    FROM vocabulary JOIN model_weights ON tensor = 'rec.emb'
)
SELECT user_id, event_no, cell, vec FROM user_events JOIN cell_vectors USING (cell)
"""
