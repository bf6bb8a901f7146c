"""DuckDB reference queries for the log analysis jobs and hypothesis test statistics (excluding p-values)."""

from trailcast.plans.shared_sql import RANKED_SCORES

_NUMBER = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"

_LINES = """
lines AS (
    SELECT log_path, study, generate_subscripts(parts, 1)::INT AS line_no, unnest(parts) AS line
    FROM (SELECT *, string_split(log_text, chr(10)) AS parts FROM run_logs)
)"""

_ENTRIES = rf"""{_LINES},
headed AS (
    SELECT *, string_split(line, ',') AS parts,
           last_value(nullif(regexp_extract(line, '^\s*Try: \d+,? Seed: \d+\s*$'), '') IGNORE NULLS)
               OVER (PARTITION BY log_path ORDER BY line_no) AS header
    FROM lines
),
pieces AS (
    SELECT log_path, study, line_no, header, generate_subscripts(parts, 1) AS piece_no,
           regexp_extract(unnest(parts), '^\s*(hits|map|ndcg)@(\d+): ({_NUMBER})\s*$',
                          ['metric', 'k', 'number']) AS piece
    FROM headed
),
entries AS (
    SELECT *, piece.metric AS metric, try_cast(piece.k AS INT) AS k,
           try_cast(piece.number AS DOUBLE) AS metric_value
    FROM pieces
    WHERE k IS NOT NULL AND isfinite(metric_value)
)"""

_WELCH = """
    a.n AS n_a, b.n AS n_b, a.mean AS mean_a, b.mean AS mean_b,
    (a.mean - b.mean) / nullif(sqrt(a.variance / a.n + b.variance / b.n), 0) AS welch_t,
    (a.variance / a.n + b.variance / b.n) ** 2
        / nullif((a.variance / a.n) ** 2 / (a.n - 1) + (b.variance / b.n) ** 2 / (b.n - 1), 0) AS welch_df"""

PARSE_METRIC_LOGS = rf"""
WITH {_ENTRIES}
SELECT log_path, (row_number() OVER (PARTITION BY log_path ORDER BY line_no, piece_no))::INT AS entry_no,
       try_cast(regexp_extract(header, 'Try: (\d+)', 1) AS INT) AS try_no,
       try_cast(regexp_extract(header, 'Seed: (\d+)', 1) AS BIGINT) AS run_seed, metric, k, metric_value
FROM entries
"""

PARSE_LEARNING_CURVES = rf"""
WITH {_LINES}
SELECT log_path, line_no, try_cast(regexp_extract(line, '\d+') AS INT) AS epoch_no,
       try_cast(regexp_extract(line, 'Loss: ({_NUMBER})?', 1) AS DOUBLE) AS loss,
       try_cast(regexp_extract(line, 'Val loss: ({_NUMBER})?', 1) AS DOUBLE) AS val_loss,
       try_cast(regexp_extract(line, 'Train Accuracy: ({_NUMBER})?', 1) AS DOUBLE) AS train_accuracy,
       try_cast(regexp_extract(line, 'Test Accuracy: ({_NUMBER})?', 1) AS DOUBLE) AS test_accuracy,
       try_cast(regexp_extract(line, '[Hh]its@1: ({_NUMBER})?', 1) AS DOUBLE) AS hits_at_1
FROM lines
WHERE regexp_matches(line, '^Epoch: \d')
"""

SUMMARIZE_METRIC_LOGS = f"""
WITH {_ENTRIES}
SELECT log_path, metric, k, study, count(*) AS value_count, avg(metric_value) AS mean_value,
       stddev_pop(metric_value) AS std_value
FROM entries
GROUP BY ALL
"""

METHOD_T_STATISTICS = f"""
WITH {_ENTRIES},
samples AS (
    SELECT study, log_path, metric, k, count(*) AS n, avg(metric_value) AS mean,
           var_samp(metric_value) AS variance
    FROM entries
    GROUP BY ALL
    HAVING n >= 2
)
SELECT a.log_path AS path_a, b.log_path AS path_b, metric, k, {_WELCH},
       (a.mean - b.mean) / nullif(sqrt(((a.n - 1) * a.variance + (b.n - 1) * b.variance) / (a.n + b.n - 2)
                                       * (1 / a.n + 1 / b.n)), 0) AS student_t
FROM samples a JOIN samples b USING (study, metric, k)
WHERE a.log_path < b.log_path
"""

LEVENE_STATISTICS = f"""
WITH {_ENTRIES},
samples AS (
    SELECT study, log_path, metric, k, count(*) AS n, avg(distance) AS mean,
           var_pop(distance) * count(*) AS squares, max(distance) - min(distance) AS width
    FROM (SELECT *, abs(metric_value - median(metric_value) OVER (PARTITION BY log_path, metric, k)) AS distance
          FROM entries)
    GROUP BY ALL
    HAVING n >= 3
)
SELECT a.log_path AS path_a, b.log_path AS path_b, metric, k, a.n + b.n - 2 AS df_within,
       CASE WHEN greatest(a.width, b.width) >= 1e-12
            THEN df_within * a.n * b.n / (a.n + b.n) * (a.mean - b.mean) ** 2 / (a.squares + b.squares)
       END AS levene_w
FROM samples a JOIN samples b USING (study, metric, k)
WHERE a.log_path < b.log_path
"""

MODEL_T_STATISTICS = f"""
WITH {RANKED_SCORES},
users AS (
    SELECT experiment, user_id, avg(1 / true_rank) AS value
    FROM (SELECT * FROM ranked QUALIFY epoch_no = max(epoch_no) OVER (PARTITION BY experiment, try_no))
    GROUP BY ALL
),
samples AS (
    SELECT experiment, count(*) AS n, avg(value) AS mean, var_samp(value) AS variance
    FROM users
    GROUP BY ALL
    HAVING n >= 2
)
SELECT a.experiment AS experiment_a, b.experiment AS experiment_b, {_WELCH}
FROM samples a JOIN samples b ON a.experiment < b.experiment
"""
