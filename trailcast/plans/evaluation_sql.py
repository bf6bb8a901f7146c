"""DuckDB reference queries for the jobs that evaluate stored scores and view embeddings."""

from trailcast.plans.shared_sql import RANKED_SCORES

_VIEW_PAIRS = """
units AS (
    SELECT view_id, epoch_no, batch_id, user_id, [value::DOUBLE / length FOR value IN vec] AS unit
    FROM (SELECT *, sqrt(list_dot_product(vec::DOUBLE[], vec::DOUBLE[])) AS length FROM view_vectors)
    WHERE length > 0
),
pairs AS (
    SELECT epoch_no, batch_id, a.view_id, b.view_id AS other_id, a.user_id = b.user_id AS same_user,
           list_distance(a.unit, b.unit) AS distance
    FROM units a JOIN units b USING (epoch_no, batch_id)
    WHERE a.view_id <> b.view_id
),
ranked_pairs AS (
    SELECT *, row_number() OVER (PARTITION BY view_id ORDER BY round(distance, 12), other_id) AS overall_rank,
           row_number() OVER (PARTITION BY view_id, same_user ORDER BY round(distance, 12), other_id) AS kind_rank
    FROM pairs
)"""

TOP_RANKED_CELLS = f"""
WITH {RANKED_SCORES}
SELECT experiment, try_no, epoch_no, user_id, ranking[1] AS best_cell, scores[ranking[1] + 1] AS best_score,
       ranking[:10] AS top_cells
FROM ordered
"""

RANKING_REPORT = f"""
WITH {RANKED_SCORES},
batches AS (
    SELECT experiment, try_no, epoch_no, metric, k, batch_id, count(*) AS n, sum(gain) AS total
    FROM gains
    GROUP BY ALL
)
SELECT experiment, try_no, epoch_no, metric, k, sum(n)::BIGINT AS row_count,
       sum(total) / sum(n) AS row_mean, avg(total / n) AS batch_mean
FROM batches
GROUP BY ALL
"""

EPOCH_SUMMARY = f"""
WITH {RANKED_SCORES},
batches AS (
    SELECT experiment, try_no, epoch_no, batch_id, avg((true_rank = 1)::INT) AS hits,
           avg((top - scores[true_cell + 1]) + ln(list_sum([exp(score - top) FOR score IN scores]))) AS loss
    FROM (SELECT *, list_max(scores)::DOUBLE AS top FROM ranked)
    GROUP BY experiment, try_no, epoch_no, batch_id
)
SELECT experiment, try_no, epoch_no, count(*) AS batch_count, avg(loss) AS mean_loss, avg(hits) AS hits_at_1,
       min(so_far) AS running_loss
FROM (SELECT *, avg(loss) OVER (PARTITION BY experiment, try_no ORDER BY epoch_no) AS so_far FROM batches)
GROUP BY ALL
"""

AVERAGE_PRECISION = f"""
WITH {RANKED_SCORES},
found AS (
    SELECT experiment, try_no, epoch_no, len(list_distinct(cells)) AS relevant_count,
           [place FOR place IN range(1, 101) IF list_contains(cells, ranking[place])] AS hits,
           unnest([1, 5, 10, 20, 50, 100]) AS k
    FROM ordered LEFT JOIN user_sequences USING (user_id)
)
SELECT experiment, try_no, epoch_no, k, count(*) AS row_count,
       avg(coalesce(list_sum(list_transform(hits, lambda place, i: if(place <= k, i / place, 0)))
                    / least(k, relevant_count), 0)) AS mean_precision
FROM found
GROUP BY experiment, try_no, epoch_no, k
"""

HARD_NEGATIVES = f"""
WITH {_VIEW_PAIRS}
SELECT view_id, kind_rank::INT AS rank_no, other_id AS negative_view_id, distance
FROM ranked_pairs
WHERE NOT same_user AND kind_rank <= 5
"""

CONTRASTIVE_LOSS = f"""
WITH {_VIEW_PAIRS},
losses AS (
    SELECT view_id, CASE WHEN same_user AND view_id < other_id THEN distance ** 2 END AS positive,
           CASE WHEN NOT same_user AND kind_rank <= 5 THEN greatest(0, 0.5 - distance) ** 2 END AS negative
    FROM ranked_pairs
)
SELECT epoch_no, batch_id, count(positive) AS positive_count, coalesce(sum(positive), 0) AS positive_loss,
       count(negative) AS negative_count, coalesce(sum(negative), 0) AS negative_loss,
       positive_loss + negative_loss AS total_loss
FROM units LEFT JOIN losses USING (view_id)
GROUP BY epoch_no, batch_id
"""

VIEW_RECALL = f"""
WITH {_VIEW_PAIRS}
SELECT epoch_no, count(DISTINCT view_id) AS view_count, count(other_id) AS match_count,
       match_count / (2 * view_count) AS recall
FROM units LEFT JOIN (SELECT view_id, other_id FROM ranked_pairs WHERE same_user AND overall_rank <= 2)
     USING (view_id)
GROUP BY epoch_no
"""
