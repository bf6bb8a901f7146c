"""DuckDB reference queries for the graph jobs."""

from trailcast.plans.shared_sql import USER_MAP, build_graph_ctes

_GRAPH = build_graph_ctes("user_sequences")

_CLUSTERING = """
clustered AS (
    SELECT user_id, degree, coalesce(closed, 0) AS triangle_count,
           2 * triangle_count / nullif(degree * (degree - 1), 0) AS clustering
    FROM degrees LEFT JOIN (
        SELECT a.user_id, count(*) AS closed
        FROM edges JOIN arcs a ON a.friend_id = low_user
                   JOIN arcs b ON b.friend_id = high_user AND b.user_id = a.user_id
        GROUP BY a.user_id
    ) USING (user_id)
)"""

# Start from nodes with no lower-ID neighbor, since only they can have the minimum ID in a component.
_COMPONENTS = """
reached(origin, user_id) AS (
    SELECT user_id, user_id FROM user_sequences
    WHERE user_id NOT IN (SELECT high_user FROM edges)
    UNION
    SELECT origin, friend_id FROM reached JOIN arcs USING (user_id) WHERE friend_id > origin
),
labelled AS (SELECT user_id, min(origin) AS component_id FROM reached GROUP BY user_id),
components AS (SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labelled)"""

BUILD_FRIEND_GRAPH = f"""
WITH {USER_MAP}
SELECT DISTINCT least(a.user_id, b.user_id) AS low_user, greatest(a.user_id, b.user_id) AS high_user,
       least(a.dense_id, b.dense_id) AS low_node, greatest(a.dense_id, b.dense_id) AS high_node
FROM friendships JOIN user_map a ON a.user_id = first_friend JOIN user_map b ON b.user_id = second_friend
"""

ADJACENCY_LISTS = f"""
WITH {_GRAPH}
SELECT user_id, coalesce(list(friend_id ORDER BY friend_id) FILTER (friend_id IS NOT NULL), []) AS neighbors,
       count(friend_id) AS degree
FROM user_sequences LEFT JOIN arcs USING (user_id)
GROUP BY user_id
"""

LOCAL_CLUSTERING = f"WITH {_GRAPH}, {_CLUSTERING} SELECT * FROM clustered"

CONNECTED_COMPONENTS = (
    f"WITH RECURSIVE {_GRAPH}, {_COMPONENTS} SELECT * FROM components"
)

GRAPH_OVERVIEW = f"""
WITH RECURSIVE {_GRAPH}, {_CLUSTERING}, {_COMPONENTS}
SELECT count(*) AS node_count, (SELECT count(*) FROM edges) AS edge_count,
       sum(degree) / nullif(count(*) * (count(*) - 1), 0) AS density,
       (SELECT count(DISTINCT user_id) FROM user_sequences
        JOIN friendships ON first_friend = user_id AND second_friend = user_id) AS self_loop_count,
       count(*) FILTER (degree = 0) AS isolated_count,
       min(degree) AS min_degree, max(degree) AS max_degree, avg(degree) AS mean_degree,
       avg(clustering) AS mean_clustering,
       (SELECT nullif(corr(a.degree, b.degree), 'NaN') FROM arcs
        JOIN degrees a ON a.user_id = arcs.user_id JOIN degrees b ON b.user_id = friend_id) AS assortativity,
       (SELECT count(DISTINCT component_id) FROM components) AS component_count,
       (SELECT max(component_size) FROM components) AS largest_component
FROM clustered
"""
