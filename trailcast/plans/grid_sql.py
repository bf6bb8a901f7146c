"""DuckDB reference queries for the grid jobs."""

from trailcast.plans.shared_sql import LOCATED_CHECKINS

GRID_EDGES = f"""
WITH {LOCATED_CHECKINS}
SELECT axis, bin_no, upper_edge,
       (SELECT count(*) FROM located
        WHERE bin_no = if(axis = 'latitude', latitude_bin, longitude_bin)) AS checkin_count
FROM axis_edges
"""

ASSIGN_GRID_CELLS = f"""
WITH {LOCATED_CHECKINS}
SELECT user_id, checkin_time, latitude, longitude, location_id, latitude_bin, longitude_bin, cell_key, cell
FROM located
"""

LOOKUP_CELL_CHECKINS = f"""
WITH {LOCATED_CHECKINS}
SELECT user_id, checkin_time, latitude, longitude, location_id FROM located WHERE cell = 0
"""

CELL_PLACE_INDEX = f"""
WITH {LOCATED_CHECKINS}
SELECT cell, latitude, longitude, count(*) AS visit_count,
       (sum(count(*)) OVER (PARTITION BY cell))::BIGINT AS cell_visit_count
FROM located
GROUP BY cell, latitude, longitude
"""
