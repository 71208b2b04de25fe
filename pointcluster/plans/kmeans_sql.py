"""The k-means fits stated as plain SQL (DuckDB dialect), one pair of CTEs per round.

This is the independent statement the fits are checked against: a round
assigns each point to its first nearest centroid (``row_number() = 1`` over
distance, then id) and averages each cluster, renumbering clusters in id
order. Points are ``(g, pid, x, y)`` with ``pid`` unique within the model
key ``g``; starts are ``(g, cid, cx, cy)``.
"""

from __future__ import annotations

READINGS_SQL = """
SELECT reading_id, any_value(device_id) AS device_id, any_value(event_time) AS event_time,
       any_value(arrival_time) AS arrival_time, any_value(x) AS x, any_value(y) AS y, any_value(label) AS label
FROM edge_points
WHERE x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y)
GROUP BY reading_id
"""


def hash_sql(seed: int | str, id_expr: str) -> str:
    """The seeded 52-bit id hash: the first 13 hex digits of md5('<seed>:<id>')."""
    return f"('0x' || substr(md5('{seed}:' || CAST({id_expr} AS VARCHAR)), 1, 13))::BIGINT"


def sample_start_sql(k: int, seed: int | str = 42, order_extra: str = "") -> str:
    """The k smallest-hash points of each model key as its start ``(g, cid, cx, cy)``."""
    tie = f", {order_extra}" if order_extra else ""
    return f"""
SELECT g, CAST(rn - 1 AS INTEGER) AS cid, x AS cx, y AS cy FROM (
  SELECT g, x, y, row_number() OVER (PARTITION BY g ORDER BY {hash_sql(seed, 'hid')}, hid{tie}) AS rn FROM p
) WHERE rn <= {k}
"""


def lloyd_sql(points_sql: str, start_sql: str, rounds: int, final_sql: str) -> str:
    """CTEs ``p``, ``c0`` and, per round r, ``a<r>`` (assignment) and ``c<r>`` (centroids with n).

    ``final_sql`` is the closing SELECT over those CTEs.
    """
    ctes = [f"p AS ({points_sql})", f"c0 AS MATERIALIZED ({start_sql})"]
    for r in range(1, rounds + 1):
        ctes.append(
            f"""a{r} AS (
  SELECT p.g, p.pid, p.x, p.y, c.cid,
         sqrt((p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy)) AS d
  FROM p JOIN c{r - 1} c ON p.g = c.g
  QUALIFY row_number() OVER (PARTITION BY p.g, p.pid ORDER BY d, c.cid) = 1)"""
        )
        ctes.append(
            f"""c{r} AS MATERIALIZED (
  SELECT g, CAST(row_number() OVER (PARTITION BY g ORDER BY cid) - 1 AS INTEGER) AS cid,
         avg(x) AS cx, avg(y) AS cy, count(*) AS n
  FROM a{r} GROUP BY g, cid)"""
        )
    return "WITH " + ",\n".join(ctes) + "\n" + final_sql


def nearest_sql(points: str, centroids: str) -> str:
    """Label every point of ``points`` (g, pid, x, y) with its first nearest centroid of ``centroids``."""
    return f"""
SELECT p.g, p.pid, p.x, p.y, c.cid, sqrt((p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy)) AS d
FROM {points} p JOIN {centroids} c ON p.g = c.g
QUALIFY row_number() OVER (PARTITION BY p.g, p.pid ORDER BY d, c.cid) = 1
"""


def readings_points_sql(group_expr: str = "0") -> str:
    """Usable readings as ``(g, pid, hid, x, y)`` keyed by ``group_expr``."""
    return f"SELECT {group_expr} AS g, reading_id AS pid, reading_id AS hid, x, y FROM ({READINGS_SQL}) r"


def global_fit_sql(final_sql: str, k: int = 3, rounds: int = 10, seed: int = 42) -> str:
    """The fit of all readings from the seeded sample, closed by ``final_sql``."""
    return lloyd_sql(readings_points_sql(), sample_start_sql(k, seed), rounds, final_sql)



def sets_points_sql() -> str:
    """Usable readings once per saved set: ``(g = set_name, pid, hid, x, y)``."""
    return f"""
SELECT s.set_name AS g, r.reading_id AS pid, r.reading_id AS hid, r.x, r.y
FROM ({READINGS_SQL}) r CROSS JOIN (SELECT DISTINCT set_name FROM centroid_sets) s
"""


SETS_START_SQL = """
SELECT set_name AS g, CAST(row_number() OVER (PARTITION BY set_name ORDER BY cluster_id) - 1 AS INTEGER) AS cid,
       cx, cy
FROM (SELECT DISTINCT set_name, cluster_id, cx, cy FROM centroid_sets)
"""

SETS_AS_SAVED_SQL = "SELECT DISTINCT set_name AS g, CAST(cluster_id AS INTEGER) AS cid, cx, cy FROM centroid_sets"
