-- Area-weighted planar centroid of every polygon, holes subtracted by ring
-- position. Views: zones.
WITH parts AS (
    SELECT zone_uid, unnest(geom.parts) AS part, unnest(range(len(geom.parts))) AS p FROM zones
),
rings AS (
    SELECT zone_uid, p, unnest(part) AS ring, unnest(range(len(part))) AS k FROM parts
),
edges AS (
    SELECT zone_uid, p, k, ring[i].x AS x1, ring[i].y AS y1, ring[i % len(ring) + 1].x AS x2, ring[i % len(ring) + 1].y AS y2
    FROM (SELECT *, unnest(range(1, len(ring) + 1)) AS i FROM rings)
),
moments AS (
    SELECT zone_uid, p, k, sum(x1 * y2 - x2 * y1) / 2 AS a,
           sum((x1 + x2) * (x1 * y2 - x2 * y1)) / 6 AS mx, sum((y1 + y2) * (x1 * y2 - x2 * y1)) / 6 AS my
    FROM edges GROUP BY zone_uid, p, k
)
SELECT zone_uid,
       sum(CASE WHEN k = 0 THEN 1 ELSE -1 END * sign(a) * mx) / sum(CASE WHEN k = 0 THEN 1 ELSE -1 END * abs(a)) AS cx,
       sum(CASE WHEN k = 0 THEN 1 ELSE -1 END * sign(a) * my) / sum(CASE WHEN k = 0 THEN 1 ELSE -1 END * abs(a)) AS cy
FROM moments GROUP BY zone_uid
