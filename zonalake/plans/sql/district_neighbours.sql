-- Districts of the same vintage sharing a border, by brute force: every
-- ring edge is matched with the identical edge (either direction) of another
-- district, and the matched edges' lengths are summed. Views: zones.
WITH rings AS (
    SELECT vintage, zone_uid, unnest(flatten(geom.parts)) AS ring FROM zones
),
edges AS (
    SELECT vintage, zone_uid, ring[i] AS a, ring[i + 1] AS b
    FROM (SELECT *, unnest(range(1, len(ring))) AS i FROM rings)
    WHERE ring[i] <> ring[i + 1]
),
undirected AS (
    SELECT DISTINCT vintage, zone_uid,
           CASE WHEN a < b THEN a ELSE b END AS p, CASE WHEN a < b THEN b ELSE a END AS q
    FROM edges
),
shared AS (
    SELECT u.vintage, u.zone_uid AS zone_uid_a, v.zone_uid AS zone_uid_b, u.p, u.q
    FROM undirected u JOIN undirected v
      ON u.vintage = v.vintage AND u.p = v.p AND u.q = v.q AND u.zone_uid < v.zone_uid
)
SELECT vintage, zone_uid_a, zone_uid_b,
       sum(2 * 6371.0088 * asin(sqrt(pow(sin(radians(q.y - p.y) / 2), 2)
           + cos(radians(p.y)) * cos(radians(q.y)) * pow(sin(radians(q.x - p.x) / 2), 2)))) AS border_km,
       sum(sqrt(pow(q.x - p.x, 2) + pow(q.y - p.y, 2))) AS border_deg
FROM shared GROUP BY ALL
