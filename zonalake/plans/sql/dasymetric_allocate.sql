-- Each 2011 district's population spread over its pixels by the population
-- weight grid (evenly when the weights sum to 0); brute-force point in polygon.
-- Views: pixel_obs, zones.
WITH clean AS (
    SELECT product, px, py, ts, value FROM (
        SELECT product, px, py, ts, value,
               row_number() OVER (PARTITION BY product, px, py, ts ORDER BY ingested_at DESC, obs_id DESC) AS rn
        FROM pixel_obs
        WHERE product IN ('pop_weight') AND px BETWEEN 0 AND 639 AND py BETWEEN 0 AND 399)
    WHERE rn = 1 AND value IS NOT NULL AND NOT isnan(value) AND value <> -9999
),
rings AS (
    SELECT zone_uid, unnest(flatten(geom.parts)) AS ring FROM zones WHERE vintage = 2011
),
pairs AS (
    SELECT zone_uid, ring[i] AS a, ring[(i % len(ring)) + 1] AS b
    FROM (SELECT zone_uid, ring, unnest(range(1, len(ring) + 1)) AS i FROM rings)
),
edges AS (
    SELECT zone_uid,
           CASE WHEN a.y <= b.y THEN a.x ELSE b.x END AS x1, least(a.y, b.y) AS y1,
           CASE WHEN a.y <= b.y THEN b.x ELSE a.x END AS x2, greatest(a.y, b.y) AS y2
    FROM pairs
),
pix AS (
    SELECT DISTINCT px, py,
           CAST(68.0 + (px + 0.5) * 0.05 AS DOUBLE) AS cx,
           CAST(8.0 + (py + 0.5) * 0.05 AS DOUBLE) AS cy
    FROM clean
),
pixel_zone AS (
    SELECT p.px, p.py, e.zone_uid
    FROM pix p JOIN edges e ON e.y1 <= p.cy AND p.cy < e.y2
    WHERE p.cx < e.x1 + (p.cy - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
    GROUP BY p.px, p.py, e.zone_uid
    HAVING count(*) % 2 = 1
),
weights AS (
    SELECT c.px, c.py, pz.zone_uid, c.value AS w
    FROM clean c JOIN pixel_zone pz ON c.px = pz.px AND c.py = pz.py
    WHERE c.product = 'pop_weight' AND c.value >= 0
),
totals AS (SELECT zone_uid, sum(w) AS sw, count(*) AS nw FROM weights GROUP BY zone_uid),
people AS (
    SELECT w.px, w.py, w.zone_uid,
           CASE WHEN t.sw = 0 THEN z.population / t.nw ELSE z.population * w.w / t.sw END AS people
    FROM weights w JOIN totals t ON t.zone_uid = w.zone_uid
    JOIN zones z ON z.zone_uid = w.zone_uid
    WHERE z.vintage = 2011 AND z.population IS NOT NULL
)
SELECT px, py, zone_uid, people, people / (pow(0.05 * 111.32, 2) * cos(radians(8.0 + (py + 0.5) * 0.05))) AS density FROM people
