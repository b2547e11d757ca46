-- Land-cover area, share and dominant class per district and date, brute-force
-- point in polygon; fractional class values are truncated. Views: pixel_obs, zones.
WITH clean AS (
    SELECT px, py, ts, value FROM (
        SELECT px, py, ts, value,
               row_number() OVER (PARTITION BY product, px, py, ts ORDER BY ingested_at DESC, obs_id DESC) AS rn
        FROM pixel_obs
        WHERE product = 'landcover' AND px BETWEEN 0 AND 639 AND py BETWEEN 0 AND 399)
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
area AS (
    SELECT pz.zone_uid, CAST(c.ts AS DATE) AS date, CAST(trunc(c.value) AS INTEGER) AS class,
           sum(pow(0.05 * 111.32, 2) * cos(radians(8.0 + (c.py + 0.5) * 0.05))) AS area_km2
    FROM clean c JOIN pixel_zone pz ON c.px = pz.px AND c.py = pz.py
    GROUP BY ALL
)
SELECT zone_uid, date, class, area_km2, area_km2 / sum(area_km2) OVER (PARTITION BY zone_uid, date) AS share,
       row_number() OVER (PARTITION BY zone_uid, date ORDER BY area_km2 DESC, class) = 1 AS dominant
FROM area
