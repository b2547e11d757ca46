-- 2011 districts fully outer joined to the 2020 radiance panel on census code.
-- Views: pixel_obs, zones.
WITH clean AS (
    SELECT px, py, ts, value FROM (
        SELECT px, py, ts, value,
               row_number() OVER (PARTITION BY product, px, py, ts ORDER BY ingested_at DESC, obs_id DESC) AS rn
        FROM pixel_obs
        WHERE product = 'ntl_monthly' AND px BETWEEN 0 AND 639 AND py BETWEEN 0 AND 399)
    WHERE rn = 1 AND value IS NOT NULL AND NOT isnan(value) AND value <> -9999
),
annual AS (
    SELECT px, py, year(ts) AS year, median(value) AS value FROM clean GROUP BY px, py, year(ts)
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
    FROM annual
),
pixel_zone AS (
    SELECT p.px, p.py, e.zone_uid
    FROM pix p JOIN edges e ON e.y1 <= p.cy AND p.cy < e.y2
    WHERE p.cx < e.x1 + (p.cy - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
    GROUP BY p.px, p.py, e.zone_uid
    HAVING count(*) % 2 = 1
),
panel2020 AS (
    SELECT z.zone_code, avg(a.value) AS mean
    FROM annual a JOIN pixel_zone pz ON a.px = pz.px AND a.py = pz.py
    JOIN zones z ON z.zone_uid = pz.zone_uid
    WHERE a.year = 2020 GROUP BY z.zone_uid, z.zone_code
),
districts AS (SELECT zone_code, zone_uid FROM zones WHERE vintage = 2011)
SELECT coalesce(d.zone_code, p.zone_code) AS zone_code, d.zone_uid, p.mean,
       CASE WHEN d.zone_code IS NULL AND d.zone_uid IS NULL THEN 'right_only'
            WHEN p.zone_code IS NULL THEN 'left_only' ELSE 'both' END AS status
FROM districts d FULL OUTER JOIN panel2020 p ON d.zone_code = p.zone_code
