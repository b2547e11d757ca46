-- Missing and thin 2011 district-years of the radiance panel, 2012 to 2024:
-- distinct valid pixels per zone-year against the zone's best year.
-- Brute-force point in polygon. Views: pixel_obs, zones.
WITH clean AS (
    SELECT px, py, ts, value FROM (
        SELECT px, py, ts, value,
               row_number() OVER (PARTITION BY product, px, py, ts ORDER BY ingested_at DESC, obs_id DESC) AS rn
        FROM pixel_obs
        WHERE product = 'ntl_monthly' AND px BETWEEN 0 AND 639 AND py BETWEEN 0 AND 399)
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
counted AS (
    SELECT pz.zone_uid, year(c.ts) AS year, count(DISTINCT (c.px, c.py)) AS pixels
    FROM clean c JOIN pixel_zone pz ON c.px = pz.px AND c.py = pz.py
    GROUP BY ALL
),
grid AS (
    SELECT z.zone_uid, y.year FROM zones z, range(2012, 2025) AS y(year) WHERE z.vintage = 2011
),
full_panel AS (
    SELECT g.zone_uid, g.year, coalesce(c.pixels, 0) AS pixels,
           max(coalesce(c.pixels, 0)) OVER (PARTITION BY g.zone_uid) AS best
    FROM grid g LEFT JOIN counted c ON c.zone_uid = g.zone_uid AND c.year = g.year
)
SELECT zone_uid, CAST(year AS INTEGER) AS year, pixels,
       CASE WHEN best = 0 THEN 0 ELSE pixels / best END AS share,
       CASE WHEN pixels = 0 THEN 'missing' ELSE 'thin' END AS status
FROM full_panel
WHERE pixels = 0 OR pixels < best / 2
