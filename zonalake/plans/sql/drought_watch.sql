-- Dry months (z <= -1, within 1e-9) per district and year, with the longest run of
-- consecutive dry calendar months; brute-force point in polygon. Views: pixel_obs, zones.
WITH clean AS (
    SELECT px, py, ts, value FROM (
        SELECT px, py, ts, value,
               row_number() OVER (PARTITION BY product, px, py, ts ORDER BY ingested_at DESC, obs_id DESC) AS rn
        FROM pixel_obs
        WHERE product = 'rain_daily' AND px BETWEEN 0 AND 639 AND py BETWEEN 0 AND 399)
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
monthly AS (
    SELECT pz.zone_uid, CAST(date_trunc('month', c.ts) AS DATE) AS month, avg(c.value) AS monthly
    FROM clean c JOIN pixel_zone pz ON c.px = pz.px AND c.py = pz.py
    GROUP BY ALL
),
anomaly AS (
    SELECT zone_uid, month, monthly,
           avg(monthly) OVER (PARTITION BY zone_uid, month(month)) AS norm,
           stddev_pop(monthly) OVER (PARTITION BY zone_uid, month(month)) AS sd
    FROM monthly
),
z AS (SELECT zone_uid, month, CASE WHEN sd = 0 THEN NULL ELSE (monthly - norm) / sd END AS z FROM anomaly),
dry AS (
    SELECT zone_uid, year(month) AS year,
           year(month) * 12 + month(month) - row_number() OVER (PARTITION BY zone_uid, year(month) ORDER BY month) AS island
    FROM z WHERE z <= -1.0 + 1e-9
),
runs AS (
    SELECT zone_uid, year, max(n) AS longest
    FROM (SELECT zone_uid, year, island, count(*) AS n FROM dry GROUP BY ALL) GROUP BY ALL
)
SELECT z.zone_uid, CAST(year(z.month) AS INTEGER) AS year, count(*) FILTER (WHERE z.z <= -1.0 + 1e-9) AS dry_months,
       CAST(coalesce(any_value(r.longest), 0) AS INTEGER) AS longest_run, min(z.z) AS min_z
FROM z LEFT JOIN runs r ON r.zone_uid = z.zone_uid AND r.year = year(z.month)
GROUP BY z.zone_uid, year(z.month)
