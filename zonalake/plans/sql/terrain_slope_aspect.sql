-- Slope and aspect of every valid elevation pixel by Horn's 3x3 method; the
-- eight neighbours are joined explicitly. Views: pixel_obs.
WITH clean AS (
    SELECT px, py, ts, value FROM (
        SELECT px, py, ts, value,
               row_number() OVER (PARTITION BY product, px, py, ts ORDER BY ingested_at DESC, obs_id DESC) AS rn
        FROM pixel_obs
        WHERE product = 'elevation' AND px BETWEEN 0 AND 639 AND py BETWEEN 0 AND 399)
    WHERE rn = 1 AND value IS NOT NULL AND NOT isnan(value) AND value <> -9999
),
nb AS (
    SELECT e.px, e.py,
           a.value AS a, b.value AS b, c.value AS c, d.value AS d, f.value AS f, g.value AS g, h.value AS h, i.value AS i,
           0.05 * 111320 * cos(radians(8.0 + (e.py + 0.5) * 0.05)) AS dx, 0.05 * 111320 AS dy
    FROM clean e
    LEFT JOIN clean a ON a.px = e.px - 1 AND a.py = e.py + 1
    LEFT JOIN clean b ON b.px = e.px AND b.py = e.py + 1
    LEFT JOIN clean c ON c.px = e.px + 1 AND c.py = e.py + 1
    LEFT JOIN clean d ON d.px = e.px - 1 AND d.py = e.py
    LEFT JOIN clean f ON f.px = e.px + 1 AND f.py = e.py
    LEFT JOIN clean g ON g.px = e.px - 1 AND g.py = e.py - 1
    LEFT JOIN clean h ON h.px = e.px AND h.py = e.py - 1
    LEFT JOIN clean i ON i.px = e.px + 1 AND i.py = e.py - 1
),
grad AS (
    SELECT px, py, ((c + 2 * f + i) - (a + 2 * d + g)) / (8 * dx) AS dzdx,
           ((g + 2 * h + i) - (a + 2 * b + c)) / (8 * dy) AS dzdy
    FROM nb
)
SELECT px, py, degrees(atan(sqrt(dzdx * dzdx + dzdy * dzdy))) AS slope_deg,
       CASE WHEN dzdx = 0 AND dzdy = 0 THEN NULL
            ELSE (degrees(atan2(-dzdx, dzdy)) + 360) % 360 END AS aspect_deg
FROM grad
