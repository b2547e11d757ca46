-- Annual per-pixel median of one product, straight from the delivery rules.
-- Views: pixel_obs.
WITH clean AS (
    SELECT px, py, ts, value FROM (
        SELECT px, py, ts, value,
               row_number() OVER (PARTITION BY product, px, py, ts ORDER BY ingested_at DESC, obs_id DESC) AS rn
        FROM pixel_obs
        WHERE product = 'ntl_monthly' AND px BETWEEN 0 AND 639 AND py BETWEEN 0 AND 399)
    WHERE rn = 1 AND value IS NOT NULL AND NOT isnan(value) AND value <> -9999
)
SELECT px, py, CAST(year(ts) AS INTEGER) AS year, median(value) AS median, count(*) AS n
FROM clean GROUP BY px, py, year(ts)
