-- Data-quality counts of raster deliveries per product and tile.
-- Views: pixel_obs.
WITH corr AS (
    SELECT product, tile_id, count(*) AS corrections FROM (
        SELECT product, tile_id, px, py, ts FROM pixel_obs
        WHERE px BETWEEN 0 AND 639 AND py BETWEEN 0 AND 399
        GROUP BY product, tile_id, px, py, ts HAVING count(DISTINCT obs_id) > 1)
    GROUP BY product, tile_id
)
SELECT o.product, o.tile_id, count(*) AS rows, count(*) - count(DISTINCT obs_id) AS repeats,
       coalesce(any_value(c.corrections), 0) AS corrections,
       count(*) FILTER (WHERE px NOT BETWEEN 0 AND 639 OR py NOT BETWEEN 0 AND 399) AS off_grid,
       count(*) FILTER (WHERE value IS NULL OR isnan(value) OR value = -9999) AS nodata,
       count(*) FILTER (WHERE ingested_at > ts + INTERVAL 365 DAY) AS late
FROM pixel_obs o LEFT JOIN corr c ON c.product = o.product AND c.tile_id = o.tile_id
GROUP BY o.product, o.tile_id
