-- Sorted distinct formats and asset count of each release collection, from
-- the latest source-host listing of every tag. Views: release_listings.
WITH latest AS (
    SELECT tag_name, assets FROM (
        SELECT tag_name, assets,
               row_number() OVER (PARTITION BY tag_name ORDER BY fetched_at DESC, listing_id DESC) AS rn
        FROM release_listings WHERE host = 'source' AND tag_name IS NOT NULL)
    WHERE rn = 1
),
a AS (
    SELECT tag_name AS tag, unnest(assets).name AS name FROM latest
),
f AS (
    SELECT tag, CASE
        WHEN suffix(name, '.geojsonl.7z.001') OR suffix(name, '.geojsonl.7z.002') OR suffix(name, '.geojsonl.7z.003')
            THEN 'geojsonl.7z.part'
        WHEN suffix(name, '.geojsonl.7z') THEN 'geojsonl.7z'
        WHEN suffix(name, '.parquet.meta.json') THEN 'meta'
        WHEN suffix(name, '.mosaic.json') THEN 'mosaic'
        WHEN suffix(name, '.parquet') THEN 'parquet'
        WHEN suffix(name, '.pmtiles') THEN 'pmtiles'
        ELSE 'other' END AS format
    FROM a
)
SELECT tag, list_sort(list_distinct(list(format))) AS formats, count(*) AS assets FROM f GROUP BY tag
