-- Release listings flattened to one row per asset with defaults.
-- Views: release_listings.
WITH a AS (
    SELECT listing_id, host, tag_name, unnest(assets) AS x, generate_subscripts(assets, 1) AS i
    FROM release_listings
)
SELECT listing_id, CAST(i - 1 AS INTEGER) AS pos, host, coalesce(tag_name, 'unknown') AS tag,
       coalesce(x.name, 'unknown') AS name, coalesce(x.size, 0) AS size, x.url AS url
FROM a
