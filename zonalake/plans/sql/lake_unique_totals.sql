-- Files and bytes of the latest source listings, each download URL counted
-- once with its largest size. Views: release_listings.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY tag_name ORDER BY fetched_at DESC, listing_id DESC) AS rn
        FROM release_listings WHERE host = 'source')
    WHERE rn = 1
),
a AS (SELECT unnest(assets) AS x FROM latest),
u AS (SELECT x.url AS url, max(coalesce(x.size, 0)) AS size FROM a GROUP BY x.url)
SELECT (SELECT count(*) FROM u) AS distinct_urls, (SELECT sum(size) FROM u) AS total_bytes,
       (SELECT count(*) FROM a) AS listed_assets
