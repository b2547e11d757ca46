-- Source assets of each target collection that the mirror lacks or holds at a
-- size more than 1% off, numbered smallest first. Views: release_listings, collection_map.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY host, tag_name ORDER BY fetched_at DESC, listing_id DESC) AS rn
        FROM release_listings WHERE tag_name IS NOT NULL)
    WHERE rn = 1
),
targets AS (SELECT target_tag, unnest(source_tags) AS tag FROM collection_map),
assets AS (
    SELECT host, tag_name AS tag, x.name AS name, x.size AS size, i
    FROM (SELECT host, tag_name, unnest(assets) AS x, generate_subscripts(assets, 1) AS i FROM latest)
),
src AS (
    SELECT t.target_tag, a.tag, a.name, a.size
    FROM (SELECT *, row_number() OVER (PARTITION BY tag, name ORDER BY i) AS k FROM assets WHERE host = 'source') a
    JOIN targets t ON t.tag = a.tag WHERE a.k = 1
),
mir AS (
    SELECT tag, lower(name) AS lname, size
    FROM (SELECT *, row_number() OVER (PARTITION BY tag, lower(name) ORDER BY i) AS k FROM assets WHERE host = 'mirror')
    WHERE k = 1
),
status AS (
    SELECT s.target_tag, s.tag, s.name, s.size, m.size AS mirror_size,
           CASE WHEN m.lname IS NULL THEN 'missing'
                WHEN coalesce(s.size, 0) = 0 AND coalesce(m.size, 0) = 0 THEN 'ok'
                WHEN coalesce(s.size, 0) <> 0 AND abs(coalesce(m.size, 0) - s.size) / s.size <= 0.01 THEN 'ok'
                ELSE 'corrupt' END AS status
    FROM src s LEFT JOIN mir m ON m.tag = s.tag AND m.lname = lower(s.name)
)
SELECT target_tag, tag, name, size, mirror_size, status,
       CAST(row_number() OVER (PARTITION BY target_tag ORDER BY size ASC NULLS FIRST, name, tag) AS INTEGER) AS queue_pos
FROM status WHERE status <> 'ok'
