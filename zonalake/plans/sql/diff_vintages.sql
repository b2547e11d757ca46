-- Census codes added, removed and kept between the 2001 and 2011 vintages.
-- Views: zones.
WITH a AS (SELECT DISTINCT zone_code FROM zones WHERE vintage = 2001),
     b AS (SELECT DISTINCT zone_code FROM zones WHERE vintage = 2011)
SELECT coalesce(a.zone_code, b.zone_code) AS zone_code,
       CASE WHEN a.zone_code IS NULL THEN 'added' WHEN b.zone_code IS NULL THEN 'removed' ELSE 'kept' END AS status
FROM a FULL OUTER JOIN b ON a.zone_code = b.zone_code
