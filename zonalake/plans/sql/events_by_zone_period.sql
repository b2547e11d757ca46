-- Flood events and flooded days per 2011 district, year and cause. District
-- prose is split on commas and the word 'and'; flooded days are counted day by
-- day, so overlapping events count once. Views: flood_events, zones.
WITH ev AS (
    SELECT event_id, start_date, end_date, lower(regexp_replace(state, '^\s+|\s+$', '', 'g')) AS st,
           coalesce(lower(main_cause), 'unknown') AS cause,
           string_split(regexp_replace(districts, '\band\b', ',', 'gi'), ',') AS parts
    FROM flood_events
    WHERE districts IS NOT NULL AND end_date IS NOT NULL AND end_date >= start_date
),
names AS (
    SELECT event_id, start_date, end_date, st, cause, lower(regexp_replace(d, '^\s+|\s+$', '', 'g')) AS dn
    FROM (SELECT *, unnest(parts) AS d FROM ev)
),
zn AS (
    SELECT zone_uid, lower(regexp_replace(zone_name, '^\s+|\s+$', '', 'g')) AS dn,
           lower(regexp_replace(state_name, '^\s+|\s+$', '', 'g')) AS st
    FROM zones WHERE vintage = 2011
),
hits AS (
    SELECT DISTINCT z.zone_uid, n.event_id, n.cause, n.start_date, n.end_date
    FROM names n JOIN zn z ON z.dn = n.dn AND z.st = n.st WHERE n.dn <> ''
),
days AS (
    SELECT zone_uid, event_id, cause, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS d
    FROM hits
)
SELECT zone_uid, CAST(year(d) AS INTEGER) AS year, cause, count(DISTINCT event_id) AS events,
       count(DISTINCT d) AS flooded_days
FROM days GROUP BY zone_uid, year(d), cause
