WITH b AS (SELECT regexp_replace(booking_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS bid, * FROM stay_ledger WHERE booking_id IS NOT NULL),
g AS (
    SELECT bid, count(*) AS rows, min(updated_at) AS first_updated_at, max(updated_at) AS last_updated_at,
           count(DISTINCT status) + max(CASE WHEN status IS NULL THEN 1 ELSE 0 END) AS statuses
    FROM b GROUP BY bid HAVING count(*) >= 2
),
d AS (SELECT bid, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM b) GROUP BY bid)
SELECT g.bid AS booking_id, g.rows, d.distinct_rows, g.rows - d.distinct_rows AS exact_repeats,
       g.first_updated_at, g.last_updated_at, g.statuses > 1 AS status_changed
FROM g JOIN d ON g.bid = d.bid
