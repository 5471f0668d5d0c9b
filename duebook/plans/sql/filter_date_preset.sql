SELECT 'fy' AS preset, DATE '2026-04-01' AS range_start, DATE '2026-05-15' AS range_end,
       count(*) FILTER (WHERE checkout BETWEEN DATE '2026-04-01' AND DATE '2026-05-15') AS bookings FROM stay_ledger
UNION ALL
SELECT '6m', CAST(DATE '2026-05-15' - INTERVAL 183 DAY AS DATE), DATE '2026-05-15',
       count(*) FILTER (WHERE checkout BETWEEN CAST(DATE '2026-05-15' - INTERVAL 183 DAY AS DATE) AND DATE '2026-05-15') FROM stay_ledger
UNION ALL
SELECT '3m', CAST(DATE '2026-05-15' - INTERVAL 91 DAY AS DATE), DATE '2026-05-15',
       count(*) FILTER (WHERE checkout BETWEEN CAST(DATE '2026-05-15' - INTERVAL 91 DAY AS DATE) AND DATE '2026-05-15') FROM stay_ledger
UNION ALL
SELECT 'all', coalesce(min(checkout), DATE '2020-04-01'), DATE '2026-05-15',
       count(*) FILTER (WHERE checkout BETWEEN (SELECT min(checkout) FROM stay_ledger) AND DATE '2026-05-15') FROM stay_ledger
