SELECT stored_bucket, date_bucket, count(*) AS bookings, CAST(sum(outstanding) AS DECIMAL(18,2)) AS outstanding,
       stored_bucket = date_bucket AS agrees
FROM (
    SELECT CASE WHEN regexp_replace(ageing, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') IN ('00-15 Days', '16-30 Days', '31-45 Days', '46-60 Days', '61-90 Days', '91-120 Days', '121-150 Days', '151-180 Days', '181-365 Days', '365+ Days') THEN regexp_replace(ageing, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') ELSE 'N/A' END AS stored_bucket,
           CASE WHEN checkout IS NULL THEN 'Unknown' WHEN DATE '2026-05-15' - checkout < 0 THEN 'Not Due' WHEN DATE '2026-05-15' - checkout <= 15 THEN '00-15 Days' WHEN DATE '2026-05-15' - checkout <= 30 THEN '16-30 Days' WHEN DATE '2026-05-15' - checkout <= 45 THEN '31-45 Days' WHEN DATE '2026-05-15' - checkout <= 60 THEN '46-60 Days' WHEN DATE '2026-05-15' - checkout <= 90 THEN '61-90 Days' WHEN DATE '2026-05-15' - checkout <= 120 THEN '91-120 Days' WHEN DATE '2026-05-15' - checkout <= 150 THEN '121-150 Days' WHEN DATE '2026-05-15' - checkout <= 180 THEN '151-180 Days' WHEN DATE '2026-05-15' - checkout <= 365 THEN '181-365 Days' ELSE '365+ Days' END AS date_bucket, coalesce(try_cast(round_even(try_cast(replace(regexp_replace(outstanding, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS outstanding
    FROM stay_ledger WHERE (status IS NULL OR status <> 'Cancelled')
) GROUP BY stored_bucket, date_bucket
