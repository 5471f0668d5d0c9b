SELECT raw_value, bucket, CAST(CASE bucket WHEN '00-15 Days' THEN 1 WHEN '16-30 Days' THEN 2 WHEN '31-45 Days' THEN 3 WHEN '46-60 Days' THEN 4 WHEN '61-90 Days' THEN 5 WHEN '91-120 Days' THEN 6 WHEN '121-150 Days' THEN 7 WHEN '151-180 Days' THEN 8 WHEN '181-365 Days' THEN 9 WHEN '365+ Days' THEN 10 ELSE 99 END AS INTEGER) AS bucket_rank, rows
FROM (
    SELECT ageing AS raw_value, CASE WHEN regexp_replace(ageing, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') IN ('00-15 Days', '16-30 Days', '31-45 Days', '46-60 Days', '61-90 Days', '91-120 Days', '121-150 Days', '151-180 Days', '181-365 Days', '365+ Days') THEN regexp_replace(ageing, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') ELSE 'N/A' END AS bucket, count(*) AS rows
    FROM stay_ledger GROUP BY ageing
)
