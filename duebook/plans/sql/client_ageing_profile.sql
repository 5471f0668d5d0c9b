WITH st AS (
    SELECT regexp_replace(corp_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS corp_id, corporate_name, status, category, CASE WHEN day(co_month) <= 12 THEN make_date(year(co_month), day(co_month), 1) END AS co_month,
           regexp_replace(ageing, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS ageing_s, booking_id, location, checkout,
           coalesce(try_cast(round_even(try_cast(replace(regexp_replace(outstanding, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS outstanding, coalesce(try_cast(round_even(try_cast(replace(regexp_replace(tds, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS tds, coalesce(try_cast(round_even(try_cast(replace(regexp_replace(grand_total, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS grand_total,
           coalesce(try_cast(round_even(try_cast(replace(regexp_replace(amount_received, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS amount_received, coalesce(try_cast(round_even(try_cast(replace(regexp_replace(write_off, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS write_off
    FROM stay_ledger
)
SELECT c.corp_id, l.ageing_bucket, l.bucket_rank, CAST(coalesce(s.outstanding, 0) AS DECIMAL(18,2)) AS outstanding
FROM (SELECT DISTINCT corp_id FROM st) c
CROSS JOIN (VALUES ('00-15 Days', 1), ('16-30 Days', 2), ('31-45 Days', 3), ('46-60 Days', 4), ('61-90 Days', 5), ('91-120 Days', 6), ('121-150 Days', 7), ('151-180 Days', 8), ('181-365 Days', 9), ('365+ Days', 10)) l(ageing_bucket, bucket_rank)
LEFT JOIN (SELECT corp_id, ageing_s, sum(outstanding) AS outstanding FROM st WHERE (status IS NULL OR status <> 'Cancelled') GROUP BY corp_id, ageing_s) s
    ON c.corp_id IS NOT DISTINCT FROM s.corp_id AND s.ageing_s = l.ageing_bucket
