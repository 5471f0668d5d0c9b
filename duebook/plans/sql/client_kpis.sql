WITH st AS (
    SELECT regexp_replace(corp_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS corp_id, corporate_name, status, category, CASE WHEN day(co_month) <= 12 THEN make_date(year(co_month), day(co_month), 1) END AS co_month,
           regexp_replace(ageing, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS ageing_s, booking_id, location, checkout,
           coalesce(try_cast(round_even(try_cast(replace(regexp_replace(outstanding, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS outstanding, coalesce(try_cast(round_even(try_cast(replace(regexp_replace(tds, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS tds, coalesce(try_cast(round_even(try_cast(replace(regexp_replace(grand_total, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS grand_total,
           coalesce(try_cast(round_even(try_cast(replace(regexp_replace(amount_received, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS amount_received, coalesce(try_cast(round_even(try_cast(replace(regexp_replace(write_off, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS write_off
    FROM stay_ledger
)
SELECT corp_id, coalesce(min(CASE WHEN (status IS NULL OR status <> 'Cancelled') THEN corporate_name END), corp_id, '') AS corporate_name,
       count(*) FILTER (WHERE (status IS NULL OR status <> 'Cancelled')) AS active_bookings,
       CAST(coalesce(sum(CASE WHEN (status IS NULL OR status <> 'Cancelled') THEN outstanding END), 0) AS DECIMAL(18,2)) AS outstanding,
       CAST(coalesce(sum(CASE WHEN (status IS NULL OR status <> 'Cancelled') THEN tds END), 0) AS DECIMAL(18,2)) AS tds,
       CAST(coalesce(sum(CASE WHEN (status IS NULL OR status <> 'Cancelled') THEN grand_total END), 0) AS DECIMAL(18,2)) AS grand_total,
       CAST(coalesce(sum(CASE WHEN (status IS NULL OR status <> 'Cancelled') THEN amount_received END), 0) AS DECIMAL(18,2)) AS amount_received,
       CAST(coalesce(sum(CASE WHEN (status IS NULL OR status <> 'Cancelled') THEN write_off END), 0) AS DECIMAL(18,2)) AS write_off
FROM st GROUP BY corp_id
