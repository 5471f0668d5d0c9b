WITH st AS (
    SELECT regexp_replace(corp_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS corp_id, corporate_name, status, category, CASE WHEN day(co_month) <= 12 THEN make_date(year(co_month), day(co_month), 1) END AS co_month,
           regexp_replace(ageing, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS ageing_s, booking_id, location, checkout,
           coalesce(try_cast(round_even(try_cast(replace(regexp_replace(outstanding, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS outstanding, coalesce(try_cast(round_even(try_cast(replace(regexp_replace(tds, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS tds, coalesce(try_cast(round_even(try_cast(replace(regexp_replace(grand_total, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS grand_total,
           coalesce(try_cast(round_even(try_cast(replace(regexp_replace(amount_received, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS amount_received, coalesce(try_cast(round_even(try_cast(replace(regexp_replace(write_off, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS write_off
    FROM stay_ledger
)
SELECT *, CAST(row_number() OVER (ORDER BY outstanding DESC, corp_id ASC NULLS FIRST, corporate_name ASC NULLS FIRST, category ASC NULLS FIRST) AS INTEGER) AS position
FROM (
    SELECT corp_id, corporate_name, category, CAST(sum(outstanding) AS DECIMAL(18,2)) AS outstanding,
           CAST(sum(grand_total) AS DECIMAL(18,2)) AS grand_total, CAST(sum(amount_received) AS DECIMAL(18,2)) AS amount_received,
           CAST(sum(tds) AS DECIMAL(18,2)) AS tds, count(booking_id) AS bookings
    FROM st WHERE corporate_name IS NOT NULL AND category IS NOT NULL
    GROUP BY corp_id, corporate_name, category
)
