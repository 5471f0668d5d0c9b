WITH v AS (
    SELECT DISTINCT regexp_replace(booking_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS bid, * FROM stay_ledger WHERE booking_id IS NOT NULL
),
ranked AS (
    SELECT bid, corp_id, status, amount_received, outstanding, updated_at,
           count(*) OVER (PARTITION BY bid) AS versions,
           row_number() OVER (PARTITION BY bid ORDER BY updated_at DESC NULLS LAST, status DESC NULLS LAST,
                              corp_id DESC NULLS LAST, amount_received DESC NULLS LAST, outstanding DESC NULLS LAST) AS rn
    FROM v
)
SELECT bid AS booking_id, regexp_replace(corp_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS corp_id, status, coalesce(try_cast(round_even(try_cast(replace(regexp_replace(amount_received, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS amount_received,
       coalesce(try_cast(round_even(try_cast(replace(regexp_replace(outstanding, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS outstanding, updated_at, versions
FROM ranked WHERE rn = 1
