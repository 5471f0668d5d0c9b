WITH rows AS (
    SELECT regexp_replace(booking_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS booking_id, regexp_replace(corp_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS corp_id,
           coalesce(try_cast(round_even(try_cast(replace(regexp_replace(grand_total, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS grand_total,
           coalesce(try_cast(round_even(try_cast(replace(regexp_replace(cn_amount, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS cn_amount,
           coalesce(try_cast(round_even(try_cast(replace(regexp_replace(amount_received, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS amount_received,
           coalesce(try_cast(round_even(try_cast(replace(regexp_replace(tds, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS tds,
           coalesce(try_cast(round_even(try_cast(replace(regexp_replace(write_off, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS write_off,
           coalesce(try_cast(round_even(try_cast(replace(regexp_replace(outstanding, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS outstanding,
           concat_ws(', ', CASE WHEN try_cast(replace(regexp_replace(grand_total, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)) IS NULL THEN 'grand_total' END,
                     CASE WHEN try_cast(replace(regexp_replace(cn_amount, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)) IS NULL THEN 'cn_amount' END,
                     CASE WHEN try_cast(replace(regexp_replace(amount_received, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)) IS NULL THEN 'amount_received' END,
                     CASE WHEN try_cast(replace(regexp_replace(tds, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)) IS NULL THEN 'tds' END,
                     CASE WHEN try_cast(replace(regexp_replace(write_off, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)) IS NULL THEN 'write_off' END,
                     CASE WHEN try_cast(replace(regexp_replace(outstanding, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)) IS NULL THEN 'outstanding' END) AS unreadable
    FROM stay_ledger WHERE (status IS NULL OR status <> 'Cancelled')
),
implied AS (SELECT *, grand_total - cn_amount - amount_received - tds - write_off AS implied FROM rows)
SELECT booking_id, corp_id, outstanding, CAST(implied AS DECIMAL(18,2)) AS implied,
       CAST(implied - outstanding AS DECIMAL(18,2)) AS difference, unreadable
FROM implied WHERE abs(implied - outstanding) > 3
