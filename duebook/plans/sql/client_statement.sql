WITH versions AS (
    SELECT regexp_replace(booking_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS booking, * FROM stay_ledger WHERE booking_id IS NOT NULL
),
bookings AS (
    SELECT booking AS booking_id, regexp_replace(corp_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS corp_id, status, checkout,
           coalesce(try_cast(round_even(try_cast(replace(regexp_replace(amount_received, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS amount_received,
           coalesce(try_cast(round_even(try_cast(replace(regexp_replace(outstanding, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS outstanding
    FROM versions
    QUALIFY row_number() OVER (PARTITION BY booking ORDER BY updated_at DESC NULLS LAST, status DESC NULLS LAST, corp_id DESC NULLS LAST,
                               amount_received DESC NULLS LAST, outstanding DESC NULLS LAST, checkout DESC NULLS LAST) = 1
),
non_stay AS (
    SELECT regexp_replace(corporate_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS corp_id, client_name AS corporate_name, travel_date,
           coalesce(try_cast(round_even(try_cast(regexp_replace(amount_received, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS amount_received,
           coalesce(try_cast(round_even(try_cast(regexp_replace(outstanding, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS outstanding
    FROM non_stay_ledger WHERE lower(regexp_replace(sub_category, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g')) IN ('flight','flights','i-flight','cab','bus-train','bus-trian','train','visa','i-hotel')
),
receipts AS (
    SELECT 'stay' AS ledger, regexp_replace(corporate_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS corp_id, corporate_name, date AS receipt_date, amount FROM stay_receipts
    UNION ALL
    SELECT 'non_stay', regexp_replace(corporate_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), corporate_name, receipt_date, amount FROM non_stay_receipts
),
entries AS (
    SELECT 'stay' AS ledger, corp_id, checkout AS entry_date, 'charge' AS kind, booking_id AS reference, amount_received + outstanding AS amount
    FROM bookings WHERE (status IS NULL OR status <> 'Cancelled')
    UNION ALL
    SELECT 'non_stay', corp_id, travel_date, 'charge', NULL, amount_received + outstanding FROM non_stay
    UNION ALL
    SELECT ledger, corp_id, receipt_date, 'receipt', NULL, coalesce(-amount, 0) FROM receipts
)
SELECT ledger, corp_id, entry_date, kind, reference, CAST(amount AS DECIMAL(18,2)) AS amount,
       CAST(sum(amount) OVER (PARTITION BY ledger, corp_id ORDER BY entry_date NULLS FIRST, kind, reference NULLS FIRST, amount
                              ROWS UNBOUNDED PRECEDING) AS DECIMAL(18,2)) AS balance
FROM entries
