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
balances AS (
    SELECT ledger, corp_id, CAST(sum(amount) AS DECIMAL(18,2)) AS on_account
    FROM (
        SELECT 'stay' AS ledger, regexp_replace(client_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS corp_id, amount_received AS amount FROM stay_on_account
        UNION ALL
        SELECT 'non_stay', regexp_replace(corporate_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), amount FROM non_stay_on_account
    ) WHERE amount IS NOT NULL GROUP BY ledger, corp_id
),
debts AS (
    SELECT b.*, greatest(coalesce(m.on_account, 0), 0) AS money,
           sum(outstanding) OVER (PARTITION BY b.corp_id ORDER BY checkout NULLS LAST, booking_id) - outstanding AS before
    FROM bookings b LEFT JOIN balances m ON m.ledger = 'stay' AND m.corp_id = b.corp_id
    WHERE (status IS NULL OR status <> 'Cancelled') AND outstanding > 0
),
paid AS (SELECT *, CAST(greatest(0, least(outstanding, money - before)) AS DECIMAL(18,2)) AS applied FROM debts)
SELECT booking_id, corp_id, checkout, outstanding, applied, CAST(outstanding - applied AS DECIMAL(18,2)) AS remaining FROM paid
