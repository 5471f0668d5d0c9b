WITH versions AS (
    SELECT regexp_replace(booking_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS booking, * FROM stay_ledger WHERE booking_id IS NOT NULL
),
months AS (SELECT DISTINCT CAST(date_trunc('month', updated_at) AS DATE) AS month FROM versions),
states AS (
    SELECT month, booking, checkout, status = 'Cancelled' AS is_cancelled,
           CASE WHEN (status IS NULL OR status <> 'Cancelled') THEN coalesce(try_cast(round_even(try_cast(replace(regexp_replace(outstanding, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) ELSE 0 END AS balance,
           min(updated_at) OVER (PARTITION BY month, booking) >= month AS is_new
    FROM months JOIN versions ON updated_at < month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY month, booking ORDER BY updated_at DESC NULLS LAST, status DESC NULLS LAST, corp_id DESC NULLS LAST,
                               amount_received DESC NULLS LAST, outstanding DESC NULLS LAST, checkout DESC NULLS LAST) = 1
),
changes AS (
    SELECT *, lag(balance, 1, 0) OVER (PARTITION BY booking ORDER BY month) AS before FROM states
),
sums AS (
    SELECT month, sum(before) AS opening, coalesce(sum(balance) FILTER (WHERE is_new), 0) AS new_bookings,
           coalesce(sum(balance - before) FILTER (WHERE NOT is_new AND is_cancelled IS TRUE), 0) AS cancelled,
           coalesce(sum(balance - before) FILTER (WHERE NOT is_new AND is_cancelled IS NOT TRUE), 0) AS revised, sum(balance) AS closing
    FROM changes GROUP BY month
)
SELECT month, CAST(opening AS DECIMAL(18,2)) AS opening, CAST(new_bookings AS DECIMAL(18,2)) AS new_bookings,
       CAST(cancelled AS DECIMAL(18,2)) AS cancelled, CAST(revised AS DECIMAL(18,2)) AS revised, CAST(closing AS DECIMAL(18,2)) AS closing
FROM sums
