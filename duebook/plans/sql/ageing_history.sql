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
aged AS (
    SELECT month, balance, last_day(month) - checkout AS age FROM states
),
bucketed AS (
    SELECT month, balance, CASE WHEN age IS NULL THEN 'N/A' WHEN age < 0 THEN 'Future CO'
           WHEN age <= 15 THEN '00-15 Days' WHEN age <= 30 THEN '16-30 Days' WHEN age <= 45 THEN '31-45 Days' WHEN age <= 60 THEN '46-60 Days' WHEN age <= 90 THEN '61-90 Days' WHEN age <= 120 THEN '91-120 Days' WHEN age <= 150 THEN '121-150 Days' WHEN age <= 180 THEN '151-180 Days' WHEN age <= 365 THEN '181-365 Days' ELSE '365+ Days' END AS bucket
    FROM aged
)
SELECT m.month, b.bucket, count(*) FILTER (WHERE balance <> 0) AS bookings, CAST(coalesce(sum(balance), 0) AS DECIMAL(18,2)) AS outstanding
FROM months m CROSS JOIN (SELECT unnest(['00-15 Days', '16-30 Days', '31-45 Days', '46-60 Days', '61-90 Days', '91-120 Days', '121-150 Days', '151-180 Days', '181-365 Days', '365+ Days', 'Future CO', 'N/A']) AS bucket) b
LEFT JOIN bucketed x ON x.month = m.month AND x.bucket = b.bucket
GROUP BY m.month, b.bucket
