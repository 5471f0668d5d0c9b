WITH versions AS (
    SELECT regexp_replace(booking_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS booking, *,
           CASE WHEN regexp_full_match(payment_date_1, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(payment_date_1, '%d/%m/%Y') AS DATE) END AS paid_on
    FROM stay_ledger WHERE booking_id IS NOT NULL
),
tied AS (
    SELECT * FROM versions
    QUALIFY rank() OVER (PARTITION BY booking ORDER BY updated_at DESC NULLS LAST, status DESC NULLS LAST, corp_id DESC NULLS LAST,
                         amount_received DESC NULLS LAST, outstanding DESC NULLS LAST) = 1
),
bookings AS (
    SELECT regexp_replace(any_value(corp_id), '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS corp_id, any_value(status) AS status, max(checkout) AS checkout, max(paid_on) AS paid_on,
           coalesce(try_cast(round_even(try_cast(replace(regexp_replace(any_value(amount_received), '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS amount_received,
           coalesce(try_cast(round_even(try_cast(replace(regexp_replace(any_value(outstanding), '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS outstanding
    FROM tied GROUP BY booking
),
took AS (SELECT corp_id, paid_on - checkout AS days FROM bookings WHERE amount_received > 0 AND paid_on - checkout IS NOT NULL),
usual AS (SELECT corp_id, quantile_disc(days, 0.5) AS days FROM took GROUP BY corp_id),
due AS (
    SELECT b.corp_id, checkout, outstanding, CAST(coalesce(u.days, (SELECT quantile_disc(days, 0.5) FROM took)) AS INTEGER) AS usual_days
    FROM bookings b LEFT JOIN usual u ON u.corp_id IS NOT DISTINCT FROM b.corp_id
    WHERE (status IS NULL OR status <> 'Cancelled') AND outstanding > 0
)
SELECT corp_id, CASE WHEN checkout + usual_days >= DATE '2026-05-15' THEN CAST(date_trunc('week', checkout + usual_days) AS DATE) END AS week,
       usual_days, count(*) AS bookings, CAST(sum(outstanding) AS DECIMAL(18,2)) AS outstanding
FROM due GROUP BY ALL
