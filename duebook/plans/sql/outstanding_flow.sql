WITH st AS (
    SELECT regexp_replace(corp_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS corp_id, corporate_name, status, category, CASE WHEN day(co_month) <= 12 THEN make_date(year(co_month), day(co_month), 1) END AS co_month,
           regexp_replace(ageing, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS ageing_s, booking_id, location, checkout,
           coalesce(try_cast(round_even(try_cast(replace(regexp_replace(outstanding, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS outstanding, coalesce(try_cast(round_even(try_cast(replace(regexp_replace(tds, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS tds, coalesce(try_cast(round_even(try_cast(replace(regexp_replace(grand_total, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS grand_total,
           coalesce(try_cast(round_even(try_cast(replace(regexp_replace(amount_received, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS amount_received, coalesce(try_cast(round_even(try_cast(replace(regexp_replace(write_off, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS write_off
    FROM stay_ledger
),
flow AS (
    SELECT 'all' AS scope,
           CAST(coalesce(sum(CASE WHEN (status IS NULL OR status <> 'Cancelled') THEN outstanding END), 0) AS DECIMAL(18,2)) AS billed,
           CAST(coalesce(sum(CASE WHEN (status IS NULL OR status <> 'Cancelled') THEN tds END), 0) AS DECIMAL(18,2)) AS tds
    FROM st
    UNION ALL
    SELECT category,
           CAST(coalesce(sum(CASE WHEN (status IS NULL OR status <> 'Cancelled') THEN outstanding END), 0) AS DECIMAL(18,2)),
           CAST(coalesce(sum(CASE WHEN (status IS NULL OR status <> 'Cancelled') THEN tds END), 0) AS DECIMAL(18,2))
    FROM st WHERE category IN ('Corporates', 'MICE', 'Selected Accounts') GROUP BY category
),
flow2 AS (
    SELECT scope, CAST(billed + tds AS DECIMAL(18,2)) AS outstanding, billed, tds,
           0::DECIMAL(18,2) AS unbilled, 0::DECIMAL(18,2) AS ready_to_bill,
           0::DECIMAL(18,2) AS future_co, 0::DECIMAL(18,2) AS pending_co
    FROM flow
)
SELECT * FROM flow2
