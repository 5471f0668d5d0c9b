WITH dim AS (
    SELECT client_id, client_name
    FROM (SELECT regexp_replace(client_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS client_id, regexp_replace(client_name, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS client_name, row_seq FROM client_list)
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY row_seq) = 1
),
st AS (
    SELECT regexp_replace(corp_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS corp_id, corporate_name, status, category, CASE WHEN day(co_month) <= 12 THEN make_date(year(co_month), day(co_month), 1) END AS co_month,
           regexp_replace(ageing, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS ageing_s, booking_id, location, checkout,
           coalesce(try_cast(round_even(try_cast(replace(regexp_replace(outstanding, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS outstanding, coalesce(try_cast(round_even(try_cast(replace(regexp_replace(tds, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS tds, coalesce(try_cast(round_even(try_cast(replace(regexp_replace(grand_total, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS grand_total,
           coalesce(try_cast(round_even(try_cast(replace(regexp_replace(amount_received, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS amount_received, coalesce(try_cast(round_even(try_cast(replace(regexp_replace(write_off, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS write_off
    FROM stay_ledger
),
oa AS (
    SELECT 'stay' AS ledger, regexp_replace(client_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS corp_id, amount_received AS amount FROM stay_on_account
    UNION ALL
    SELECT 'non_stay', regexp_replace(corporate_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), amount FROM non_stay_on_account
),
bal AS (
    SELECT ledger, corp_id, CAST(sum(amount) AS DECIMAL(18,2)) AS on_account
    FROM oa WHERE amount IS NOT NULL GROUP BY ledger, corp_id
)
SELECT g.corp_id, g.category, coalesce(d.client_name, g.corporate_name) AS corporate_name, g.outstanding, g.tds, g.bookings,
       coalesce(b.on_account, 0)::DECIMAL(18,2) AS on_account,
       CAST(g.outstanding - coalesce(b.on_account, 0) AS DECIMAL(18,2)) AS net_os
FROM (
    SELECT corp_id, category, min(corporate_name) AS corporate_name,
           CAST(sum(outstanding) AS DECIMAL(18,2)) AS outstanding, CAST(sum(tds) AS DECIMAL(18,2)) AS tds,
           count(booking_id) AS bookings
    FROM st WHERE (status IS NULL OR status <> 'Cancelled') AND category IS NOT NULL GROUP BY corp_id, category
) g
LEFT JOIN (SELECT * FROM bal WHERE ledger = 'stay') b ON g.corp_id IS NOT DISTINCT FROM b.corp_id
LEFT JOIN dim d ON g.corp_id = d.client_id
