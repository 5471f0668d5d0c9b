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
cm AS (
    SELECT g.corp_id, g.co_month, g.outstanding_billed, coalesce(d.client_name, g.corporate_name) AS corporate_name
    FROM (
        SELECT corp_id, co_month, CAST(sum(outstanding) AS DECIMAL(18,2)) AS outstanding_billed,
               min(corporate_name) AS corporate_name
        FROM st
        WHERE (status IS NULL OR status <> 'Cancelled') AND co_month IS NOT NULL AND co_month <= DATE '2026-05-01'
        GROUP BY corp_id, co_month
    ) g LEFT JOIN dim d ON g.corp_id = d.client_id
)
SELECT corp_id, co_month, outstanding_billed, corporate_name FROM cm
