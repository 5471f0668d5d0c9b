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
ca AS (
    SELECT g.corp_id, g.ageing_bucket, g.outstanding_billed, coalesce(d.client_name, g.corporate_name) AS corporate_name
    FROM (
        SELECT corp_id, CASE WHEN ageing_s IN ('00-15 Days', '16-30 Days', '31-45 Days', '46-60 Days', '61-90 Days', '91-120 Days', '121-150 Days', '151-180 Days', '181-365 Days', '365+ Days') THEN ageing_s ELSE 'N/A' END AS ageing_bucket,
               CAST(sum(outstanding) AS DECIMAL(18,2)) AS outstanding_billed, min(corporate_name) AS corporate_name
        FROM st
        WHERE (status IS NULL OR status <> 'Cancelled') AND co_month IS NOT NULL AND co_month <= DATE '2026-05-01'
        GROUP BY 1, 2
    ) g LEFT JOIN dim d ON g.corp_id = d.client_id
),
ns AS (
    SELECT regexp_replace(corporate_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS corp_id, client_name AS corporate_name,
           CASE lower(regexp_replace(sub_category, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'))
               WHEN 'flight' THEN 'Flight' WHEN 'flights' THEN 'Flight' WHEN 'i-flight' THEN 'Flight'
               WHEN 'cab' THEN 'Cab'
               WHEN 'bus-train' THEN 'Bus / Train' WHEN 'bus-trian' THEN 'Bus / Train' WHEN 'train' THEN 'Bus / Train'
               WHEN 'visa' THEN 'Visa' WHEN 'i-hotel' THEN 'Hotel' END AS sub_category,
           CASE lower(regexp_replace(ageing_submission, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'))
               WHEN '0-15d' THEN '0-15 D' WHEN '16-30 d' THEN '16-30 D' WHEN '31-45 d' THEN '31-45 D'
               WHEN '46-60 d' THEN '46-60 D' WHEN '61-90 d' THEN '61-90 D' WHEN '91-120 d' THEN '91-120 D'
               WHEN '121-150 d' THEN '121-150 D' WHEN '151-180 d' THEN '151-180 D'
               WHEN '181-365 d' THEN '181-365 D' WHEN '365+ d' THEN '365+ D' END AS ageing_bucket,
           travel_date,
           coalesce(try_cast(round_even(try_cast(regexp_replace(base_amount, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS base_amount, coalesce(try_cast(round_even(try_cast(regexp_replace(convenience_fee, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS convenience_fee,
           coalesce(try_cast(round_even(try_cast(regexp_replace(cgst, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS cgst, coalesce(try_cast(round_even(try_cast(regexp_replace(sgst, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS sgst, coalesce(try_cast(round_even(try_cast(regexp_replace(igst, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS igst,
           coalesce(try_cast(round_even(try_cast(regexp_replace(grand_total, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS grand_total, coalesce(try_cast(round_even(try_cast(regexp_replace(cn_amount, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS cn_amount,
           coalesce(try_cast(round_even(try_cast(regexp_replace(effective_total, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS effective_total, coalesce(try_cast(round_even(try_cast(regexp_replace(amount_received, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS amount_received,
           coalesce(try_cast(round_even(try_cast(regexp_replace(tds, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS tds, coalesce(try_cast(round_even(try_cast(regexp_replace(commission, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS commission, coalesce(try_cast(round_even(try_cast(regexp_replace(outstanding, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS outstanding
    FROM non_stay_ledger
),
na AS (
    SELECT g.corp_id, g.sub_category, g.ageing_bucket, g.outstanding_billed,
           coalesce(d.client_name, g.corporate_name) AS corporate_name
    FROM (
        SELECT corp_id, sub_category, ageing_bucket, CAST(sum(outstanding) AS DECIMAL(18,2)) AS outstanding_billed,
               min(corporate_name) AS corporate_name
        FROM ns WHERE sub_category IS NOT NULL AND ageing_bucket IS NOT NULL
        GROUP BY 1, 2, 3
    ) g LEFT JOIN dim d ON g.corp_id = d.client_id
),
oa AS (
    SELECT 'stay' AS ledger, regexp_replace(client_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS corp_id, amount_received AS amount FROM stay_on_account
    UNION ALL
    SELECT 'non_stay', regexp_replace(corporate_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), amount FROM non_stay_on_account
),
bal AS (
    SELECT ledger, corp_id, CAST(sum(amount) AS DECIMAL(18,2)) AS on_account
    FROM oa WHERE amount IS NOT NULL GROUP BY ledger, corp_id
),
cam AS (
    SELECT w.*, CAST(d00_15 + d16_30 + d31_45 + d46_60 + d61_90 + d91_120 + d121_150 + d151_180 + d181_365 + d365_plus + n_a AS DECIMAL(18,2)) AS total
    FROM (
        SELECT corp_id, coalesce(min(corporate_name), '') AS corporate_name,
               CAST(coalesce(sum(CASE WHEN ageing_bucket = '00-15 Days' THEN outstanding_billed END), 0) AS DECIMAL(18,2)) AS d00_15,
               CAST(coalesce(sum(CASE WHEN ageing_bucket = '16-30 Days' THEN outstanding_billed END), 0) AS DECIMAL(18,2)) AS d16_30,
               CAST(coalesce(sum(CASE WHEN ageing_bucket = '31-45 Days' THEN outstanding_billed END), 0) AS DECIMAL(18,2)) AS d31_45,
               CAST(coalesce(sum(CASE WHEN ageing_bucket = '46-60 Days' THEN outstanding_billed END), 0) AS DECIMAL(18,2)) AS d46_60,
               CAST(coalesce(sum(CASE WHEN ageing_bucket = '61-90 Days' THEN outstanding_billed END), 0) AS DECIMAL(18,2)) AS d61_90,
               CAST(coalesce(sum(CASE WHEN ageing_bucket = '91-120 Days' THEN outstanding_billed END), 0) AS DECIMAL(18,2)) AS d91_120,
               CAST(coalesce(sum(CASE WHEN ageing_bucket = '121-150 Days' THEN outstanding_billed END), 0) AS DECIMAL(18,2)) AS d121_150,
               CAST(coalesce(sum(CASE WHEN ageing_bucket = '151-180 Days' THEN outstanding_billed END), 0) AS DECIMAL(18,2)) AS d151_180,
               CAST(coalesce(sum(CASE WHEN ageing_bucket = '181-365 Days' THEN outstanding_billed END), 0) AS DECIMAL(18,2)) AS d181_365,
               CAST(coalesce(sum(CASE WHEN ageing_bucket = '365+ Days' THEN outstanding_billed END), 0) AS DECIMAL(18,2)) AS d365_plus,
               CAST(coalesce(sum(CASE WHEN ageing_bucket = 'N/A' THEN outstanding_billed END), 0) AS DECIMAL(18,2)) AS n_a
        FROM ca GROUP BY corp_id
    ) w
),
cam2 AS (
    SELECT cam.*, coalesce(b.on_account, 0)::DECIMAL(18,2) AS on_account,
           CAST(cam.total - coalesce(b.on_account, 0) AS DECIMAL(18,2)) AS net
    FROM cam LEFT JOIN (SELECT * FROM bal WHERE ledger = 'stay') b ON cam.corp_id IS NOT DISTINCT FROM b.corp_id
),
nam AS (
    SELECT w.*, CAST(d00_15 + d16_30 + d31_45 + d46_60 + d61_90 + d91_120 + d121_150 + d151_180 + d181_365 + d365_plus AS DECIMAL(18,2)) AS total
    FROM (
        SELECT sub_category, corp_id, coalesce(min(corporate_name), '') AS corporate_name,
               CAST(coalesce(sum(CASE WHEN ageing_bucket = '0-15 D' THEN outstanding_billed END), 0) AS DECIMAL(18,2)) AS d00_15,
               CAST(coalesce(sum(CASE WHEN ageing_bucket = '16-30 D' THEN outstanding_billed END), 0) AS DECIMAL(18,2)) AS d16_30,
               CAST(coalesce(sum(CASE WHEN ageing_bucket = '31-45 D' THEN outstanding_billed END), 0) AS DECIMAL(18,2)) AS d31_45,
               CAST(coalesce(sum(CASE WHEN ageing_bucket = '46-60 D' THEN outstanding_billed END), 0) AS DECIMAL(18,2)) AS d46_60,
               CAST(coalesce(sum(CASE WHEN ageing_bucket = '61-90 D' THEN outstanding_billed END), 0) AS DECIMAL(18,2)) AS d61_90,
               CAST(coalesce(sum(CASE WHEN ageing_bucket = '91-120 D' THEN outstanding_billed END), 0) AS DECIMAL(18,2)) AS d91_120,
               CAST(coalesce(sum(CASE WHEN ageing_bucket = '121-150 D' THEN outstanding_billed END), 0) AS DECIMAL(18,2)) AS d121_150,
               CAST(coalesce(sum(CASE WHEN ageing_bucket = '151-180 D' THEN outstanding_billed END), 0) AS DECIMAL(18,2)) AS d151_180,
               CAST(coalesce(sum(CASE WHEN ageing_bucket = '181-365 D' THEN outstanding_billed END), 0) AS DECIMAL(18,2)) AS d181_365,
               CAST(coalesce(sum(CASE WHEN ageing_bucket = '365+ D' THEN outstanding_billed END), 0) AS DECIMAL(18,2)) AS d365_plus
        FROM na GROUP BY sub_category, corp_id
    ) w
),
nam2 AS (
    SELECT nam.*, coalesce(b.on_account, 0)::DECIMAL(18,2) AS on_account,
           CAST(nam.total - coalesce(b.on_account, 0) AS DECIMAL(18,2)) AS net
    FROM nam LEFT JOIN (SELECT * FROM bal WHERE ledger = 'non_stay') b ON nam.corp_id IS NOT DISTINCT FROM b.corp_id
)
SELECT scope, total, on_account, CAST(total - on_account AS DECIMAL(18,2)) AS net, overdue_90,
       CASE WHEN total = 0 THEN 0.0 ELSE CAST(overdue_90 AS DOUBLE) * 100.0 / CAST(total AS DOUBLE) END AS overdue_pct, clients
FROM (
    SELECT 'stay' AS scope, CAST(coalesce(sum(total), 0) AS DECIMAL(18,2)) AS total,
           CAST(coalesce(sum(on_account), 0) AS DECIMAL(18,2)) AS on_account,
           CAST(coalesce(sum(d91_120 + d121_150 + d151_180 + d181_365 + d365_plus), 0) AS DECIMAL(18,2)) AS overdue_90, count(*) AS clients
    FROM cam2
    UNION ALL
    SELECT sub_category, CAST(sum(total) AS DECIMAL(18,2)), CAST(sum(on_account) AS DECIMAL(18,2)),
           CAST(sum(d91_120 + d121_150 + d151_180 + d181_365 + d365_plus) AS DECIMAL(18,2)), count(*)
    FROM nam2 GROUP BY sub_category
)
