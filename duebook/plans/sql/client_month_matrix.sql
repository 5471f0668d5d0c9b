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
cmm AS (
    SELECT w.corp_id, w.corporate_name, m_2025_12, m_2026_01, m_2026_02, m_2026_03, m_2026_04, m_2026_05, CAST(m_2025_12 + m_2026_01 + m_2026_02 + m_2026_03 + m_2026_04 + m_2026_05 AS DECIMAL(18,2)) AS total
    FROM (
        SELECT corp_id, coalesce(min(corporate_name), '') AS corporate_name,
               bool_or(co_month IN (DATE '2025-12-01', DATE '2026-01-01', DATE '2026-02-01', DATE '2026-03-01', DATE '2026-04-01', DATE '2026-05-01')) AS in_range,
               CAST(coalesce(sum(CASE WHEN co_month = DATE '2025-12-01' THEN outstanding_billed END), 0) AS DECIMAL(18,2)) AS m_2025_12,
               CAST(coalesce(sum(CASE WHEN co_month = DATE '2026-01-01' THEN outstanding_billed END), 0) AS DECIMAL(18,2)) AS m_2026_01,
               CAST(coalesce(sum(CASE WHEN co_month = DATE '2026-02-01' THEN outstanding_billed END), 0) AS DECIMAL(18,2)) AS m_2026_02,
               CAST(coalesce(sum(CASE WHEN co_month = DATE '2026-03-01' THEN outstanding_billed END), 0) AS DECIMAL(18,2)) AS m_2026_03,
               CAST(coalesce(sum(CASE WHEN co_month = DATE '2026-04-01' THEN outstanding_billed END), 0) AS DECIMAL(18,2)) AS m_2026_04,
               CAST(coalesce(sum(CASE WHEN co_month = DATE '2026-05-01' THEN outstanding_billed END), 0) AS DECIMAL(18,2)) AS m_2026_05
        FROM cm GROUP BY corp_id
    ) w WHERE in_range
),
cmm2 AS (
    SELECT cmm.*, coalesce(b.on_account, 0)::DECIMAL(18,2) AS on_account,
           CAST(cmm.total - coalesce(b.on_account, 0) AS DECIMAL(18,2)) AS net
    FROM cmm LEFT JOIN (SELECT * FROM bal WHERE ledger = 'stay') b ON cmm.corp_id IS NOT DISTINCT FROM b.corp_id
)
SELECT corp_id, corporate_name, m_2025_12, m_2026_01, m_2026_02, m_2026_03, m_2026_04, m_2026_05, total, on_account, net FROM cmm2
