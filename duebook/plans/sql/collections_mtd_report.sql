WITH dim AS (
    SELECT client_id, client_name
    FROM (SELECT regexp_replace(client_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS client_id, regexp_replace(client_name, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS client_name, row_seq FROM client_list)
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY row_seq) = 1
),
rc AS (
    SELECT 'stay' AS ledger, regexp_replace(corporate_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS corp_id, corporate_name, date AS receipt_date, amount FROM stay_receipts
    WHERE corporate_id IS NOT NULL
    UNION ALL
    SELECT 'non_stay', regexp_replace(corporate_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), corporate_name, receipt_date, amount FROM non_stay_receipts
    WHERE corporate_id IS NOT NULL
),
rep AS (
    SELECT g.corp_id, coalesce(d.client_name, g.stay_name, g.ns_name, '') AS corporate_name, g.mtd_0, g.mtd_1, g.mtd_2, g.mtd_3, g.mtd_4, g.mtd_5
    FROM (
        SELECT corp_id,
               max(CASE WHEN ledger = 'stay' THEN corporate_name END) AS stay_name,
               max(CASE WHEN ledger = 'non_stay' THEN corporate_name END) AS ns_name,
               CAST(coalesce(sum(CASE WHEN receipt_date BETWEEN DATE '2026-05-01' AND DATE '2026-05-15' THEN coalesce(amount, 0) ELSE 0 END), 0) AS DECIMAL(18,2)) AS mtd_0,
               CAST(coalesce(sum(CASE WHEN receipt_date BETWEEN DATE '2026-04-01' AND DATE '2026-04-15' THEN coalesce(amount, 0) ELSE 0 END), 0) AS DECIMAL(18,2)) AS mtd_1,
               CAST(coalesce(sum(CASE WHEN receipt_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-15' THEN coalesce(amount, 0) ELSE 0 END), 0) AS DECIMAL(18,2)) AS mtd_2,
               CAST(coalesce(sum(CASE WHEN receipt_date BETWEEN DATE '2026-02-01' AND DATE '2026-02-15' THEN coalesce(amount, 0) ELSE 0 END), 0) AS DECIMAL(18,2)) AS mtd_3,
               CAST(coalesce(sum(CASE WHEN receipt_date BETWEEN DATE '2026-01-01' AND DATE '2026-01-15' THEN coalesce(amount, 0) ELSE 0 END), 0) AS DECIMAL(18,2)) AS mtd_4,
               CAST(coalesce(sum(CASE WHEN receipt_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-15' THEN coalesce(amount, 0) ELSE 0 END), 0) AS DECIMAL(18,2)) AS mtd_5
        FROM rc GROUP BY corp_id
    ) g LEFT JOIN dim d ON g.corp_id = d.client_id
)
SELECT corp_id, corporate_name, mtd_0, mtd_1, mtd_2, mtd_3, mtd_4, mtd_5 FROM rep
