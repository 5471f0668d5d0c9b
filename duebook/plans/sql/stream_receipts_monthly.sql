WITH rc AS (
    SELECT 'stay' AS ledger, regexp_replace(corporate_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS corp_id, corporate_name, date AS receipt_date, amount FROM stay_receipts
    WHERE corporate_id IS NOT NULL
    UNION ALL
    SELECT 'non_stay', regexp_replace(corporate_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), corporate_name, receipt_date, amount FROM non_stay_receipts
    WHERE corporate_id IS NOT NULL
)
SELECT ledger, corp_id, CAST(date_trunc('month', receipt_date) AS DATE) AS month,
       CAST(coalesce(sum(coalesce(amount, 0)), 0) AS DECIMAL(18,2)) AS amount, count(*) AS receipts
FROM rc GROUP BY ledger, corp_id, CAST(date_trunc('month', receipt_date) AS DATE)
