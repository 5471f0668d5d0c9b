WITH oa AS (
    SELECT 'stay' AS ledger, regexp_replace(client_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS corp_id, amount_received AS amount FROM stay_on_account
    UNION ALL
    SELECT 'non_stay', regexp_replace(corporate_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), amount FROM non_stay_on_account
),
bal AS (
    SELECT ledger, corp_id, CAST(sum(amount) AS DECIMAL(18,2)) AS on_account
    FROM oa WHERE amount IS NOT NULL GROUP BY ledger, corp_id
)
SELECT ledger, corp_id, on_account FROM bal
