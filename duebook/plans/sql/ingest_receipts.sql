SELECT 'stay' AS ledger, regexp_replace(corporate_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS corp_id, corporate_name, date AS receipt_date, amount, entered_at FROM stay_receipts
UNION ALL
SELECT 'non_stay', regexp_replace(corporate_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), corporate_name, receipt_date, amount, entered_at FROM non_stay_receipts
