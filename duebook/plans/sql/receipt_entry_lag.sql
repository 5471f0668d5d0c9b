SELECT ledger, month, count(*) AS receipts,
       count(*) FILTER (WHERE lag < 0) AS entered_early,
       count(*) FILTER (WHERE lag BETWEEN 0 AND 3) AS lag_0_3,
       count(*) FILTER (WHERE lag BETWEEN 4 AND 30) AS lag_4_30,
       count(*) FILTER (WHERE lag BETWEEN 31 AND 90) AS lag_31_90,
       count(*) FILTER (WHERE lag > 90) AS lag_over_90,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM (
    SELECT 'stay' AS ledger, CAST(date_trunc('month', date) AS DATE) AS month, CAST(entered_at AS DATE) - date AS lag FROM stay_receipts
    UNION ALL
    SELECT 'non_stay', CAST(date_trunc('month', receipt_date) AS DATE), CAST(entered_at AS DATE) - receipt_date FROM non_stay_receipts
) GROUP BY ledger, month
