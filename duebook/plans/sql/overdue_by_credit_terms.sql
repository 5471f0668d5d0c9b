WITH rows AS (
    SELECT regexp_replace(corp_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS corp_id,
           invoice_submission_date + coalesce(credit_days, 30) AS due,
           coalesce(try_cast(round_even(try_cast(replace(regexp_replace(outstanding, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS outstanding
    FROM stay_ledger WHERE (status IS NULL OR status <> 'Cancelled')
)
SELECT corp_id, CAST(coalesce(sum(outstanding) FILTER (WHERE due IS NULL), 0) AS DECIMAL(18,2)) AS not_submitted,
       CAST(coalesce(sum(outstanding) FILTER (WHERE due >= DATE '2026-05-15'), 0) AS DECIMAL(18,2)) AS not_due,
       CAST(coalesce(sum(outstanding) FILTER (WHERE due < DATE '2026-05-15'), 0) AS DECIMAL(18,2)) AS overdue,
       CAST(min(due) FILTER (WHERE due < DATE '2026-05-15' AND outstanding > 0) AS DATE) AS oldest_due
FROM rows GROUP BY corp_id
