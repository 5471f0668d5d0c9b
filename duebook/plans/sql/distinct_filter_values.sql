SELECT field, value, CAST(row_number() OVER (PARTITION BY field ORDER BY value) AS INTEGER) AS position
FROM (
    SELECT DISTINCT 'client' AS field, regexp_replace(corp_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS value FROM stay_ledger WHERE corp_id IS NOT NULL
    UNION SELECT DISTINCT 'location', location FROM stay_ledger WHERE location IS NOT NULL
    UNION SELECT DISTINCT 'status', status FROM stay_ledger WHERE status IS NOT NULL
)
