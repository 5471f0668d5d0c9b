WITH ptr AS (
    SELECT alias_id, target_raw FROM (
        SELECT coalesce(CAST(CAST(trunc(try_cast(replace(regexp_replace(alias_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18))) AS HUGEINT) AS VARCHAR), replace(regexp_replace(alias_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '')) AS alias_id, coalesce(CAST(CAST(trunc(try_cast(replace(regexp_replace(corp_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18))) AS HUGEINT) AS VARCHAR), replace(regexp_replace(corp_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '')) AS target, corp_id AS target_raw FROM client_aliases
    ) QUALIFY row_number() OVER (PARTITION BY alias_id ORDER BY target, target_raw) = 1
)
SELECT r.raw_id, coalesce(p.target_raw, r.norm_id) AS consolidated_id, p.target_raw IS NOT NULL AS aliased, r.rows
FROM (SELECT corp_id AS raw_id, coalesce(CAST(CAST(trunc(try_cast(replace(regexp_replace(corp_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18))) AS HUGEINT) AS VARCHAR), replace(regexp_replace(corp_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '')) AS norm_id, count(*) AS rows FROM stay_ledger WHERE corp_id IS NOT NULL GROUP BY corp_id) r
LEFT JOIN ptr p ON r.norm_id = p.alias_id
