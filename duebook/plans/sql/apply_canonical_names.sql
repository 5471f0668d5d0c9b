WITH dim AS (
    SELECT client_id, client_name
    FROM (SELECT regexp_replace(client_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS client_id, regexp_replace(client_name, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS client_name, row_seq FROM client_list)
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY row_seq) = 1
)
SELECT p.corp_id, p.corporate_name, coalesce(d.client_name, p.corporate_name) AS canonical_name,
       coalesce(p.corp_id IN (SELECT regexp_replace(client_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') FROM client_list), false) AS listed, p.rows
FROM (SELECT regexp_replace(corp_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS corp_id, corporate_name, count(*) AS rows FROM stay_ledger GROUP BY 1, 2) p
LEFT JOIN dim d ON p.corp_id = d.client_id
