WITH RECURSIVE n AS (SELECT coalesce(CAST(CAST(trunc(try_cast(replace(regexp_replace(alias_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18))) AS HUGEINT) AS VARCHAR), replace(regexp_replace(alias_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '')) AS a, coalesce(CAST(CAST(trunc(try_cast(replace(regexp_replace(corp_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18))) AS HUGEINT) AS VARCHAR), replace(regexp_replace(corp_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '')) AS t FROM client_aliases),
ptr2 AS (SELECT a, min(t) AS t FROM n GROUP BY a),
walk(start, node, hops, path) AS (
    SELECT a, t, 1, [a] FROM ptr2
    UNION ALL
    SELECT w.start, p.t, w.hops + 1, list_append(w.path, w.node)
    FROM walk w JOIN ptr2 p ON w.node = p.a
    WHERE NOT list_contains(w.path, w.node)
),
lastw AS (SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY start ORDER BY hops DESC) = 1),
chains AS (
    SELECT start AS alias_id,
           CASE WHEN node IN (SELECT a FROM ptr2) THEN list_min(path[list_position(path, node):]) ELSE node END AS canonical_id,
           CAST(CASE WHEN node IN (SELECT a FROM ptr2)
                     THEN list_position(path, list_min(path[list_position(path, node):])) - 1 ELSE hops END AS INTEGER) AS hops,
           node IN (SELECT a FROM ptr2) AS in_cycle
    FROM lastw
)
SELECT coalesce(c.canonical_id, r.norm_id) AS client_id, CAST(sum(r.o) AS DECIMAL(18,2)) AS outstanding,
       CAST(sum(r.n) AS BIGINT) AS bookings, count(r.raw_id) AS raw_ids
FROM (
    SELECT corp_id AS raw_id, coalesce(CAST(CAST(trunc(try_cast(replace(regexp_replace(corp_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18))) AS HUGEINT) AS VARCHAR), replace(regexp_replace(corp_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '')) AS norm_id, sum(coalesce(try_cast(round_even(try_cast(replace(regexp_replace(outstanding, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2))) AS o, count(*) AS n
    FROM stay_ledger WHERE (status IS NULL OR status <> 'Cancelled') GROUP BY corp_id
) r LEFT JOIN chains c ON r.norm_id = c.alias_id
GROUP BY coalesce(c.canonical_id, r.norm_id)
