SELECT payment_date_1 AS raw_text,
       CAST(date_trunc('month', coalesce(
           CASE WHEN regexp_full_match(regexp_replace(payment_date_1, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(regexp_replace(payment_date_1, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), '%Y-%m-%d') END,
           CASE WHEN regexp_full_match(regexp_replace(payment_date_1, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(regexp_replace(payment_date_1, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), '%m/%d/%Y') END,
           CASE WHEN regexp_full_match(regexp_replace(payment_date_1, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(regexp_replace(payment_date_1, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), '%d/%m/%Y') END,
           CASE WHEN regexp_full_match(regexp_replace(payment_date_1, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), '[A-Za-z]+ [0-9]{4}') THEN try_strptime(lower(regexp_replace(payment_date_1, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g')), '%B %Y') END,
           CASE WHEN regexp_full_match(regexp_replace(payment_date_1, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), '[A-Za-z]+ [0-9]{4}') THEN try_strptime(lower(regexp_replace(payment_date_1, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g')), '%b %Y') END
       )) AS DATE) AS month,
       count(*) AS rows
FROM stay_ledger GROUP BY payment_date_1
