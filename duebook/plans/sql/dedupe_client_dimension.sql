SELECT client_id, client_name, row_seq
FROM (SELECT regexp_replace(client_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS client_id, regexp_replace(client_name, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS client_name, row_seq FROM client_list)
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY row_seq) = 1
