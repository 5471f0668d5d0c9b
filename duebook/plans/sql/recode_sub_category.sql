SELECT raw_value, key_text, product, product IS NULL AS dropped, rows
FROM (
    SELECT sub_category AS raw_value, lower(regexp_replace(sub_category, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g')) AS key_text,
           CASE lower(regexp_replace(sub_category, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g')) WHEN 'flight' THEN 'Flight' WHEN 'flights' THEN 'Flight' WHEN 'i-flight' THEN 'Flight' WHEN 'cab' THEN 'Cab' WHEN 'bus-train' THEN 'Bus / Train' WHEN 'bus-trian' THEN 'Bus / Train' WHEN 'train' THEN 'Bus / Train' WHEN 'visa' THEN 'Visa' WHEN 'i-hotel' THEN 'Hotel' END AS product, count(*) AS rows
    FROM non_stay_ledger GROUP BY sub_category
)
