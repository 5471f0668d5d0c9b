WITH ns AS (
    SELECT regexp_replace(corporate_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS corp_id, client_name AS corporate_name,
           CASE lower(regexp_replace(sub_category, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'))
               WHEN 'flight' THEN 'Flight' WHEN 'flights' THEN 'Flight' WHEN 'i-flight' THEN 'Flight'
               WHEN 'cab' THEN 'Cab'
               WHEN 'bus-train' THEN 'Bus / Train' WHEN 'bus-trian' THEN 'Bus / Train' WHEN 'train' THEN 'Bus / Train'
               WHEN 'visa' THEN 'Visa' WHEN 'i-hotel' THEN 'Hotel' END AS sub_category,
           CASE lower(regexp_replace(ageing_submission, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'))
               WHEN '0-15d' THEN '0-15 D' WHEN '16-30 d' THEN '16-30 D' WHEN '31-45 d' THEN '31-45 D'
               WHEN '46-60 d' THEN '46-60 D' WHEN '61-90 d' THEN '61-90 D' WHEN '91-120 d' THEN '91-120 D'
               WHEN '121-150 d' THEN '121-150 D' WHEN '151-180 d' THEN '151-180 D'
               WHEN '181-365 d' THEN '181-365 D' WHEN '365+ d' THEN '365+ D' END AS ageing_bucket,
           travel_date,
           coalesce(try_cast(round_even(try_cast(regexp_replace(base_amount, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS base_amount, coalesce(try_cast(round_even(try_cast(regexp_replace(convenience_fee, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS convenience_fee,
           coalesce(try_cast(round_even(try_cast(regexp_replace(cgst, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS cgst, coalesce(try_cast(round_even(try_cast(regexp_replace(sgst, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS sgst, coalesce(try_cast(round_even(try_cast(regexp_replace(igst, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS igst,
           coalesce(try_cast(round_even(try_cast(regexp_replace(grand_total, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS grand_total, coalesce(try_cast(round_even(try_cast(regexp_replace(cn_amount, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS cn_amount,
           coalesce(try_cast(round_even(try_cast(regexp_replace(effective_total, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS effective_total, coalesce(try_cast(round_even(try_cast(regexp_replace(amount_received, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS amount_received,
           coalesce(try_cast(round_even(try_cast(regexp_replace(tds, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS tds, coalesce(try_cast(round_even(try_cast(regexp_replace(commission, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS commission, coalesce(try_cast(round_even(try_cast(regexp_replace(outstanding, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS outstanding
    FROM non_stay_ledger
)
SELECT * FROM ns WHERE sub_category IS NOT NULL
