SELECT 'money_null' AS check_name, 'base_amount' AS column_name, count(*) FILTER (WHERE base_amount IS NULL) AS rows FROM stay_ledger
UNION ALL
SELECT 'money_unreadable' AS check_name, 'base_amount' AS column_name, count(*) FILTER (WHERE base_amount IS NOT NULL AND try_cast(replace(regexp_replace(base_amount, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)) IS NULL) AS rows FROM stay_ledger
UNION ALL
SELECT 'money_null' AS check_name, 'retention_base_amount' AS column_name, count(*) FILTER (WHERE retention_base_amount IS NULL) AS rows FROM stay_ledger
UNION ALL
SELECT 'money_unreadable' AS check_name, 'retention_base_amount' AS column_name, count(*) FILTER (WHERE retention_base_amount IS NOT NULL AND try_cast(replace(regexp_replace(retention_base_amount, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)) IS NULL) AS rows FROM stay_ledger
UNION ALL
SELECT 'money_null' AS check_name, 'sgst' AS column_name, count(*) FILTER (WHERE sgst IS NULL) AS rows FROM stay_ledger
UNION ALL
SELECT 'money_unreadable' AS check_name, 'sgst' AS column_name, count(*) FILTER (WHERE sgst IS NOT NULL AND try_cast(replace(regexp_replace(sgst, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)) IS NULL) AS rows FROM stay_ledger
UNION ALL
SELECT 'money_null' AS check_name, 'cgst' AS column_name, count(*) FILTER (WHERE cgst IS NULL) AS rows FROM stay_ledger
UNION ALL
SELECT 'money_unreadable' AS check_name, 'cgst' AS column_name, count(*) FILTER (WHERE cgst IS NOT NULL AND try_cast(replace(regexp_replace(cgst, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)) IS NULL) AS rows FROM stay_ledger
UNION ALL
SELECT 'money_null' AS check_name, 'inclusion_igst' AS column_name, count(*) FILTER (WHERE inclusion_igst IS NULL) AS rows FROM stay_ledger
UNION ALL
SELECT 'money_unreadable' AS check_name, 'inclusion_igst' AS column_name, count(*) FILTER (WHERE inclusion_igst IS NOT NULL AND try_cast(replace(regexp_replace(inclusion_igst, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)) IS NULL) AS rows FROM stay_ledger
UNION ALL
SELECT 'money_null' AS check_name, 'convenience_fee' AS column_name, count(*) FILTER (WHERE convenience_fee IS NULL) AS rows FROM stay_ledger
UNION ALL
SELECT 'money_unreadable' AS check_name, 'convenience_fee' AS column_name, count(*) FILTER (WHERE convenience_fee IS NOT NULL AND try_cast(replace(regexp_replace(convenience_fee, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)) IS NULL) AS rows FROM stay_ledger
UNION ALL
SELECT 'money_null' AS check_name, 'convenience_fee_sgst' AS column_name, count(*) FILTER (WHERE convenience_fee_sgst IS NULL) AS rows FROM stay_ledger
UNION ALL
SELECT 'money_unreadable' AS check_name, 'convenience_fee_sgst' AS column_name, count(*) FILTER (WHERE convenience_fee_sgst IS NOT NULL AND try_cast(replace(regexp_replace(convenience_fee_sgst, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)) IS NULL) AS rows FROM stay_ledger
UNION ALL
SELECT 'money_null' AS check_name, 'convenience_fee_cgst' AS column_name, count(*) FILTER (WHERE convenience_fee_cgst IS NULL) AS rows FROM stay_ledger
UNION ALL
SELECT 'money_unreadable' AS check_name, 'convenience_fee_cgst' AS column_name, count(*) FILTER (WHERE convenience_fee_cgst IS NOT NULL AND try_cast(replace(regexp_replace(convenience_fee_cgst, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)) IS NULL) AS rows FROM stay_ledger
UNION ALL
SELECT 'money_null' AS check_name, 'convenience_fee_igst' AS column_name, count(*) FILTER (WHERE convenience_fee_igst IS NULL) AS rows FROM stay_ledger
UNION ALL
SELECT 'money_unreadable' AS check_name, 'convenience_fee_igst' AS column_name, count(*) FILTER (WHERE convenience_fee_igst IS NOT NULL AND try_cast(replace(regexp_replace(convenience_fee_igst, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)) IS NULL) AS rows FROM stay_ledger
UNION ALL
SELECT 'money_null' AS check_name, 'discount' AS column_name, count(*) FILTER (WHERE discount IS NULL) AS rows FROM stay_ledger
UNION ALL
SELECT 'money_unreadable' AS check_name, 'discount' AS column_name, count(*) FILTER (WHERE discount IS NOT NULL AND try_cast(replace(regexp_replace(discount, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)) IS NULL) AS rows FROM stay_ledger
UNION ALL
SELECT 'money_null' AS check_name, 'grand_total' AS column_name, count(*) FILTER (WHERE grand_total IS NULL) AS rows FROM stay_ledger
UNION ALL
SELECT 'money_unreadable' AS check_name, 'grand_total' AS column_name, count(*) FILTER (WHERE grand_total IS NOT NULL AND try_cast(replace(regexp_replace(grand_total, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)) IS NULL) AS rows FROM stay_ledger
UNION ALL
SELECT 'money_null' AS check_name, 'cn_amount' AS column_name, count(*) FILTER (WHERE cn_amount IS NULL) AS rows FROM stay_ledger
UNION ALL
SELECT 'money_unreadable' AS check_name, 'cn_amount' AS column_name, count(*) FILTER (WHERE cn_amount IS NOT NULL AND try_cast(replace(regexp_replace(cn_amount, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)) IS NULL) AS rows FROM stay_ledger
UNION ALL
SELECT 'money_null' AS check_name, 'effective_total' AS column_name, count(*) FILTER (WHERE effective_total IS NULL) AS rows FROM stay_ledger
UNION ALL
SELECT 'money_unreadable' AS check_name, 'effective_total' AS column_name, count(*) FILTER (WHERE effective_total IS NOT NULL AND try_cast(replace(regexp_replace(effective_total, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)) IS NULL) AS rows FROM stay_ledger
UNION ALL
SELECT 'money_null' AS check_name, 'amount_received' AS column_name, count(*) FILTER (WHERE amount_received IS NULL) AS rows FROM stay_ledger
UNION ALL
SELECT 'money_unreadable' AS check_name, 'amount_received' AS column_name, count(*) FILTER (WHERE amount_received IS NOT NULL AND try_cast(replace(regexp_replace(amount_received, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)) IS NULL) AS rows FROM stay_ledger
UNION ALL
SELECT 'money_null' AS check_name, 'tds' AS column_name, count(*) FILTER (WHERE tds IS NULL) AS rows FROM stay_ledger
UNION ALL
SELECT 'money_unreadable' AS check_name, 'tds' AS column_name, count(*) FILTER (WHERE tds IS NOT NULL AND try_cast(replace(regexp_replace(tds, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)) IS NULL) AS rows FROM stay_ledger
UNION ALL
SELECT 'money_null' AS check_name, 'commission' AS column_name, count(*) FILTER (WHERE commission IS NULL) AS rows FROM stay_ledger
UNION ALL
SELECT 'money_unreadable' AS check_name, 'commission' AS column_name, count(*) FILTER (WHERE commission IS NOT NULL AND try_cast(replace(regexp_replace(commission, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)) IS NULL) AS rows FROM stay_ledger
UNION ALL
SELECT 'money_null' AS check_name, 'write_off' AS column_name, count(*) FILTER (WHERE write_off IS NULL) AS rows FROM stay_ledger
UNION ALL
SELECT 'money_unreadable' AS check_name, 'write_off' AS column_name, count(*) FILTER (WHERE write_off IS NOT NULL AND try_cast(replace(regexp_replace(write_off, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)) IS NULL) AS rows FROM stay_ledger
UNION ALL
SELECT 'money_null' AS check_name, 'outstanding' AS column_name, count(*) FILTER (WHERE outstanding IS NULL) AS rows FROM stay_ledger
UNION ALL
SELECT 'money_unreadable' AS check_name, 'outstanding' AS column_name, count(*) FILTER (WHERE outstanding IS NOT NULL AND try_cast(replace(regexp_replace(outstanding, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)) IS NULL) AS rows FROM stay_ledger
UNION ALL
SELECT 'id_null' AS check_name, 'corp_id' AS column_name, count(*) FILTER (WHERE corp_id IS NULL) AS rows FROM stay_ledger
UNION ALL
SELECT 'id_padded' AS check_name, 'corp_id' AS column_name, count(*) FILTER (WHERE corp_id IS NOT NULL AND corp_id <> regexp_replace(corp_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g')) AS rows FROM stay_ledger
UNION ALL
SELECT 'id_null' AS check_name, 'booking_id' AS column_name, count(*) FILTER (WHERE booking_id IS NULL) AS rows FROM stay_ledger
UNION ALL
SELECT 'id_padded' AS check_name, 'booking_id' AS column_name, count(*) FILTER (WHERE booking_id IS NOT NULL AND booking_id <> regexp_replace(booking_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g')) AS rows FROM stay_ledger
UNION ALL
SELECT 'status_unknown' AS check_name, 'status' AS column_name, count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('Confirmed', 'Cancelled', 'No-Show')) AS rows FROM stay_ledger
UNION ALL
SELECT 'ageing_unknown' AS check_name, 'ageing' AS column_name, count(*) FILTER (WHERE ageing IS NULL OR regexp_replace(ageing, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') NOT IN ('00-15 Days', '16-30 Days', '31-45 Days', '46-60 Days', '61-90 Days', '91-120 Days', '121-150 Days', '151-180 Days', '181-365 Days', '365+ Days')) AS rows FROM stay_ledger
UNION ALL
SELECT 'co_month_undecodable' AS check_name, 'co_month' AS column_name, count(*) FILTER (WHERE co_month IS NULL OR day(co_month) > 12) AS rows FROM stay_ledger
UNION ALL
SELECT 'repeated_row', '*', (SELECT count(*) FROM stay_ledger) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stay_ledger))
