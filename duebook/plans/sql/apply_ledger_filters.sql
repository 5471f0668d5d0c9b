WITH ptr AS (
    SELECT alias_id, target_raw FROM (
        SELECT coalesce(CAST(CAST(trunc(try_cast(replace(regexp_replace(alias_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18))) AS HUGEINT) AS VARCHAR), replace(regexp_replace(alias_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '')) AS alias_id, coalesce(CAST(CAST(trunc(try_cast(replace(regexp_replace(corp_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18))) AS HUGEINT) AS VARCHAR), replace(regexp_replace(corp_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '')) AS target, corp_id AS target_raw FROM client_aliases
    ) QUALIFY row_number() OVER (PARTITION BY alias_id ORDER BY target, target_raw) = 1
),
ms AS (
    SELECT s.booking_id, coalesce(p.target_raw, s.norm_id) AS corp_id, s.category, s.checkout,
           strftime(s.checkout, '%Y-%m') AS period,
           'FY' || lpad(CAST((year(s.checkout) + CASE WHEN month(s.checkout) >= 4 THEN 1 ELSE 0 END) % 100 AS VARCHAR), 2, '0') AS fy,
           'Q' || CAST(((month(s.checkout) - 4 + 12) % 12) // 3 + 1 AS VARCHAR)
               || 'FY' || lpad(CAST((year(s.checkout) + CASE WHEN month(s.checkout) >= 4 THEN 1 ELSE 0 END) % 100 AS VARCHAR), 2, '0') AS fy_quarter,
           coalesce(try_cast(round_even(try_cast(replace(regexp_replace(s.outstanding, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS outstanding, coalesce(try_cast(round_even(try_cast(replace(regexp_replace(s.tds, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS tds, coalesce(try_cast(round_even(try_cast(replace(regexp_replace(s.grand_total, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS grand_total,
           coalesce(try_cast(round_even(try_cast(replace(regexp_replace(s.amount_received, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS amount_received, s.status, s.location,
           CAST(((year(s.checkout) + CASE WHEN month(s.checkout) >= 4 THEN 1 ELSE 0 END) % 100) * 10
                + ((month(s.checkout) - 4 + 12) % 12) // 3 + 1 AS INTEGER) AS quarter_order
    FROM (SELECT *, coalesce(CAST(CAST(trunc(try_cast(replace(regexp_replace(corp_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '') AS DECIMAL(38,18))) AS HUGEINT) AS VARCHAR), replace(regexp_replace(corp_id, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ',', '')) AS norm_id FROM stay_ledger
          WHERE booking_id IS NULL OR booking_id NOT IN (SELECT booking_id FROM blocked_bookings WHERE booking_id IS NOT NULL)) s
    LEFT JOIN ptr p ON s.norm_id = p.alias_id
)
SELECT booking_id, corp_id, category, checkout, period, fy, fy_quarter, outstanding, tds, grand_total, amount_received FROM ms WHERE checkout BETWEEN DATE '2025-04-01' AND DATE '2026-03-31' AND category IN ('MICE', 'Selected Accounts')
