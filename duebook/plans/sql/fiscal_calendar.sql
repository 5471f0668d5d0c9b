SELECT checkout, strftime(checkout, '%Y-%m') AS period,
       'FY' || lpad(CAST((year(checkout) + CASE WHEN month(checkout) >= 4 THEN 1 ELSE 0 END) % 100 AS VARCHAR), 2, '0') AS fy,
       'Q' || CAST(((month(checkout) - 4 + 12) % 12) // 3 + 1 AS VARCHAR)
           || 'FY' || lpad(CAST((year(checkout) + CASE WHEN month(checkout) >= 4 THEN 1 ELSE 0 END) % 100 AS VARCHAR), 2, '0') AS fy_quarter,
       count(*) AS rows
FROM stay_ledger GROUP BY checkout
