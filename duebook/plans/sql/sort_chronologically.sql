WITH cal AS (
    SELECT DISTINCT strftime(checkout, '%Y-%m') AS period,
           'Q' || CAST(((month(checkout) - 4 + 12) % 12) // 3 + 1 AS VARCHAR)
               || 'FY' || lpad(CAST((year(checkout) + CASE WHEN month(checkout) >= 4 THEN 1 ELSE 0 END) % 100 AS VARCHAR), 2, '0') AS fy_quarter
    FROM stay_ledger
),
k AS (
    SELECT period, fy_quarter, coalesce(period, '0000-00') AS period_key,
           CASE WHEN regexp_full_match(fy_quarter, 'Q[1-4]FY[0-9]{2}') THEN CAST(substr(fy_quarter, 5, 2) AS INTEGER) ELSE 0 END AS quarter_fy,
           CASE WHEN regexp_full_match(fy_quarter, 'Q[1-4]FY[0-9]{2}') THEN CAST(substr(fy_quarter, 2, 1) AS INTEGER) ELSE 0 END AS quarter_no
    FROM cal
)
SELECT *, CAST(row_number() OVER (ORDER BY quarter_fy, quarter_no, period_key) AS INTEGER) AS position FROM k
