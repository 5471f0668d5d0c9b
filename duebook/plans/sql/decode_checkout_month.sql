SELECT co_month AS co_month_raw, CASE WHEN day(co_month) <= 12 THEN make_date(year(co_month), day(co_month), 1) END AS month, count(*) AS rows FROM stay_ledger GROUP BY co_month
