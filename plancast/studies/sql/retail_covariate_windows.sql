-- uses: retail_stage_refresh
WITH a AS (SELECT max(date) AS anchor FROM retail_stage_refresh),
pairs AS (SELECT DISTINCT store_nbr, item_nbr FROM retail_stage_refresh
          WHERE (store_nbr, item_nbr) IN (SELECT store_nbr, item_nbr FROM sales_requests)),
f AS (SELECT p.store_nbr, p.item_nbr, s.step, CAST(a.anchor + CAST(s.step AS INTEGER) AS DATE) AS date
      FROM pairs p, a, range(-255, 17) AS s(step)),
hist AS (SELECT store_nbr, item_nbr, date FROM retail_stage_refresh, a WHERE onpromotion AND date <= a.anchor),
plan AS (SELECT DISTINCT store_nbr, item_nbr, date FROM sales_requests, a WHERE coalesce(onpromotion, false) AND date > a.anchor)
SELECT f.store_nbr, f.item_nbr, CAST(f.step AS INTEGER) AS step, f.date,
       CASE WHEN (f.step <= 0 AND h.date IS NOT NULL) OR (f.step >= 1 AND p.date IS NOT NULL) THEN 1.0 ELSE 0.0 END AS promo,
       CAST(isodow(f.date) - 1 AS INTEGER) AS weekday, isodow(f.date) - 1 >= 5 AS weekend
FROM f
LEFT JOIN hist h ON h.store_nbr = f.store_nbr AND h.item_nbr = f.item_nbr AND h.date = f.date
LEFT JOIN plan p ON p.store_nbr = f.store_nbr AND p.item_nbr = f.item_nbr AND p.date = f.date
