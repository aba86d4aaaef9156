-- uses: retail_stage_refresh
WITH b AS (SELECT store_nbr, item_nbr, min(date) AS lo, max(date) AS hi FROM retail_stage_refresh GROUP BY 1, 2),
g AS (SELECT store_nbr, item_nbr, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT g.store_nbr, g.item_nbr, g.date, coalesce(s.unit_sales, 0.0) AS y, coalesce(s.onpromotion, false) AS promo,
       s.date IS NULL AS filled
FROM g LEFT JOIN retail_stage_refresh s ON s.store_nbr = g.store_nbr AND s.item_nbr = g.item_nbr AND s.date = g.date
