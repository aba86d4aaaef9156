-- uses: retail_stage_refresh
WITH a AS (SELECT max(date) AS anchor FROM retail_stage_refresh),
fi AS (SELECT store_nbr, item_nbr, min(date) AS f FROM retail_stage_refresh GROUP BY 1, 2)
SELECT q.id,
       greatest(CASE WHEN fi.f <= a.anchor - 6 THEN coalesce(d.unit_sales, 0.0) ELSE 0.0 END, 0.0) AS unit_sales
FROM sales_requests q CROSS JOIN a
LEFT JOIN fi ON fi.store_nbr = q.store_nbr AND fi.item_nbr = q.item_nbr
LEFT JOIN retail_stage_refresh d ON d.store_nbr = q.store_nbr AND d.item_nbr = q.item_nbr
 AND d.date = a.anchor - 6 + CAST((((q.date - a.anchor - 1) % 7) + 7) % 7 AS INTEGER)
