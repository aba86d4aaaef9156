-- The text test catches NaN values that isnan misses in some Parquet reads.
WITH lines AS (SELECT DISTINCT ON (id) * FROM sales_history),
a AS (SELECT max(date) AS anchor FROM lines),
ranked AS (SELECT *, dense_rank() OVER (PARTITION BY store_nbr, item_nbr ORDER BY date DESC) AS r FROM lines),
pt AS (
  SELECT store_nbr, item_nbr,
         avg(CASE WHEN unit_sales >= 0 AND NOT isinf(unit_sales) AND lower(CAST(unit_sales AS VARCHAR)) <> 'nan' THEN unit_sales END) AS p
  FROM ranked WHERE r <= 14 GROUP BY store_nbr, item_nbr
)
SELECT q.id, greatest(coalesce(CASE WHEN q.date - a.anchor BETWEEN 1 AND 16 THEN pt.p END, 0.0), 0.0) AS unit_sales
FROM sales_requests q CROSS JOIN a LEFT JOIN pt ON pt.store_nbr = q.store_nbr AND pt.item_nbr = q.item_nbr
