-- Rows equal in id are copies, so one row per id is kept.  The text test also
-- catches NaN values that isnan misses in some Parquet reads.
SELECT store_nbr, item_nbr, date,
       sum(CASE WHEN unit_sales IS NULL OR isnan(unit_sales) OR isinf(unit_sales) OR lower(CAST(unit_sales AS VARCHAR)) = 'nan'
                  OR unit_sales < 0 THEN 0.0 ELSE unit_sales END) AS unit_sales,
       coalesce(bool_or(lower(onpromotion) IN ('true', 't', '1')), false) AS onpromotion
FROM (SELECT DISTINCT ON (id) * FROM sales_history)
GROUP BY store_nbr, item_nbr, date
