WITH pd AS (
  SELECT store_nbr, item_nbr, date, count(*) AS r,
         count(CASE WHEN unit_sales IS NULL OR isnan(unit_sales) OR lower(CAST(unit_sales AS VARCHAR)) = 'nan' THEN 1 END) AS nul,
         count(CASE WHEN unit_sales < 0 THEN 1 END) AS neg
  FROM sales_history GROUP BY store_nbr, item_nbr, date
),
ps AS (SELECT store_nbr, item_nbr, sum(r) AS r, sum(nul) AS nul, sum(neg) AS neg, count(*) AS days, min(date) AS lo, max(date) AS hi
       FROM pd GROUP BY store_nbr, item_nbr)
SELECT CAST(sum(r) AS BIGINT) AS rows, count(*) AS series, min(lo) AS first_date, max(hi) AS last_date,
       CAST(sum(nul) AS BIGINT) AS null_sales, CAST(sum(r) - sum(days) AS BIGINT) AS duplicate_keys,
       CAST(sum(neg) AS BIGINT) AS negative_sales, CAST(sum(hi - lo + 1 - days) AS BIGINT) AS grid_gaps
FROM ps
