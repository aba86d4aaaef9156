-- uses: warehouse_daily_orders
WITH r AS (
  SELECT day,
         avg(orders) OVER (ORDER BY day ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS ra,
         count(orders) OVER (ORDER BY day ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS rn,
         avg(orders) OVER (ORDER BY day ROWS BETWEEN 103 PRECEDING AND 14 PRECEDING) AS pa,
         count(orders) OVER (ORDER BY day ROWS BETWEEN 103 PRECEDING AND 14 PRECEDING) AS pn,
         max(day) OVER () AS last_day
  FROM warehouse_daily_orders
),
hits AS (SELECT day, ra / (pa + 1e-6) AS ratio FROM r WHERE rn = 14 AND pn = 90 AND ra / (pa + 1e-6) < 0.25 AND day >= last_day - 180),
first_hit AS (SELECT day, ratio FROM hits ORDER BY day LIMIT 1)
SELECT (SELECT day FROM first_hit) - 1 AS cutoff, (SELECT day FROM first_hit) AS trigger_day,
       (SELECT ratio FROM first_hit) AS ratio_value, (SELECT max(day) FROM warehouse_daily_orders) AS last_day
