-- uses: warehouse_daily_orders, warehouse_censoring_cutoff
WITH c AS (SELECT cutoff, (SELECT count(*) FROM warehouse_daily_orders d WHERE d.day <= cutoff) AS kept FROM warehouse_censoring_cutoff)
SELECT d.day, d.orders FROM warehouse_daily_orders d, c
WHERE c.cutoff IS NULL OR c.kept < 365 OR d.day <= c.cutoff
