WITH b AS (SELECT min(CAST(order_purchase_timestamp AS DATE)) AS lo, max(CAST(order_purchase_timestamp AS DATE)) AS hi FROM warehouse_orders),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b),
c AS (SELECT CAST(order_purchase_timestamp AS DATE) AS day, count(DISTINCT order_id) AS n FROM warehouse_orders GROUP BY 1)
SELECT d.day, CAST(coalesce(c.n, 0) AS BIGINT) AS orders FROM days d LEFT JOIN c ON c.day = d.day
