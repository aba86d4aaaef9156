WITH t AS (
  SELECT 'sales_history' AS table_name, count(*) AS rows FROM sales_history UNION ALL
  SELECT 'sales_requests', count(*) FROM sales_requests UNION ALL
  SELECT 'item_master', count(*) FROM item_master UNION ALL
  SELECT 'store_master', count(*) FROM store_master UNION ALL
  SELECT 'bookings', count(*) FROM bookings UNION ALL
  SELECT 'tickets', count(*) FROM tickets UNION ALL
  SELECT 'ticket_legs', count(*) FROM ticket_legs UNION ALL
  SELECT 'flights', count(*) FROM flights UNION ALL
  SELECT 'atm_days', count(*) FROM atm_days UNION ALL
  SELECT 'server_cpu', count(*) FROM server_cpu UNION ALL
  SELECT 'sensor_readings', count(*) FROM sensor_readings UNION ALL
  SELECT 'warehouse_orders', count(*) FROM warehouse_orders
),
r AS (SELECT table_name, CAST(rows AS BIGINT) AS rows, CAST(1 AS BIGINT) AS min_rows, true AS present,
             CASE WHEN rows >= 1 THEN 'PASS' ELSE 'FAIL' END AS status FROM t)
SELECT * FROM r
UNION ALL
SELECT 'TOTAL', CAST(sum(rows) AS BIGINT), CAST(count(*) AS BIGINT), bool_and(present),
       CASE WHEN bool_and(status = 'PASS') THEN 'PASS' ELSE 'FAIL' END FROM r
