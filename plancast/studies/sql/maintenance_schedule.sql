-- uses: persistent_alerts, sensor_alert_thresholds
WITH c AS (
  SELECT *, CASE WHEN lag(abnormal) OVER (PARTITION BY machine_id ORDER BY step) IS DISTINCT FROM abnormal THEN 1 ELSE 0 END AS chg
  FROM persistent_alerts
),
g AS (SELECT *, sum(chg) OVER (PARTITION BY machine_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp FROM c),
iv AS (
  SELECT g.machine_id, min(ts) AS start_ts, max(ts) AS end_ts, CAST(max(step) - min(step) + 1 AS INTEGER) AS duration,
         max(point) AS peak_point, max(q90) AS peak_q90, max(t.critical) AS crit
  FROM g LEFT JOIN sensor_alert_thresholds t ON t.machine_id = g.machine_id
  WHERE abnormal GROUP BY g.machine_id, grp
),
rows AS (
  SELECT machine_id, start_ts, end_ts, duration, peak_point, peak_q90,
         CASE WHEN peak_q90 >= crit THEN 'High' ELSE 'Medium' END AS priority,
         start_ts - INTERVAL 20 MINUTE AS window_start, end_ts + INTERVAL 10 MINUTE AS window_end
  FROM iv
  UNION ALL
  SELECT machine_id, NULL, NULL, NULL, NULL, NULL, 'Low', NULL, NULL
  FROM (SELECT DISTINCT machine_id FROM sensor_readings) m
  WHERE machine_id NOT IN (SELECT machine_id FROM iv)
)
SELECT *, CASE priority
  WHEN 'High' THEN 'Schedule immediate inspection and cooling check before the window'
  WHEN 'Medium' THEN 'Plan inspection within the maintenance window'
  ELSE 'No abnormal interval forecast; keep routine monitoring' END AS action
FROM rows
