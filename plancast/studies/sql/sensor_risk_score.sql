-- uses: persistent_alerts, sensor_alert_thresholds
SELECT p.machine_id,
       sum(greatest(p.point - t.warning, 0) + 2 * greatest(p.q90 - t.critical, 0)) AS risk,
       count(CASE WHEN p.critical THEN 1 END) AS critical_minutes,
       count(CASE WHEN p.abnormal THEN 1 END) AS abnormal_minutes
FROM persistent_alerts p LEFT JOIN sensor_alert_thresholds t ON t.machine_id = p.machine_id
GROUP BY p.machine_id
