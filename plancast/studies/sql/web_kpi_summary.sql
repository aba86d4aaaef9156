-- uses: web_autoscale_plan
SELECT event_type, metric, value FROM (
  SELECT event_type,
         CAST(count(*) AS DOUBLE) AS forecast_horizon_hours,
         avg(point) AS avg_p50_traffic_per_hour,
         avg(q90) AS avg_q90_traffic_per_hour,
         max(q90) AS max_q90_traffic_per_hour,
         CAST(max(baseline_servers) AS DOUBLE) AS baseline_servers,
         avg(servers) AS avg_servers_needed_q90,
         CAST(max(servers) AS DOUBLE) AS max_servers_needed_q90,
         CAST(sum(CASE WHEN action = 'scale_up' THEN 1 ELSE 0 END) AS DOUBLE) AS scale_up_hours,
         CAST(sum(CASE WHEN risk = 'high' THEN 1 ELSE 0 END) AS DOUBLE) AS high_risk_hours,
         avg(latency_ms) AS avg_estimated_p95_latency_ms,
         max(latency_ms) AS max_estimated_p95_latency_ms
  FROM web_autoscale_plan GROUP BY event_type
) UNPIVOT (value FOR metric IN (forecast_horizon_hours, avg_p50_traffic_per_hour, avg_q90_traffic_per_hour,
  max_q90_traffic_per_hour, baseline_servers, avg_servers_needed_q90, max_servers_needed_q90, scale_up_hours,
  high_risk_hours, avg_estimated_p95_latency_ms, max_estimated_p95_latency_ms))
