-- uses: events_hourly_counts
WITH ctx AS (
  SELECT event_type, ts, y, row_number() OVER (PARTITION BY event_type ORDER BY ts DESC) AS rn,
         max(ts) OVER (PARTITION BY event_type) AS anchor
  FROM events_hourly_counts
),
last_week AS (SELECT *, 1 - rn AS step FROM ctx WHERE rn <= 168),
peak AS (SELECT event_type, max(y) AS peak FROM last_week GROUP BY event_type),
fc AS (
  SELECT w.event_type, w.anchor, h.step,
         max(CASE WHEN w.step = ((h.step - 1) % 24) - 23 THEN w.y END) AS point,
         max(w.y) AS q90
  FROM last_week w, range(1, 169) AS h(step)
  WHERE (w.step - ((h.step - 1) % 24) + 23) % 24 = 0
  GROUP BY w.event_type, w.anchor, h.step
),
s AS (
  SELECT fc.event_type, fc.anchor + fc.step * INTERVAL 1 HOUR AS ts, fc.point, fc.q90,
         CAST(greatest(ceil(fc.q90 / (6000 * 0.65)), 1) AS INTEGER) AS servers,
         CAST(greatest(ceil(p.peak / (6000 * 0.65)), 1) AS INTEGER) AS baseline_servers
  FROM fc JOIN peak p ON fc.event_type IS NOT DISTINCT FROM p.event_type
)
SELECT event_type, ts, point, q90, servers, baseline_servers,
       CASE WHEN servers > baseline_servers THEN 'scale_up' WHEN servers < baseline_servers THEN 'scale_down' ELSE 'hold' END AS action,
       point / (servers * 6000 + 1e-6) AS utilization,
       120 + 260 * pow(point / (servers * 6000 + 1e-6), 2.2) AS latency_ms,
       CASE WHEN point / (servers * 6000 + 1e-6) >= 0.90 THEN 'high' WHEN point / (servers * 6000 + 1e-6) >= 0.75 THEN 'medium' ELSE 'low' END AS risk
FROM s
