-- uses: events_hourly_total
WITH ctx AS (
  SELECT ts, CAST(transactions AS DOUBLE) AS y, row_number() OVER (ORDER BY ts DESC) AS rn, max(ts) OVER () AS anchor
  FROM events_hourly_total
),
last_week AS (SELECT *, 1 - rn AS step FROM ctx WHERE rn <= 168),
m AS (SELECT avg(y) AS mean168 FROM last_week),
fc AS (
  SELECT w.anchor, h.step,
         max(CASE WHEN w.step = ((h.step - 1) % 24) - 23 THEN w.y END) AS point, max(w.y) AS q90
  FROM last_week w, range(1, 169) AS h(step)
  WHERE (w.step - ((h.step - 1) % 24) + 23) % 24 = 0
  GROUP BY w.anchor, h.step
),
s AS (
  SELECT anchor + step * INTERVAL 1 HOUR AS ts, point, q90,
         CAST(greatest(ceil(q90 / (450 * 0.70)), 1) AS INTEGER) AS nodes,
         CAST(greatest(ceil(q90 / 180), 1) AS INTEGER) AS analysts, m.mean168
  FROM fc, m
)
SELECT ts, point, q90, nodes, analysts,
       point / (nodes * 450 + 1e-6) AS utilization,
       90 + 220 * pow(point / (nodes * 450 + 1e-6), 2.1) AS latency_ms,
       CASE WHEN point / (nodes * 450 + 1e-6) >= 0.90 THEN 'high' WHEN point / (nodes * 450 + 1e-6) >= 0.75 THEN 'medium' ELSE 'low' END AS risk,
       (point - mean168) / (mean168 + 1e-6) AS load_index,
       CASE WHEN (point - mean168) / (mean168 + 1e-6) >= 0.10 THEN 'increase_shift_coverage'
            WHEN (point - mean168) / (mean168 + 1e-6) <= -0.10 THEN 'decrease_shift_coverage'
            ELSE 'hold_shift_coverage' END AS action
FROM s
