-- uses: events_hourly_total
WITH ctx AS (
  SELECT ts, load AS y, row_number() OVER (ORDER BY ts DESC) AS rn, max(ts) OVER () AS anchor FROM events_hourly_total
),
last_week AS (SELECT *, 1 - rn AS step FROM ctx WHERE rn <= 168),
fc AS (
  SELECT w.anchor, h.step,
         max(CASE WHEN w.step = ((h.step - 1) % 24) - 23 THEN w.y END) AS point, max(w.y) AS q90
  FROM last_week w, range(1, 169) AS h(step)
  WHERE (w.step - ((h.step - 1) % 24) + 23) % 24 = 0
  GROUP BY w.anchor, h.step
)
SELECT anchor + step * INTERVAL 1 HOUR AS ts, CAST(step AS INTEGER) AS step, point, q90,
       greatest(q90 - point, 250) AS reserve, point + greatest(q90 - point, 250) AS commitment
FROM fc
