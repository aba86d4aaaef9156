WITH b AS (SELECT min(date_trunc('hour', ts)) AS lo, max(date_trunc('hour', ts)) AS hi FROM events),
hours AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS ts FROM b),
types AS (SELECT DISTINCT event_type FROM events),
c AS (SELECT event_type, date_trunc('hour', ts) AS ts, count(*) AS y FROM events GROUP BY 1, 2)
SELECT t.event_type, h.ts, CAST(coalesce(c.y, 0) AS DOUBLE) AS y
FROM types t CROSS JOIN hours h LEFT JOIN c ON c.event_type IS NOT DISTINCT FROM t.event_type AND c.ts = h.ts
