WITH b AS (SELECT min(date_trunc('hour', ts)) AS lo, max(date_trunc('hour', ts)) AS hi FROM events),
hours AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS ts FROM b),
c AS (SELECT date_trunc('hour', ts) AS ts, count(*) AS n, sum(value) AS v,
             sum(CASE WHEN event_type = 'error' THEN 1 ELSE 0 END) AS flagged FROM events GROUP BY 1)
SELECT h.ts, CAST(coalesce(c.n, 0) AS BIGINT) AS transactions, CAST(coalesce(c.flagged, 0) AS BIGINT) AS flagged,
       CAST(coalesce(c.v, 0) AS DOUBLE) AS load
FROM hours h LEFT JOIN c ON c.ts = h.ts
