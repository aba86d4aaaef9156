-- uses: events_hourly_total
WITH s AS (SELECT ts, load AS y, row_number() OVER (ORDER BY ts) - 1 AS pos, count(*) OVER () AS n FROM events_hourly_total),
a AS (SELECT DISTINCT n - 1 - o AS e FROM s, (VALUES (336), (168)) AS t(o) WHERE n - 1 - o - 168 + 1 >= 0 AND n - 1 - o + 168 < n),
fut AS (SELECT a.e, s.pos - a.e AS step, s.y FROM a JOIN s ON s.pos BETWEEN a.e + 1 AND a.e + 168),
p AS (
  SELECT f.e, f.step, f.y,
         (SELECT y FROM s WHERE s.pos = f.e) AS naive,
         (SELECT y FROM s WHERE s.pos = f.e + ((f.step - 1) % 24) - 23) AS seasonal
  FROM fut f
),
m AS (
  SELECT 'naive' AS model, sum(greatest(naive - y, 0)) AS over, sum(greatest(y - naive, 0)) AS under FROM p
  UNION ALL
  SELECT 'seasonal_naive', sum(greatest(seasonal - y, 0)), sum(greatest(y - seasonal, 0)) FROM p
),
c AS (SELECT *, 35 * over + 180 * under AS cost FROM m)
SELECT model, over, under, cost,
       CASE WHEN (SELECT cost FROM c WHERE model = 'seasonal_naive') > 0
            THEN ((SELECT cost FROM c WHERE model = 'seasonal_naive') - cost) / (SELECT cost FROM c WHERE model = 'seasonal_naive') END AS saving
FROM c
