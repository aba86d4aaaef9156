-- uses: sensor_minute_fill, sensor_alert_thresholds
WITH ctx AS (
  SELECT machine_id, oil_temperature AS y, 1 - row_number() OVER (PARTITION BY machine_id ORDER BY minute DESC) AS step,
         max(minute) OVER (PARTITION BY machine_id) AS anchor
  FROM sensor_minute_fill
),
e AS (
  SELECT c.machine_id, c.anchor, c.y, d.d, c.step + 1440 - d.d AS h
  FROM ctx c, (VALUES (-1), (0), (1)) AS d(d)
  WHERE c.step >= -1441
),
fc AS (
  SELECT machine_id, anchor, h AS step, max(CASE WHEN d = 0 THEN y END) AS point, max(y) AS q90
  FROM e WHERE h BETWEEN 1 AND 360 GROUP BY machine_id, anchor, h
),
f AS (
  SELECT fc.*, fc.anchor + to_minutes(CAST(fc.step AS BIGINT)) AS ts,
         coalesce(fc.point >= t.warning, false) AS warning, coalesce(fc.q90 >= t.critical, false) AS critical
  FROM fc LEFT JOIN sensor_alert_thresholds t ON t.machine_id = fc.machine_id
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY step) AS rn,
         CASE WHEN lag(warning) OVER (PARTITION BY machine_id ORDER BY step) IS DISTINCT FROM warning THEN 1 ELSE 0 END AS wchg,
         CASE WHEN lag(critical) OVER (PARTITION BY machine_id ORDER BY step) IS DISTINCT FROM critical THEN 1 ELSE 0 END AS cchg
  FROM f
),
s AS (
  SELECT *, max(CASE WHEN wchg = 1 THEN rn END) OVER (PARTITION BY machine_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wstart,
            max(CASE WHEN cchg = 1 THEN rn END) OVER (PARTITION BY machine_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cstart
  FROM r
)
SELECT machine_id, CAST(step AS INTEGER) AS step, ts, point, q90, warning, critical,
       CAST(rn - wstart + 1 AS INTEGER) AS warn_run, CAST(rn - cstart + 1 AS INTEGER) AS crit_run,
       (critical AND rn - cstart + 1 >= 5) OR (warning AND rn - wstart + 1 >= 15) AS abnormal
FROM s
