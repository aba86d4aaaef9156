-- uses: atm_weekday_median_fill
-- Mean-of-last-C forecasts (H = 30) for each candidate C on validation offsets 60, 90 and test offset 30.
WITH s AS (
  SELECT atm_id, withdrawals AS y, CAST(date - min(date) OVER (PARTITION BY atm_id) AS INTEGER) AS pos
  FROM atm_weekday_median_fill
),
ext AS (SELECT atm_id, count(*) AS n FROM atm_weekday_median_fill GROUP BY atm_id),
c AS (SELECT * FROM (VALUES (24), (30), (36), (48), (60)) AS t(context)),
o AS (SELECT * FROM (VALUES (60, true), (90, true), (30, false)) AS t(off, is_val)),
a AS (
  SELECT ext.atm_id, c.context, o.off, o.is_val, ext.n - 1 - o.off AS e
  FROM ext, c, o
  WHERE ext.n - 1 - o.off - c.context + 1 >= 0 AND ext.n - 1 - o.off + 30 < ext.n
),
p AS (
  SELECT a.atm_id, a.context, a.off, avg(s.y) AS p
  FROM a JOIN s ON s.atm_id = a.atm_id AND s.pos BETWEEN a.e - a.context + 1 AND a.e
  GROUP BY a.atm_id, a.context, a.off
),
w AS (
  SELECT a.atm_id, a.context, a.off, a.is_val, sum(abs(p.p - s.y)) / (sum(abs(s.y)) + 1e-8) AS w
  FROM a JOIN p ON p.atm_id = a.atm_id AND p.context = a.context AND p.off = a.off
  JOIN s ON s.atm_id = a.atm_id AND s.pos BETWEEN a.e + 1 AND a.e + 30
  GROUP BY a.atm_id, a.context, a.off, a.is_val
),
agg AS (
  SELECT context,
         count(*) FILTER (WHERE is_val) AS val_windows, avg(w) FILTER (WHERE is_val) AS val_wmape,
         count(*) FILTER (WHERE NOT is_val) AS test_windows, avg(w) FILTER (WHERE NOT is_val) AS test_wmape
  FROM w GROUP BY context
),
r AS (
  SELECT c.context, coalesce(agg.val_windows, 0) AS val_windows, agg.val_wmape,
         coalesce(agg.test_windows, 0) AS test_windows, agg.test_wmape
  FROM c LEFT JOIN agg ON agg.context = c.context
)
SELECT CAST(context AS INTEGER) AS context, CAST(val_windows AS BIGINT) AS val_windows, val_wmape,
       CAST(test_windows AS BIGINT) AS test_windows, test_wmape,
       (row_number() OVER (ORDER BY val_wmape ASC NULLS LAST, context) = 1 AND val_wmape IS NOT NULL) AS chosen
FROM r
