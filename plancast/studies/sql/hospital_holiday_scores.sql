-- uses: hospital_census
-- Weekly seasonal-naive error on observed federal holidays, per priority and backtest anchor
-- (offsets 300, 240, 180, 120, 90 from the end; C = 365, H = 90).
WITH ext AS (SELECT priority, count(*) AS n, min(d) AS first_d FROM hospital_census GROUP BY priority),
a AS (
  SELECT ext.priority, CAST(ext.first_d + CAST(ext.n - 1 - o.off AS INTEGER) AS DATE) AS anchor
  FROM ext, (VALUES (300), (240), (180), (120), (90)) AS o(off)
  WHERE ext.n - 1 - o.off - 365 + 1 >= 0 AND ext.n - 1 - o.off + 90 < ext.n
),
w AS (
  SELECT a.priority, a.anchor, CAST(c.d - a.anchor AS INTEGER) AS step, c.d, c.y
  FROM a JOIN hospital_census c ON c.priority IS NOT DISTINCT FROM a.priority AND c.d BETWEEN a.anchor - 364 AND a.anchor + 90
),
sn AS (
  SELECT f.priority, f.anchor, f.d AS date, f.y AS actual, c.y AS point
  FROM w f JOIN w c ON c.priority IS NOT DISTINCT FROM f.priority AND c.anchor = f.anchor AND c.step = ((f.step - 1) % 7) - 6
  WHERE f.step >= 1
),
years AS (SELECT unnest(generate_series(min(year(d)), max(year(d)) + 1)) AS y FROM hospital_census),
fixed AS (
  SELECT make_date(y, m, dd) AS dt FROM years,
  (VALUES ('New Year''s Day', 1, 1), ('Juneteenth', 6, 19), ('Independence Day', 7, 4), ('Veterans Day', 11, 11), ('Christmas', 12, 25)) AS f(name, m, dd)
  WHERE name <> 'Juneteenth' OR y >= 2021
),
floating AS (
  SELECT CASE WHEN nth = -1
           THEN last_day(make_date(y, m, 1)) - CAST(((isodow(last_day(make_date(y, m, 1))) - dow + 7) % 7) AS INTEGER)
           ELSE make_date(y, m, 1) + CAST(((dow - isodow(make_date(y, m, 1)) + 7) % 7) + 7 * (nth - 1) AS INTEGER) END AS dt
  FROM years, (VALUES (1, 1, 3), (2, 1, 3), (5, 1, -1), (9, 1, 1), (10, 1, 2), (11, 4, 4)) AS r(m, dow, nth)
),
cal AS (
  SELECT CAST(CASE isodow(dt) WHEN 6 THEN dt - 1 WHEN 7 THEN dt + 1 ELSE dt END AS DATE) AS date FROM fixed
  UNION SELECT CAST(dt AS DATE) FROM floating
)
SELECT priority, anchor, count(*) AS n, avg(abs(point - actual)) AS mae,
       sum(abs(point - actual)) / (sum(abs(actual)) + 1e-8) AS wmape
FROM sn WHERE date IN (SELECT date FROM cal)
GROUP BY priority, anchor
