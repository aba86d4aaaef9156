WITH o AS (SELECT o_orderpriority AS priority, CAST(o_orderdate AS DATE) AS d, o_orderkey FROM orders),
b AS (SELECT priority, min(d) AS lo, max(d) AS hi FROM o GROUP BY priority),
g AS (SELECT priority, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM b),
c AS (SELECT priority, d, count(DISTINCT o_orderkey) AS n FROM o GROUP BY priority, d),
census AS (SELECT g.priority, g.d, CAST(coalesce(c.n, 0) AS DOUBLE) AS y FROM g LEFT JOIN c ON c.priority IS NOT DISTINCT FROM g.priority AND c.d = g.d),
ctx AS (SELECT *, 1 - row_number() OVER (PARTITION BY priority ORDER BY d DESC) AS step, max(d) OVER (PARTITION BY priority) AS anchor FROM census),
last28 AS (SELECT * FROM ctx WHERE step > -28),
n AS (SELECT priority, count(*) AS n_ctx FROM last28 GROUP BY priority),
fc AS (
  SELECT l.priority, l.anchor, h.step,
         max(CASE WHEN l.step = CASE WHEN n.n_ctx < 7 THEN 0 ELSE ((h.step - 1) % 7) - 6 END THEN l.y END) AS point,
         max(CASE WHEN (n.n_ctx < 7 AND l.step = 0) OR (n.n_ctx >= 7 AND (l.step - ((h.step - 1) % 7) + 6) % 7 = 0) THEN l.y END) AS q90
  FROM last28 l JOIN n ON l.priority IS NOT DISTINCT FROM n.priority, range(1, 91) AS h(step)
  GROUP BY l.priority, l.anchor, h.step
),
years AS (SELECT unnest(generate_series(min(year(d)), max(year(d)) + 1)) AS y FROM o),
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
),
plan AS (
  SELECT priority, step, CAST(anchor + CAST(step AS INTEGER) AS DATE) AS date, point, q90,
         CAST(ceil(q90 / 35) AS INTEGER) AS doctors, CAST(ceil(q90 / 12) AS INTEGER) AS nurses, CAST(ceil(1.05 * q90) AS INTEGER) AS beds
  FROM fc
)
SELECT priority, 'next_14_days' AS view, date, point, q90, doctors, nurses, beds FROM plan WHERE step <= 14
UNION ALL
SELECT priority, 'holiday', date, point, q90, doctors, nurses, beds FROM plan WHERE date IN (SELECT date FROM cal)
