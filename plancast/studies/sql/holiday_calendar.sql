WITH years AS (
  SELECT unnest(generate_series(min(year(date)), max(year(date)) + 1)) AS y FROM atm_days
),
fixed AS (
  SELECT y, name, make_date(y, m, d) AS dt FROM years,
  (VALUES ('New Year''s Day', 1, 1), ('Juneteenth', 6, 19), ('Independence Day', 7, 4),
          ('Veterans Day', 11, 11), ('Christmas', 12, 25)) AS f(name, m, d)
  WHERE name <> 'Juneteenth' OR y >= 2021
),
observed AS (
  SELECT name, CASE isodow(dt) WHEN 6 THEN dt - 1 WHEN 7 THEN dt + 1 ELSE dt END AS date FROM fixed
),
floating AS (
  SELECT name, CASE WHEN nth = -1
           THEN last_day(make_date(y, m, 1)) - CAST(((isodow(last_day(make_date(y, m, 1))) - dow + 7) % 7) AS INTEGER)
           ELSE make_date(y, m, 1) + CAST(((dow - isodow(make_date(y, m, 1)) + 7) % 7) + 7 * (nth - 1) AS INTEGER)
         END AS date
  FROM years,
  (VALUES ('Martin Luther King Jr. Day', 1, 1, 3), ('Presidents Day', 2, 1, 3), ('Memorial Day', 5, 1, -1),
          ('Labor Day', 9, 1, 1), ('Columbus Day', 10, 1, 2), ('Thanksgiving', 11, 4, 4)) AS r(name, m, dow, nth)
)
SELECT CAST(date AS DATE) AS date, name AS holiday FROM observed
UNION ALL
SELECT CAST(date AS DATE) AS date, name AS holiday FROM floating
