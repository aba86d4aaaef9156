-- Distinct orders per priority and day on each priority's own first-to-last daily grid, gaps 0.
WITH o AS (SELECT o_orderpriority AS priority, CAST(o_orderdate AS DATE) AS d, o_orderkey FROM orders),
b AS (SELECT priority, min(d) AS lo, max(d) AS hi FROM o GROUP BY priority),
g AS (SELECT priority, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM b),
c AS (SELECT priority, d, count(DISTINCT o_orderkey) AS n FROM o GROUP BY priority, d)
SELECT g.priority, g.d, CAST(coalesce(c.n, 0) AS DOUBLE) AS y
FROM g LEFT JOIN c ON c.priority IS NOT DISTINCT FROM g.priority AND c.d = g.d
