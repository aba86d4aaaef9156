-- uses: atm_weekday_median_fill
WITH ext AS (SELECT atm_id, count(*) AS n, min(date) AS first_date FROM atm_weekday_median_fill GROUP BY atm_id),
a AS (SELECT atm_id, n, first_date, o.offset_ AS "offset", n - 1 - o.offset_ AS e
      FROM ext, (VALUES (120), (90), (60), (30)) AS o(offset_))
SELECT atm_id, CAST("offset" AS INTEGER) AS "offset", CAST(e AS INTEGER) AS anchor_pos,
       CASE WHEN e >= 0 THEN CAST(first_date + CAST(e AS INTEGER) AS DATE) END AS anchor_date,
       (e - 120 + 1 >= 0 AND e + 30 < n) AS valid,
       CASE WHEN e - 120 + 1 < 0 THEN 'short_context' WHEN e + 30 >= n THEN 'no_future' END AS reason
FROM a
