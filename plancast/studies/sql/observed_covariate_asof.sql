-- uses: payments_event_rate
WITH s AS (SELECT hour, rate, row_number() OVER (ORDER BY hour) - 1 AS pos, count(*) OVER () AS n, min(hour) OVER () AS first_hour FROM payments_event_rate),
a AS (SELECT DISTINCT first_hour + (n - 1 - o) * INTERVAL 1 HOUR AS anchor_hour FROM s, (VALUES (336), (168)) AS t(o) WHERE n - 1 - o >= 0),
f AS (SELECT a.anchor_hour, st.step, a.anchor_hour + st.step * INTERVAL 1 HOUR AS hour,
             CASE WHEN st.step <= 0 THEN a.anchor_hour + st.step * INTERVAL 1 HOUR ELSE a.anchor_hour END AS lookup
      FROM a, range(-167, 25) AS st(step))
SELECT f.anchor_hour, CAST(f.step AS INTEGER) AS step, f.hour,
       coalesce((SELECT rate FROM payments_event_rate r WHERE r.hour <= f.lookup ORDER BY r.hour DESC LIMIT 1), 0.0) AS rate_used
FROM f
