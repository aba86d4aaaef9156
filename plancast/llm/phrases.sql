WITH pieces AS MATERIALIZED (
  SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
  FROM documents
), worded AS (
  SELECT lang, list_filter(regexp_split_to_array(piece, '[\x20\x09]+'), lambda w: w <> '') AS w FROM pieces
), runs AS (
  SELECT lang, w, k, unnest(generate_series(1, len(w) - k + 1)) AS i FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS k FROM worded)
), phrases AS MATERIALIZED (
  SELECT lang, array_to_string(w[i:i + k - 1], ' ') AS phrase, k, count(*) AS f FROM runs GROUP BY ALL
), frequent AS (
  SELECT * FROM phrases WHERE f >= 100
), totals AS (
  SELECT lang, sum(f)::BIGINT AS n FROM phrases WHERE k = 1 GROUP BY lang
), candidates AS (
  SELECT *, string_split(phrase, ' ') AS w FROM frequent WHERE k > 1
), swallowed AS (
  SELECT DISTINCT lang, unnest([array_to_string(w[1:k - 1], ' '), array_to_string(w[2:k], ' ')]) AS phrase, f FROM candidates WHERE k > 2
), halves AS (
  SELECT lang, phrase, f, cut, array_to_string(w[1:cut], ' ') AS head, array_to_string(w[cut + 1:k], ' ') AS tail
  FROM (SELECT *, unnest(generate_series(1, k - 1)) AS cut FROM candidates)
), cuts AS (
  SELECT h.lang, h.phrase, h.f AS a, l.f AS l, r.f AS r, n, cut, (1000::HUGEINT * h.f * n) // (l.f::HUGEINT * r.f) AS score
  FROM halves h JOIN totals USING (lang) JOIN frequent l ON l.lang = h.lang AND l.phrase = head JOIN frequent r ON r.lang = h.lang AND r.phrase = tail
), weakest AS (
  SELECT * FROM cuts c WHERE NOT EXISTS (SELECT 1 FROM swallowed s WHERE s.lang = c.lang AND s.phrase = c.phrase AND s.f >= c.a)
  QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score::BIGINT AS score
FROM weakest QUALIFY rank <= 2000
