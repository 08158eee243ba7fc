WITH sfields AS (SELECT string_split(line, chr(9)) AS fld FROM saved_trigrams),
styped AS (
  SELECT string_split(fld[1], ' ') AS w,
         CASE WHEN regexp_full_match(fld[2], '[-+]?[0-9]+') THEN TRY_CAST(fld[2] AS BIGINT) END AS n
  FROM sfields),
tri AS (SELECT w[1] AS w1, w[2] AS w2, w[3] AS w3, CAST(sum(n) AS BIGINT) AS n3 FROM styped WHERE n > 0 GROUP BY 1, 2, 3),
uni AS (SELECT word, CAST(sum(n3) AS BIGINT) AS n FROM (SELECT unnest([w1, w2, w3]) AS word, n3 FROM tri) GROUP BY word),
stats AS (
  SELECT w1, w2, w3, n3,
         CAST(sum(n3) OVER (PARTITION BY w1, w2) AS BIGINT) AS c2,
         CAST(sum(n3) OVER (PARTITION BY w2, w3) AS BIGINT) AS n2,
         a.n AS c1, b.n AS n1, (SELECT CAST(3 * sum(n3) AS BIGINT) FROM tri) AS c0
  FROM tri JOIN uni a ON a.word = w2 JOIN uni b ON b.word = w3),
k AS (SELECT *, (ln(n3 + 1) + 1) / (ln(n3 + 1) + 2) AS k3, (ln(n2 + 1) + 1) / (ln(n2 + 1) + 2) AS k2 FROM stats),
scores AS (SELECT w1, w2, w3, n3, c2, k3 * (n3 / c2) + ((1 - k3) * k2 * n2 / c1 + (1 - k3) * (1 - k2) * n1 / c0) AS score FROM k),
ranked AS (SELECT w1, w2, w3, score,
  CAST(row_number() OVER (PARTITION BY w1, w2 ORDER BY isnan(score), score DESC, ((w3) <> '*'), flatten(list_transform(string_split(w3, ''), lambda ch: CASE WHEN ord(ch) >= 65536 THEN [55296 + (ord(ch) - 65536) // 1024, 56320 + (ord(ch) - 65536) % 1024] ELSE [ord(ch)] END))) AS INTEGER) AS rank FROM scores),
req AS (SELECT request_id, any_value(typed_text) AS typed_text, any_value(next_word) AS next_word,
                any_value(requested_at) AS requested_at FROM prediction_requests GROUP BY request_id),
toks AS (SELECT *, string_split_regex(regexp_replace(coalesce(typed_text, ''), '^' || '[ ' || chr(9) || chr(13) || chr(10) || chr(160) || ']+' || '|' || '[ ' || chr(9) || chr(13) || chr(10) || chr(160) || ']+' || '$', '', 'g'), '[ ' || chr(9) || chr(13) || chr(10) || chr(160) || ']+') AS t FROM req),
ctx AS (SELECT request_id, CASE WHEN len(t) >= 2 THEN t[len(t) - 1] END AS w1, CASE WHEN t <> [''] THEN t[len(t)] END AS w2 FROM toks),
answered AS (SELECT request_id, c.w1, c.w2, r.w3, r.score FROM ctx c LEFT JOIN ranked r ON r.w1 = c.w1 AND r.w2 = c.w2 AND r.rank = 1),
last_words AS (SELECT DISTINCT w2 FROM answered WHERE w3 IS NULL),
pairs AS (SELECT w2, w3, sum(n3) AS n2 FROM tri GROUP BY ALL),
every AS (
  SELECT l.w2, v.word, v.n AS n1, coalesce(p.n2, 0) AS n2, coalesce(u.n, 1) AS c1, (SELECT 3 * sum(n3) FROM tri) AS c0,
    (ln(coalesce(p.n2, 0) + 1) + 1) / (ln(coalesce(p.n2, 0) + 1) + 2) AS k2
  FROM last_words l CROSS JOIN uni v LEFT JOIN pairs p ON p.w2 = l.w2 AND p.w3 = v.word LEFT JOIN uni u ON u.word = l.w2),
best AS (
  SELECT w2, word, (k2 * n2 / c1 + (1 - k2) * n1 / c0) / 2 AS score FROM every
  QUALIFY row_number() OVER (PARTITION BY w2 ORDER BY score DESC, ((word) <> '*'), flatten(list_transform(string_split(word, ''), lambda ch: CASE WHEN ord(ch) >= 65536 THEN [55296 + (ord(ch) - 65536) // 1024, 56320 + (ord(ch) - 65536) % 1024] ELSE [ord(ch)] END))) = 1)
SELECT request_id, a.w1, a.w2, a.w3 IS NOT NULL AS seen_context, coalesce(a.w3, b.word) AS predicted_word,
  coalesce(a.score, b.score) AS predicted_score
FROM answered a LEFT JOIN best b ON a.w3 IS NULL AND b.w2 IS NOT DISTINCT FROM a.w2
