WITH sfields AS (SELECT string_split(line, chr(9)) AS fld FROM saved_trigrams),
styped AS (
  SELECT string_split(fld[1], ' ') AS w,
         CASE WHEN regexp_full_match(fld[2], '[-+]?[0-9]+') THEN TRY_CAST(fld[2] AS BIGINT) END AS n
  FROM sfields),
tri AS (SELECT w[1] AS w1, w[2] AS w2, w[3] AS w3, CAST(sum(n) AS BIGINT) AS n3 FROM styped WHERE n > 0 GROUP BY 1, 2, 3),
req AS (SELECT request_id, any_value(typed_text) AS typed_text, any_value(next_word) AS next_word,
                any_value(requested_at) AS requested_at FROM prediction_requests GROUP BY request_id),
toks AS (SELECT *, string_split_regex(regexp_replace(coalesce(typed_text, ''), '^' || '[ ' || chr(9) || chr(13) || chr(10) || chr(160) || ']+' || '|' || '[ ' || chr(9) || chr(13) || chr(10) || chr(160) || ']+' || '$', '', 'g'), '[ ' || chr(9) || chr(13) || chr(10) || chr(160) || ']+') AS t FROM req),
ctx AS (SELECT request_id, next_word, requested_at,
               CASE WHEN len(t) >= 2 AND NOT (len(t) = 1) THEN t[len(t) - 1] END AS w1,
               CASE WHEN len(t) >= 2 THEN t[len(t)] END AS w2 FROM toks),
grown AS (
  SELECT w1, w2, w3, CAST(sum(n3) AS BIGINT) AS n3 FROM (
    SELECT * FROM tri UNION ALL SELECT w1, w2, next_word, 1 FROM ctx
    WHERE w1 IS NOT NULL AND next_word <> '' AND NOT regexp_matches(next_word, '[ ' || chr(9) || chr(13) || chr(10) || chr(160) || ']'))
  GROUP BY 1, 2, 3),
uni_2 AS (SELECT word, CAST(sum(n3) AS BIGINT) AS n FROM (SELECT unnest([w1, w2, w3]) AS word, n3 FROM grown) GROUP BY word),
stats_2 AS (
  SELECT w1, w2, w3, n3,
         CAST(sum(n3) OVER (PARTITION BY w1, w2) AS BIGINT) AS c2,
         CAST(sum(n3) OVER (PARTITION BY w2, w3) AS BIGINT) AS n2,
         a.n AS c1, b.n AS n1, (SELECT CAST(3 * sum(n3) AS BIGINT) FROM grown) AS c0
  FROM grown JOIN uni_2 a ON a.word = w2 JOIN uni_2 b ON b.word = w3),
k_2 AS (SELECT *, (ln(n3 + 1) + 1) / (ln(n3 + 1) + 2) AS k3, (ln(n2 + 1) + 1) / (ln(n2 + 1) + 2) AS k2 FROM stats_2),
scores_2 AS (SELECT w1, w2, w3, n3, c2, k3 * (n3 / c2) + ((1 - k3) * k2 * n2 / c1 + (1 - k3) * (1 - k2) * n1 / c0) AS score FROM k_2),
ranked_2 AS (SELECT w1, w2, w3, score,
  CAST(row_number() OVER (PARTITION BY w1, w2 ORDER BY isnan(score), score DESC, ((w3) <> '*'), flatten(list_transform(string_split(w3, ''), lambda ch: CASE WHEN ord(ch) >= 65536 THEN [55296 + (ord(ch) - 65536) // 1024, 56320 + (ord(ch) - 65536) % 1024] ELSE [ord(ch)] END))) AS INTEGER) AS rank FROM scores_2)
SELECT w1, w2, w3, n3, score, rank FROM ranked_2 JOIN grown USING (w1, w2, w3)
