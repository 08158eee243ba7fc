WITH sfields AS (SELECT string_split(line, chr(9)) AS fld FROM saved_trigrams),
styped AS (
  SELECT string_split(fld[1], ' ') AS w,
         CASE WHEN regexp_full_match(fld[2], '[-+]?[0-9]+') THEN TRY_CAST(fld[2] AS BIGINT) END AS n
  FROM sfields),
tri AS (SELECT w[1] AS w1, w[2] AS w2, w[3] AS w3, CAST(sum(n) AS BIGINT) AS n3 FROM styped WHERE n > 0 GROUP BY 1, 2, 3),
once AS (SELECT record_no, any_value(line) AS line FROM ngram_lines GROUP BY record_no),
fields AS (SELECT record_no, line, string_split(line, chr(9)) AS fld FROM once),
parsed AS (
  SELECT record_no, line, string_split(rtrim(fld[1], ' '), ' ') AS w, fld[2] AS yr,
         CASE WHEN regexp_full_match(fld[3], '[0-9]+') THEN TRY_CAST(fld[3] AS BIGINT) END AS n
  FROM fields),
classified AS (
  SELECT record_no, line, w[1] AS w1, w[2] AS w2, w[3] AS w3, n,
         CASE WHEN regexp_full_match(yr, '[0-9]+') THEN TRY_CAST(yr AS BIGINT) END AS year,
         CASE WHEN len(w) < 3 THEN 'short_gram'
              WHEN w[3] = '' THEN 'empty_last_word'
              WHEN n IS NULL OR n < 1 THEN 'bad_count'
              ELSE 'ok' END AS reason
  FROM parsed),
rec AS (SELECT record_no, w1, w2, w3, n, year FROM classified WHERE reason = 'ok'),
batch AS (SELECT w1, w2, w3, n AS n3 FROM rec),
grown AS (SELECT w1, w2, w3, CAST(sum(n3) AS BIGINT) AS n3 FROM (SELECT * FROM tri UNION ALL SELECT * FROM batch) GROUP BY 1, 2, 3),
uni_1 AS (SELECT word, CAST(sum(n3) AS BIGINT) AS n FROM (SELECT unnest([w1, w2, w3]) AS word, n3 FROM tri) GROUP BY word),
stats_1 AS (
  SELECT w1, w2, w3, n3,
         CAST(sum(n3) OVER (PARTITION BY w1, w2) AS BIGINT) AS c2,
         CAST(sum(n3) OVER (PARTITION BY w2, w3) AS BIGINT) AS n2,
         a.n AS c1, b.n AS n1, (SELECT CAST(3 * sum(n3) AS BIGINT) FROM tri) AS c0
  FROM tri JOIN uni_1 a ON a.word = w2 JOIN uni_1 b ON b.word = w3),
k_1 AS (SELECT *, (ln(n3 + 1) + 1) / (ln(n3 + 1) + 2) AS k3, (ln(n2 + 1) + 1) / (ln(n2 + 1) + 2) AS k2 FROM stats_1),
scores_1 AS (SELECT w1, w2, w3, n3, c2, k3 * (n3 / c2) + ((1 - k3) * k2 * n2 / c1 + (1 - k3) * (1 - k2) * n1 / c0) AS score FROM k_1),
ranked_1 AS (SELECT w1, w2, w3, score,
  CAST(row_number() OVER (PARTITION BY w1, w2 ORDER BY isnan(score), score DESC, ((w3) <> '*'), flatten(list_transform(string_split(w3, ''), lambda ch: CASE WHEN ord(ch) >= 65536 THEN [55296 + (ord(ch) - 65536) // 1024, 56320 + (ord(ch) - 65536) % 1024] ELSE [ord(ch)] END))) AS INTEGER) AS rank FROM scores_1),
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
  CAST(row_number() OVER (PARTITION BY w1, w2 ORDER BY isnan(score), score DESC, ((w3) <> '*'), flatten(list_transform(string_split(w3, ''), lambda ch: CASE WHEN ord(ch) >= 65536 THEN [55296 + (ord(ch) - 65536) // 1024, 56320 + (ord(ch) - 65536) % 1024] ELSE [ord(ch)] END))) AS INTEGER) AS rank FROM scores_2),
old AS (SELECT w1, w2, list(w3 ORDER BY rank) AS words FROM ranked_1 WHERE rank <= 3 GROUP BY 1, 2),
new AS (SELECT w1, w2, list(w3 ORDER BY rank) AS words FROM ranked_2 WHERE rank <= 3 GROUP BY 1, 2)
SELECT w1, w2, old.words AS old_words, new.words AS new_words FROM new LEFT JOIN old USING (w1, w2) WHERE old.words IS DISTINCT FROM new.words
