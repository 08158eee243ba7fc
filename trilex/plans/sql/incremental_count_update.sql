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
batch AS (SELECT w1, w2, w3, n AS n3 FROM rec)
SELECT w1, w2, w3, CAST(sum(n3) AS BIGINT) AS n3 FROM (SELECT * FROM tri UNION ALL SELECT * FROM batch) GROUP BY 1, 2, 3
