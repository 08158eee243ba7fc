WITH once AS (SELECT record_no, any_value(line) AS line FROM ngram_lines GROUP BY record_no),
fields AS (SELECT record_no, line, string_split(line, chr(9)) AS fld FROM once),
parsed AS (
  SELECT record_no, line, string_split(rtrim(fld[1], ' '), ' ') AS w, fld[2] AS yr,
         CASE WHEN regexp_full_match(fld[3], '[0-9]+') THEN TRY_CAST(fld[3] AS BIGINT) END AS n
  FROM fields),
classified AS (
  SELECT record_no, line, w[1] AS w1, w[2] AS w2, w[3] AS w3, n,
         CASE WHEN regexp_full_match(yr, '[0-9]{1,4}') THEN TRY_CAST(yr AS BIGINT) END AS year,
         CASE WHEN len(w) < 3 THEN 'short_gram'
              WHEN w[3] = '' THEN 'empty_last_word'
              WHEN n IS NULL OR n < 1 THEN 'bad_count'
              ELSE 'ok' END AS reason
  FROM parsed),
rec AS (SELECT record_no, w1, w2, w3, n, year FROM classified WHERE reason = 'ok'),
dated AS (SELECT * FROM rec WHERE year IS NOT NULL),
periods(first_year, last_year) AS (VALUES (1520, 1699), (1600, 1799), (1700, 1899), (1800, 2008), (1900, 2008)),
used AS (SELECT first_year, last_year, w1, w2, w3, CAST(sum(n) AS BIGINT) AS n3 FROM dated JOIN periods ON year BETWEEN first_year AND last_year GROUP BY ALL),
shares AS (SELECT *, n3 / sum(n3) OVER (PARTITION BY first_year, last_year) AS share FROM used),
overall AS (SELECT w1, w2, w3, sum(n) / (SELECT sum(n) FROM dated) AS share FROM dated GROUP BY ALL)
SELECT first_year, last_year, w1, w2, w3, n3, s.share, s.share / o.share AS lift FROM shares s JOIN overall o USING (w1, w2, w3)
