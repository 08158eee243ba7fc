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
yearly AS (SELECT CAST(year AS INTEGER) AS year, w1, w2, w3, sum(n) AS n FROM rec WHERE year IS NOT NULL GROUP BY ALL),
years AS (SELECT DISTINCT year AS y FROM yearly),
spans AS (
  SELECT y, w1, w2, w3, coalesce(sum(n) FILTER (year > y - 10), 0) AS recent, coalesce(sum(n) FILTER (year <= y - 10), 0) AS before
  FROM years JOIN yearly ON year BETWEEN y - 19 AND y GROUP BY ALL),
shares AS (SELECT *, sum(recent) OVER (PARTITION BY y) AS r, sum(before) OVER (PARTITION BY y) AS b FROM spans),
rises AS (SELECT *, recent / r - CASE WHEN b > 0 THEN before / b ELSE 0 END AS rise FROM shares)
SELECT y AS year, CAST(row_number() OVER (PARTITION BY y ORDER BY rise DESC, ((w1) <> '*'), flatten(list_transform(string_split(w1, ''), lambda ch: CASE WHEN ord(ch) >= 65536 THEN [55296 + (ord(ch) - 65536) // 1024, 56320 + (ord(ch) - 65536) % 1024] ELSE [ord(ch)] END)), ((w2) <> '*'), flatten(list_transform(string_split(w2, ''), lambda ch: CASE WHEN ord(ch) >= 65536 THEN [55296 + (ord(ch) - 65536) // 1024, 56320 + (ord(ch) - 65536) % 1024] ELSE [ord(ch)] END)), ((w3) <> '*'), flatten(list_transform(string_split(w3, ''), lambda ch: CASE WHEN ord(ch) >= 65536 THEN [55296 + (ord(ch) - 65536) // 1024, 56320 + (ord(ch) - 65536) % 1024] ELSE [ord(ch)] END))) AS INTEGER) AS rank,
  w1, w2, w3, CAST(recent AS BIGINT) AS recent, CAST(before AS BIGINT) AS before, rise
FROM rises WHERE rise > 0 QUALIFY rank <= 100
