WITH once AS (SELECT record_no, any_value(line) AS line FROM ngram_lines GROUP BY record_no),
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
pairs AS (SELECT w1, w2, CAST(sum(n) AS BIGINT) AS c2 FROM rec GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY c2 DESC, ((w1) <> '*'), flatten(list_transform(string_split(w1, ''), lambda ch: CASE WHEN ord(ch) >= 65536 THEN [55296 + (ord(ch) - 65536) // 1024, 56320 + (ord(ch) - 65536) % 1024] ELSE [ord(ch)] END)), ((w2) <> '*'), flatten(list_transform(string_split(w2, ''), lambda ch: CASE WHEN ord(ch) >= 65536 THEN [55296 + (ord(ch) - 65536) // 1024, 56320 + (ord(ch) - 65536) % 1024] ELSE [ord(ch)] END))) AS INTEGER) AS rank, w1, w2, c2
  FROM pairs ORDER BY c2 DESC, ((w1) <> '*'), flatten(list_transform(string_split(w1, ''), lambda ch: CASE WHEN ord(ch) >= 65536 THEN [55296 + (ord(ch) - 65536) // 1024, 56320 + (ord(ch) - 65536) % 1024] ELSE [ord(ch)] END)), ((w2) <> '*'), flatten(list_transform(string_split(w2, ''), lambda ch: CASE WHEN ord(ch) >= 65536 THEN [55296 + (ord(ch) - 65536) // 1024, 56320 + (ord(ch) - 65536) % 1024] ELSE [ord(ch)] END)) LIMIT 100
