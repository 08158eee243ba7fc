WITH ps AS (SELECT score_dir, w[1] AS w1, w[2] AS w2, w[3] AS w3, TRY_CAST(fld[2] AS DOUBLE) AS score FROM (
  SELECT score_dir, string_split(fld[1], ' ') AS w, fld FROM (SELECT score_dir, string_split(line, chr(9)) AS fld FROM partial_scores))),
scores AS (SELECT w1, w2, w3, score FROM ps WHERE score_dir = 'trigram_term'),
ranked AS (SELECT w1, w2, w3, score,
  CAST(row_number() OVER (PARTITION BY w1, w2 ORDER BY isnan(score), score DESC, ((w3) <> '*'), flatten(list_transform(string_split(w3, ''), lambda ch: CASE WHEN ord(ch) >= 65536 THEN [55296 + (ord(ch) - 65536) // 1024, 56320 + (ord(ch) - 65536) % 1024] ELSE [ord(ch)] END))) AS INTEGER) AS rank FROM scores)
SELECT * FROM ranked
