WITH sfields AS (SELECT string_split(line, chr(9)) AS fld FROM saved_trigrams),
styped AS (
  SELECT string_split(fld[1], ' ') AS w,
         CASE WHEN regexp_full_match(fld[2], '[-+]?[0-9]+') THEN TRY_CAST(fld[2] AS BIGINT) END AS n
  FROM sfields),
tri AS (SELECT w[1] AS w1, w[2] AS w2, w[3] AS w3, CAST(sum(n) AS BIGINT) AS n3 FROM styped WHERE n > 0 GROUP BY 1, 2, 3)
SELECT row_number() OVER (ORDER BY ((w1) <> '*'), flatten(list_transform(string_split(w1, ''), lambda ch: CASE WHEN ord(ch) >= 65536 THEN [55296 + (ord(ch) - 65536) // 1024, 56320 + (ord(ch) - 65536) % 1024] ELSE [ord(ch)] END)), ((w2) <> '*'), flatten(list_transform(string_split(w2, ''), lambda ch: CASE WHEN ord(ch) >= 65536 THEN [55296 + (ord(ch) - 65536) // 1024, 56320 + (ord(ch) - 65536) % 1024] ELSE [ord(ch)] END)), ((w3) <> '*'), flatten(list_transform(string_split(w3, ''), lambda ch: CASE WHEN ord(ch) >= 65536 THEN [55296 + (ord(ch) - 65536) // 1024, 56320 + (ord(ch) - 65536) % 1024] ELSE [ord(ch)] END))) AS position, w1, w2, w3, n3 FROM tri
