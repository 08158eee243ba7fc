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
kept AS (SELECT w1, w2, score, arg_min(w3, (((w3) <> '*'), flatten(list_transform(string_split(w3, ''), lambda ch: CASE WHEN ord(ch) >= 65536 THEN [55296 + (ord(ch) - 65536) // 1024, 56320 + (ord(ch) - 65536) % 1024] ELSE [ord(ch)] END)))) AS w3 FROM scores GROUP BY w1, w2, score)
SELECT w1, w2, w3, score, CAST(row_number() OVER (PARTITION BY w1, w2 ORDER BY score DESC) AS INTEGER) AS rank FROM kept
