WITH sfields AS (SELECT string_split(line, chr(9)) AS fld FROM saved_trigrams),
styped AS (
  SELECT string_split(fld[1], ' ') AS w,
         CASE WHEN regexp_full_match(fld[2], '[-+]?[0-9]+') THEN TRY_CAST(fld[2] AS BIGINT) END AS n
  FROM sfields),
tri AS (SELECT w[1] AS w1, w[2] AS w2, w[3] AS w3, CAST(sum(n) AS BIGINT) AS n3 FROM styped WHERE n > 0 GROUP BY 1, 2, 3),
ufields AS (SELECT string_split(line, chr(9)) AS fld FROM saved_unigrams WHERE starts_with(part_file, 'unigrams')),
utyped AS (SELECT fld[1] AS word,
  CASE WHEN regexp_full_match(fld[2], '[-+]?[0-9]+') THEN TRY_CAST(fld[2] AS BIGINT) END AS n FROM ufields),
suni AS (SELECT word, n FROM utyped WHERE word <> '*'),
stotal AS (SELECT n AS c0 FROM utyped WHERE word = '*'),
s AS (SELECT w1, w2, w3, n3, CAST(sum(n3) OVER (PARTITION BY w2, w3) AS BIGINT) AS n2 FROM tri),
k AS (SELECT s.*, a.n AS c1, b.n AS n1, (SELECT c0 FROM stotal) AS c0,
  (ln(n3 + 1) + 1) / (ln(n3 + 1) + 2) AS k3, (ln(n2 + 1) + 1) / (ln(n2 + 1) + 2) AS k2
  FROM s JOIN suni a ON a.word = w2 JOIN suni b ON b.word = w3)
SELECT w1, w2, w3, (1 - k3) * k2 * n2 / c1 + (1 - k3) * (1 - k2) * n1 / c0 AS term FROM k
