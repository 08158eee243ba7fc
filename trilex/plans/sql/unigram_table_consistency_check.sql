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
uni AS (SELECT word, CAST(sum(n3) AS BIGINT) AS n FROM (SELECT unnest([w1, w2, w3]) AS word, n3 FROM tri) GROUP BY word),
both_ AS (SELECT coalesce(s.word, u.word) AS word, false AS is_total, s.n AS saved_n, u.n AS computed_n FROM suni s FULL OUTER JOIN uni u ON s.word = u.word
  UNION ALL SELECT NULL, true, (SELECT max(c0) FROM stotal), (SELECT CAST(3 * sum(n3) AS BIGINT) FROM tri))
SELECT *, CASE WHEN saved_n IS NULL THEN 'missing_in_table' WHEN computed_n IS NULL THEN 'not_in_trigrams'
  WHEN saved_n = computed_n THEN 'match' ELSE 'differs' END AS status FROM both_
