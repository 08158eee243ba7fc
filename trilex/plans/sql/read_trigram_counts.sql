SELECT w[1] AS w1, w[2] AS w2, w[3] AS w3, n AS n3 FROM (
  SELECT string_split(fld[1], ' ') AS w,
         CASE WHEN regexp_full_match(fld[2], '[-+]?[0-9]+') THEN TRY_CAST(fld[2] AS BIGINT) END AS n
  FROM (SELECT string_split(line, chr(9)) AS fld FROM saved_trigrams))
