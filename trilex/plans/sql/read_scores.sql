SELECT w[1] AS w1, w[2] AS w2, w[3] AS w3, TRY_CAST(fld[2] AS DOUBLE) AS score FROM (
  SELECT string_split(fld[1], ' ') AS w, fld FROM (SELECT string_split(line, chr(9)) AS fld FROM partial_scores))
