WITH ps AS (SELECT score_dir, w[1] AS w1, w[2] AS w2, w[3] AS w3, TRY_CAST(fld[2] AS DOUBLE) AS score FROM (
  SELECT score_dir, string_split(fld[1], ' ') AS w, fld FROM (SELECT score_dir, string_split(line, chr(9)) AS fld FROM partial_scores)))
SELECT w1, w2, w3, sum(score) AS score FROM ps GROUP BY 1, 2, 3
