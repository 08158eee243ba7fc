WITH ps AS (SELECT score_dir, w[1] AS w1, w[2] AS w2, w[3] AS w3, TRY_CAST(fld[2] AS DOUBLE) AS score FROM (
  SELECT score_dir, string_split(fld[1], ' ') AS w, fld FROM (SELECT score_dir, string_split(line, chr(9)) AS fld FROM partial_scores))),
c AS (SELECT w1, w2, w3, count(*) FILTER (WHERE score_dir = 'trigram_term') AS trigram_term_lines,
  count(*) FILTER (WHERE score_dir = 'lower_order_term') AS lower_order_lines, count(*) FILTER (WHERE isnan(score)) AS nan_values FROM ps GROUP BY 1, 2, 3)
SELECT * FROM c WHERE trigram_term_lines <> 1 OR lower_order_lines <> 1 OR nan_values > 0
