WITH sfields AS (SELECT string_split(line, chr(9)) AS fld FROM saved_trigrams),
styped AS (
  SELECT string_split(fld[1], ' ') AS w,
         CASE WHEN regexp_full_match(fld[2], '[-+]?[0-9]+') THEN TRY_CAST(fld[2] AS BIGINT) END AS n
  FROM sfields),
tri AS (SELECT w[1] AS w1, w[2] AS w2, w[3] AS w3, CAST(sum(n) AS BIGINT) AS n3 FROM styped WHERE n > 0 GROUP BY 1, 2, 3),
s AS (SELECT *, CAST(sum(n3) OVER (PARTITION BY w1, w2) AS BIGINT) AS c2, (ln(n3 + 1) + 1) / (ln(n3 + 1) + 2) AS k3 FROM tri)
SELECT w1, w2, w3, k3 * (n3 / c2) AS term FROM s
